"""Feature encoders: fills, standardization, first-appearance codes, one-hot
and dummy columns, signed dummies and character codes.

Statistics per column are bounded metadata: one aggregate pass collects them and one
``select`` applies them.  Levels are not bounded, so they stay distributed tables
that rows are joined with.  The number of Spark jobs does not grow with the number
of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.columns import quote
from foldwise.operators.profile import missing
from foldwise.operators.rank import global_position, position_within


def to_long(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    name_col: str = "column_name",
    value_col: str = "value",
) -> DataFrame:
    """Unpivot ``columns`` (already of one type) into (ids..., name, value), keeping NULLs."""
    src = df.select(*[quote(c) for c in id_cols], *[F.col(quote(c)).alias(c) for c in columns])
    return src.unpivot(list(id_cols), list(columns), name_col, value_col)


def clean_double(df: DataFrame, name: str) -> Column:
    """Column as double with NaN turned into NULL."""
    c = F.col(quote(name)).cast("double")
    return F.when(~missing(df, name), c)


def fill_numeric(df: DataFrame, columns: Sequence[str], value: float = -999.0) -> DataFrame:
    """Replace NULL (and NaN) in the numeric ``columns`` with ``value``, as doubles."""
    others = [quote(c) for c in df.columns if c not in set(columns)]
    filled = [F.coalesce(clean_double(df, c), F.lit(float(value))).alias(c) for c in columns]
    return df.select(*others, *filled)


def fill_string(df: DataFrame, columns: Sequence[str], text: str = "-") -> DataFrame:
    """Replace NULL in the string ``columns`` with ``text``; empty strings stay."""
    cs = set(columns)
    return df.select(
        *[
            F.coalesce(F.col(quote(c)), F.lit(text)).alias(c) if c in cs else F.col(quote(c))
            for c in df.columns
        ]
    )


def fit_standardizer(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and sample std of each column over non-null, non-NaN values.

    The columns are unpivoted and aggregated by column name: partial
    aggregation leaves one small row per column and task before the
    shuffle, and the plan stays small however many columns there are.
    """
    if not columns:
        return {}
    cleaned = df.select(*[clean_double(df, c).alias(c) for c in columns])
    long = cleaned.unpivot([], list(columns), "column_name", "value")
    stats = long.groupBy("column_name").agg(
        F.avg("value").alias("m"), F.stddev_samp("value").alias("s")
    )
    got = {r.column_name: (r.m, r.s) for r in stats.collect()}
    return {c: got.get(c, (None, None)) for c in columns}


def standardize_expr(df: DataFrame, name: str, stats: tuple[float, float]) -> Column:
    """(x - mean) / std; NULL where x is missing or the spread is zero or undefined."""
    mean, std = stats
    if mean is None or std is None or std == 0 or std != std:
        return F.lit(None).cast("double")
    return (clean_double(df, name) - F.lit(mean)) / F.lit(std)


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Centre and scale ``columns`` by mean and sample std fitted on ``df`` itself."""
    stats = fit_standardizer(df, columns)
    cs = set(columns)
    return df.select(
        *[
            standardize_expr(df, c, stats[c]).alias(c) if c in cs else F.col(quote(c))
            for c in df.columns
        ]
    )


def first_appearance_codes(
    stacked: DataFrame, columns: Sequence[str], order_cols: Sequence[str], id_col: str = "id"
) -> DataFrame:
    """Dictionary of (column_name, level, code, first_id) by order of first appearance.

    ``order_cols`` give the row order (for stacked data: train before test,
    then id).  The dictionary is a distributed table: each level's first
    position is a grouped min, and codes come from a distributed rank over
    (column, first position), so no column's dictionary passes through one
    task or the driver.
    """
    order = F.struct(*[F.col(c) for c in order_cols])
    long = to_long(
        stacked.select(id_col, *order_cols, *columns).withColumn("_order", order),
        [id_col, "_order"],
        columns,
        "column_name",
        "level",
    ).where(F.col("level").isNotNull())
    firsts = long.groupBy("column_name", "level").agg(
        F.min(F.struct("_order", F.col(id_col).alias("_id"))).alias("_first")
    )
    positioned = global_position(
        firsts.select(
            "column_name", "level", F.col("_first._order").alias("_order"),
            F.col("_first._id").alias("first_id"),
        ),
        ["column_name", "_order", "level"],
        "_pos",
    )
    starts = positioned.groupBy("column_name").agg(F.min("_pos").alias("_start"))
    return positioned.join(starts, "column_name").select(
        "column_name",
        "level",
        (F.col("_pos") - F.col("_start")).cast("int").alias("code"),
        F.col("first_id").cast("bigint").alias("first_id"),
    )


def apply_codes(
    df: DataFrame, codes: DataFrame, columns: Sequence[str], id_col: str = "id", na_code: int = -1
) -> DataFrame:
    """Replace each string column by its code (NULL and unknown levels give ``na_code``).

    Rows are unpivoted, joined to the dictionary on (column, level) and
    pivoted back by id.  Nulls stay out of the join, where they would be one
    hot key per column.  AQE broadcasts a small dictionary and splits the
    hot keys of a large one.
    """
    dictionary = codes.select("column_name", "level", "code")
    long = to_long(df.select(id_col, *columns), [id_col], columns, "column_name", "level")
    coded = long.where(F.col("level").isNotNull()).join(dictionary, ["column_name", "level"])
    wide = coded.groupBy(id_col).pivot("column_name", list(columns)).agg(F.first("code"))
    rest = [c for c in df.columns if c not in set(columns)]
    joined = df.select(*[quote(c) for c in rest]).join(wide, id_col, "left")
    known = set(columns)
    return joined.select(*[F.coalesce(F.col(quote(c)), F.lit(na_code)).alias(c) if c in known else F.col(quote(c)) for c in df.columns])


def dummy_levels(df: DataFrame, columns: Sequence[str], drop_first: bool = False, dummy_na: bool = False, nulls_first: bool = False) -> DataFrame:
    """The dummy columns of ``columns``: column_name, level, dummy_column and position (from 1).

    There is one for each distinct value, in the order of ``columns`` and then of levels as
    binary text.  ``drop_first`` leaves out each column's first level, and ``dummy_na`` adds an
    indicator of nulls, with a null level.  With ``nulls_first``, columns that hold nulls come
    first and keep all levels, while the others lose their first.  One pass finds
    levels and nulls, and no column's levels pass through one task or the driver.
    """
    found = to_long(df.select(*map(quote, columns)), [], columns, "column_name", "level").distinct()
    place = F.array_position(F.array(*map(F.lit, columns)), F.col("column_name"))
    about = found.groupBy("column_name").agg(F.min("level").alias("first"), F.bool_or(F.col("level").isNull()).alias("has_null"), F.min(place).alias("place"))
    if dummy_na:
        found = found.where("level IS NOT NULL").unionByName(about.select("column_name", F.lit(None).cast("string").alias("level")))
    else:
        found = found.where("level IS NOT NULL")
    # One row per column.
    kept = found.join(F.broadcast(about), "column_name").withColumn("late", F.lit(nulls_first) & ~F.col("has_null"))
    kept = kept.where(~((F.col("late") | F.lit(drop_first)) & F.col("level").eqNullSafe(F.col("first")) & F.col("level").isNotNull()))
    kept = global_position(kept.withColumn("is_na", F.col("level").isNull()), ["late", "place", "is_na", "level"], "position")
    name = F.concat("column_name", F.lit("_"), F.coalesce("level", F.lit("nan")))
    return kept.select("column_name", "level", name.alias("dummy_column"), (F.col("position") + 1).cast("int").alias("position"))


def dummies_long(df: DataFrame, id_col: str, columns: Sequence[str], levels: DataFrame, signed: bool = False) -> DataFrame:
    """A row per id and dummy column of ``levels``: dummy_column, position and 0/1 value (or -1/+1 when ``signed``)."""
    cells = to_long(df.select(quote(id_col), *map(quote, columns)), [id_col], columns, "column_name", "held")
    hit = F.col("held").eqNullSafe(F.col("level")).cast("int")
    return cells.join(levels, "column_name").select(id_col, "dummy_column", "position", (hit * 2 - 1 if signed else hit).cast("int").alias("value"))


def one_hot_vectors(df: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    """``id_col`` and a sparse vector <column>_levels for each of ``columns``.

    Entry 0 stands for null, and the others for the column's levels in binary text
    order.  A row takes the same space however many levels there are, and only each
    column's number of levels reaches the driver.
    """
    levels = to_long(df.select(*map(quote, columns)), [], columns, "column_name", "level").where("level IS NOT NULL").distinct()
    codes = position_within(levels, "column_name", ["level"], "code")
    coded = apply_codes(df.select(quote(id_col), *map(quote, columns)), codes, columns, id_col)
    coded = coded.select(quote(id_col), *((F.col(quote(c)) + 1).cast("double").alias(c) for c in columns)).persist()
    names = [f"{c}_levels" for c in columns]
    return OneHotEncoder(inputCols=list(columns), outputCols=names, dropLast=False).fit(coded).transform(coded).select(id_col, *names)


def char_codes(column: str, width: int = 4, pad: str = "@", prefix: str | None = None) -> list[Column]:
    """Code points of the value left-padded with ``pad`` to ``width`` (longer values keep
    their first ``width`` characters; NULL reads as all padding)."""
    padded = F.lpad(F.coalesce(F.col(quote(column)), F.lit("")), width, pad)
    name = prefix or column
    return [
        F.ascii(F.substring(padded, i, 1)).cast("double").alias(f"{name}-{i}")
        for i in range(1, width + 1)
    ]
