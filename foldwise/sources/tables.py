"""Table readers.

Every input is one Parquet dataset per logical table, found as
``<data_dir>/<name>.parquet``.  Reads are lazy, so Catalyst prunes columns
and pushes filters into the scan.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.columns import quote
from foldwise.session import Scratch

# Columns beside a file's own while it is read.
RECORD, FILE = "_malformed_record", "_source_file"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, under a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def _narrowest(text: DataFrame, columns: list[str]) -> T.StructType:
    """For each text column the first of int, bigint and double that fits all of its values, or string."""
    kinds = {"int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType()}
    misfits = [F.count_if(F.col(quote(c)).isNotNull() & F.col(quote(c)).try_cast(kind).isNull()).alias(f"{i} {kind}") for i, c in enumerate(columns) for kind in kinds]
    found = text.agg(*misfits).first()
    return T.StructType([T.StructField(c, next((kinds[kind] for kind in kinds if found[f"{i} {kind}"] == 0), T.StringType())) for i, c in enumerate(columns)])


def read_csv_tables(
    spark: SparkSession,
    paths: dict[str, str],
    schemas: dict[str, T.StructType] | None = None,
    null_tokens: tuple[str, ...] = ("", "NA", "NaN", "NULL"),
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Read named CSV files, or folders of them, with headers: typed tables by name, and the malformed records.

    A record is malformed if it has more fields than the header, or a value that doesn't fit
    its column in ``schemas``; the second result has its table, file and text.  Columns of a
    file without a schema get the narrowest of int, bigint, double and string that fits.
    ``null_tokens`` are null in all columns, and other text stays as it is.  Quoted fields may
    hold commas, line breaks and doubled quotes.  Each file is parsed once, as a whole, by
    one task, so large tables should come as many files.
    """
    scratch = Scratch(spark, "csv-tables")
    tables, malformed = {}, [spark.createDataFrame([], "table string, file string, record string")]
    for name, path in paths.items():
        if "." in os.path.basename(path.rstrip("/")) and not path.lower().endswith((".csv", ".csv.gz", ".txt")):
            raise ValueError(f"unsupported file type for {name}: {path}")
        reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("enforceSchema", False)
        columns = reader.csv(path).columns
        fields = ", ".join(f"{quote(c)} string" for c in [*columns, RECORD])
        parsed = reader.option("columnNameOfCorruptRecord", RECORD).schema(fields).csv(path)
        cleaned = [F.when(~F.col(quote(c)).isin(*null_tokens), F.col(quote(c))).alias(c) for c in columns]
        text = scratch.table(parsed.select(*cleaned, RECORD, F.col("_metadata.file_path").alias(FILE)), keep=True)
        schema = (schemas or {}).get(name) or _narrowest(text.where(F.col(RECORD).isNull()), columns)
        typed = {f.name: F.col(quote(f.name)).try_cast(f.dataType) for f in schema.fields}
        misfit = reduce(Column.__or__, [F.col(quote(c)).isNotNull() & value.isNull() for c, value in typed.items()], F.col(RECORD).isNotNull())
        tables[name] = text.where(~misfit).select(*(value.alias(c) for c, value in typed.items()))
        record = F.coalesce(RECORD, F.to_csv(F.struct(*(quote(c) for c in columns))))
        malformed.append(text.where(misfit).select(F.lit(name).alias("table"), F.col(FILE).alias("file"), record.alias("record")))
    return tables, reduce(DataFrame.unionByName, malformed)
