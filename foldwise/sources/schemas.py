"""Declared schemas of the contest input files.

Reading under a declared schema means no inference pass and a hard error
when a file's columns drift.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Text columns of the mixed claims files (short category codes).
CLAIMS_STRING_COLUMNS = [
    "v3", "v22", "v24", "v30", "v31", "v47", "v52", "v56", "v66", "v71",
    "v74", "v75", "v79", "v91", "v107", "v110", "v112", "v113", "v125",
]
# Integer columns of the claims files (small counts, never null).
CLAIMS_INT_COLUMNS = ["v38", "v62", "v72", "v129"]
CLAIMS_FEATURES = [f"v{i}" for i in range(1, 132)]

# Columns removed before encoding the claims files (the contest's configured list).
CLAIMS_DROP_COLUMNS = [
    "v8", "v23", "v25", "v31", "v36", "v37", "v46", "v51", "v53", "v54", "v63",
    "v73", "v75", "v79", "v81", "v82", "v89", "v92", "v95", "v105", "v107",
    "v108", "v109", "v110", "v116", "v117", "v118", "v119", "v123", "v124", "v128",
]

# The image manifest, and decoded image files: ``data`` holds the pixels' bytes by row.
DRIVER_IMAGES = T.StructType([T.StructField(c, T.StringType()) for c in ("subject", "classname", "img")])
IMAGE_FILES = T.StructType([
    T.StructField("origin", T.StringType()),
    *[T.StructField(c, T.IntegerType()) for c in ("height", "width", "n_channels", "mode")],
    T.StructField("data", T.BinaryType()),
])


def _claims_type(name: str) -> T.DataType:
    if name in CLAIMS_STRING_COLUMNS:
        return T.StringType()
    if name in CLAIMS_INT_COLUMNS:
        return T.IntegerType()
    return T.DoubleType()


def claims_schema(train: bool) -> T.StructType:
    fields = [T.StructField("id", T.LongType())]
    if train:
        fields.append(T.StructField("target", T.IntegerType()))
    fields += [T.StructField(c, _claims_type(c)) for c in CLAIMS_FEATURES]
    return T.StructType(fields)


def bank_feature_columns() -> list[tuple[str, T.DataType]]:
    """Bank features in stored order: two ints, sixty rotating groups, then var38."""
    cols: list[tuple[str, T.DataType]] = [("var3", T.IntegerType()), ("var15", T.IntegerType())]
    kinds = {1: ("ind_var", T.IntegerType()), 2: ("num_var", T.IntegerType()),
             3: ("saldo_var", T.DoubleType()), 0: ("imp_op_var", T.DoubleType())}
    for k in range(1, 61):
        prefix, dtype = kinds[k % 4]
        cols.append((f"{prefix}{k}", dtype))
    cols.append(("var38", T.DoubleType()))
    return cols


def bank_schema(train: bool) -> T.StructType:
    fields = [T.StructField("id", T.LongType())]
    fields += [T.StructField(n, t) for n, t in bank_feature_columns()]
    if train:
        fields.append(T.StructField("target", T.IntegerType()))
    return T.StructType(fields)


CLAIMS_NUMERIC_FEATURES = [c for c in CLAIMS_FEATURES if c not in CLAIMS_STRING_COLUMNS]
BANK_FEATURES = [n for n, _ in bank_feature_columns()]
