"""Small column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probability clip used by binary log loss (the usual 1e-15 guard).
LOG_LOSS_EPS = 1e-15


def quote(name: str) -> str:
    """Back-quote a column name so names with '-', '.', spaces or level text resolve."""
    return "`" + name.replace("`", "``") + "`"


def nan_to_null(col: Column | str) -> Column:
    """Turn floating NaN into SQL NULL; other values pass through."""
    c = F.col(quote(col)) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def clip_probability(p: Column, eps: float = LOG_LOSS_EPS) -> Column:
    """Clip a probability into [eps, 1 - eps]."""
    return F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))


def split_nonempty(text: Column, sep: str = "_") -> Column:
    """Split on a one-character separator, drop empty pieces, then trim spaces off each piece."""
    pattern = "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep
    pieces = F.filter(F.split(text, pattern), lambda s: F.length(s) > 0)
    return F.transform(pieces, lambda s: F.trim(s))


def parse_int_strict(text: Column) -> Column:
    """An optionally signed decimal integer that fits an int, else NULL."""
    ok = text.rlike("^[+-]?[0-9]+$")
    return F.when(ok, text.try_cast("int"))
