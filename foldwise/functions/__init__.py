"""Column expressions used across the library (all JVM-side, codegen friendly)."""

from foldwise.functions.columns import (
    clip_probability,
    nan_to_null,
    quote,
    parse_int_strict,
    split_nonempty,
)
from foldwise.functions.random import uniform_hash

__all__ = [
    "clip_probability",
    "nan_to_null",
    "parse_int_strict",
    "quote",
    "split_nonempty",
    "uniform_hash",
]
