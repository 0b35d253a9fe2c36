"""Repeatable per-key randomness.

``uniform_hash(seed, key)`` maps a key to a number in [0, 1) that depends
only on the seed and the key, never on partitioning or row order.  It is
the first 13 hex digits (52 bits) of ``md5('<seed>:<key>')`` divided by
2^52, which any SQL engine with ``md5`` can reproduce exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def uniform_hash(seed: int, key: Column | str) -> Column:
    """Uniform [0, 1) value from md5 of ``'<seed>:<key>'``."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    bits = F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")
    return bits.cast("double") / F.lit(TWO_POW_52)


def uniform_hash_sql(seed: int, key_sql: str) -> str:
    """The same value as DuckDB SQL text, used by the reference queries in tests."""
    return (
        f"(('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 13))::BIGINT"
        f" / {TWO_POW_52!r})"
    )
