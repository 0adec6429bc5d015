"""Deterministic hash bucketing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from scorewright.functions.vectors import quoted


def hash_bucket(key_col: str, salt: str, n_buckets: int) -> Column:
    """Return the first eight hex digits of ``md5(salt:key)`` as an integer, modulo ``n_buckets``.

    MD5 is available in every database, so a bucket can be recomputed outside Spark. Different salts
    give independent buckets.
    """
    hash_prefix = f"left(md5('{salt}:' || string({quoted(key_col)})), 8)"
    return expr(f"int(bigint(conv({hash_prefix}, 16, 10)) % {n_buckets})")
