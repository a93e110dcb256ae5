"""Deterministic train/test assignment from a row key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"


def hash_bucket(key: Column | str, seed: int | str = 1234, buckets: int = 100, digit: int = 1) -> Column:
    """Eight hex digits of md5('<seed>:<key>') from ``digit`` on as an unsigned integer, modulo ``buckets``.

    Other digits give an independent assignment, such as folds inside the training side.  It depends on the key alone, so it is the same on every engine, partitioning and run.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, digit, 8), 16, 10).cast("bigint") % F.lit(buckets)


def split_side(key: Column | str, seed: int | str = 1234, train_percent: int = 80) -> Column:
    """'train' when the key's bucket is below ``train_percent``, else 'test'."""
    return F.when(hash_bucket(key, seed) < train_percent, F.lit(TRAIN)).otherwise(F.lit(TEST))
