"""Tables kept as numbered snapshot folders, for merges without a table format.

A table at ``root`` is a set of folders ``root/snapshot=<n>/attempt=<id>``.  Its
current state is the highest-numbered snapshot with a complete attempt: one whose
parts all hold Spark's ``_SUCCESS`` marker.  A merge reads the current snapshot and
writes the next one into a fresh attempt folder, so readers never see a half-written
table and nothing is overwritten or deleted.  Streaming sinks use the micro-batch id
as the snapshot number, so a replayed batch rebuilds the same snapshot from the same
predecessor, and a crashed attempt is simply ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

PREFIX = "snapshot="
ATTEMPT = "attempt="


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def _children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName()[len(prefix):] for s in fs.listStatus(p)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def snapshot_path(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/{PREFIX}{number:012d}"


def snapshot_numbers(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(n) for n in _children(spark, root, PREFIX) if n.isdigit())


def complete_attempt(spark: SparkSession, snapshot: str, parts: tuple[str, ...]) -> str | None:
    """The first attempt of ``snapshot`` whose every part finished writing, or None."""
    for attempt in _children(spark, snapshot, ATTEMPT):
        path = f"{snapshot}/{ATTEMPT}{attempt}"
        if all(exists(spark, f"{path}/{part}/_SUCCESS") for part in parts):
            return path
    return None


def latest_complete(spark: SparkSession, root: str, parts: tuple[str, ...],
                    below: int | None = None) -> str | None:
    """Folder of the newest complete snapshot attempt (numbered below ``below`` when given)."""
    for n in reversed(snapshot_numbers(spark, root)):
        if below is not None and n >= below:
            continue
        found = complete_attempt(spark, snapshot_path(root, n), parts)
        if found:
            return found
    return None


def next_number(spark: SparkSession, root: str) -> int:
    numbers = snapshot_numbers(spark, root)
    return numbers[-1] + 1 if numbers else 0


def new_attempt(root: str, number: int) -> str:
    """A fresh attempt folder for snapshot ``number``."""
    return f"{snapshot_path(root, number)}/{ATTEMPT}{uuid.uuid4().hex}"
