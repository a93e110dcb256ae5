"""Groups of symptoms that often occur together: closed frequent sets.

A set is closed if no further symptom is present in all of its cases.  The closed sets tell
everything about the others: a set that is left out has the count of a larger one that is not.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from symptomix.functions.frames import write_parquet

COLUMNS = "symptoms array<string>, n_symptoms int, n_cases long, share double"
BLOCK = 1 << 18  # cases that a task counts at a time, at one bit for each symptom


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The flags of each case at one bit each."""
    for batch in batches:
        if batch.num_rows:
            present = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1) == 1
            yield pa.RecordBatch.from_pydict({"bits": pa.array(map(bytes, np.packbits(present, axis=1)), pa.binary())})


def _holders(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """Blocks of cases turned on their side: one row of 64-bit words per symptom, with a bit per case."""
    parts, size = [], 0
    for batch in batches:
        cases = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
        columns = np.packbits(np.unpackbits(cases, axis=1, count=width).T, axis=1)
        parts.append(np.ascontiguousarray(np.pad(columns, ((0, 0), (0, -columns.shape[1] % 8)))).view(np.uint64))
        size += batch.num_rows
        if size >= BLOCK:
            yield np.hstack(parts)
            parts, size = [], 0
    if parts:
        yield np.hstack(parts)


def set_counts(cases: DataFrame, width: int, groups: list[tuple[tuple[int, ...], list[int]]]) -> list[int]:
    """The number of cases that hold each set, which is a group's first part and one symptom of its second."""
    ends = np.cumsum([len(last) for _, last in groups])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ends[-1], np.int64)
        for holders in _holders(batches, width):
            for (first, last), end in zip(groups, ends):
                some = np.flatnonzero(holders[first[0]]) if first else np.arange(holders.shape[1])
                both = np.bitwise_and.reduce(holders[np.ix_(first, some)], axis=0)  # all bits if there is no first part
                some, both = some[both != 0], both[both != 0]
                total[end - len(last):end] += np.bitwise_count(holders[np.ix_(last, some)] & both).sum(axis=1, dtype=np.int64)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"at": pa.array(at, pa.int64()), "n": pa.array(total[at], pa.int64())})

    found = np.zeros(ends[-1], np.int64)
    added = cases.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    found[added["at"].to_numpy()] = added["n"].to_numpy()
    return found.tolist()


def larger_sets(sets: list[tuple[int, ...]]) -> list[tuple[tuple[int, ...], list[int]]]:
    """Sets with one symptom more whose every part is among the sorted ``sets``, grouped by all but the last symptom."""
    known, groups = set(sets), []
    for first, members in groupby(sets, key=lambda s: s[:-1]):
        lasts = [s[-1] for s in members]
        for i, j in enumerate(lasts):
            rest = [(*first[:x], *first[x + 1:], j) for x in range(len(first))]
            if last := [k for k in lasts[i + 1:] if all((*r, k) in known for r in rest)]:
                groups.append(((*first, j), last))
    return groups


def frequent_sets(kept: DataFrame, features: tuple[str, ...], work_dir: str, min_share: str = "0.001", least: int = 3) -> DataFrame:
    """Closed sets of at least ``least`` symptoms that a share ``min_share`` of the cases has.

    Returns symptoms (sorted by name), n_symptoms, n_cases and share.  ``min_share`` is a decimal
    text, so that the limit is exact.  Sets grow by one symptom at a time; every task counts all
    sets of a size in its own cases, and Spark adds the counts up.  The driver holds the frequent
    sets, whose number depends on the share and not on the number of cases.  A set is then dropped
    if one with a single symptom more has the same count.
    """
    spark, width = kept.sparkSession, len(features)
    cases = kept.select("flags").mapInArrow(_packed, "bits binary").repartition(spark.sparkContext.defaultParallelism)
    cases = write_parquet(cases, f"{work_dir}/profiles")
    total = cases.count()
    if not total:
        return spark.createDataFrame([], COLUMNS)
    fewest = max(1, ceil(Fraction(min_share) * total))
    single = set_counts(cases, width, [((), list(range(width)))])
    rarest = sorted((j for j in range(width) if single[j] >= fewest), key=lambda j: single[j])  # few cases are left to look at
    place = {i: j for i, j in enumerate(rarest)}
    grown, sets = [], [(i,) for i in place]
    while groups := larger_sets(sets):
        counted = set_counts(cases, width, [(tuple(place[i] for i in first), [place[i] for i in last]) for first, last in groups])
        frequent = [(s, n) for s, n in zip(((*first, i) for first, last in groups for i in last), counted) if n >= fewest]
        sets = [s for s, _ in frequent]
        grown += [(sorted(features[place[i]] for i in s), n) for s, n in frequent if len(s) >= least]
    if least < 2:
        grown += [([features[j]], single[j]) for j in rarest]
    table = pa.table({"symptoms": pa.array([s for s, _ in grown], pa.list_(pa.string())), "n_cases": pa.array([n for _, n in grown], pa.int64())})
    found = write_parquet(spark.createDataFrame(table), f"{work_dir}/sets")
    smaller = found.where(F.size("symptoms") > least).select(
        F.explode(F.transform("symptoms", lambda x: F.array_remove("symptoms", x))).alias("symptoms"), "n_cases")
    return found.join(smaller, ["symptoms", "n_cases"], "left_anti").select(
        "symptoms", F.size("symptoms").alias("n_symptoms"), "n_cases", (F.col("n_cases") / total).alias("share"))
