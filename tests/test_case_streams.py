"""Streams over case sheets read no more of the sheet than they need."""

from __future__ import annotations

from symptomix.sources import snapshots
from symptomix.streaming import jobs, sinks, state


def test_class_counts_read_only_their_columns(spark, tmp_path, monkeypatch):
    seen = []
    monkeypatch.setattr(jobs.sinks, "each_batch", lambda root, part, write: lambda batch, number: seen.append(batch.columns))
    sheet = spark.createDataFrame([(1, "flu", "2024-01-01", 1)], "case_id long, diagnosis string, received_at string, cough int")
    sheet.write.parquet(str(tmp_path / "sheets"))
    stream = jobs.sheet_stream(spark, str(tmp_path / "sheets"), sheet.schema)
    jobs.class_counts(stream, str(tmp_path / "counts"), str(tmp_path / "checkpoint"))
    assert seen == [["case_id", "received_at", "diagnosis"]]


def test_a_batch_is_read_once_to_find_its_changes(spark, tmp_path):
    reads, root = spark.sparkContext.accumulator(0), str(tmp_path / "versions")

    def batch(rows):
        def seen(row):
            reads.add(1)
            return row
        return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(seen), "case_id long, received_at long, day int")

    first, second = (sinks.BatchSink(spark, root, n, snapshots.new_attempt(root, n), "earlier" if n else None) for n in (0, 1))
    state.version_changes(batch([(1, 10, 1), (2, 10, 1)]), first, ("day",))
    reads.value = 0
    changes = state.version_changes(batch([(1, 20, 2), (2, 5, 3), (3, 20, 2)]), second, ("day",))
    assert reads.value == 3
    assert sorted((r["case_id"], r["sign"], r["day"]) for r in changes.collect()) == [(1, -1, 1), (1, 1, 2), (3, 1, 2)]
