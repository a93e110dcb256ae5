"""Jobs that turn raw case sheets into the shared, labelled feature table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from symptomix.functions.frames import write_parquet
from symptomix.functions.packing import unpack_flags
from symptomix.operators import classes, cleaning, features, versions
from symptomix.sources import snapshots
from symptomix.sources.packed_sheets import pack_sheet, packed_like, unpack_sheet
from symptomix.sources.tables import SheetLayout, sheet_layout

CURRENT_PARTS = ("current", "deliveries")


@dataclass(frozen=True)
class PreparedInput:
    """Outputs of :func:`prepare_model_input`, each read back from its written table."""

    prepared: DataFrame    # case_id, diagnosis, class_id, features, split
    dictionary: DataFrame  # class_id, diagnosis, n
    left_out: DataFrame    # reason, n_cases (current cases per reason; 'ok' = kept)
    current: DataFrame     # current cases: case_id, received_at, diagnosis, codes, status
    layout: SheetLayout
    output_dir: str

    def split(self, side: str) -> DataFrame:
        return self.prepared.filter(F.col("split") == side)


def prepare_model_input(sheet: DataFrame, output_dir: str, k: int | None = 10,
                        seed: int | str = 1234, train_percent: int = 80) -> PreparedInput:
    """Current cases, clean flags, the ``k`` largest classes, class ids and the hash split.

    Writes, under ``output_dir``: ``current_cases`` (one row per case with packed cell
    codes and status), ``dropped`` (left-out current cases with their reason),
    ``left_out`` (counts of current cases by reason),
    ``classes`` (the class dictionary) and ``prepared`` (the model input).  Both stored tables
    of cases keep their codes ``packed``, which takes a fraction of the time to write and read;
    ``cleaning.unpacked`` restores them.
    ``k=None`` keeps every class.  Identifiers, the label and the class id are
    rejected as features when the layout is built.
    """
    layout = sheet_layout(sheet.schema)
    stored = write_parquet(cleaning.packed_cases(sheet, layout), f"{output_dir}/current_cases")
    current = cleaning.unpacked(stored, layout)
    write_parquet(cleaning.dropped_cases(stored), f"{output_dir}/dropped")
    left_out = write_parquet(cleaning.left_out_counts(stored), f"{output_dir}/left_out")
    kept = stored.filter(F.col("status") == cleaning.OK)
    counts = classes.count_classes(kept)
    ranked = classes.top_classes(counts, k) if k else classes.rank_classes(counts)
    dictionary = write_parquet(classes.class_dictionary(ranked), f"{output_dir}/classes")
    labelled = classes.with_class_ids(kept, dictionary, bounded=k is not None)
    labelled = features.with_split(labelled.select("case_id", "diagnosis", "class_id", "packed"), seed, train_percent)
    prepared = write_parquet(labelled, f"{output_dir}/prepared").select(
        "case_id", "diagnosis", "class_id", unpack_flags(len(layout.features)).alias("features"), "split")
    return PreparedInput(prepared, dictionary, left_out, current, layout, output_dir)


def upsert_case_versions(sheet: DataFrame, table_root: str, add_copies: bool = False,
                         number: int | None = None) -> DataFrame:
    """Merge sheet rows into the current-case table at ``table_root``; returns the new state.

    The table keeps every sheet column of each case's current version plus
    ``first_received_at``, ``n_deliveries`` and ``n_versions``, with a delivery table
    beside it.  Symptom columns are stored packed (see ``sources.packed_sheets``), so read the
    table with :func:`read_current_table`.  Each merge writes snapshot ``number`` (default: the next one) from
    the latest complete snapshot before it; when that snapshot is already complete,
    as after a replayed stream batch, it is returned unchanged.
    """
    spark = sheet.sparkSession
    sheet = pack_sheet(sheet)
    columns = [c for c in sheet.columns if c not in (versions.KEY, versions.ARRIVAL)]
    number = snapshots.next_number(spark, table_root) if number is None else number
    done = snapshots.complete_attempt(spark, snapshots.snapshot_path(table_root, number), CURRENT_PARTS)
    if done:
        return unpack_sheet(spark.read.parquet(f"{done}/current"))
    base = snapshots.latest_complete(spark, table_root, CURRENT_PARTS, below=number)
    current = packed_like(spark.read.parquet(f"{base}/current"), sheet) if base else None
    stored = spark.read.parquet(f"{base}/deliveries") if base else None
    merged, counts = versions.merge_case_versions(current, stored, sheet, columns, add_copies)
    target = snapshots.new_attempt(table_root, number)
    write_parquet(counts, f"{target}/deliveries")
    return unpack_sheet(write_parquet(merged, f"{target}/current"))


def read_current_table(spark, table_root: str) -> DataFrame:
    """The latest complete state of a current-case table."""
    path = snapshots.latest_complete(spark, table_root, CURRENT_PARTS)
    if path is None:
        raise FileNotFoundError(f"no complete snapshot under {table_root}")
    return unpack_sheet(spark.read.parquet(f"{path}/current"))
