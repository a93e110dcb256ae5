"""Audits of deliveries: copies, resubmissions, late arrivals, clinics, label drift."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from symptomix.functions.cells import INVALID_CELL, NULL_CELL, codes_array, count_code, is_blank
from symptomix.functions.sql import ident, number_array, string_array
from symptomix.functions.frames import MICROS_PER_HOUR, utc_day
from symptomix.operators.catalog import match_texts
from symptomix.operators.versions import ARRIVAL, KEY, deliveries, latest_by_case
from symptomix.sources.tables import SheetLayout


def exact_duplicates(sheet: DataFrame) -> DataFrame:
    """(case_id, received_at) delivered more than once, with the number of copies."""
    return deliveries(sheet).filter(F.col("copies") > 1).select(KEY, ARRIVAL, "copies")


def is_late(hours: float) -> F.Column:
    """Received more than ``hours`` after it was recorded."""
    delay = F.unix_micros(ARRIVAL) - F.unix_micros("recorded_at")
    return delay > F.lit(int(hours * MICROS_PER_HOUR))


def clinic_summary(sheet: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per clinic: rows, deliveries, cases, resubmissions, late and undiagnosed cases.

    Row, delivery and late counts go to each row's own clinic; case counts go to
    the clinic of the case's current version.
    """
    per_delivery = deliveries(sheet, ("clinic_id", "recorded_at", "diagnosis"))
    by_rows = per_delivery.groupBy("clinic_id").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_deliveries"),
        F.sum(is_late(late_hours).cast("long")).alias("n_late"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"))
    per_case = per_delivery.groupBy(KEY).agg(
        F.max_by(F.struct("clinic_id", "diagnosis"), F.col(ARRIVAL)).alias("_cur"),
        F.count(F.lit(1)).alias("_versions"))
    by_cases = per_case.groupBy(F.col("_cur.clinic_id").alias("clinic_id")).agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.sum((F.col("_versions") > 1).cast("long")).alias("n_resubmitted"),
        F.sum(is_blank("_cur.diagnosis").cast("long")).alias("n_undiagnosed"))
    out = by_rows.join(by_cases, "clinic_id", "full")
    zero = F.lit(0).cast("long")
    return out.select(
        "clinic_id",
        F.coalesce("n_rows", zero).alias("n_rows"), F.coalesce("n_deliveries", zero).alias("n_deliveries"),
        F.coalesce("n_cases", zero).alias("n_cases"), F.coalesce("n_resubmitted", zero).alias("n_resubmitted"),
        F.coalesce("n_late", zero).alias("n_late"), F.coalesce("n_undiagnosed", zero).alias("n_undiagnosed"),
        "first_recorded_at", "last_recorded_at")


def label_changes(sheet: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cases whose first and latest delivery carry different diagnoses (null differs from text)."""
    per_delivery = deliveries(sheet, ("diagnosis",))
    per_case = per_delivery.groupBy(KEY).agg(
        F.min_by(F.struct("diagnosis"), F.col(ARRIVAL)).alias("_first"),
        F.max_by(F.struct("diagnosis"), F.col(ARRIVAL)).alias("_latest"),
        F.min(ARRIVAL).alias("first_received_at"),
        F.max(ARRIVAL).alias("latest_received_at"),
        F.count(F.lit(1)).alias("n_versions"))
    changed = (per_case.select(KEY, F.col("_first.diagnosis").alias("first_diagnosis"),
                               F.col("_latest.diagnosis").alias("latest_diagnosis"),
                               "first_received_at", "latest_received_at", "n_versions")
                       .filter(~F.col("first_diagnosis").eqNullSafe(F.col("latest_diagnosis"))))
    texts = (changed.select(F.col("first_diagnosis").alias("raw_diagnosis"))
                    .unionByName(changed.select(F.col("latest_diagnosis").alias("raw_diagnosis")))
                    .filter(F.col("raw_diagnosis").isNotNull()).distinct())
    mapping = match_texts(texts, catalog).select("raw_diagnosis", "disease_id")
    first = mapping.select(F.col("raw_diagnosis").alias("first_diagnosis"), F.col("disease_id").alias("_d1"))
    latest = mapping.select(F.col("raw_diagnosis").alias("latest_diagnosis"), F.col("disease_id").alias("_d2"))
    out = changed.join(first, "first_diagnosis", "left").join(latest, "latest_diagnosis", "left")
    same = F.coalesce(F.col("_d1").isNotNull() & (F.col("_d1") == F.col("_d2")), F.lit(False))
    return out.select(KEY, "first_diagnosis", "latest_diagnosis", "first_received_at",
                      "latest_received_at", "n_versions", same.alias("same_disease"))


def occurrence_vs_observed(sheet: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each catalog disease's expected share (its weight) against its observed share."""
    current = latest_by_case(sheet.select(KEY, ARRIVAL, "diagnosis"))
    per_text = (current.filter(F.col("diagnosis").isNotNull())
                       .groupBy(F.col("diagnosis").alias("raw_diagnosis")).agg(F.count(F.lit(1)).alias("n")))
    per_disease = (match_texts(per_text, catalog).filter(F.col("disease_id").isNotNull())
                                                 .groupBy("disease_id").agg(F.sum("n").alias("n_cases")))
    whole = Window.partitionBy()
    cat = catalog.select("disease_id", "disease_name", "occurrence_weight")
    out = (cat.join(per_disease, "disease_id", "left")
              .withColumn("n_cases", F.coalesce("n_cases", F.lit(0)).cast("long"))
              .withColumn("_w", F.sum("occurrence_weight").over(whole))
              .withColumn("_m", F.sum("n_cases").over(whole)))
    expected = F.try_divide(F.col("occurrence_weight"), F.col("_w"))
    observed = F.try_divide(F.col("n_cases"), F.col("_m"))
    return out.select("disease_id", "disease_name", expected.cast("double").alias("expected_share"),
                      "n_cases", observed.cast("double").alias("observed_share"),
                      F.when(expected != 0, observed / expected).cast("double").alias("ratio"))


def share_by_month(sheet: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (recording month, catalog disease): current cases, share of the month, rank."""
    current = latest_by_case(sheet.select(KEY, ARRIVAL, "diagnosis", "recorded_at"))
    month = F.trunc(utc_day("recorded_at"), "month")
    per_text = (current.filter(F.col("diagnosis").isNotNull())
                       .groupBy(month.alias("month"), F.col("diagnosis").alias("raw_diagnosis"))
                       .agg(F.count(F.lit(1)).alias("n")))
    texts = per_text.select("raw_diagnosis").distinct()
    mapping = match_texts(texts, catalog).filter(F.col("disease_id").isNotNull())
    per_disease = (per_text.join(mapping, "raw_diagnosis")
                           .groupBy("month", "disease_id", "disease_name").agg(F.sum("n").alias("n_cases")))
    in_month = Window.partitionBy("month")
    order = Window.partitionBy("month").orderBy(F.col("n_cases").desc(), F.col("disease_name").asc())
    return per_disease.select(
        "month", "disease_id", "disease_name", F.col("n_cases").cast("long").alias("n_cases"),
        (F.col("n_cases") / F.sum("n_cases").over(in_month)).alias("share"),
        F.row_number().over(order).cast("int").alias("rank_in_month"))


def validate_rows(sheet: DataFrame, layout: SheetLayout, catalog: DataFrame,
                  duplicates: dict[str, str] | None = None) -> DataFrame:
    """One row per distinct delivery with label status, null and invalid cell counts.

    Cells are all symptom columns, duplicates included.  ``duplicates`` maps each
    exported copy to its original (default: ``x_1`` copies ``x``).
    """
    copies = duplicates or {c: c[:-2] for c in layout.symptoms if c.endswith("_1") and c[:-2] in layout.types}
    codes = codes_array(layout.symptoms, layout)
    consistent = F.expr(" AND ".join([f"({ident(c)} <=> {ident(o)})" for c, o in copies.items()] or ["true"]))
    per_row = sheet.select(KEY, ARRIVAL, "diagnosis", codes.alias("_codes"), consistent.alias("copy_consistent"))
    per_row = per_row.select(
        KEY, ARRIVAL, "diagnosis", "copy_consistent",
        count_code(NULL_CELL, "_codes").alias("n_null_cells"),
        count_code(INVALID_CELL, "_codes").alias("n_invalid_cells"))
    per_delivery = deliveries(per_row, ("diagnosis", "copy_consistent", "n_null_cells", "n_invalid_cells"))
    texts = per_delivery.filter(~is_blank("diagnosis")).select(
        F.col("diagnosis").alias("raw_diagnosis")).distinct()
    known = match_texts(texts, catalog).select(
        "raw_diagnosis", F.col("disease_id").isNotNull().alias("_known"))
    out = per_delivery.join(known, per_delivery["diagnosis"] == known["raw_diagnosis"], "left")
    status = (F.when(is_blank("diagnosis"), F.lit("missing"))
               .when(F.col("_known"), F.lit("known")).otherwise(F.lit("unknown")))
    out = out.select(KEY, ARRIVAL, status.alias("label_status"),
                     F.col("n_null_cells").cast("int"), F.col("n_invalid_cells").cast("int"),
                     "copy_consistent", "diagnosis")
    valid = (F.col("label_status") == "known") & (F.col("n_null_cells") == 0) & (F.col("n_invalid_cells") == 0)
    return out.withColumn("is_valid", valid)


def _code_counts(n_columns: int):
    def run(batches):
        counts = np.zeros((n_columns, 4), dtype=np.int64)
        for batch in batches:
            if len(batch):
                codes = np.stack(batch["_codes"].to_numpy()).astype(np.int64)
                for code in range(4):
                    counts[:, code] += (codes == code).sum(axis=0)
        yield pd.DataFrame({"_j": np.arange(n_columns, dtype=np.int32),
                            "n_zero": counts[:, 0], "n_one": counts[:, 1],
                            "n_null": counts[:, 2], "n_other": counts[:, 3]})
    return run


def cell_audit(sheet: DataFrame, layout: SheetLayout) -> DataFrame:
    """Per symptom column (duplicates included): null, zero, one and other cells, all rows.

    Cells are coded in the JVM; each task then counts its codes per column with
    NumPy and emits one row per column, and Spark sums those partial counts.
    """
    cols = list(layout.symptoms)
    codes = codes_array(cols, layout).alias("_codes")
    partial = sheet.select(codes).mapInPandas(
        _code_counts(len(cols)), "_j int, n_zero long, n_one long, n_null long, n_other long")
    counts = partial.groupBy("_j").agg(*[F.sum(c).alias(c) for c in ("n_null", "n_zero", "n_one", "n_other")])
    names = string_array(cols)
    return counts.select(F.element_at(names, F.col("_j") + 1).alias("column_name"),
                         "n_null", "n_zero", "n_one", "n_other")


def severity_profile(kept: DataFrame, weights: list[int], catalog: DataFrame) -> DataFrame:
    """Per catalog disease with cases: n_cases, mean present symptoms, mean and max severity.

    ``weights`` are the per-feature severities in feature order; a case's severity
    is the weighted count of its present features.
    """
    severity = F.aggregate(F.zip_with("flags", number_array(weights, "bigint"),
                                      lambda x, w: x.cast("long") * w),
                           F.lit(0).cast("long"), lambda acc, v: acc + v)
    per_text = (kept.select(F.col("diagnosis").alias("raw_diagnosis"), "n_present", severity.alias("_sev"))
                    .groupBy("raw_diagnosis")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("n_present").alias("_present"),
                         F.sum("_sev").alias("_severity"), F.max("_sev").alias("_max")))
    matched = match_texts(per_text, catalog).filter(F.col("disease_id").isNotNull())
    per_disease = matched.groupBy("disease_id", "disease_name").agg(
        F.sum("n").alias("n_cases"), F.sum("_present").alias("_present"),
        F.sum("_severity").alias("_severity"), F.max("_max").alias("max_severity"))
    return per_disease.select("disease_id", "disease_name", F.col("n_cases").cast("long").alias("n_cases"),
                              (F.col("_present") / F.col("n_cases")).alias("mean_present"),
                              (F.col("_severity") / F.col("n_cases")).alias("mean_severity"),
                              F.col("max_severity").cast("long").alias("max_severity"))
