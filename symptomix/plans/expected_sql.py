"""Reference SQL (DuckDB dialect) stating what the reports return.

Each constant computes one report straight from the raw tables, registered as
views named ``case_sheet``, ``disease_catalog`` and so on, with no shared code
with the Spark implementation.  The test-suite runs both and compares them.
"""

# White space trimmed around labels and text cells: space, tab, LF, CR, FF, VT.
_WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"

# Current version of every case: the delivery with the greatest received_at.
CURRENT_CASES = """
cur AS (
  SELECT * FROM case_sheet
  QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY received_at DESC) = 1
)"""

# Per current case: null, invalid and present feature cells (hand_redness_1 excluded).
CURRENT_CELLS = CURRENT_CASES + """,
cells AS (
  FROM (SELECT case_id, COLUMNS(* EXCLUDE (case_id, diagnosis, clinic_id, recorded_at,
                                          received_at, hand_redness_1))::VARCHAR FROM cur)
  UNPIVOT INCLUDE NULLS (cell FOR symptom IN (COLUMNS(* EXCLUDE (case_id))))
),
cell_counts AS (
  SELECT case_id,
         count(*) FILTER (WHERE cell IS NULL) AS n_null,
         count(*) FILTER (WHERE cell IS NOT NULL AND
                          coalesce(TRY_CAST(trim(cell, WS) AS DOUBLE) NOT IN (0, 1), true)) AS n_invalid,
         count(*) FILTER (WHERE TRY_CAST(trim(cell, WS) AS DOUBLE) = 1) AS n_present
  FROM cells GROUP BY case_id
)""".replace("WS", _WS)

# Complete cases: current, labelled, every feature 0 or 1.
KEPT_CASES = CURRENT_CELLS + """,
kept AS (
  SELECT cur.case_id, cur.diagnosis, cell_counts.n_present
  FROM cur JOIN cell_counts USING (case_id)
  WHERE cur.diagnosis IS NOT NULL AND trim(cur.diagnosis, WS) <> ''
    AND n_null = 0 AND n_invalid = 0
),
class_n AS (SELECT diagnosis, count(*)::BIGINT AS n FROM kept GROUP BY diagnosis),
ranked AS (
  SELECT diagnosis, n, row_number() OVER (ORDER BY n DESC, diagnosis COLLATE "binary" ASC)::INTEGER AS rank
  FROM class_n
),
top10 AS (SELECT * FROM ranked WHERE rank <= 10),
model_rows AS (
  SELECT kept.case_id, kept.diagnosis, (top10.rank - 1)::DOUBLE AS class_id,
         CASE WHEN ('0x' || substr(md5('1234:' || kept.case_id::VARCHAR), 1, 8))::BIGINT % 100 < 80
              THEN 'train' ELSE 'test' END AS split
  FROM kept JOIN top10 USING (diagnosis)
)""".replace("WS", _WS)

DROP_INCOMPLETE_ROWS = "WITH " + KEPT_CASES + """
SELECT case_id, diagnosis, n_present::INTEGER AS n_present FROM kept"""

CLASS_COUNTS = "WITH " + KEPT_CASES + """
SELECT diagnosis, n FROM class_n"""

RANK_CLASSES = "WITH " + KEPT_CASES + """
SELECT diagnosis, n, rank,
       round(n / sum(n) OVER (), 6) AS share,
       round(sum(n) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             / sum(n) OVER (), 6) AS cumulative_share
FROM ranked"""

TOP_K_CLASSES = "WITH " + KEPT_CASES + """
SELECT diagnosis, n, rank FROM top10"""

TRIM_TO_TOP_CLASSES = "WITH " + KEPT_CASES + """
SELECT case_id, diagnosis FROM kept WHERE diagnosis IN (SELECT diagnosis FROM top10)"""

INDEX_LABELS = "WITH " + KEPT_CASES + """
SELECT (rank - 1)::DOUBLE AS class_id, diagnosis, n FROM top10"""

TRAIN_TEST_SPLIT = "WITH " + KEPT_CASES + """
SELECT case_id,
       CASE WHEN ('0x' || substr(md5('1234:' || case_id::VARCHAR), 1, 8))::BIGINT % 100 < 80
            THEN 'train' ELSE 'test' END AS split
FROM kept"""

SPLIT_CLASS_BALANCE = "WITH " + KEPT_CASES + """
SELECT class_id, diagnosis,
       count(*) FILTER (WHERE split = 'train')::BIGINT AS n_train,
       count(*) FILTER (WHERE split = 'test')::BIGINT AS n_test,
       round(count(*) FILTER (WHERE split = 'test') / count(*), 6) AS test_share
FROM model_rows GROUP BY class_id, diagnosis"""

UPSERT_CASE_VERSIONS = """
WITH per_case AS (
  SELECT case_id, min(received_at) AS first_received_at, count(*)::BIGINT AS n_deliveries,
         count(DISTINCT received_at)::BIGINT AS n_versions
  FROM case_sheet GROUP BY case_id
), """ + CURRENT_CASES.strip() + """
SELECT cur.case_id, cur.diagnosis, cur.clinic_id, cur.recorded_at, cur.received_at,
       per_case.first_received_at, per_case.n_deliveries, per_case.n_versions
FROM cur JOIN per_case USING (case_id)"""

FEATURE_COLUMNS = """
SELECT (row_number() OVER (ORDER BY ordinal_position))::INTEGER AS position,
       column_name,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                      ELSE lower(data_type) END AS source_type
FROM information_schema.columns
WHERE table_name = 'case_sheet'
  AND ordinal_position > (SELECT ordinal_position FROM information_schema.columns
                          WHERE table_name = 'case_sheet' AND column_name = 'received_at')
  AND column_name <> 'hand_redness_1'"""

# Normalised label: NFC, white-space runs collapsed, trimmed, upper-cased.
_NORMALIZED = "upper(trim(regexp_replace(nfc_normalize({x}), '\\s+', ' ', 'g')))"

MATCH_LABELS_TO_CATALOG = """
WITH texts AS (
  SELECT diagnosis AS raw_diagnosis, count(*)::BIGINT AS n_rows
  FROM case_sheet WHERE diagnosis IS NOT NULL GROUP BY diagnosis
), cat AS (
  SELECT disease_id, disease_name, """ + _NORMALIZED.format(x="disease_name") + """ AS k FROM disease_catalog
)
SELECT t.raw_diagnosis, c.disease_id, c.disease_name,
       coalesce(t.raw_diagnosis = c.disease_name, false) AS is_canonical, t.n_rows
FROM texts t LEFT JOIN cat c ON """ + _NORMALIZED.format(x="t.raw_diagnosis") + """ = c.k"""

EXACT_DUPLICATE_CASES = """
SELECT case_id, received_at, count(*)::BIGINT AS copies
FROM case_sheet GROUP BY case_id, received_at HAVING count(*) > 1"""

CLINIC_INTAKE_SUMMARY = """
WITH deliveries AS (
  SELECT case_id, received_at, any_value(clinic_id) AS clinic_id, any_value(recorded_at) AS recorded_at,
         any_value(diagnosis) AS diagnosis, count(*) AS copies
  FROM case_sheet GROUP BY case_id, received_at
), by_rows AS (
  SELECT clinic_id, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_deliveries,
         count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(recorded_at) > 86400000000)::BIGINT AS n_late,
         min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at
  FROM deliveries GROUP BY clinic_id
), per_case AS (
  SELECT case_id, arg_max(clinic_id, received_at) AS clinic_id,
         arg_max(coalesce(diagnosis, ''), received_at) AS diagnosis, count(*) AS versions
  FROM deliveries GROUP BY case_id
), by_cases AS (
  SELECT clinic_id, count(*)::BIGINT AS n_cases,
         count(*) FILTER (WHERE versions > 1)::BIGINT AS n_resubmitted,
         count(*) FILTER (WHERE trim(diagnosis, WS) = '')::BIGINT AS n_undiagnosed
  FROM per_case GROUP BY clinic_id
)
SELECT coalesce(r.clinic_id, c.clinic_id) AS clinic_id,
       coalesce(n_rows, 0)::BIGINT AS n_rows, coalesce(n_deliveries, 0)::BIGINT AS n_deliveries,
       coalesce(n_cases, 0)::BIGINT AS n_cases, coalesce(n_resubmitted, 0)::BIGINT AS n_resubmitted,
       coalesce(n_late, 0)::BIGINT AS n_late, coalesce(n_undiagnosed, 0)::BIGINT AS n_undiagnosed,
       first_recorded_at, last_recorded_at
FROM by_rows r FULL JOIN by_cases c ON r.clinic_id = c.clinic_id""".replace("WS", _WS)

LABEL_CHANGES_ON_RESUBMISSION = """
WITH deliveries AS (
  SELECT case_id, received_at, any_value(diagnosis) AS diagnosis FROM case_sheet GROUP BY case_id, received_at
), per_case AS (
  SELECT case_id,
         (SELECT diagnosis FROM deliveries x WHERE x.case_id = d.case_id ORDER BY received_at LIMIT 1) AS first_diagnosis,
         (SELECT diagnosis FROM deliveries x WHERE x.case_id = d.case_id ORDER BY received_at DESC LIMIT 1) AS latest_diagnosis,
         min(received_at) AS first_received_at, max(received_at) AS latest_received_at,
         count(*)::BIGINT AS n_versions
  FROM deliveries d GROUP BY case_id
), cat AS (
  SELECT disease_id, """ + _NORMALIZED.format(x="disease_name") + """ AS k FROM disease_catalog
)
SELECT p.case_id, p.first_diagnosis, p.latest_diagnosis, p.first_received_at, p.latest_received_at,
       p.n_versions, coalesce(c1.disease_id IS NOT NULL AND c1.disease_id = c2.disease_id, false) AS same_disease
FROM per_case p
LEFT JOIN cat c1 ON """ + _NORMALIZED.format(x="p.first_diagnosis") + """ = c1.k
LEFT JOIN cat c2 ON """ + _NORMALIZED.format(x="p.latest_diagnosis") + """ = c2.k
WHERE p.first_diagnosis IS DISTINCT FROM p.latest_diagnosis"""

# Current cases whose diagnosis matches a catalog disease.
_MATCHED_CURRENT = CURRENT_CASES + """,
cat AS (
  SELECT disease_id, disease_name, occurrence_weight, """ + _NORMALIZED.format(x="disease_name") + """ AS k
  FROM disease_catalog
),
matched AS (
  SELECT cur.*, cat.disease_id, cat.disease_name FROM cur JOIN cat
  ON """ + _NORMALIZED.format(x="cur.diagnosis") + """ = cat.k
)"""

DISEASE_OCCURRENCE_VS_OBSERVED = "WITH " + _MATCHED_CURRENT + """,
n AS (SELECT disease_id, count(*) AS n_cases FROM matched GROUP BY disease_id)
SELECT cat.disease_id, cat.disease_name,
       round(occurrence_weight / sum(occurrence_weight) OVER (), 6) AS expected_share,
       coalesce(n.n_cases, 0)::BIGINT AS n_cases,
       round(coalesce(n.n_cases, 0) / (SELECT count(*) FROM matched), 6) AS observed_share,
       round(CASE WHEN occurrence_weight <> 0 THEN
         (coalesce(n.n_cases, 0) / (SELECT count(*) FROM matched))
         / (occurrence_weight / sum(occurrence_weight) OVER ()) END, 6) AS ratio
FROM cat LEFT JOIN n USING (disease_id)"""

DIAGNOSIS_SHARE_BY_MONTH = "WITH " + _MATCHED_CURRENT + """,
m AS (
  SELECT date_trunc('month', (recorded_at AT TIME ZONE 'UTC'))::DATE AS month, disease_id, disease_name,
         count(*)::BIGINT AS n_cases
  FROM matched GROUP BY ALL
)
SELECT month, disease_id, disease_name, n_cases,
       round(n_cases / sum(n_cases) OVER (PARTITION BY month), 6) AS share,
       row_number() OVER (PARTITION BY month ORDER BY n_cases DESC, disease_name)::INTEGER AS rank_in_month
FROM m"""

# Complete cases with one row per present feature.
_KEPT_CELLS = KEPT_CASES + """,
kept_cells AS (
  SELECT kept.case_id, kept.diagnosis, cells.symptom,
         (TRY_CAST(trim(cells.cell, WS) AS DOUBLE) = 1)::INTEGER AS present
  FROM kept JOIN cells USING (case_id)
)""".replace("WS", _WS)

SYMPTOM_PREVALENCE_BY_DISEASE = "WITH " + _KEPT_CELLS + """
SELECT diagnosis, symptom, count(*)::BIGINT AS n_cases, sum(present)::BIGINT AS n_present,
       round(sum(present) / count(*), 6) AS prevalence
FROM kept_cells GROUP BY diagnosis, symptom"""

RARE_SYMPTOM_COLUMNS = "WITH " + _KEPT_CELLS + """,
p AS (SELECT symptom, sum(present)::BIGINT AS n_present, sum(present) / count(*) AS share
      FROM kept_cells GROUP BY symptom)
SELECT symptom, n_present, round(share, 6) AS share, (share = 0 OR share = 1) AS is_constant
FROM p WHERE share < 0.001 OR share > 0.999"""

TOP_SYMPTOMS_PER_DISEASE = "WITH " + _KEPT_CELLS + """,
p AS (SELECT diagnosis, symptom, sum(present) AS n_present, sum(present) / count(*) AS prevalence
      FROM kept_cells GROUP BY diagnosis, symptom),
r AS (SELECT *, row_number() OVER (PARTITION BY diagnosis ORDER BY prevalence DESC, symptom) AS rank
      FROM p WHERE n_present > 0)
SELECT r.diagnosis, r.rank::INTEGER AS rank, r.symptom, s.display_name, s.body_system,
       round(r.prevalence, 6) AS prevalence
FROM r LEFT JOIN symptom_catalog s ON s.column_name = r.symptom WHERE r.rank <= 5"""

DISEASE_SEVERITY_PROFILE = "WITH " + _KEPT_CELLS + """,
sev AS (
  SELECT k.case_id, k.diagnosis, sum(k.present)::BIGINT AS n_present,
         sum(k.present * coalesce(s.severity, 0))::BIGINT AS severity
  FROM kept_cells k LEFT JOIN symptom_catalog s ON s.column_name = k.symptom
  GROUP BY k.case_id, k.diagnosis
), catn AS (
  SELECT disease_id, disease_name, """ + _NORMALIZED.format(x="disease_name") + """ AS k FROM disease_catalog
)
SELECT c.disease_id, c.disease_name, count(*)::BIGINT AS n_cases,
       round(avg(sev.n_present), 6) AS mean_present, round(avg(sev.severity), 6) AS mean_severity,
       max(sev.severity)::BIGINT AS max_severity
FROM sev JOIN catn c ON """ + _NORMALIZED.format(x="sev.diagnosis") + """ = c.k
GROUP BY c.disease_id, c.disease_name"""

SYMPTOM_PAIR_COOCCURRENCE = "WITH " + _KEPT_CELLS + """,
present AS (SELECT case_id, symptom FROM kept_cells WHERE present = 1),
singles AS (SELECT symptom, count(*) AS n FROM present GROUP BY symptom),
pairs AS (
  SELECT a.symptom AS symptom_a, b.symptom AS symptom_b, count(*)::BIGINT AS n_both
  FROM present a JOIN present b ON a.case_id = b.case_id AND a.symptom < b.symptom
  GROUP BY a.symptom, b.symptom
)
SELECT p.symptom_a, p.symptom_b, p.n_both, sa.n::BIGINT AS n_a, sb.n::BIGINT AS n_b,
       round(p.n_both / (sa.n + sb.n - p.n_both), 6) AS jaccard
FROM pairs p JOIN singles sa ON sa.symptom = p.symptom_a JOIN singles sb ON sb.symptom = p.symptom_b"""

FEATURE_CELL_AUDIT = """
WITH cells AS (
  FROM (SELECT COLUMNS(* EXCLUDE (case_id, diagnosis, clinic_id, recorded_at, received_at))::VARCHAR FROM case_sheet)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), v AS (SELECT column_name, cell, TRY_CAST(trim(cell, WS) AS DOUBLE) AS x FROM cells)
SELECT column_name,
       count(*) FILTER (WHERE cell IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE x = 0)::BIGINT AS n_zero,
       count(*) FILTER (WHERE x = 1)::BIGINT AS n_one,
       count(*) FILTER (WHERE cell IS NOT NULL AND (x IS NULL OR x NOT IN (0, 1)))::BIGINT AS n_other
FROM v GROUP BY column_name""".replace("WS", _WS)

VALIDATE_CASE_ROWS = ("""
WITH d AS (
  SELECT * FROM case_sheet
  QUALIFY row_number() OVER (PARTITION BY case_id, received_at ORDER BY received_at) = 1
), cells AS (
  FROM (SELECT case_id, received_at,
               COLUMNS(* EXCLUDE (case_id, received_at, diagnosis, clinic_id, recorded_at))::VARCHAR FROM d)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (case_id, received_at))))
), counts AS (
  SELECT case_id, received_at,
         count(*) FILTER (WHERE cell IS NULL)::INTEGER AS n_null_cells,
         count(*) FILTER (WHERE cell IS NOT NULL AND
                          coalesce(TRY_CAST(trim(cell, WS) AS DOUBLE) NOT IN (0, 1), true))::INTEGER AS n_invalid_cells
  FROM cells GROUP BY case_id, received_at
), cat AS (SELECT """ + _NORMALIZED.format(x="disease_name") + """ AS k FROM disease_catalog),
labelled AS (
  SELECT d.case_id, d.received_at,
         CASE WHEN d.diagnosis IS NULL OR trim(d.diagnosis, WS) = '' THEN 'missing'
              WHEN """ + _NORMALIZED.format(x="d.diagnosis") + """ IN (SELECT k FROM cat) THEN 'known'
              ELSE 'unknown' END AS label_status,
         (d.hand_redness_1 IS NOT DISTINCT FROM d.hand_redness) AS copy_consistent
  FROM d
)
SELECT l.case_id, l.received_at, l.label_status, c.n_null_cells, c.n_invalid_cells, l.copy_consistent,
       (l.label_status = 'known' AND c.n_null_cells = 0 AND c.n_invalid_cells = 0) AS is_valid
FROM labelled l JOIN counts c USING (case_id, received_at)""").replace("WS", _WS)

NAIVE_BAYES_PARAMETERS = ("WITH " + KEPT_CASES + """,
feat AS (
  SELECT column_name AS symptom, (row_number() OVER (ORDER BY ordinal_position) - 1)::INTEGER AS feature_index
  FROM information_schema.columns
  WHERE table_name = 'case_sheet' AND column_name <> 'hand_redness_1'
    AND ordinal_position > (SELECT ordinal_position FROM information_schema.columns
                            WHERE table_name = 'case_sheet' AND column_name = 'received_at')
),
train AS (SELECT case_id, class_id, diagnosis FROM model_rows WHERE split = 'train'),
tot AS (SELECT count(*) AS n_all, count(DISTINCT class_id) AS k, (SELECT count(*) FROM feat) AS d FROM train),
per_class AS (SELECT class_id, diagnosis, count(*) AS n_c FROM train GROUP BY class_id, diagnosis),
s AS (
  SELECT t.class_id, c.symptom, sum((TRY_CAST(trim(c.cell, WS) AS DOUBLE) = 1)::INTEGER) AS s_cj
  FROM train t JOIN cells c USING (case_id) GROUP BY t.class_id, c.symptom
),
sc AS (SELECT class_id, sum(s_cj) AS s_c FROM s GROUP BY class_id)
SELECT p.class_id, p.diagnosis, f.feature_index, f.symptom AS feature_name,
       round(ln((p.n_c + 1) / (tot.n_all + tot.k)), 6) AS log_prior,
       round(ln((s.s_cj + 1) / (sc.s_c + tot.d)), 6) AS log_theta
FROM per_class p CROSS JOIN tot JOIN s USING (class_id) JOIN sc USING (class_id)
JOIN feat f ON f.symptom = s.symptom""").replace("WS", _WS)

# Naive Bayes test-row predictions from the model formulas, as CTEs ending in `preds`.
_NB_PREDICTIONS = (KEPT_CASES + """,
train AS (SELECT case_id, class_id FROM model_rows WHERE split = 'train'),
test AS (SELECT case_id, class_id, diagnosis FROM model_rows WHERE split = 'test'),
tot AS (SELECT count(*) AS n_all, count(DISTINCT class_id) AS k,
               (SELECT count(DISTINCT symptom) FROM cells) AS d FROM train),
per_class AS (SELECT class_id, count(*) AS n_c FROM train GROUP BY class_id),
s AS (
  SELECT t.class_id, c.symptom, sum((TRY_CAST(trim(c.cell, WS) AS DOUBLE) = 1)::INTEGER) AS s_cj
  FROM train t JOIN cells c USING (case_id) GROUP BY t.class_id, c.symptom
),
sc AS (SELECT class_id, sum(s_cj) AS s_c FROM s GROUP BY class_id),
params AS (
  SELECT s.class_id, s.symptom, ln((p.n_c + 1) / (tot.n_all + tot.k)) AS log_prior,
         ln((s.s_cj + 1) / (sc.s_c + tot.d)) AS log_theta
  FROM s JOIN per_class p USING (class_id) JOIN sc USING (class_id) CROSS JOIN tot
),
scores AS (
  SELECT t.case_id, p.class_id,
         any_value(p.log_prior) + sum((TRY_CAST(trim(c.cell, WS) AS DOUBLE) = 1)::INTEGER * p.log_theta) AS score
  FROM test t JOIN cells c USING (case_id) JOIN params p ON p.symptom = c.symptom
  GROUP BY t.case_id, p.class_id
),
topped AS (SELECT *, max(score) OVER (PARTITION BY case_id) AS top FROM scores),
best AS (
  SELECT case_id, class_id AS predicted_class_id, score, top,
         row_number() OVER (PARTITION BY case_id ORDER BY score DESC, class_id) AS r,
         sum(exp(score - top)) OVER (PARTITION BY case_id) AS z
  FROM topped
),
names AS (SELECT (rank - 1)::DOUBLE AS class_id, diagnosis FROM top10),
preds AS (
  SELECT t.case_id, t.class_id, t.diagnosis, b.predicted_class_id, n.diagnosis AS predicted_diagnosis,
         exp(b.score - b.top) / b.z AS probability
  FROM test t JOIN best b ON b.case_id = t.case_id AND b.r = 1
  JOIN names n ON n.class_id = b.predicted_class_id
),
figures AS (
  SELECT names.class_id, names.diagnosis,
         count(preds.case_id) AS support,
         (SELECT count(*) FROM preds p2 WHERE p2.predicted_class_id = names.class_id) AS n_predicted,
         count(preds.case_id) FILTER (WHERE preds.predicted_class_id = names.class_id) AS tp
  FROM names LEFT JOIN preds ON preds.class_id = names.class_id
  GROUP BY names.class_id, names.diagnosis
)""").replace("WS", _WS)

NAIVE_BAYES_PREDICTIONS = "WITH " + _NB_PREDICTIONS + """
SELECT case_id, class_id, diagnosis, predicted_class_id, predicted_diagnosis,
       round(probability, 6) AS probability FROM preds"""

CONFUSION_MATRIX = "WITH " + _NB_PREDICTIONS + """
SELECT names.class_id, names.diagnosis,
""" + ",\n".join(f"       count(preds.case_id) FILTER (WHERE preds.predicted_class_id = {i})::BIGINT AS pred_{i}"
                 for i in range(10)) + """
FROM names LEFT JOIN preds ON preds.class_id = names.class_id
GROUP BY names.class_id, names.diagnosis"""

PER_CLASS_METRICS = "WITH " + _NB_PREDICTIONS + """
SELECT class_id, diagnosis, support::BIGINT AS support, n_predicted::BIGINT AS n_predicted, tp::BIGINT AS tp,
       round(CASE WHEN n_predicted = 0 THEN 0 ELSE tp / n_predicted END, 6) AS precision,
       round(CASE WHEN support = 0 THEN NULL ELSE tp / support END, 6) AS recall,
       round(CASE WHEN support = 0 THEN NULL WHEN tp = 0 THEN 0
                  ELSE 2 * (tp / n_predicted) * (tp / support) / ((tp / n_predicted) + (tp / support)) END, 6) AS f1
FROM figures"""

NAIVE_BAYES_DISEASE_JOB = "WITH " + _NB_PREDICTIONS + """,
w AS (
  SELECT sum(support) AS n, sum(tp) AS tp,
         sum(CASE WHEN n_predicted = 0 THEN 0 ELSE support * tp / n_predicted END) AS wp,
         sum(CASE WHEN tp = 0 THEN 0 ELSE support * 2 * (tp / n_predicted) * (tp / support)
                  / ((tp / n_predicted) + (tp / support)) END) AS wf
  FROM figures
),
auc AS (
  SELECT (SELECT sum(CASE WHEN a.predicted_class_id > b.predicted_class_id THEN 1.0
                          WHEN a.predicted_class_id = b.predicted_class_id THEN 0.5 ELSE 0 END)
          FROM preds a JOIN preds b ON a.class_id <> 0 AND b.class_id = 0) AS wins,
         count(*) FILTER (WHERE class_id <> 0) * count(*) FILTER (WHERE class_id = 0) AS pairs
  FROM preds
)
SELECT 'naive_bayes' AS model, (SELECT count(*) FROM train)::BIGINT AS n_train, w.n::BIGINT AS n_test,
       round(w.tp / w.n, 6) AS accuracy, round(w.wp / w.n, 6) AS weighted_precision,
       round(w.tp / w.n, 6) AS weighted_recall, round(w.wf / w.n, 6) AS weighted_f1,
       round(CASE WHEN auc.pairs > 0 THEN auc.wins / auc.pairs END, 6) AS roc_auc
FROM w, auc"""
