"""Prediction-evaluation jobs: metrics per prediction set, alignment,
disagreement between sets and delivery audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thorax.operators import metrics as E
from thorax.tables import read_table


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return E.truth_pairs(read_table(spark, root, "predictions"), read_table(spark, root, "scans"))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts and shares of every (truth, prediction) cell per prediction set."""
    return E.confusion_matrix(_pairs(spark, root))


def binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and precision, recall and F1 of class 1 per prediction set."""
    return E.binary_metrics(_pairs(spark, root))


def weighted_score(spark: SparkSession, root: str) -> DataFrame:
    """The weighted competition score in both orientations per prediction set."""
    return E.weighted_score(_pairs(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy, macro and weighted rows per prediction set."""
    return E.classification_report(_pairs(spark, root))


def misread_scans(spark: SparkSession, root: str) -> DataFrame:
    """Per labelled scan, the prediction sets that get it wrong, to find mislabelled or hard images."""
    return E.misread_scans(read_table(spark, root, "predictions"), read_table(spark, root, "scans"))


def epoch_loss(spark: SparkSession, root: str, batch_size: int = 50) -> DataFrame:
    """Mean over batches of 50 of the batch mean of minus the true-class score, per prediction set."""
    scored = E.scored_pairs(read_table(spark, root, "predictions"), read_table(spark, root, "scans"))
    return E.epoch_loss(scored, batch_size)


def top_class(spark: SparkSession, root: str) -> DataFrame:
    """Predicted class and its probability from the scores, and whether it agrees with the stored label."""
    return E.top_class(read_table(spark, root, "predictions"))


def align_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predictions paired with truth per (run, tag, scan), flagging missing labels and missing predictions."""
    return E.align_predictions(read_table(spark, root, "predictions"), read_table(spark, root, "scans"),
                               read_table(spark, root, "runs"))


def compare_run_predictions(spark: SparkSession, root: str, pairs: DataFrame | None = None) -> DataFrame:
    """Scans on which pairs of prediction sets disagree (default: every pair of tags of a run)."""
    return E.compare_prediction_sets(read_table(spark, root, "predictions"), pairs)


def prediction_set_audit(spark: SparkSession, root: str) -> DataFrame:
    """Delivery checks per prediction set: duplicates, nulls, inconsistent scores, missing scans, last delivery."""
    return E.prediction_set_audit(read_table(spark, root, "predictions"), read_table(spark, root, "runs"))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5/25/50/75/95 % quantiles of the class-1 score per prediction set."""
    return E.approx_score_quantiles(read_table(spark, root, "predictions"))


def class_counts_per_set(spark: SparkSession, root: str) -> DataFrame:
    """Predicted positives and negatives per prediction set."""
    from thorax.functions.dedupe import valid_predictions
    p = valid_predictions(read_table(spark, root, "predictions"))
    return p.groupBy("run", "tag").agg(F.count_if(F.col("y_pred") == 1).alias("positives"),
                                       F.count_if(F.col("y_pred") == 0).alias("negatives"))


# Reference SQL (DuckDB dialect, tables as views by name) for the jobs above.

TRUTH_PAIRS = """
eff AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY run, tag, scan_id ORDER BY written_at DESC, pred_id DESC) AS rn
        FROM predictions) WHERE rn = 1
),
labels AS (
    SELECT scan_id, y FROM (
        SELECT scan_id, CASE lower(trim(class)) WHEN 'positive' THEN 1 WHEN 'negative' THEN 0 END AS y FROM scans
    ) WHERE y IS NOT NULL
),
pairs AS (SELECT e.run, e.tag, e.scan_id, l.y, e.y_pred FROM eff e JOIN labels l USING (scan_id)
          WHERE e.y_pred IN (0, 1)),
counts AS (
    SELECT run, tag, count(*) FILTER (WHERE y = 0 AND y_pred = 0) AS tn, count(*) FILTER (WHERE y = 0 AND y_pred = 1) AS fp,
           count(*) FILTER (WHERE y = 1 AND y_pred = 0) AS fn, count(*) FILTER (WHERE y = 1 AND y_pred = 1) AS tp
    FROM pairs GROUP BY run, tag
)"""

CONFUSION_MATRIX_SQL = f"""
WITH {TRUTH_PAIRS}
SELECT run, tag, y, y_pred, n, n::DOUBLE / (tn + fp + fn + tp) AS share FROM (
    SELECT run, tag, tn, fp, fn, tp, 0 AS y, 0 AS y_pred, tn AS n FROM counts
    UNION ALL SELECT run, tag, tn, fp, fn, tp, 0, 1, fp FROM counts
    UNION ALL SELECT run, tag, tn, fp, fn, tp, 1, 0, fn FROM counts
    UNION ALL SELECT run, tag, tn, fp, fn, tp, 1, 1, tp FROM counts)"""

BINARY_METRICS_SQL = f"""
WITH {TRUTH_PAIRS},
r AS (SELECT run, tag, tn + fp + fn + tp AS n, (tp + tn)::DOUBLE / nullif(tn + fp + fn + tp, 0) AS accuracy,
             tp::DOUBLE / nullif(tp + fp, 0) AS precision, tp::DOUBLE / nullif(tp + fn, 0) AS recall FROM counts)
SELECT run, tag, n, accuracy, precision, recall, 2 * precision * recall / nullif(precision + recall, 0) AS f1 FROM r"""

WEIGHTED_SCORE_SQL = f"""
WITH {TRUTH_PAIRS},
r AS (SELECT run, tag, tp::DOUBLE / nullif(tp + fn, 0) AS tpr, tn::DOUBLE / nullif(tn + fp, 0) AS tnr,
             tp::DOUBLE / nullif(tp + fp, 0) AS ppv, tn::DOUBLE / nullif(tn + fn, 0) AS npv FROM counts)
SELECT run, tag, 'default' AS orientation, 6 * tpr + 5 * tnr + 3 * ppv + 2 * npv AS score FROM r
UNION ALL
SELECT run, tag, 'trainer', 6 * ppv + 5 * npv + 3 * tpr + 2 * tnr FROM r"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {TRUTH_PAIRS},
c AS (SELECT run, tag, tn + fp + fn + tp AS n, tp + fn AS s1, tn + fp AS s0,
             coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS p1, coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS r1,
             coalesce(tn::DOUBLE / nullif(tn + fn, 0), 0) AS p0, coalesce(tn::DOUBLE / nullif(tn + fp, 0), 0) AS r0,
             coalesce((tp + tn)::DOUBLE / nullif(tn + fp + fn + tp, 0), 0) AS acc FROM counts),
f AS (SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0
      FROM c)
SELECT run, tag, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT run, tag, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT run, tag, 'accuracy', acc, acc, acc, n FROM f
UNION ALL SELECT run, tag, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT run, tag, 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0),
                 coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0), coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0), n FROM f"""

EPOCH_LOSS_SQL = """
WITH eff AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY run, tag, scan_id ORDER BY written_at DESC, pred_id DESC) AS rn
        FROM predictions WHERE scores IS NOT NULL) WHERE rn = 1
),
labels AS (
    SELECT scan_id, y FROM (
        SELECT scan_id, CASE lower(trim(class)) WHEN 'positive' THEN 1 WHEN 'negative' THEN 0 END AS y FROM scans
    ) WHERE y IS NOT NULL
),
rows AS (SELECT e.run, e.tag, -e.scores[l.y + 1] AS loss,
                (row_number() OVER (PARTITION BY e.run, e.tag ORDER BY e.scan_id) - 1) // 50 AS batch
         FROM eff e JOIN labels l USING (scan_id) WHERE e.y_pred IN (0, 1)),
b AS (SELECT run, tag, batch, avg(loss) AS bl, count(*) AS bn, sum(loss) AS bs FROM rows GROUP BY run, tag, batch)
SELECT run, tag, sum(bn)::BIGINT AS n, avg(bl) AS loss, sum(bs) / sum(bn) AS loss_by_row FROM b GROUP BY run, tag"""

TOP_CLASS_SQL = """
SELECT pred_id, (list_position(scores, list_max(scores)) - 1)::INTEGER AS top, list_max(scores) AS p,
       CASE WHEN y_pred IS NULL THEN NULL ELSE (list_position(scores, list_max(scores)) - 1) = y_pred END AS agrees
FROM predictions WHERE scores IS NOT NULL"""

ALIGN_PREDICTIONS_SQL = """
WITH eff AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY run, tag, scan_id ORDER BY written_at DESC, pred_id DESC) AS rn
        FROM predictions) WHERE rn = 1
),
pred AS (SELECT run, tag, scan_id, y_pred FROM eff WHERE y_pred IN (0, 1)),
labels AS (
    SELECT scan_id, list_name, y FROM (
        SELECT scan_id, list_name,
               CASE lower(trim(class)) WHEN 'positive' THEN 1 WHEN 'negative' THEN 0 END AS y FROM scans
    ) WHERE y IS NOT NULL
),
sets AS (SELECT DISTINCT p.run, p.tag, r.eval_list FROM pred p JOIN runs r USING (run)),
expected AS (SELECT s.run, s.tag, l.scan_id FROM sets s JOIN labels l ON l.list_name = s.eval_list),
keys AS (SELECT run, tag, scan_id FROM expected UNION SELECT run, tag, scan_id FROM pred)
SELECT k.run, k.tag, k.scan_id, l.y, p.y_pred,
       CASE WHEN l.y IS NULL THEN 'no_label' WHEN p.y_pred IS NULL THEN 'no_prediction' ELSE 'paired' END AS status
FROM keys k LEFT JOIN pred p USING (run, tag, scan_id) LEFT JOIN labels l USING (scan_id)"""

COMPARE_RUN_PREDICTIONS_SQL = """
WITH eff AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY run, tag, scan_id ORDER BY written_at DESC, pred_id DESC) AS rn
        FROM predictions) WHERE rn = 1
),
pred AS (SELECT run, tag, scan_id, y_pred FROM eff WHERE y_pred IN (0, 1)),
sets AS (SELECT DISTINCT run, tag FROM predictions),
pairs AS (SELECT a.run AS run_a, a.tag AS tag_a, b.run AS run_b, b.tag AS tag_b
          FROM sets a JOIN sets b ON a.run = b.run AND a.tag < b.tag),
a AS (SELECT p.*, x.scan_id, x.y_pred AS pa FROM pairs p JOIN pred x ON x.run = p.run_a AND x.tag = p.tag_a),
b AS (SELECT p.*, x.scan_id, x.y_pred AS pb FROM pairs p JOIN pred x ON x.run = p.run_b AND x.tag = p.tag_b),
met AS (SELECT coalesce(a.run_a, b.run_a) AS run_a, coalesce(a.tag_a, b.tag_a) AS tag_a,
               coalesce(a.run_b, b.run_b) AS run_b, coalesce(a.tag_b, b.tag_b) AS tag_b, pa, pb
        FROM a FULL JOIN b ON a.run_a = b.run_a AND a.tag_a = b.tag_a AND a.run_b = b.run_b AND a.tag_b = b.tag_b
                           AND a.scan_id = b.scan_id)
SELECT p.run_a, p.tag_a, p.run_b, p.tag_b,
       count(*) FILTER (WHERE pa IS NOT NULL AND pb IS NOT NULL) AS compared,
       coalesce(sum(abs(pa - pb)), 0)::BIGINT AS differ,
       count(*) FILTER (WHERE pa IS NOT NULL AND pb IS NULL) AS only_a,
       count(*) FILTER (WHERE pb IS NOT NULL AND pa IS NULL) AS only_b
FROM pairs p LEFT JOIN met m USING (run_a, tag_a, run_b, tag_b)
GROUP BY p.run_a, p.tag_a, p.run_b, p.tag_b"""

PREDICTION_SET_AUDIT_SQL = """
WITH per_set AS (
    SELECT run, tag, count(*) AS rows, count(DISTINCT scan_id) AS distinct_scans,
           count(*) FILTER (WHERE y_pred IS NULL) AS null_pred,
           count(*) FILTER (WHERE scores IS NOT NULL AND y_pred IS NOT NULL
                            AND (list_position(scores, list_max(scores)) - 1) <> y_pred) AS inconsistent,
           max(written_at) AS last_written
    FROM predictions GROUP BY run, tag
),
expected AS (SELECT run, count(DISTINCT scan_id) AS expected FROM predictions GROUP BY run)
SELECT s.run, s.tag, s.run IN (SELECT run FROM runs) AS known, s.rows, s.distinct_scans,
       s.rows - s.distinct_scans AS duplicates, s.null_pred, s.inconsistent,
       e.expected - s.distinct_scans AS missing, s.last_written
FROM per_set s JOIN expected e USING (run)"""

CLASS_COUNTS_PER_SET_SQL = """
WITH eff AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY run, tag, scan_id ORDER BY written_at DESC, pred_id DESC) AS rn
        FROM predictions) WHERE rn = 1
)
SELECT run, tag, count(*) FILTER (WHERE y_pred = 1) AS positives, count(*) FILTER (WHERE y_pred = 0) AS negatives
FROM eff WHERE y_pred IN (0, 1) GROUP BY run, tag"""

MISREAD_SCANS_SQL = """
WITH eff AS (
    SELECT * FROM (SELECT scan_id, y_pred, row_number() OVER (PARTITION BY run, tag, scan_id
                                                             ORDER BY written_at DESC, pred_id DESC) AS rn
                   FROM predictions) WHERE rn = 1 AND y_pred IN (0, 1)
),
lab AS (SELECT scan_id, filename, source,
               CASE lower(trim(class)) WHEN 'positive' THEN 1 WHEN 'negative' THEN 0 END AS y FROM scans)
SELECT l.scan_id, l.filename, l.source, l.y, count(*) AS n_sets, count(*) FILTER (WHERE e.y_pred <> l.y) AS n_wrong,
       count(*) FILTER (WHERE e.y_pred <> l.y) / count(*) AS wrong_share
FROM lab l JOIN eff e USING (scan_id) WHERE l.y IS NOT NULL GROUP BY ALL"""
