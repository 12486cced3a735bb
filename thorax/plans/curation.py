"""Dataset-curation jobs over a folder of tables: profiles, selections,
balancing and splits of the image lists (``scans``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thorax.functions.labels import labelled
from thorax.operators import manifest as M
from thorax.operators import profile as P
from thorax.operators import sampling as S
from thorax.tables import read_table


def _scans(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scans")


def _list(spark: SparkSession, root: str, list_name: str) -> DataFrame:
    return _scans(spark, root).where(F.col("list_name") == list_name)


def project_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Manifest columns without the patient id."""
    return M.project_manifest(_scans(spark, root))


def filter_sources(spark: SparkSession, root: str, sources: Sequence[str] = ("openxr", "ricbank")) -> DataFrame:
    """Lines of the given sources (exact match)."""
    return M.filter_sources(_scans(spark, root), sources).select(*M.MANIFEST_COLUMNS)


def select_stratum(spark: SparkSession, root: str, cls: str = "positive", source: str | None = None) -> DataFrame:
    """Lines of one class, optionally of one source."""
    return M.select_stratum(_scans(spark, root), cls, source).select(
        "scan_id", "list_name", "filename", "class", "source")


def encode_labels(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Labels and canonical class words of the pool and validation lists.
    Unknown classes are reported (as the ``rejected`` frame of the operator)
    or, in strict mode, fail the job."""
    scans = _scans(spark, root)
    if strict:
        return M.encode_labels_strict(scans)
    encoded, _rejected = M.encode_labels(scans)
    return encoded


def encode_labels_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the pool and validation lists whose class is not a known word."""
    return M.encode_labels(_scans(spark, root))[1]


def resolve_paths(spark: SparkSession, root: str, image_root: str = "/mnt/cxr", variant: str = "raw") -> DataFrame:
    """Absolute image paths from a root, a folder per dataset variant and list, and the filename."""
    return M.resolve_paths(_scans(spark, root), image_root, variant)


def augment_manifest(spark: SparkSession, root: str, list_name: str = "pool") -> DataFrame:
    """Every line of a list plus a twin naming its augmented image with the prefix aug_."""
    return M.augment_manifest(_list(spark, root, list_name))


def concat_manifests(spark: SparkSession, root: str, lists: Sequence[str] | None = None) -> DataFrame:
    """Stack the chosen lists (default: every list) keeping duplicates."""
    scans = _scans(spark, root).select(*M.MANIFEST_COLUMNS)
    if lists is None:
        lists = [r["list_name"] for r in scans.select("list_name").distinct().orderBy("list_name").collect()]
    return M.concat_manifests([scans.where(F.col("list_name") == name) for name in lists])


def union_selections(spark: SparkSession, root: str) -> DataFrame:
    """Labelled positives of source 'openxr' together with labelled negatives
    of the validation list, each line once."""
    scans = _scans(spark, root)
    lab = labelled(scans)
    a = lab.where((F.col("y") == 1) & (F.col("source") == "openxr"))
    b = lab.where((F.col("y") == 0) & (F.col("list_name") == "valid"))
    return M.union_selections(scans, a, b).select("scan_id", "filename", "class", "source")


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Positives, negatives, other (unknown or missing class) and all lines per list."""
    return P.class_counts(_scans(spark, root))


def balance_report(spark: SparkSession, root: str) -> DataFrame:
    """Totals, class counts, shares and a balanced flag per list, over labelled lines."""
    return P.balance_report(_scans(spark, root))


def source_breakdown(spark: SparkSession, root: str, target_list: str = "valid") -> DataFrame:
    """Class counts of the target list per source of the pool, with a total row."""
    return P.source_breakdown(_scans(spark, root), "pool", target_list)


def value_counts(spark: SparkSession, root: str, column: str = "source") -> DataFrame:
    """Frequency, share and rank of each value of a manifest column."""
    return P.value_counts(_scans(spark, root), column)


def distinct_sources(spark: SparkSession, root: str, list_name: str = "pool") -> DataFrame:
    """Sources of a list in order of first appearance."""
    return P.distinct_values(_list(spark, root, list_name), "source", "scan_id")


def split_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Labelled lines per (list, class) over the full grid, zeros included."""
    return P.split_distribution(_scans(spark, root))


def duplicate_scan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Filenames listed more than once per list, and whether the repeats disagree."""
    return P.duplicate_scan_lines(_scans(spark, root))


def patient_list_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Patients whose images appear in more than one list (leakage between training and validation)."""
    return P.patient_list_leakage(_scans(spark, root))


def approx_distinct_patients(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct patients (HyperLogLog++, about 1 % error) and exact line counts per list and source."""
    return P.approx_distinct_patients(_scans(spark, root))


def balance_head(spark: SparkSession, root: str, list_name: str = "pool") -> DataFrame:
    """The first m labelled lines of each class of a list, m the smaller class size."""
    return S.balance_head(_scans(spark, root), list_name)


def undersample(spark: SparkSession, root: str, n: int | None = None, seed: int = 42,
                list_name: str = "pool") -> DataFrame:
    """Exactly n random lines per class; by default n is the smaller class
    size, which balances the list."""
    scans = _scans(spark, root)
    if n is None:
        sizes = S._class_sizes(labelled(scans.where(F.col("list_name") == list_name)))
        n = min(sizes.get(0, 0), sizes.get(1, 0))
    return S.undersample(scans, n, seed, list_name)


def holdout_split(spark: SparkSession, root: str, fraction: float = 0.05, seed: int = 42,
                  list_name: str = "pool") -> DataFrame:
    """An unstratified, seeded hold-out: exactly floor(f n) lines to validation."""
    return S.holdout_split(_list(spark, root, list_name).select("scan_id"), fraction, seed)


def assign_batches(spark: SparkSession, root: str, batch_size: int = 8, epochs: int = 3, shuffle: bool = True,
                   seed: int = 42, list_name: str = "valid") -> DataFrame:
    """Mini-batch numbers per epoch for a list's lines: a fresh seeded permutation each epoch, or file order."""
    return S.assign_batches(_list(spark, root, list_name).select("scan_id"), batch_size, epochs, shuffle, seed)


def take_first(spark: SparkSession, root: str, k: int = 20, batch_size: int | None = None,
               list_name: str = "valid") -> DataFrame:
    """The first k lines of a list in file order (or the lines of the first k batches), with positions."""
    return S.take_first(_list(spark, root, list_name).select("scan_id"), k, batch_size)


def balanced_split_by_source(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """How many examples of each class each source gives each split, after
    balancing the pool by its first lines and splitting 80/20 per class."""
    scans = _scans(spark, root)
    kept = S.balance_head(scans, "pool")
    rows = kept.join(scans.select("scan_id", "source"), "scan_id")
    split = S.stratified_split(rows, 0.8, seed)
    return split.groupBy("split", "source").agg(
        F.count_if(F.col("y") == 1).alias("positives"), F.count_if(F.col("y") == 0).alias("negatives"))


# Reference SQL (DuckDB dialect, tables as views by name) for the jobs above.

LABELLED_SCANS = """
labelled AS (
    SELECT * FROM (
        SELECT *, CASE lower(trim(class)) WHEN 'positive' THEN 1 WHEN 'negative' THEN 0 END AS y FROM scans
    ) WHERE y IS NOT NULL
)"""

PROJECT_MANIFEST_SQL = "SELECT scan_id, filename, class, source FROM scans"

FILTER_SOURCES_SQL = """
SELECT scan_id, list_name, patient_id, filename, class, source FROM scans WHERE source IN ('openxr', 'ricbank')"""

SELECT_STRATUM_SQL = """
SELECT scan_id, list_name, filename, class, source FROM scans WHERE lower(trim(class)) = 'positive'"""

ENCODE_LABELS_SQL = f"""
WITH {LABELLED_SCANS}
SELECT scan_id, y, CASE y WHEN 1 THEN 'positive' ELSE 'negative' END AS class_name
FROM labelled WHERE list_name IN ('pool', 'valid')"""

RESOLVE_PATHS_SQL = "SELECT scan_id, filename, '/mnt/cxr/' || list_name || '/' || filename AS path FROM scans"

AUGMENT_MANIFEST_SQL = """
SELECT scan_id, false AS augmented, patient_id, filename, class, source FROM scans WHERE list_name = 'pool'
UNION ALL
SELECT scan_id, true AS augmented, patient_id, 'aug_' || filename, class, source FROM scans WHERE list_name = 'pool'"""

CONCAT_MANIFESTS_SQL = "SELECT scan_id, list_name, patient_id, filename, class, source FROM scans"

UNION_SELECTIONS_SQL = f"""
WITH {LABELLED_SCANS}
SELECT scan_id, filename, class, source FROM scans WHERE scan_id IN (
    SELECT scan_id FROM labelled WHERE y = 1 AND source = 'openxr'
    UNION SELECT scan_id FROM labelled WHERE y = 0 AND list_name = 'valid')"""

CLASS_COUNTS_SQL = """
SELECT list_name,
       count(*) FILTER (WHERE lower(trim(class)) = 'positive') AS positives,
       count(*) FILTER (WHERE lower(trim(class)) = 'negative') AS negatives,
       count(*) FILTER (WHERE class IS NULL OR lower(trim(class)) NOT IN ('positive', 'negative')) AS other,
       count(*) AS total
FROM scans GROUP BY list_name"""

BALANCE_REPORT_SQL = f"""
WITH {LABELLED_SCANS}
SELECT list_name, count(*) AS total, count(*) FILTER (WHERE y = 1) AS positives,
       count(*) FILTER (WHERE y = 0) AS negatives,
       (count(*) FILTER (WHERE y = 1))::DOUBLE / count(*) AS pos_share,
       (count(*) FILTER (WHERE y = 0))::DOUBLE / count(*) AS neg_share,
       count(*) FILTER (WHERE y = 1) = count(*) FILTER (WHERE y = 0) AS balanced
FROM labelled GROUP BY list_name"""

SOURCE_BREAKDOWN_SQL = f"""
WITH {LABELLED_SCANS},
domain AS (SELECT DISTINCT source FROM labelled WHERE list_name = 'pool'),
counts AS (SELECT source, count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y = 0) AS n
           FROM labelled WHERE list_name = 'valid' GROUP BY source),
rows AS (SELECT d.source, coalesce(c.p, 0) AS p, coalesce(c.n, 0) AS n
         FROM domain d LEFT JOIN counts c ON d.source IS NOT DISTINCT FROM c.source)
SELECT source, false AS is_total, p::BIGINT AS positives, n::BIGINT AS negatives FROM rows
UNION ALL
SELECT NULL, true, coalesce(sum(p), 0)::BIGINT, coalesce(sum(n), 0)::BIGINT FROM rows"""

VALUE_COUNTS_SQL = """
WITH c AS (SELECT source::VARCHAR AS value, count(*) AS n FROM scans GROUP BY source)
SELECT value, n, n::DOUBLE / sum(n) OVER () AS share,
       row_number() OVER (ORDER BY n DESC, value ASC NULLS LAST)::INTEGER AS rank
FROM c"""

DISTINCT_SOURCES_SQL = """
WITH f AS (SELECT source, min(scan_id) AS first_scan_id FROM scans WHERE list_name = 'pool' GROUP BY source)
SELECT source, first_scan_id, row_number() OVER (ORDER BY first_scan_id)::INTEGER AS "order" FROM f"""

SPLIT_DISTRIBUTION_SQL = f"""
WITH {LABELLED_SCANS},
grid AS (SELECT s.list_name AS split, c.y FROM (SELECT DISTINCT list_name FROM scans) s,
         (SELECT 0 AS y UNION ALL SELECT 1) c)
SELECT g.split, g.y, count(l.scan_id) AS n
FROM grid g LEFT JOIN labelled l ON l.list_name = g.split AND l.y = g.y
GROUP BY g.split, g.y"""

DUPLICATE_SCAN_LINES_SQL = """
SELECT list_name, filename, count(*) AS n_lines, min(scan_id) AS first_scan_id,
       count(DISTINCT coalesce('v' || patient_id, 'n') || chr(1) || coalesce('v' || class, 'n') || chr(1)
             || coalesce('v' || source, 'n')) > 1 AS conflicting
FROM scans GROUP BY list_name, filename HAVING count(*) > 1"""

PATIENT_LIST_LEAKAGE_SQL = """
SELECT patient_id, list_sort(list(DISTINCT list_name)) AS lists, count(*) AS n_scans,
       count(DISTINCT filename) AS n_files
FROM scans WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(DISTINCT list_name) >= 2"""

BALANCE_HEAD_SQL = f"""
WITH {LABELLED_SCANS},
pool AS (SELECT * FROM labelled WHERE list_name = 'pool'),
m AS (SELECT least(count(*) FILTER (WHERE y = 1), count(*) FILTER (WHERE y = 0)) AS m FROM pool),
ranked AS (SELECT scan_id, filename, y, row_number() OVER (PARTITION BY y ORDER BY scan_id) AS pos FROM pool)
SELECT scan_id, filename, y FROM ranked, m WHERE pos <= m.m"""

TAKE_FIRST_SQL = """
SELECT scan_id, (row_number() OVER (ORDER BY scan_id) - 1) AS position
FROM scans WHERE list_name = 'valid' ORDER BY scan_id LIMIT 20"""

ENCODE_LABELS_REJECTS_SQL = """
SELECT scan_id, list_name, class, CASE WHEN class IS NULL THEN 'null class' ELSE 'unknown class' END AS reason
FROM scans WHERE list_name IN ('pool', 'valid')
  AND (class IS NULL OR lower(trim(class)) NOT IN ('positive', 'negative'))"""


def balance_top_up(spark: SparkSession, root: str, donor: str = "stonecrest", seed: int = 42) -> DataFrame:
    """Labelled pool lines of every non-donor source plus as many random
    donor positives as the base has more negatives than positives."""
    lab = labelled(_list(spark, root, "pool").select("scan_id", "source", "class"))
    rows, _deficit = S.balance_top_up(lab, donor, seed)
    return rows.select("scan_id", "source", "y")


def stratified_split(spark: SparkSession, root: str, train_fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Labelled pool lines split per class: ceil(f n) random lines to train,
    the rest to eval."""
    lab = labelled(_list(spark, root, "pool").select("scan_id", "class"))
    return S.stratified_split(lab, train_fraction, seed).select("scan_id", "y", "split")


def shuffle_rows(spark: SparkSession, root: str, list_name: str = "valid", seed: int = 42) -> DataFrame:
    """A seeded random permutation of a list's lines, numbered from 0."""
    return S.shuffle_positions(_list(spark, root, list_name).select("scan_id"), [], seed)
