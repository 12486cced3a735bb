"""Source and sink jobs: file listings, class folders, image lists as text,
trainer logs, and the writers for manifests, predictions, histories and
images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thorax.functions.dedupe import valid_predictions
from thorax.functions.joins import broadcast_if_small
from thorax.functions.labels import class_name_of, labelled
from thorax.operators import manifest as M
from thorax.operators.catalogue import first_line_by_name
from thorax.operators.sampling import balance_first_lines
from thorax.plans.images import spread_for_cpu
from thorax.sinks import files as W
from thorax.sources import images as SI
from thorax.sources import logs as L
from thorax.sources import manifests as SM
from thorax.session import new_work_dir
from thorax.tables import read_table


def list_image_files(spark: SparkSession, root: str, directory: str = "/mnt/cxr/raw/lakeview",
                     suffix: str = ".png") -> DataFrame:
    """Files directly in ``directory`` whose names end with ``suffix``
    (case-sensitive), from the listing table; content is never read."""
    files = read_table(spark, root, "scan_files").select("path", "length", "modification_time")
    prefix = directory.rstrip("/") + "/"
    name = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    chosen = files.where(F.col("path").startswith(prefix) & ~name.contains("/") & name.endswith(suffix)
                         & (F.length(name) > 0))
    return chosen.select("path", name.alias("filename"), "length",
                         F.col("modification_time").cast("timestamp_ntz").alias("modification_time"))


def read_class_folders(spark: SparkSession, root: str, tree: str = "/mnt/cxr/sorted",
                       suffix: str = ".png") -> DataFrame:
    """Files ``tree/<split>/<class>/<name>``: class from the parent folder,
    label = its 0-based rank among the sorted class names of that split.
    The rank is computed on the small table of (split, class) folders."""
    pattern = "^" + M.regex_quote(tree.rstrip("/")) + "/([^/]+)/([^/]+)/([^/]+)$"
    files = read_table(spark, root, "scan_files").select("path").where(
        F.col("path").rlike(pattern) & F.col("path").endswith(suffix))
    parts = files.select("path", F.regexp_extract("path", pattern, 1).alias("split"),
                         F.regexp_extract("path", pattern, 2).alias("class"),
                         F.regexp_extract("path", pattern, 3).alias("filename"))
    folders = parts.select("split", "class").distinct().withColumn(
        "label", (F.dense_rank().over(Window.partitionBy("split").orderBy("class")) - 1).cast("int"))
    return parts.join(folders, ["split", "class"]).select("path", "split", "class", "label", "filename")


def label_by_category(spark: SparkSession, root: str, target: str = "positive") -> DataFrame:
    """1 for files under one category folder, 0 for the others."""
    return M.label_by_category(read_table(spark, root, "scan_files").select("path"), "/mnt/cxr/sorted", target)


def derive_output_paths(spark: SparkSession, root: str) -> DataFrame:
    """Each file's name and the sibling cache folder for processed copies."""
    return M.derive_output_paths(read_table(spark, root, "scan_files").select("file_id", "path"))


def numbered_manifest(spark: SparkSession, root: str, directory: str = "/mnt/cxr/competition",
                      n: int | None = None) -> DataFrame:
    """Unlabelled rows for ``1.png`` .. ``N.png`` in ``directory``; N defaults
    to the number of lines of the competition list."""
    if n is None:
        n = read_table(spark, root, "scans").where(F.col("list_name") == "competition").count()
    ids = spark.range(1, n + 1).select(F.col("id").alias("row_id"))
    name = F.concat(F.col("row_id").cast("string"), F.lit(".png"))
    return ids.select("row_id", name.alias("filename"),
                      F.concat(F.lit(directory.rstrip("/") + "/"), name).alias("path"),
                      F.lit(None).cast("string").alias("class"))


def ingest_manifest_lines(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate delivered list lines; write valid rows as the manifest table
    and invalid ones, with their status, to a quarantine table. Both are
    overwritten as a whole, so a rerun after a stop leaves no line twice."""
    out_dir = out_dir or new_work_dir(spark, "ingest_manifest_lines")
    parsed = SM.parse_manifest_lines(read_table(spark, root, "manifest_lines"),
                                     ("line_id", "list_file", "line_no", "line")).persist()
    try:
        (parsed.where(F.col("status") == "ok").drop("status", "line")
         .write.mode("overwrite").parquet(f"{out_dir}/manifest"))
        (parsed.where(F.col("status") != "ok").select("line_id", "list_file", "line_no", "line", "status")
         .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    finally:
        parsed.unpersist()
    ok = spark.read.parquet(f"{out_dir}/manifest").withColumn("status", F.lit("ok"))
    bad = spark.read.parquet(f"{out_dir}/quarantine").select(
        "line_id", "list_file", "line_no", *[F.lit(None).cast("string").alias(c) for c in
                                             ("patient_id", "filename", "class", "source")],
        F.lit(None).cast("int").alias("y"), "status")
    return ok.unionByName(bad)


def load_training_lists(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load image lists from the text files ``<folder>/list_file=<name>/`` and keep
    the first lines of each class in file order, as many as the rarer class has.

    Under ``out_dir``: the invalid lines with their position, and the class
    counts per list before and after balancing."""
    out_dir = out_dir or new_work_dir(spark, "load_training_lists")
    key = ("list_file", "line_no")
    parsed = SM.parse_manifest_lines(SM.read_list_lines(spark, folder), (*key, "line"))
    parsed.write.parquet(f"{out_dir}/lines")
    lines = spark.read.schema(parsed.schema).parquet(f"{out_dir}/lines")
    lines.where(F.col("status") != "ok").select(*key, "line", "status").write.parquet(f"{out_dir}/invalid")
    valid = lines.where(F.col("status") == "ok").drop("status", "line")
    kept = balance_first_lines(valid, ["list_file"], "line_no")
    counts = valid.groupBy("list_file").agg(F.count_if(F.col("y") == 1).alias("positives"),
                                            F.count_if(F.col("y") == 0).alias("negatives"))
    counts.withColumn("kept_per_class", F.least("positives", "negatives")).write.parquet(f"{out_dir}/counts")
    return kept.select(*key, "patient_id", "filename", "class", "source", "y")


def ingest_run_logs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parse trainer logs into history rows (last occurrence of an epoch
    wins); write them partitioned by run, with dynamic partition overwrite
    so a rerun replaces a run's rows instead of adding to them, and write
    the unparsed-line counts per run."""
    out_dir = out_dir or new_work_dir(spark, "ingest_run_logs")
    lines = read_table(spark, root, "run_logs").select("run", "line_no", "line")
    history = L.logs_to_history(lines)
    (history.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run").parquet(f"{out_dir}/history"))
    L.unparsed_counts(lines).write.mode("overwrite").parquet(f"{out_dir}/unparsed")
    return spark.read.schema(history.schema).parquet(f"{out_dir}/history").select(
        "run", "epoch", "ts", "train_loss", "train_acc", "train_time", "test_loss", "test_acc", "test_time")


def write_manifest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each list written as four-field text; returns the lines written."""
    out_dir = out_dir or new_work_dir(spark, "write_manifest")
    scans = read_table(spark, root, "scans").withColumnRenamed("list_name", "split")
    return W.write_manifest(scans, out_dir)


def write_prediction_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One file per prediction set; returns run, tag, line count and content."""
    out_dir = out_dir or new_work_dir(spark, "write_prediction_files")
    texts = W.prediction_texts(valid_predictions(read_table(spark, root, "predictions")))
    texts.write.mode("overwrite").parquet(f"{out_dir}/sets")
    sets = spark.read.parquet(f"{out_dir}/sets")
    W.write_prediction_files(sets, f"{out_dir}/files").count()
    return sets.select("run", "tag", "n", "text")


def write_history_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One CSV per run; returns per run the epoch count and range as read
    back from the files."""
    out_dir = out_dir or new_work_dir(spark, "write_history_files")
    W.write_history_files(read_table(spark, root, "epoch_history").distinct(), out_dir)
    back = W.read_history_files(spark, out_dir)
    return back.groupBy("run").agg(F.count(F.lit(1)).alias("n_epochs"), F.min("epoch").alias("first_epoch"),
                                   F.max("epoch").alias("last_epoch"))


def first_paths(files: DataFrame) -> DataFrame:
    """``filename, path``: the smallest path per file name, from the path
    column alone (no bytes are read or moved)."""
    return files.select("path").groupBy(M.file_name("path").alias("filename")).agg(F.min("path").alias("path"))


def files_at(files: DataFrame, paths: DataFrame) -> DataFrame:
    """The rows of a listing (bytes included) whose path is in ``paths``:
    one semi join on the path, with the path list broadcast when a count
    shows it is small, so the bytes are not shuffled."""
    return files.join(broadcast_if_small(paths.select("path")), "path", "left_semi")


def readable_paths(files: DataFrame, names: DataFrame) -> DataFrame:
    """``filename, path`` for the wanted ``names``: the smallest path that can be
    decoded. Only files that share a name are opened for this; a name's only
    file is returned unopened."""
    found = files.select("path", M.file_name("path").alias("filename")).join(
        names.select("filename").distinct(), "filename", "left_semi")
    counted = found.groupBy("filename").agg(F.min("path").alias("path"), F.count(F.lit(1)).alias("n"))
    shared = found.join(counted.where(F.col("n") > 1), "filename", "left_semi")
    opened = SI.probe_files(files_at(files, shared), ("path",)).where(F.col("readable"))
    return counted.where(F.col("n") == 1).select("filename", "path").unionByName(first_paths(opened))


def decode_at(files: DataFrame, wanted: DataFrame) -> DataFrame:
    """The decoded ``image`` of each row of ``wanted`` (``path`` and any small
    columns) whose file is readable.

    The compressed bytes meet the small rows first and nothing is shuffled
    after decoding."""
    keep = tuple(c for c in wanted.columns if c != "path")
    placed = files.select("path", "content").join(broadcast_if_small(wanted), "path")
    return SI.decode_files(spread_for_cpu(placed, scan=files), keep).where(F.col("readable")).select(*keep, "image")


def write_images(spark: SparkSession, root: str, variant: str = "raw", out_dir: str | None = None,
                 export: bool = False) -> DataFrame:
    """Store readable images under their filenames, partitioned by variant
    and split (the list of their first line, or 'unlisted'); returns what
    was stored, read back."""
    out_dir = out_dir or new_work_dir(spark, "write_images")
    split = first_line_by_name(read_table(spark, root, "scans"), ("list_name",))
    files = read_table(spark, root, "scan_files").select("path", "content")
    wanted = readable_paths(files, first_paths(files)).join(split, "filename", "left").select(
        "path", "filename", F.coalesce("list_name", F.lit("unlisted")).alias("split"))
    images = decode_at(files, wanted).select(F.lit(variant).alias("variant"), "split", "filename", "image")
    W.write_images(images, f"{out_dir}/images")
    if export:
        W.export_png(spark.read.schema(images.schema).parquet(f"{out_dir}/images"), f"{out_dir}/png").count()
    back = spark.read.schema(images.schema).parquet(f"{out_dir}/images")
    return back.select("variant", "split", "filename", F.col("image.height").alias("height"),
                       F.col("image.width").alias("width"))


def lay_out_by_class(files: DataFrame, placed: DataFrame, out_dir: str) -> DataFrame:
    """Store file bytes in ``split`` and ``class`` folders and return them as
    read back. ``placed`` holds ``split, class, filename, path``; the bytes
    are not shuffled while it is small."""
    laid = files.select("path", "content").join(broadcast_if_small(placed), "path").select(
        "split", "class", "filename", "content")
    W.write_folders(laid, out_dir, "split", "class")
    return placed.sparkSession.read.schema(laid.schema).parquet(out_dir)


def write_by_class(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Lay labelled files out by split and class, then count each folder by
    reading the layout back; both class folders of every labelled split are
    reported, empty ones with 0."""
    out_dir = out_dir or new_work_dir(spark, "write_by_class")
    lab = labelled(read_table(spark, root, "scans").select("list_name", "filename", "class"))
    placed = lab.select(F.col("list_name").alias("split"), class_name_of("y").alias("class"), "filename").distinct()
    files = read_table(spark, root, "scan_files")
    back = lay_out_by_class(files, placed.join(first_paths(files), "filename"), f"{out_dir}/layout")
    counts = back.groupBy("split", "class").agg(F.count_distinct("filename").alias("n"))
    grid = lab.select(F.col("list_name").alias("split")).distinct().select(
        "split", F.explode(F.array(F.lit("negative"), F.lit("positive"))).alias("class"))
    return grid.join(counts, ["split", "class"], "left").select("split", "class",
                                                                F.coalesce("n", F.lit(0)).cast("long").alias("n"))


# Reference SQL (DuckDB dialect, tables as views by name) for the jobs above.

LIST_IMAGE_FILES_SQL = """
WITH f AS (SELECT path, substr(path, length('/mnt/cxr/raw/lakeview/') + 1) AS filename, length,
                  modification_time FROM scan_files WHERE starts_with(path, '/mnt/cxr/raw/lakeview/'))
SELECT path, filename, length, modification_time FROM f
WHERE filename <> '' AND NOT contains(filename, '/') AND ends_with(filename, '.png')"""

READ_CLASS_FOLDERS_SQL = """
WITH p AS (SELECT path, regexp_extract(path, '^/mnt/cxr/sorted/([^/]+)/([^/]+)/([^/]+)$', 1) AS split,
                  regexp_extract(path, '^/mnt/cxr/sorted/([^/]+)/([^/]+)/([^/]+)$', 2) AS class,
                  regexp_extract(path, '^/mnt/cxr/sorted/([^/]+)/([^/]+)/([^/]+)$', 3) AS filename
           FROM scan_files WHERE regexp_matches(path, '^/mnt/cxr/sorted/[^/]+/[^/]+/[^/]+$') AND ends_with(path, '.png')),
c AS (SELECT split, class, (dense_rank() OVER (PARTITION BY split ORDER BY class) - 1)::INTEGER AS label
      FROM (SELECT DISTINCT split, class FROM p))
SELECT p.path, p.split, p.class, c.label, p.filename FROM p JOIN c USING (split, class)"""

LABEL_BY_CATEGORY_SQL = """
SELECT path, regexp_extract(path, '^/mnt/cxr/sorted/[^/]+/([^/]+)/[^/]+$', 1) AS category,
       (regexp_extract(path, '^/mnt/cxr/sorted/[^/]+/([^/]+)/[^/]+$', 1) = 'positive')::INTEGER AS y
FROM scan_files WHERE regexp_matches(path, '^/mnt/cxr/sorted/[^/]+/[^/]+/[^/]+$')"""

DERIVE_OUTPUT_PATHS_SQL = """
SELECT file_id, regexp_extract(path, '[^/]*$') AS filename,
       regexp_extract(path, '^(.*)/[^/]*$', 1) || '_reduced' AS cache_dir,
       regexp_extract(path, '^(.*)/[^/]*$', 1) || '_reduced/' || regexp_extract(path, '[^/]*$') AS cache_path
FROM scan_files"""

NUMBERED_MANIFEST_SQL = """
WITH ids AS (SELECT unnest(generate_series(1, (SELECT count(*) FROM scans WHERE list_name = 'competition'))) AS row_id)
SELECT row_id, row_id || '.png' AS filename, '/mnt/cxr/competition/' || row_id || '.png' AS path,
       NULL::VARCHAR AS class
FROM ids"""

INGEST_MANIFEST_LINES_SQL = """
WITH t AS (SELECT line_id, list_file, line_no, regexp_replace(line, '\\r$', '') AS text FROM manifest_lines),
p AS (SELECT *, string_split(text, ' ') AS parts FROM t),
s AS (SELECT *, CASE WHEN regexp_matches(text, '^\\s*$') THEN 'empty'
                     WHEN len(parts) <> 4 OR len(list_filter(parts, lambda x: x = '')) > 0 THEN 'field_count'
                     WHEN parts[3] NOT IN ('positive', 'negative') THEN 'bad_class'
                     ELSE 'ok' END AS status FROM p)
SELECT line_id, list_file, line_no,
       CASE WHEN status = 'ok' THEN parts[1] END AS patient_id, CASE WHEN status = 'ok' THEN parts[2] END AS filename,
       CASE WHEN status = 'ok' THEN parts[3] END AS class, CASE WHEN status = 'ok' THEN parts[4] END AS source,
       CASE WHEN status = 'ok' THEN (parts[3] = 'positive')::INTEGER END AS y, status
FROM s"""

INGEST_RUN_LOGS_SQL = """
WITH m AS (
    SELECT run, line_no, regexp_extract(line, '{pattern}',
        ['ts', 'epoch', 'train_loss', 'train_acc', 'test_loss', 'test_acc', 'train_time', 'test_time']) AS g
    FROM run_logs WHERE regexp_matches(line, '{pattern}')
),
last AS (SELECT run, (g.epoch)::INTEGER AS epoch, arg_max(g, line_no) AS g FROM m GROUP BY run, (g.epoch)::INTEGER)
SELECT run, epoch, (g.ts)::TIMESTAMP AS ts, (g.train_loss)::DOUBLE AS train_loss, (g.train_acc)::DOUBLE AS train_acc,
       (g.train_time)::DOUBLE AS train_time, (g.test_loss)::DOUBLE AS test_loss, (g.test_acc)::DOUBLE AS test_acc,
       (g.test_time)::DOUBLE AS test_time
FROM last""".replace("{pattern}", L.SUMMARY.replace("'", "''"))

WRITE_MANIFEST_SQL = """
SELECT list_name AS split, row_number() OVER (PARTITION BY list_name ORDER BY scan_id) AS line_no,
       concat_ws(' ', coalesce(patient_id, ''), coalesce(filename, ''), coalesce(class, ''), coalesce(source, ''))
           AS line
FROM scans"""

WRITE_PREDICTION_FILES_SQL = """
WITH eff AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY run, tag, scan_id ORDER BY written_at DESC, pred_id DESC) AS rn
        FROM predictions) WHERE rn = 1
)
SELECT run, tag, count(*) AS n, string_agg(y_pred::VARCHAR, chr(10) ORDER BY scan_id) AS text
FROM eff WHERE y_pred IN (0, 1) GROUP BY run, tag"""

WRITE_HISTORY_FILES_SQL = """
SELECT run, count(*) AS n_epochs, min(epoch) AS first_epoch, max(epoch) AS last_epoch
FROM (SELECT DISTINCT * FROM epoch_history) GROUP BY run"""

WRITE_BY_CLASS_SQL = """
WITH lab AS (
    SELECT * FROM (SELECT list_name, filename,
                          CASE lower(trim(class)) WHEN 'positive' THEN 'positive' WHEN 'negative' THEN 'negative' END AS cls
                   FROM scans) WHERE cls IS NOT NULL
),
names AS (SELECT DISTINCT regexp_extract(path, '[^/]*$') AS filename FROM scan_files),
placed AS (SELECT DISTINCT list_name AS split, cls AS class, filename FROM lab WHERE filename IN (SELECT filename FROM names)),
counts AS (SELECT split, class, count(DISTINCT filename) AS n FROM placed GROUP BY split, class),
grid AS (SELECT s.split, c.class FROM (SELECT DISTINCT list_name AS split FROM lab) s,
         (SELECT 'negative' AS class UNION ALL SELECT 'positive') c)
SELECT g.split, g.class, coalesce(c.n, 0)::BIGINT AS n FROM grid g LEFT JOIN counts c USING (split, class)"""


def audit_files(spark: SparkSession, root: str) -> DataFrame:
    """Per list: lines whose file is present in the listing and lines whose
    file is missing."""
    from thorax.operators.catalogue import audit_files as audit
    files = read_table(spark, root, "scan_files").select("path")
    return audit(read_table(spark, root, "scans"), files)[1]


AUDIT_FILES_SQL = """
WITH names AS (SELECT DISTINCT regexp_extract(path, '[^/]*$') AS filename FROM scan_files)
SELECT list_name, count(*) FILTER (WHERE filename IN (SELECT filename FROM names)) AS present,
       count(*) FILTER (WHERE filename NOT IN (SELECT filename FROM names)) AS missing
FROM scans GROUP BY list_name"""


def match_files(spark: SparkSession, root: str) -> DataFrame:
    """Files of the listing that an image list names, with each class the
    lists give that name (as stored)."""
    from thorax.operators.catalogue import match_files as match
    files = read_table(spark, root, "scan_files").select("file_id", "path")
    return match(files, read_table(spark, root, "scans")).select("file_id", "path", "filename", "class")


def read_manifest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Round trip of the four-field list format: every list is written as
    text and read back with the declared-schema reader; lines whose fields
    hold spaces come back in ``_corrupt_record``."""
    out_dir = out_dir or new_work_dir(spark, "read_manifest")
    scans = read_table(spark, root, "scans").withColumnRenamed("list_name", "split")
    W.write_manifest(scans, out_dir)
    return SM.read_manifest(spark, out_dir).select("patient_id", "filename", "class", "source", "_corrupt_record",
                                                  "split")


def read_predictions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Round trip of prediction files: every prediction set is written as
    one-value-per-line text and read back with line positions."""
    out_dir = out_dir or new_work_dir(spark, "read_predictions")
    texts = W.prediction_texts(valid_predictions(read_table(spark, root, "predictions")))
    W.write_prediction_files(texts, out_dir).count()
    return SM.read_prediction_files(spark, out_dir)


MATCH_FILES_SQL = """
WITH f AS (SELECT file_id, path, regexp_extract(path, '[^/]*$') AS filename FROM scan_files),
c AS (SELECT DISTINCT filename, class FROM scans)
SELECT f.file_id, f.path, f.filename, c.class FROM f JOIN c USING (filename)"""


def run_log_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per run found in either source: epochs in its trainer log, epochs in
    its history table, and how many appear only in one of them, to reconcile
    the two records of a run."""
    logged = L.logs_to_history(read_table(spark, root, "run_logs").select("run", "line_no", "line")).select(
        "run", "epoch", F.lit(True).alias("in_log"))
    stored = read_table(spark, root, "epoch_history").select("run", "epoch").distinct().withColumn(
        "in_history", F.lit(True))
    both = logged.join(stored, ["run", "epoch"], "full")
    return both.groupBy("run").agg(
        F.count_if(F.col("in_log").isNotNull()).alias("log_epochs"),
        F.count_if(F.col("in_history").isNotNull()).alias("history_epochs"),
        F.count_if(F.col("in_history").isNull()).alias("only_in_log"),
        F.count_if(F.col("in_log").isNull()).alias("only_in_history"))


RUN_LOG_GAPS_SQL = """
WITH logged AS (
    SELECT DISTINCT run, regexp_extract(line, '{pattern}', 2)::INTEGER AS epoch
    FROM run_logs WHERE regexp_matches(line, '{pattern}')
),
stored AS (SELECT DISTINCT run, epoch FROM epoch_history),
paired AS (SELECT coalesce(l.run, s.run) AS run, l.epoch AS le, s.epoch AS se
         FROM logged l FULL JOIN stored s ON l.run = s.run AND l.epoch = s.epoch)
SELECT run, count(le) AS log_epochs, count(se) AS history_epochs,
       count(*) FILTER (WHERE se IS NULL) AS only_in_log, count(*) FILTER (WHERE le IS NULL) AS only_in_history
FROM paired GROUP BY run""".replace("{pattern}", L.SUMMARY.replace("'", "''"))
