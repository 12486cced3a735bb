"""Loading image lists from text and following trainer logs, on small made-up input."""

import datetime

from thorax.plans import io
from thorax.sources import manifests as SM
from thorax.streaming import runs as SR


def write_list(folder, name, text):
    target = folder / f"list_file={name}"
    target.mkdir(parents=True)
    (target / "part-0.txt").write_bytes(text.encode())


def test_lists_are_numbered_and_balanced_in_file_order(spark, tmp_path):
    # Invented lines, some of them damaged on purpose.
    write_list(tmp_path / "in", "a", "p1 x.png negative s\r\n\n007 \u00e9.png positive s\np3 y.png negative s\n"
                                     "p4 z.png Positive s\np5  w.png positive s\np6\rq v.png positive s\r\r\n")
    write_list(tmp_path / "in", "01", "p1 x.png negative s\n")
    rows = io.load_training_lists(spark, str(tmp_path / "in"), str(tmp_path / "out")).orderBy("line_no").collect()
    assert [tuple(r) for r in rows] == [
        ("a", 1, "p1", "x.png", "negative", "s", 0), ("a", 3, "007", "\u00e9.png", "positive", "s", 1),
        ("a", 4, "p3", "y.png", "negative", "s", 0), ("a", 7, "p6\rq", "v.png", "positive", "s\r", 1)]
    counts = {tuple(r) for r in spark.read.parquet(str(tmp_path / "out" / "counts")).collect()}
    assert counts == {("a", 2, 2, 2), ("01", 0, 1, 0)}
    invalid = spark.read.parquet(str(tmp_path / "out" / "invalid")).orderBy("line_no").collect()
    assert [(r["line_no"], r["status"]) for r in invalid] == [(2, "empty"), (5, "bad_class"), (6, "field_count")]


def test_line_numbers_run_on_across_blocks(spark, tmp_path):
    write_list(tmp_path, "long", "".join(f"{i}\n" for i in range(1, 5001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 1
        rows = SM.read_list_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 5000 and all(int(r["line"]) == r["line_no"] for r in rows)


def summary(epoch, train, test, minute=0):
    return (f"[2024-07-06 01:{minute:02d}:00.5]:     epoch {epoch} > Training: [LOSS: -0.5 | ACC: {train}] | "
            f"Testing: [LOSS: -0.4 | ACC: {test}] Ellapsed: 2.0 s | rate:4.0")


def test_run_status_survives_restarts_in_any_order(spark, tmp_path):
    logs, table, state = (str(tmp_path / name) for name in ("logs", "table", "state"))
    runs = spark.createDataFrame([("r", 1)], "run string, patience int")

    def deliver(*rows):
        spark.createDataFrame(list(rows), SR.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(logs)
        SR.follow_logs(spark, logs, state, table).awaitTermination()
        return {r["run"]: tuple(r)[1:] for r in SR.run_status(SR.read_summaries(spark, table), runs).collect()}

    # Epoch 2 arrives first in its later form; the interrupted one must not replace it.
    first = deliver((9, "r", 8, summary(2, 0.9, 0.7, 8)), (1, "r", 1, summary(1, 0.8, 0.6)), (2, "r", 2, "started"))
    assert first["r"] == (2, datetime.datetime(2024, 7, 6, 1, 8, 0, 500000), 2, 0.7, None)
    second = deliver((3, "r", 3, summary(2, 0.9, 0.1)), (10, "r", 9, summary(3, 0.9, 0.7)),
                     (11, "r", 10, summary(4, 0.9, 0.5, 9)), (12, "r", 11, summary(5, 0.99, 0.95, 10)),
                     (13, "007", 1, summary(1, 0.5, 0.6)), (14, "007", 2, summary(2, 0.5, 0.6)[:60]))
    assert second["r"] == (5, datetime.datetime(2024, 7, 6, 1, 10, 0, 500000), 2, 0.7, 4)
    assert second["007"][0] == 1 and second["007"][2:] == (None, None, None)
