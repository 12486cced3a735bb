"""The command-line runner lists jobs and writes a job's result."""

import os

from thorax.__main__ import jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(jobs()) >= 80
    assert all(len(line.split(None, 1)) == 2 for line in listed)


def test_job_result_is_written(spark, data_dir, tmp_path):
    out = str(tmp_path / "counts")
    assert main(["class_counts", os.path.join(data_dir, "sf0.01"), "--out", out]) == 0
    assert {r["list_name"] for r in spark.read.parquet(out).collect()} == {"pool", "valid", "competition"}
