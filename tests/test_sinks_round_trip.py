"""Writers and readers give back what was written."""

import os
import tempfile

import numpy as np

from thorax.functions import png
from thorax.sources import logs as L


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_log_files_are_numbered_per_file(spark):
    base = _tmp()
    os.makedirs(os.path.join(base, "run-a"))
    with open(os.path.join(base, "run-a", "log.txt"), "w") as f:
        f.write("first\r\n\nthird\n")
    got = L.read_log_files(spark, os.path.join(base, "*", "log.txt")).collect()
    assert sorted((r["run"], r["line_no"], r["line"]) for r in got) == [
        ("run-a", 1, "first"), ("run-a", 2, ""), ("run-a", 3, "third")]


def test_class_folder_labels_rank_by_code_point(spark, tmp_path):
    from thorax.plans import io as IO
    # Made-up listing for the test: class folders with mixed case and a non-ASCII name.
    paths = ["/mnt/cxr/sorted/train/alpha/a.png", "/mnt/cxr/sorted/train/Zeta/b.png",
             "/mnt/cxr/sorted/train/äther/c.png", "/mnt/cxr/sorted/valid/alpha/d.png",
             "/mnt/cxr/sorted/train/alpha/e.PNG", "/mnt/cxr/sorted/train/alpha/deep/f.png", "/mnt/cxr/sorted/g.png"]
    rows = [(i, p, None, 1, b"x") for i, p in enumerate(paths)]
    spark.createDataFrame(rows, "file_id long, path string, modification_time timestamp_ntz, length long, "
                                "content binary").write.parquet(str(tmp_path / "scan_files.parquet"))
    got = {r["path"]: (r["split"], r["class"], r["label"]) for r in IO.read_class_folders(spark, str(tmp_path)).collect()}
    assert got == {paths[0]: ("train", "alpha", 1), paths[1]: ("train", "Zeta", 0), paths[2]: ("train", "äther", 2),
                   paths[3]: ("valid", "alpha", 0)}
