"""Scoring and training from image files, and which file a listed name gets."""

import math

import numpy as np
import pytest

from thorax.functions import png
from thorax.plans import image_models


def flat(value, side=6):
    return png.encode(np.full((side, side, 3), value, dtype=np.uint8))


@pytest.fixture
def tables(spark, tmp_path):
    def write(scans, files):
        spark.createDataFrame(scans, "scan_id long, list_name string, patient_id string, filename string, class string, "
                                     "source string").write.parquet(str(tmp_path / "scans.parquet"))
        spark.createDataFrame([(i, p, bytearray(c)) for i, (p, c) in enumerate(files)],
                              "file_id long, path string, content binary").write.parquet(
            str(tmp_path / "scan_files.parquet"))
        return str(tmp_path)

    return write


def test_every_line_is_scored_or_explained(spark, tables, tmp_path):
    # The file contents named broken are damaged on purpose.
    broken = flat(9)[:30]
    root = tables([(1, "valid", "p", "a.png", "Positive ", "s"), (2, "valid", "p", "a.png", "negative", "s"),
                   (3, "pool", None, "b.png", None, "s"), (4, "pool", "p", "c.png", "negative", None),
                   (5, "pool", "p", "A.png", "negative", None)],
                  [("/m/0/a.png", broken), ("/m/1/a.png", flat(255)), ("/m/2/a.png", flat(0)), ("/m/b.png", broken),
                   ("/m/0/b.png", broken), ("/m/other.png", flat(1))])
    out = str(tmp_path / "out")
    rows = {r["scan_id"]: r for r in image_models.score_images(spark, root, size=8, out_dir=out).collect()}
    for scan, y in ((1, 1), (2, 0)):
        assert (rows[scan]["y"], rows[scan]["status"], rows[scan]["y_pred"]) == (y, "scored", 1)
        assert math.isclose(rows[scan]["p1"], 1 / (1 + math.exp(-2)), rel_tol=1e-6)
    assert [(rows[k]["status"], rows[k]["p1"], rows[k]["y_pred"]) for k in (3, 4, 5)] == [
        ("unreadable", None, None), ("missing", None, None), ("missing", None, None)]
    assert spark.read.parquet(f"{out}/accuracy").first()["accuracy"] == 0.5
    assert spark.read.parquet(f"{out}/not_scored").count() == 3
