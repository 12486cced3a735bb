"""How image jobs store pixels."""

import glob

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from thorax.functions import png
from thorax.operators import images as I
from thorax.plans import images
from thorax.sources.images import readable_images


@pytest.fixture
def root(spark, tmp_path):
    rng = np.random.default_rng(3)
    files, scans = [], []
    for i in range(24):
        content = png.encode(rng.integers(0, 256, (20, 24, 3), dtype=np.uint8))
        files.append((i, f"/files/{i}.png", bytearray(content)))
        scans.append((i, "pool", f"p{i}", f"{i}.png", "positive" if i % 3 == 0 else "negative", "stonecrest" if i < 12 else "a"))
    spark.createDataFrame(files, "file_id long, path string, content binary").write.parquet(str(tmp_path / "scan_files.parquet"))
    spark.createDataFrame(scans, "scan_id long, list_name string, patient_id string, filename string, class string, source string"
                          ).write.parquet(str(tmp_path / "scans.parquet"))
    return str(tmp_path)


def codecs(folder):
    found = glob.glob(f"{folder}/**/*.parquet", recursive=True)
    return {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in found}


@pytest.fixture
def default_codec(spark):
    spark.conf.unset("spark.sql.parquet.compression.codec")


@pytest.mark.parametrize("job", [images.fit_images, images.resize_images, images.resized_crop])
def test_resized_images_are_packed(spark, root, tmp_path, default_codec, job):
    job(spark, root).write.parquet(str(tmp_path / "out"))
    assert codecs(tmp_path / "out") == {"ZSTD"}


def pixels(df, *key):
    return {tuple(r[k] for k in key): (r["image"]["height"], r["image"]["width"], r["image"]["data"]) for r in df.collect()}


def test_resized_crops_are_packed_without_loss(spark, root):
    packed = images.resized_crop(spark, root, 48, seed=5)
    assert all(r.image.data.startswith(png.SIGNATURE) for r in packed.collect())
    files = readable_images(spark.read.parquet(f"{root}/scan_files.parquet"))
    assert pixels(I.unpack_images(packed), "file_id") == pixels(I.resized_crop(files, 48, seed=5), "file_id")
