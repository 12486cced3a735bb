"""Known answers for inputs at the edge of what the jobs accept. Images, runs
and models are made up for the tests."""

import datetime
import struct
import tempfile
import time
import zlib

import numpy as np
import pytest

from thorax.functions import png
from thorax.operators import models
from thorax.sources.manifests import parse_manifest_lines
from thorax.streaming import predictions


def chunk(kind, body):
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))


def png_file(scanlines, width, height, colour=2, interlace=0, header=None):
    header = header or struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, interlace)
    return png.SIGNATURE + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(scanlines)) + chunk(b"IEND", b"")


def filtered(pixels, kinds):
    """Scanlines of an image, filtered pixel by pixel."""
    h, w, c = pixels.shape
    p = np.pad(pixels.astype(int), ((1, 0), (1, 0), (0, 0)))
    lines = b""
    for y in range(h):
        left, up, corner = p[y + 1, :-1], p[y, 1:], p[y, :-1]
        estimate = left + up - corner
        options = np.stack([left, up, corner])
        paeth = np.take_along_axis(options, np.abs(estimate - options).argmin(axis=0)[None], 0)[0]
        guess = [0, left, up, (left + up) // 2, paeth][kinds[y]]
        lines += bytes([kinds[y]]) + ((pixels[y].astype(int) - guess) % 256).astype(np.uint8).tobytes()
    return lines


@pytest.mark.parametrize("colour,channels", [(2, 3), (0, 1)])
def test_png_filters(colour, channels):
    rng = np.random.default_rng(0)
    pixels = rng.integers(0, 256, (13, 7, channels), dtype=np.uint8)
    decoded, found = png.decode(png_file(filtered(pixels, [i % 5 for i in range(13)]), 7, 13, colour))
    assert found == channels and (decoded == pixels).all()


def test_interlaced_png():
    pixels = np.random.default_rng(1).integers(0, 256, (9, 5, 3), dtype=np.uint8)
    passes = [(0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1)]
    parts = [pixels[y::dy, x::dx] for y, x, dy, dx in passes]
    lines = b"".join(filtered(p, [4] * len(p)) for p in parts if p.size)
    assert (png.decode(png_file(lines, 5, 9, interlace=1))[0] == pixels).all()


def test_large_paeth_image_decodes_quickly():
    lines = np.random.default_rng(2).integers(0, 256, (1000, 3001), dtype=np.uint8)
    lines[:, 0] = 4
    data = png_file(lines.tobytes(), 1000, 1000)
    began = time.process_time()
    png.decode(data)
    assert time.process_time() - began < 3


@pytest.mark.parametrize("header", [b"short", struct.pack(">IIBBBBB", 1 << 30, 1 << 30, 8, 2, 0, 0, 0)])
def test_malformed_png_header_is_reported(header):
    with pytest.raises(png.PngError):
        png.decode(png_file(b"\0\0\0\0", 1, 1, header=header))


def test_only_one_carriage_return_is_removed(spark):
    lines = spark.createDataFrame([(1, "f", 1, "p a.png positive s\r"), (2, "f", 2, "p a.png positive s\r\r")],
                                  "line_id bigint, list_file string, line_no int, line string")
    assert [r.source for r in parse_manifest_lines(lines).orderBy("line_id").collect()] == ["s", "s\r"]


def test_run_names_that_look_like_numbers_stay_text(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    at = datetime.datetime(2024, 1, 1)
    rows = [(1, "007", "best", 1, 0, None, at), (2, "12", "best", 1, 1, None, at)]
    predictions.upsert_into(spark, table, spark.createDataFrame([], predictions.PREDICTION_SCHEMA), "first")
    for name in ("a", "b", "b"):
        predictions.upsert_into(spark, table, spark.createDataFrame(rows, predictions.PREDICTION_SCHEMA), name)
    assert sorted(r.run for r in predictions.read_latest(spark, table).collect()) == ["007", "12"]


def test_any_number_of_linear_heads(spark):
    heads = [(f"m{i}", k, [float(k), 0.0], 0.001 * i * (1 - k)) for i in range(6000) for k in (0, 1)]
    weights = spark.createDataFrame(heads, "model string, class_index int, weights array<double>, bias double")
    rows = spark.createDataFrame([(1, [3.0, 9.0])], "scan_id bigint, embedding array<double>")
    got = models.score_many(rows, weights)
    assert got.count() == 6000 and got.where("y_pred = 1").count() == 3000


def test_scoring_with_a_model_of_the_user(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0, 0.0]), (2, None), (3, [5.0, 5.0, 1.0])],
                                 "scan_id bigint, embedding array<double>")
    got = models.score_with(rows, lambda: lambda x: x * [1, 1, 10]).orderBy("scan_id").collect()
    assert [r.y_pred for r in got] == [1, None, 2] and got[0].scores == [1.0, 2.0, 0.0]


def test_finished_training_stays_as_it_is(spark):
    data = spark.createDataFrame([([float(i % 2), 1.0], i % 2, i < 30) for i in range(40)],
                                 "x array<double>, y int, train boolean")
    done = models.train_softmax(data, 3, 0.5, None, dim=2)
    weights = [list(w) for w in done.weights]
    part = models.train_softmax(data, 2, 0.5, None, dim=2)
    assert models.train_softmax(data, 3, 0.5, None, dim=2, state=done).weights == weights
    assert np.allclose(models.train_softmax(data, 3, 0.5, None, dim=2, state=part).weights, weights)
