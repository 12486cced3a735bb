"""Image geometry worked out by hand, tensors, and scoring with a model of one's own."""

import os

import numpy as np
import pytest

from thorax.operators import images as I
from thorax.plans import models
from thorax.sources.images import IMAGE_TYPE


@pytest.fixture(scope="module")
def pictures(spark):
    """A made-up 2 x 4 image of levels 0 to 70 in all channels, and a missing one."""
    px = np.repeat(np.arange(0, 80, 10, dtype=np.uint8).reshape(2, 4, 1), 3, axis=2)
    return spark.createDataFrame([(1, (2, 4, 3, bytearray(px.tobytes()))), (2, None)],
                                 f"file_id bigint, image {IMAGE_TYPE.simpleString()}")


def levels(df):
    image = {r["file_id"]: r["image"] for r in df.collect()}[1]
    return np.frombuffer(image["data"], np.uint8).reshape(image["height"], image["width"], 3)[:, :, 0].tolist()


def test_fractional_resize(pictures):
    # Enlarged: centres at 0, 0.7, 1.5, 2.3 and 3 columns. Shrunk: averages over 1 1/3 columns.
    assert levels(I.resize_images(pictures, 2, 5)) == [[0, 7, 15, 23, 30], [40, 47, 55, 63, 70]]
    assert np.allclose(levels(I.resize_images(pictures, 2, 3)), [[2.5, 15, 27.5], [42.5, 55, 67.5]], atol=0.51)


def test_swapped_axes_exchange_height_and_width(pictures):
    assert np.shape(levels(I.fit_images(pictures, 4))) == (4, 8)
    assert np.shape(levels(I.fit_images(pictures, 4, swap_axes=True))) == (8, 4)
    assert levels(I.fit_images(pictures, 2)) == [[0, 10, 20, 30], [40, 50, 60, 70]]
    assert np.shape(levels(I.zoom_images(pictures))) == (2, 4)
    assert np.shape(levels(I.zoom_images(pictures, swap_axes=True))) == (4, 2)


def test_tensors_hold_channels_first_and_missing_images_stay(pictures):
    rows = {r.file_id: r for r in I.normalize_images(pictures).collect()}
    want = np.tile(np.arange(0, 80, 10) / 127.5 - 1, 3)
    assert rows[1].shape == [3, 2, 4] and np.allclose(rows[1].tensor, want, atol=1e-6)
    assert rows[2].tensor is None and rows[2].shape is None


def test_scores_of_a_model_of_ones_own(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    first_value = lambda: lambda x: np.stack([1 - (x[:, 0] > 0), x[:, 0] > 0], axis=1)
    rows = models.score_table(spark, root, load_model=first_value).collect()
    assert len(rows) == models.score_table(spark, root).count()
    assert all(r.scores == [1 - r.y_pred, r.y_pred] and r.p == 1 for r in rows)
    wanted = {r.scan_id: r.y_pred for r in rows}
    found = models.evaluate_datasets_predictions(spark, root, load_models={"sign": first_value}).collect()
    assert found and all(r.model == "sign" and r.y_pred == wanted[r.scan_id] == r.p1 for r in found)
    assert {r.model for r in models.evaluate_datasets(spark, root, load_models={"sign": first_value}).collect()} == {"sign"}
