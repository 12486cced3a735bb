"""Image-table transforms: ``DataFrame -> DataFrame`` over the pixel struct.

Each transform is an Arrow UDF applying a NumPy kernel per image. Random parameters (angles, boxes, flips, noise seeds) are ordinary
columns computed from a seeded hash of the row key, so they can be
inspected, are repeatable for a seed, survive task retries and do not depend
on partitioning. Nothing shuffles: a transform is a projection.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thorax.functions import imaging, png
from thorax.functions.hashing import seeded_uniform, seeded_uniform_at
from thorax.session import ship_package
from thorax.sources.images import IMAGE_TYPE

TENSOR_TYPE = T.StructType([
    T.StructField("tensor", T.ArrayType(T.FloatType())),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
])


def image_array(results: Sequence[np.ndarray | None]) -> pa.Array:
    """Pixel structs of ``uint8[h, w, 3]`` results; null fields for None."""
    side = lambda axis: pa.array([None if r is None else r.shape[axis] for r in results], pa.int32())
    data = pa.array([None if r is None else np.ascontiguousarray(r, dtype=np.uint8).tobytes() for r in results], pa.binary())
    return pa.StructArray.from_arrays([side(0), side(1), side(2), data], IMAGE_TYPE.names)


def tensor_array(results: Sequence[np.ndarray | None]) -> pa.Array:
    """Tensors and their shapes; the values go from NumPy to Arrow as one buffer."""
    ends = np.cumsum([0] + [0 if r is None else r.size for r in results])
    starts = [None if r is None else e for r, e in zip(results, ends)]
    known = [r.ravel() for r in results if r is not None]
    values = np.concatenate(known).astype(np.float32, copy=False) if known else np.empty(0, np.float32)
    tensors = pa.ListArray.from_arrays(pa.array([*starts, ends[-1]], pa.int32()), pa.array(values))
    shapes = pa.array([None if r is None else r.shape for r in results], pa.list_(pa.int32()))
    return pa.StructArray.from_arrays([tensors, shapes], TENSOR_TYPE.names)


def image_udf(kernel: Callable[..., np.ndarray], returns: T.DataType = IMAGE_TYPE):
    """Wrap ``kernel(pixels, **params) -> array`` as an Arrow UDF over
    ``(image struct, params struct)``. A null image gives null fields."""
    build = image_array if returns is IMAGE_TYPE else tensor_array

    def run(images: pa.Array, params: pa.Array) -> pa.Array:
        height, width, data = (pc.struct_field(images, name) for name in ("height", "width", "data"))
        results = []
        for h, w, pixels, own in zip(height.to_pylist(), width.to_pylist(), data, params.to_pylist()):
            if h is None or w is None or not pixels.is_valid:
                results.append(None)
                continue
            px = np.frombuffer(pixels.as_buffer(), dtype=np.uint8).reshape(h, w, 3)
            results.append(kernel(px, **{k: v for k, v in own.items() if not k.startswith("_")}))
        return build(results)

    return F.arrow_udf(run, returns)


def _params(*cols: Column) -> Column:
    return F.struct(*cols) if cols else F.struct(F.lit(0).alias("_unused"))


def _apply(df: DataFrame, kernel, params: Sequence[Column] = (), image: str = "image",
           returns: T.DataType = IMAGE_TYPE, out: str = "image") -> DataFrame:
    ship_package(df.sparkSession)
    udf = image_udf(kernel, returns)
    return df.withColumn(out, udf(F.col(image), _params(*params)))


def pack_images(df: DataFrame, image: str = "image") -> DataFrame:
    """Replace the pixels in ``data`` by a PNG file of them, without loss.

    For images that are stored or passed on: files take about half the space that
    Parquet's own compression leaves of pixels. ``unpack_images`` turns them back."""
    ship_package(df.sparkSession)

    def pack(images: pa.Array) -> pa.Array:
        height, width, channels, data = (pc.struct_field(images, name) for name in IMAGE_TYPE.names)
        files = [png.encode(np.frombuffer(pixels.as_buffer(), np.uint8).reshape(h, w, 3)) if pixels.is_valid else None
                 for h, w, pixels in zip(height.to_pylist(), width.to_pylist(), data)]
        return pa.StructArray.from_arrays([height, width, channels, pa.array(files, pa.binary())], IMAGE_TYPE.names)

    return df.withColumn(image, F.arrow_udf(pack, IMAGE_TYPE)(F.col(image)))


def unpack_images(df: DataFrame, image: str = "image") -> DataFrame:
    """Pixel structs from images that ``pack_images`` packed."""
    ship_package(df.sparkSession)

    def unpack(images: pa.Array) -> pa.Array:
        return image_array([png.decode(data.as_py())[0] if data.is_valid else None
                            for data in pc.struct_field(images, "data")])

    return df.withColumn(image, F.arrow_udf(unpack, IMAGE_TYPE)(F.col(image)))


def dilate_images(df: DataFrame, iterations: int = 1, image: str = "image") -> DataFrame:
    """Grey dilation with a 5 x 5 square, ``iterations`` times."""
    return _apply(df, functools.partial(imaging.dilate, iterations=iterations), image=image)


def erode_images(df: DataFrame, iterations: int = 1, image: str = "image") -> DataFrame:
    """Grey erosion with a 5 x 5 square, ``iterations`` times."""
    return _apply(df, functools.partial(imaging.erode, iterations=iterations), image=image)


def morphology_channels(df: DataFrame, iterations: int = 5, image: str = "image") -> DataFrame:
    """R = eroded R, G = dilated G, B = original B."""
    return _apply(df, functools.partial(imaging.morphology_channels, iterations=iterations), image=image)


def _fit(px: np.ndarray, short: int, swap_axes: bool = False) -> np.ndarray:
    h, w = imaging.fit_size(px.shape[0], px.shape[1], short)
    return imaging.resample(px, *((w, h) if swap_axes else (h, w)))


def fit_images(df: DataFrame, short: int = 320, image: str = "image", swap_axes: bool = False) -> DataFrame:
    """Bilinear resize to short side ``short``, aspect kept (integer arithmetic).

    ``swap_axes`` exchanges the new height and width, which stretches the image: a
    400 x 800 one becomes 640 x 320. Models trained on such images need it."""
    return _apply(df, functools.partial(_fit, short=short, swap_axes=swap_axes), image=image)


def center_crop(df: DataFrame, size: int = 320, mode: str = "prepare", image: str = "image") -> DataFrame:
    """Central ``size`` square, zero-padded when the image is smaller."""
    if mode not in ("prepare", "load"):
        raise ValueError(f"unknown crop mode {mode!r}")
    return _apply(df, functools.partial(imaging.center_crop, size=size, mode=mode), image=image)


def resize_images(df: DataFrame, height: int = 224, width: int = 224, image: str = "image") -> DataFrame:
    """Fixed size regardless of aspect; box average on shrinking axes,
    bilinear on enlarging ones."""
    return _apply(df, functools.partial(_resize, height=height, width=width), image=image)


def _resize(px: np.ndarray, height: int, width: int) -> np.ndarray:
    return imaging.resample(px, height, width, smooth_shrink=True)


def _flip(px: np.ndarray, flipped: bool) -> np.ndarray:
    return px[:, ::-1] if flipped else px


def flip_images(df: DataFrame, seed: int = 42, key: str = "file_id", image: str = "image",
                probability: float = 0.5) -> DataFrame:
    """Mirror left to right when the seeded draw for the key is below
    ``probability``; ``flipped`` records the decision."""
    flipped = seeded_uniform(key, "flip", seed) < F.lit(probability)
    df = df.withColumn("flipped", flipped)
    return _apply(df, _flip, [F.col("flipped")], image=image)


def _rotate(px: np.ndarray, angle: int) -> np.ndarray:
    return imaging.rotate(px, float(angle))


def rotation_angle(key: str, seed: int, limit: int = 90) -> Column:
    """Whole degrees, trunc(U(-limit, limit))."""
    u = seeded_uniform(key, "rotate", seed)
    return ((u * 2 - 1) * F.lit(limit)).cast("int")


def rotate_images(df: DataFrame, seed: int = 42, key: str = "file_id", limit: int = 90,
                  image: str = "image") -> DataFrame:
    """Rotate by a seeded whole-degree angle in (-limit, limit) about the
    centre; same canvas, black fill. ``angle`` records it."""
    df = df.withColumn("angle", rotation_angle(key, seed, limit))
    return _apply(df, _rotate, [F.col("angle")], image=image)


def _zoom(px: np.ndarray, scale: float, fy: float, fx: float, swap_axes: bool = False) -> np.ndarray:
    h, w = px.shape[:2]
    bh, bw = max(1, int(math.floor(h * scale))), max(1, int(math.floor(w * scale)))
    top = int(math.floor(fy * (h - bh + 1))) if h > bh else 0
    left = int(math.floor(fx * (w - bw + 1))) if w > bw else 0
    return imaging.crop_resize(px, min(top, h - bh), min(left, w - bw), bh, bw, *((w, h) if swap_axes else (h, w)))


def zoom_images(df: DataFrame, seed: int = 42, key: str = "file_id", low: float = 0.8, high: float = 1.0,
                image: str = "image", swap_axes: bool = False) -> DataFrame:
    """Crop a box of ``scale`` in U(low, high) times each side at a uniform
    offset, and resize it back to the input size. A bound outside [0, 1]
    leaves the image unchanged. ``zoom`` records the scale. ``swap_axes`` resizes
    to the input's width by its height instead."""
    if not (0 <= low <= 1 and 0 <= high <= 1):
        return df.withColumn("zoom", F.lit(1.0))
    scale = F.lit(low) + (F.lit(high - low) * seeded_uniform_at(key, "zoom", seed, 0))
    df = df.withColumn("zoom", scale)
    return _apply(df, functools.partial(_zoom, swap_axes=swap_axes), [F.col("zoom").alias("scale"), seeded_uniform_at(key, "zoom", seed, 1).alias("fy"),
                              seeded_uniform_at(key, "zoom", seed, 2).alias("fx")], image=image)


def _resized_crop(px: np.ndarray, share: float, shape: float, fy: float, fx: float, size: int) -> np.ndarray:
    h, w = px.shape[:2]
    bh, bw = imaging.box_of_share(h, w, float(share), float(shape))
    top, left = int(float(fy) * (h - bh + 1)), int(float(fx) * (w - bw + 1))
    return imaging.crop_resize(px, top, left, bh, bw, size, size)


def resized_crop(df: DataFrame, size: int = 224, seed: int = 42, key: str = "file_id",
                 image: str = "image") -> DataFrame:
    """Random box of 8-100 % of the area with aspect 3/4 to 4/3, resized to
    ``size`` square. Area, aspect and place are seeded hashes of the key, so
    they are repeatable and partition-independent."""
    draws = [seeded_uniform_at(key, "resized_crop", seed, i).alias(name)
             for i, name in enumerate(("share", "shape", "fy", "fx"))]
    return _apply(df, functools.partial(_resized_crop, size=size), draws, image=image)


def normalize_images(df: DataFrame, mean=(0.5, 0.5, 0.5), std=(0.5, 0.5, 0.5), image: str = "image",
                     out: str = "tensor") -> DataFrame:
    """Channels-first float tensor ``(p / 255 - mean[c]) / std[c]`` and its
    shape ``[3, h, w]``, as columns ``tensor`` and ``shape``."""
    kernel = functools.partial(imaging.normalize, mean=tuple(mean), std=tuple(std))
    return _apply(df, kernel, image=image, returns=TENSOR_TYPE, out="__t").select(
        *[c for c in df.columns if c != image], F.col("__t.tensor").alias(out), F.col("__t.shape").alias("shape"))


def _noise(px: np.ndarray, noisy: bool, seed: int, mean: float, std: float) -> np.ndarray:
    t = imaging.normalize(px)
    if noisy:
        rng = np.random.default_rng(int(seed) & 0x7FFFFFFFFFFFFFFF)
        t = t + rng.normal(mean, std, size=t.shape).astype(np.float32)
    return t


def add_noise(df: DataFrame, probability: float = 0.5, mean: float = 0.0, std: float = 0.1, seed: int = 42,
              key: str = "file_id", image: str = "image") -> DataFrame:
    """With probability ``probability`` per image (seeded by key), add
    independent normal noise to every value of its normalised tensor,
    unclamped. ``noisy`` records the decision."""
    df = df.withColumn("noisy", seeded_uniform(key, "noise", seed) < F.lit(probability))
    draw_seed = F.xxhash64(F.col(key), F.lit(seed), F.lit("noise"))
    kernel = functools.partial(_noise, mean=mean, std=std)
    return _apply(df, kernel, [F.col("noisy"), draw_seed.alias("seed")], image=image, returns=TENSOR_TYPE,
                  out="__t").select(*[c for c in df.columns if c != image], F.col("__t.tensor").alias("tensor"),
                                    F.col("__t.shape").alias("shape"))


# Images that a model gets at once: 16 tensors of 3 x 320 x 320 take 20 MB.
MODEL_BATCH = 16


def score_images(df: DataFrame, load_model: Callable[[], Callable[[np.ndarray], np.ndarray]],
                 image: str = "image", out: str = "p1") -> DataFrame:
    """Add the probability of class 1 that any model gives each image.

    ``load_model`` is called once per task and returns a function from
    normalised tensors ``float32[n, 3, h, w]`` to n probabilities. Images of
    different sizes never meet in one call. After another transform, pixels go
    straight from one to the other in the same Python worker."""
    ship_package(df.sparkSession)
    loaded: list[Callable[[np.ndarray], np.ndarray]] = []

    def predict(images: pa.Array) -> pa.Array:
        if not loaded:
            loaded.append(load_model())
        height, width, data = (pc.struct_field(images, name) for name in ("height", "width", "data"))
        by_size: dict[tuple[int, int], list[int]] = {}
        for i, (h, w, pixels) in enumerate(zip(height.to_pylist(), width.to_pylist(), data)):
            if h is not None and w is not None and pixels.is_valid:
                by_size.setdefault((h, w), []).append(i)
        scores: list[float | None] = [None] * len(images)
        for (h, w), rows in by_size.items():
            for start in range(0, len(rows), MODEL_BATCH):
                part = rows[start:start + MODEL_BATCH]
                tensors = np.empty((len(part), 3, h, w), np.float32)
                for k, i in enumerate(part):
                    tensors[k] = imaging.normalize(np.frombuffer(data[i].as_buffer(), np.uint8).reshape(h, w, 3))
                for i, score in zip(part, np.asarray(loaded[0](tensors), dtype=float).reshape(-1).tolist()):
                    scores[i] = score
        return pa.array(scores, pa.float64())

    return df.withColumn(out, F.arrow_udf(predict, "double")(F.col(image)))


HIST_TYPE = T.StructType([T.StructField("channel", T.IntegerType()), T.StructField("bin", T.IntegerType()),
                          T.StructField("n", T.LongType())])


def _partial_histograms(batches):
    levels = np.arange(256, dtype=np.float64)
    v = 2.0 * levels / 255.0 - 1.0
    level_bin = np.minimum(255, np.floor((v + 1.0) * 128.0)).astype(np.int64)
    counts = np.zeros((3, 256), dtype=np.int64)
    for pdf in batches:
        for data in pdf["data"]:
            if data is None:
                continue
            px = np.frombuffer(data, dtype=np.uint8).reshape(-1, 3)
            for c in range(3):
                counts[c] += np.bincount(level_bin[px[:, c]], minlength=256)
    ch, b = np.nonzero(counts >= 0)
    yield pd.DataFrame({"channel": ch.astype(np.int32), "bin": b.astype(np.int32), "n": counts[ch, b]})


def channel_histogram(images: DataFrame, image: str = "image") -> DataFrame:
    """256-bin histogram of normalised values v = 2p/255 - 1 over [-1, 1]
    per channel (last bin closed), over all images. Each partition emits
    3 x 256 partial counts; the final sum shuffles only those."""
    ship_package(images.sparkSession)
    partial = images.select(F.col(f"{image}.data").alias("data")).mapInPandas(_partial_histograms, HIST_TYPE)
    return partial.groupBy("channel", "bin").agg(F.sum("n").cast("long").alias("n"))


def _preprocess(px: np.ndarray, angle: int | None, scale: float | None, fy: float, fx: float, size: int | None,
                morphology: str) -> np.ndarray:
    out = px
    if angle is not None and not pd.isna(angle):
        out = imaging.rotate(out, float(angle))
    if scale is not None and not pd.isna(scale):
        out = _zoom(out, float(scale), float(fy), float(fx))
    if morphology == "before":
        out = imaging.morphology_channels(out, 5)
    if size is not None:
        out = imaging.fit_and_crop(out, size)
    return imaging.morphology_channels(out, 1) if morphology == "after" else out


def preprocess_images(df: DataFrame, size: int | None = 320, morphology: str = "after",
                      augment: bool | Column = False, seed: int = 42, key: str = "file_id", image: str = "image") -> DataFrame:
    """The preparation chain in one Arrow pass: optional random rotation and
    zoom, then either morphology (5 iterations), aspect fit and centre crop
    (``morphology='before'``) or fit, crop and morphology (1 iteration,
    ``'after'``). With ``size=None`` images keep their size. ``augment`` may be
    a column that says which images are rotated and zoomed."""
    if morphology not in ("before", "after"):
        raise ValueError(f"unknown morphology placement {morphology!r}")
    chosen = augment if isinstance(augment, Column) else F.lit(augment)
    scale = F.lit(0.8) + F.lit(0.2) * seeded_uniform_at(key, "zoom", seed, 0)
    df = df.withColumns({"angle": F.when(chosen, rotation_angle(key, seed)), "zoom": F.when(chosen, scale)})
    kernel = functools.partial(_preprocess, size=size, morphology=morphology)
    return _apply(df, kernel, [F.col("angle"), F.col("zoom").alias("scale"),
                               seeded_uniform_at(key, "zoom", seed, 1).alias("fy"),
                               seeded_uniform_at(key, "zoom", seed, 2).alias("fx")], image=image)


def _chain(px: np.ndarray, steps) -> np.ndarray:
    for step in steps:
        px = step(px)
    return px


def apply_image_steps(df: DataFrame, steps: Sequence[Callable[[np.ndarray], np.ndarray]],
                      image: str = "image") -> DataFrame:
    """Compose user-supplied per-image steps (``uint8[h, w, 3]`` in and out)
    into one Arrow pass, like the built-in preparation chain; for example
    ``[partial(imaging.erode, iterations=2), lambda p: p[::2, ::2]]``."""
    return _apply(df, functools.partial(_chain, steps=tuple(steps)), image=image)
