"""Image jobs over the file listing table (``scan_files``): decoding,
auditing, transforms and histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thorax.operators import catalogue as K
from thorax.operators import images as I
from thorax.sources import images as SI
from thorax.tables import read_table


IMAGE_BATCH_BYTES = 64 << 20


def image_session(spark: SparkSession) -> SparkSession:
    """Cap batches for wide image rows (unless already lower), and compress Parquet
    files with Zstandard instead of Spark's default.

    A 320 x 320 RGB image is 300 KB and a raw radiograph several MB, so the
    default 4,096-row Parquet reader batch and 10,000-row Arrow batch would
    hold gigabytes. Arrow input batches are capped by bytes and rows (rows
    too, because transforms enlarge small inputs), reader batches by rows.
    Images are stored pixel by pixel, which Zstandard packs into about two
    thirds of the default's space. These are session settings: later jobs in
    the same session keep them.
    """
    caps = (("spark.sql.execution.arrow.maxRecordsPerBatch", "10000", SI.IMAGE_BATCH_ROWS),
            ("spark.sql.parquet.columnarReaderBatchSize", "4096", SI.IMAGE_BATCH_ROWS),
            ("spark.sql.execution.arrow.maxBytesPerBatch", str(2 ** 31 - 1), IMAGE_BATCH_BYTES))
    for key, default, cap in caps:
        if int(spark.conf.get(key, default)) > cap:
            spark.conf.set(key, str(cap))
    if spark.conf.get("spark.sql.parquet.compression.codec", "snappy") == "snappy":
        spark.conf.set("spark.sql.parquet.compression.codec", "zstd")
    return spark


def spread_for_cpu(df: DataFrame, per_core: int = 2, scan: DataFrame | None = None) -> DataFrame:
    """Decoding and transforms are CPU-bound per row. A scan of few large
    files yields fewer tasks than cores; then rows are spread round-robin
    (one shuffle of the bytes). A table of many files already has enough
    splits and is left as it is. For rows that come out of a join, ``scan`` is the
    table they are read from: counting the partitions of a join would run it."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (df if scan is None else scan).rdd.getNumPartitions() < cores:
        return df.repartition(cores * per_core)
    return df


def _files(spark: SparkSession, root: str) -> DataFrame:
    return spread_for_cpu(read_table(image_session(spark), root, "scan_files"))


def _images(spark: SparkSession, root: str) -> DataFrame:
    return SI.readable_images(_files(spark, root))


def read_images(spark: SparkSession, root: str) -> DataFrame:
    """Readable PNG files decoded to RGB."""
    return SI.read_images(_files(spark, root))[0]


def read_images_rejected(spark: SparkSession, root: str) -> DataFrame:
    """PNG-named files that do not decode, with the reason."""
    return SI.read_images(_files(spark, root))[1]


def catalogue_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file and listed name classified as matched, unreadable, missing or unlisted."""
    probed = SI.probe_files(_files(spark, root).select("file_id", "path", "content"), ("path",))
    return K.catalogue_files(read_table(spark, root, "scans"), probed)


def image_dimension_profile(spark: SparkSession, root: str) -> DataFrame:
    """Image counts, sizes, orientation and bytes per source and colour kind."""
    probed = SI.probe_files(_files(spark, root).select("path", "length", "content"), ("path", "length"))
    return K.image_dimension_profile(read_table(spark, root, "scans"), probed)


def dilate_images(spark: SparkSession, root: str, iterations: int = 1) -> DataFrame:
    """Grey dilation of each image with a 5 x 5 square."""
    return I.dilate_images(_images(spark, root), iterations)


def erode_images(spark: SparkSession, root: str, iterations: int = 1) -> DataFrame:
    """Grey erosion of each image with a 5 x 5 square."""
    return I.erode_images(_images(spark, root), iterations)


def morphology_channels(spark: SparkSession, root: str, iterations: int = 5) -> DataFrame:
    """Three-channel images built from the eroded, dilated and original image."""
    return I.morphology_channels(_images(spark, root), iterations)


def fit_images(spark: SparkSession, root: str, short: int = 320, swap_axes: bool = False) -> DataFrame:
    """Each image resized so its short side is S, aspect kept unless ``swap_axes``
    exchanges the new height and width."""
    out = I.fit_images(_images(spark, root), short, swap_axes=swap_axes)
    return out.select("file_id", F.col("image.height").alias("height"), F.col("image.width").alias("width"), "image")


def center_crop(spark: SparkSession, root: str, size: int = 320, mode: str = "prepare") -> DataFrame:
    """The central square of each image, zero-padded when the image is smaller."""
    return I.center_crop(_images(spark, root), size, mode)


def resize_images(spark: SparkSession, root: str, height: int = 224, width: int = 224) -> DataFrame:
    """Each image resized to a fixed height and width."""
    out = I.resize_images(_images(spark, root), height, width)
    return out.select("file_id", F.col("image.height").alias("height"), F.col("image.width").alias("width"), "image")


def flip_images(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Each image mirrored left to right with probability one half (seeded)."""
    return I.flip_images(_images(spark, root), seed).select("file_id", "flipped", "image")


def rotate_images(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Each image rotated by a seeded whole-degree angle about its centre."""
    return I.rotate_images(_images(spark, root), seed).select("file_id", "angle", "image")


def zoom_images(spark: SparkSession, root: str, seed: int = 42, swap_axes: bool = False) -> DataFrame:
    """A random box of 0.8-1 times each side, resized back to the input size (with
    ``swap_axes`` to its width by its height)."""
    return I.zoom_images(_images(spark, root), seed, swap_axes=swap_axes).select("file_id", "zoom", "image")


def resized_crop(spark: SparkSession, root: str, size: int = 224, seed: int = 42) -> DataFrame:
    """A random box of 8-100 % of each image's area, resized to a square and packed as PNG."""
    return I.pack_images(I.resized_crop(_images(spark, root), size, seed)).select("file_id", "image")


def normalize_images(spark: SparkSession, root: str) -> DataFrame:
    """Channels-first float tensors, scaled and standardised per channel."""
    return I.normalize_images(_images(spark, root)).select("file_id", "tensor", "shape")


def add_noise(spark: SparkSession, root: str, probability: float = 0.5, mean: float = 0.0, std: float = 0.1,
              seed: int = 42) -> DataFrame:
    """Normalised tensors with seeded Gaussian noise added to a random half of the images."""
    return I.add_noise(_images(spark, root), probability, mean, std, seed).select("file_id", "noisy", "tensor", "shape")


def channel_histogram(spark: SparkSession, root: str) -> DataFrame:
    """A 256-bin histogram of normalised pixel values per colour channel over all images."""
    return I.channel_histogram(_images(spark, root))
