"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

TEXT_BATCH_BYTES = 4 << 20


def build_session(master: str | None = None, app_name: str = "thorax",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs expect.

    Adaptive execution re-plans joins and coalesces shuffle partitions at
    runtime from measured sizes, and splits skewed partitions in joins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def cap_text_batches(spark: SparkSession) -> None:
    """Cap the batches that Python gets of long texts (unless already lower).

    Spark's default of 10,000 rows has no bound in bytes, and every Python worker
    and the executor beside it keep room for the largest batch they saw. This is
    a session setting: later jobs in the same session keep it.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(key, str(2 ** 31 - 1))) > TEXT_BATCH_BYTES:
        spark.conf.set(key, str(TEXT_BATCH_BYTES))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (to a shared file system); it is read from
    the session. Only a local-mode session without it gets a fresh private
    folder, so that tests and one-machine runs work.
    """
    sc = spark.sparkContext
    found = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if found:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sc.setCheckpointDir(local)
    return local


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and continue from its copy in the shared folder.

    The copy outlives lost executors, and later steps do not repeat the work
    behind it. Spark deletes it with the reference when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on, as sessions of
    :func:`build_session` have it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/thorax/{job}/{uuid.uuid4().hex}"


def local_path(uri: str) -> str:
    """File-system path of a ``file:`` URI (unchanged for other paths)."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def is_local_fs(uri: str) -> bool:
    return uri.startswith("file:") or uri.startswith("/") or "://" not in uri


def ensure_local_dir(uri: str) -> None:
    if is_local_fs(uri):
        os.makedirs(local_path(uri), exist_ok=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per context).

    Operators with Python UDFs call this. The package is zipped in memory,
    stored in the shared folder under a name derived from its content, and
    added with ``addPyFile`` (the same as ``--py-files``).
    """
    import hashlib
    import io
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in sorted(os.walk(pkg_dir)):
            dirs.sort()
            if "__pycache__" in folder:
                continue
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, base))
    data = buf.getvalue()
    target = f"{shared_dir(spark)}/thorax/packages/thorax-{hashlib.md5(data).hexdigest()[:16]}.zip"
    write_small_bytes(target, data)
    sc.addPyFile(target)
    _SHIPPED.add(app)


def _filesystem(uri: str):
    import pyarrow.fs as pafs
    if is_local_fs(uri):
        return pafs.LocalFileSystem(), local_path(uri)
    return pafs.FileSystem.from_uri(uri)


def write_small_bytes(uri: str, data: bytes) -> None:
    """Atomically replace a small file written by the driver (write, then rename)."""
    fs, path = _filesystem(uri)
    parent = path.rsplit("/", 1)[0]
    fs.create_dir(parent, recursive=True)
    tmp = f"{path}.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(tmp) as f:
        f.write(data)
    fs.move(tmp, path)


def write_small_text(uri: str, text: str) -> None:
    write_small_bytes(uri, text.encode("utf-8"))


def read_small_text(uri: str) -> str | None:
    """Content of a small file, or None when it does not exist."""
    import pyarrow.fs as pafs
    fs, path = _filesystem(uri)
    if fs.get_file_info(path).type == pafs.FileType.NotFound:
        return None
    with fs.open_input_stream(path) as f:
        return f.read().decode("utf-8")
