"""Small helpers around the caller's SparkSession.

The caller owns the session. The library only reads its settings: the shared
checkpoint folder (``spark.checkpoint.dir``) for anything that must survive an
executor or driver restart, and the default parallelism for partition sizing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, sink tables and saved models are written under it.
    It must be storage every node can reach; the library never falls back to a
    machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all nodes"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tabloom/{kind}/{uuid.uuid4().hex}"


def stable_path(spark: SparkSession, kind: str, *parts: str) -> str:
    """A path under the checkpoint folder that is the same for the same inputs.

    Streaming jobs keep their checkpoint and sink here, so running the job again
    over the same source resumes where it stopped instead of starting over.
    """
    digest = uuid.uuid5(uuid.NAMESPACE_URL, "|".join(parts)).hex
    return f"{checkpoint_root(spark)}/tabloom/{kind}/{digest}"


def default_parallelism(spark: SparkSession, fallback: int = 4) -> int:
    """Cores Spark schedules on by default, or ``fallback`` if unknown."""
    try:
        cores = int(spark.sparkContext.defaultParallelism)
    except Exception:
        return fallback
    return cores if cores > 0 else fallback


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a path this library created in the same run (through Hadoop's FS API)."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists (any Hadoop-supported file system)."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is a directory."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def source_fingerprint(spark: SparkSession, path: str) -> str:
    """Size, file count and modification time of a file or folder.

    Results derived from a source and stored for reuse are keyed by this, so a
    changed source is never served a stale result.
    """
    fs, hpath = _fs_path(spark, path)
    status = fs.getFileStatus(hpath)
    summary = fs.getContentSummary(hpath)
    return f"{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}"


def publish(spark: SparkSession, staged: str, path: str) -> bool:
    """Move a fully written ``staged`` folder to ``path`` in one rename.

    Readers see either nothing or the whole folder. Returns False (leaving
    ``staged`` in place) when ``path`` already exists, e.g. because another
    job published the same result first.
    """
    fs, target = _fs_path(spark, path)
    _, source = _fs_path(spark, staged)
    fs.mkdirs(target.getParent())
    if fs.exists(target):
        return False
    return bool(fs.rename(source, target))
