"""Session helpers: where jobs put intermediate and output data.

Jobs that write (outputs, containers, upserted tables, stream checkpoints)
default to folders under the session's ``spark.checkpoint.dir``. On a
cluster that setting names a shared, fault-tolerant folder, so anything
written there survives the loss of an executor.
"""

from __future__ import annotations

import posixpath
import uuid
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails when there is none.

    That is ``spark.checkpoint.dir`` as configured, or else the folder given
    to ``SparkContext.setCheckpointDir``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for their outputs "
            "and checkpoints; set it when building the session"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under ``<spark.checkpoint.dir>/recordflow``."""
    return posixpath.join(checkpoint_root(spark), "recordflow", *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under ``work_path`` (a random last component)."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def full_path(path: str) -> str:
    """``path`` with scheme and host spelled out; missing ones are those of the session's default file system."""
    parts = urlsplit(path, allow_fragments=False)
    spark = SparkSession.getActiveSession()
    default = urlsplit(spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") if spark else "file:///")
    scheme = parts.scheme or default.scheme
    host = parts.netloc or (default.netloc if scheme == default.scheme else "")
    return f"{scheme}://{host}{posixpath.normpath(parts.path or '/')}"


def table_path(root: str, name: str) -> str:
    """The Parquet file or folder of table ``name`` in folder ``root``."""
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


def dataset_key(root: str) -> str:
    """A short stable name for an input folder, to keep per-dataset state apart."""
    import hashlib

    return hashlib.sha1(posixpath.normpath(root).encode("utf-8")).hexdigest()[:12]
