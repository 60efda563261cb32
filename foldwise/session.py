"""Session helpers: where jobs keep their written tables and checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or write intermediate tables put them under this
    folder, so every executor sees them. The setting must be present; tests set
    it on their own session when it is missing.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; name a shared folder for checkpoints and written tables"
        )
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/foldwise/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, *keys: str) -> str:
    """A stable folder for ``job`` and ``keys`` under the checkpoint root.

    Reruns with the same keys land in the same folder and overwrite it, so a
    rerun replaces its output instead of appending to it.
    """
    import hashlib

    digest = hashlib.md5("\x1f".join(keys).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/foldwise/{job}/{digest}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark context).

    Jobs with pandas functions run package code in Python workers. When the
    package is not installed on every node, a zip of it is written under the
    checkpoint root and added with ``addPyFile``.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.join("foldwise", os.path.relpath(full, pkg_dir)))
    target = job_dir(spark, "package", app) + "/foldwise.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    out.write(bytearray(buf.getvalue()))
    out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
