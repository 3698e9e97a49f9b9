"""Session settings every job relies on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings the jobs need: UTC for every clock value, error-log maps keep the
# last of repeated keys (as JSON readers do) instead of failing the task.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for pandas UDFs) on a local master.

    On a local master the workers start from the driver's machine, so the
    package is zipped once per application and added with ``addPyFile``.  A
    cluster gets the package the usual way, with ``spark-submit --py-files``
    or an installed wheel, and nothing is written here.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="riparo-pkg-"), "riparo.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(app)


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session.

    Also points ``checkpoint()`` at the shared folder the session names in
    ``spark.checkpoint.dir`` (a fresh temporary one on a local master only).
    """
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    ship_package(spark)
    checkpoint_dir(spark, required=False)
    return spark


def checkpoint_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder set, a fresh temporary folder is used so
    that tests and single-machine runs work; a cluster must name a shared one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            if not required:
                return None
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="riparo-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for job outputs that have no path given."""
    base = checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "riparo-out", *parts])


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared folder."""
    return work_dir(spark, name, uuid.uuid4().hex)


def file_system(spark: SparkSession, path: str):
    """``path`` and the file system it names, whatever its scheme."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = file_system(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
