"""Spark session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC time, adaptive execution (coalescing and
# skew-join splitting), Arrow for the few vectorised Python functions.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Only applies when this process launches the JVM (local runs).
LOCAL_DRIVER_MEMORY = "12g"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "chainsift") -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master.startswith("local"):
        builder = builder.config("spark.driver.memory", LOCAL_DRIVER_MEMORY)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_conf(spark)
    return spark


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers (like ``--py-files``).

    The vectorised functions (base58, wide integers) run in Python workers,
    which import them from this package.  In a local session the package is
    zipped once per application and registered with ``addPyFile``; on a
    cluster it is installed on the executors (or passed with ``--py-files``)
    like any other dependency, and nothing is shipped from here.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="chainsift-pkg-")
    archive = os.path.join(out_dir, "chainsift.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    rel = os.path.relpath(full, os.path.dirname(package_dir))
                    zf.write(full, rel)
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def apply_conf(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on (UTC above all) and make
    the package available to Python workers."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ship_package(spark)


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables: the cluster's checkpoint folder.

    The checkpoint folder named by ``spark.checkpoint.dir`` (or set with
    ``setCheckpointDir``) is shared by all executors, so tables and lineage
    cuts written there survive the loss of any executor.  Only when the
    session names none (a local run) is a fresh folder created and
    registered as the checkpoint folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not spark.sparkContext.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a shared folder: tables and lineage cuts are written there"
                )
            current = tempfile.mkdtemp(prefix="chainsift-")
        spark.sparkContext.setCheckpointDir(current)
        current = spark.sparkContext.getCheckpointDir() or current
    return current


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared work root for one run."""
    root = work_root(spark)
    return os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a frame
    that reads it back: the lineage is cut (later plans stay small) and the
    data survives the loss of any executor.  An eager reliable checkpoint
    computes and writes the frame in one job."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
