"""Session settings and shared working folders.

Every job works on UTC instants, so the session time zone is pinned to UTC
before a plan is built. Jobs that write intermediate tables, checkpoints or
result stores put them under the folder that the cluster names in
``spark.checkpoint.dir``; only when that setting is absent (a laptop or a test
run) does :func:`shared_dir` use a folder below ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; bucket and zone logic assume it."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster; a local one is made only when none is set."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        # Executors share the warehouse, too.
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/moodline-checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def shared_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one run."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/moodline/{name}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "moodline", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per SparkContext.

    Steps that run Python on executors (grouped state, partition scans) call
    back into the package. The package is zipped in memory, written below the
    shared folder through Hadoop's file system API and added with
    ``addPyFile``, so workers fetch it from shared storage.
    """
    sc = spark.sparkContext
    if getattr(sc, "_moodline_shipped", False):
        return
    import io
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = shared_dir(spark, "pylib") + "/moodline.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    sc._moodline_shipped = True
