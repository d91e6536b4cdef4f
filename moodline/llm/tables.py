"""Reading corpus tables and writing intermediate ones to shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from moodline.session import shared_dir, ship_library

# Shuffle files go with their query, and Python workers get few texts at a time: both they and the JVM hold each batch
# whole, beside the one before.
LEAN = {
    "spark.sql.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` below ``tables_dir``; workers get this package, which the steps on it run."""
    ship_library(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@contextmanager
def lean(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside take less memory and disk."""
    before = {name: spark.conf.get(name) for name in LEAN}
    for name, value in LEAN.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` to ``path``, by default a new folder below the shared checkpoint folder, and read it back.

    The written table cuts the lineage, so a lost executor costs a reread
    instead of a recomputation, and the shuffle files behind it are freed as
    soon as the table is complete.
    """
    spark = df.sparkSession
    path = path or shared_dir(spark, name)
    with lean(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one job, which go as soon as the job no longer reads them."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.paths: dict[str, list[str]] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as :func:`materialize` does and remember its folder."""
        written = materialize(df, name, path := shared_dir(self.spark, name))
        self.paths.setdefault(name, []).append(path)
        return written

    def drop(self, *names: str, keep_last: bool = False) -> None:
        """Delete the tables written under ``names``; ``keep_last`` spares the newest of each."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for name in names:
            written = self.paths.pop(name, [])
            if keep_last:
                self.paths[name] = written[-1:]
                written = written[:-1]
            for path in map(hadoop, written):
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
