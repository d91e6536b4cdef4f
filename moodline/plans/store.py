"""The result store: results keyed by ``(symbol, bucket_start)``, partitioned by date.

Parquet folders cannot merge rows in place, so an upsert reads only the date
partitions that the new rows touch (the scan is cut to the folders between the
first and last touched date), replaces the rows whose key
is among the new rows, keeps the others, cuts the lineage with a reliable
``checkpoint()`` and overwrites just those date partitions
(``partitionOverwriteMode=dynamic``). Running the same upsert twice gives the
same rows. One writer at a time is assumed; a store with native merges can
be plugged in by passing another ``writer`` to the jobs.
"""

from __future__ import annotations

import time
import zlib

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodline import schemas
from moodline.functions import times
from moodline.session import checkpoint_root

KEY = ["symbol", "bucket_start"]
PARTITION = "bucket_date"
STORED_COLUMNS = [f.name for f in schemas.STORED_SERIES.fields]
RESULT_COLUMNS = [f.name for f in schemas.RESULTS.fields]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and len(fs.listStatus(hpath)) > 0


def _exists_any(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def make_folder(spark: SparkSession, path: str) -> str:
    """``path``, made unless it exists, so that a stream can read it before anything is in it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)
    return path


def _versions(spark: SparkSession, kind: str, data_dir: str) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/moodline/{kind}/{zlib.crc32(data_dir.rstrip('/').encode()):08x}"


def new_version(spark: SparkSession, kind: str, data_dir: str) -> str:
    """A new folder for something made of the tables in ``data_dir``; later ones have greater names."""
    return f"{_versions(spark, kind, data_dir)}/{time.time_ns():020d}"


def newest_version(spark: SparkSession, kind: str, data_dir: str, mark: str) -> str | None:
    """The last folder of :func:`new_version` that holds the file ``mark``, written when it was complete."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{_versions(spark, kind, data_dir)}/*/{mark}")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    names = sorted(f.getPath().toString() for f in found or ())
    return names[-1].removesuffix("/" + mark) if names else None


def as_stored(results: DataFrame, display_zone: str = times.DISPLAY_ZONE) -> DataFrame:
    """Result rows in stored form: display wall clock ``timegen`` and the write time."""
    return results.select(
        "symbol",
        "bucket_start",
        times.instant_to_wall(F.col("bucket_start"), display_zone).alias("timegen"),
        "close",
        "avg_sentiment",
        "n_posts",
        "last_post_at",
        F.current_timestamp().alias("written_at"),
    )


def _partitioned(stored: DataFrame) -> DataFrame:
    return stored.select(*STORED_COLUMNS).withColumn(PARTITION, F.to_date("bucket_start"))


def create_store(spark: SparkSession, path: str, initial: DataFrame | None = None) -> None:
    """Create the store at ``path`` unless it holds anything, optionally seeded with stored rows; nothing is overwritten."""
    if _exists(spark, path):
        return
    rows = initial if initial is not None else spark.createDataFrame([], schemas.STORED_SERIES)
    _partitioned(rows).write.mode("append").partitionBy(PARTITION).parquet(path)


STORE_SCHEMA = T.StructType([*schemas.STORED_SERIES.fields, T.StructField(PARTITION, T.DateType())])


def _scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All stored rows, in stored form."""
    return _scan(spark, path).select(*STORED_COLUMNS)


def upsert(spark: SparkSession, path: str, results: DataFrame, display_zone: str = times.DISPLAY_ZONE) -> None:
    """Merge result rows into the store by ``(symbol, bucket_start)``; new rows replace old ones."""
    create_store(spark, path)
    checkpoint_root(spark)
    new = _partitioned(as_stored(results, display_zone)).checkpoint(eager=True)
    merge_by_key(spark, path, new, KEY, PARTITION, STORE_SCHEMA)


def on_dates_of(table: DataFrame, rows: DataFrame, partition: str) -> DataFrame:
    """Rows of a date-partitioned ``table`` on the dates of ``rows``; only folders between the first and last date are read."""
    low, high = rows.agg(F.min(partition), F.max(partition)).head()
    between = table.where(F.col(partition).between(F.lit(low), F.lit(high)))
    return between.join(rows.select(partition).distinct(), partition, "left_semi")


def merge_by_key(spark: SparkSession, path: str, new: DataFrame, key: list[str], partition: str, schema: T.StructType) -> None:
    """Replace rows of the date-partitioned table at ``path`` whose ``key`` is among ``new``; keep the rest.

    Only partitions that ``new`` touches are read and rewritten. The merged
    rows are materialized with a reliable checkpoint first, so the overwrite
    never reads the files it replaces.
    """
    checkpoint_root(spark)
    old = on_dates_of(spark.read.schema(schema).parquet(path), new, partition)
    kept = old.join(new.select(*key), key, "left_anti")
    columns = [f.name for f in schema.fields]
    merged = kept.select(*columns).unionByName(new.select(*columns)).checkpoint(eager=True)
    (
        merged.repartition(*dict.fromkeys([partition, *key]))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def correct(spark: SparkSession, path: str, changes: DataFrame) -> None:
    """Give stored rows new ``avg_sentiment, n_posts, last_post_at`` by key; those left with no posts go.

    All other columns stay as stored, and keys without a stored row are ignored. Only dates with a changed row are rewritten.
    """
    checkpoint_root(spark)
    changes = changes.withColumn(PARTITION, F.to_date("bucket_start")).checkpoint(eager=True)
    measures = ["avg_sentiment", "n_posts", "last_post_at"]
    new = changes.select(*KEY, F.struct(*measures).alias("new"))
    marked = on_dates_of(_scan(spark, path), changes, PARTITION).join(new, KEY, "left")
    touched = marked.where("new is not null").select(PARTITION).distinct()
    marked = marked.join(touched, PARTITION, "left_semi").checkpoint(eager=True)
    changed = F.col("new").isNotNull()
    kept = marked.where(~changed | (F.col("new.n_posts") > 0))
    values = {c: F.when(changed, F.col(f"new.{c}")).otherwise(F.col(c)) for c in measures}
    values["written_at"] = F.when(changed, F.current_timestamp()).otherwise(F.col("written_at"))
    rows = kept.withColumns(values).select(*STORED_COLUMNS, PARTITION)
    rows.repartition(PARTITION, *KEY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).parquet(path)
    # A date that has lost all its rows is no part of that write.
    emptied = marked.select(PARTITION).distinct().join(kept.select(PARTITION), PARTITION, "left_anti")
    for row in emptied.collect():
        spark.createDataFrame([], schemas.STORED_SERIES).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{PARTITION}={row[0]}")


def store_path(root: str, name: str = "results") -> str:
    return os.path.join(root, name) if "://" not in root else f"{root.rstrip('/')}/{name}"
