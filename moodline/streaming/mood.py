"""Alerts when a stock's hourly mood leaves the range of its own past week."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.operators import insights
from moodline.plans import store
from moodline.session import checkpoint_root

KEY = ["symbol", "bucket_start"]
HOURS = "symbol string, bucket_start timestamp, total bigint, squares bigint, n_posts bigint, bucket_date date"
MOODS = (
    "symbol string, bucket_start timestamp, avg_sentiment double, n_posts bigint, usual_sentiment double, n_usual bigint, "
    "shift double, alert boolean, bucket_date date"
)
ALERTS = "symbol string, bucket_start timestamp, avg_sentiment double, usual_sentiment double, shift double, batch_id bigint"


def hourly_sums(counted: DataFrame) -> DataFrame:
    """Sums by symbol and hour of a stream of counted posts."""
    sums = counted.groupBy("symbol", F.window("created_at", "60 minutes")).agg(*insights.class_sums())
    return sums.select("symbol", F.col("window.start").alias("bucket_start"), "total", "squares", "n_posts")


def mood_sink(hours: str, moods: str, alerts: str) -> Callable:
    """``foreachBatch`` sink for :func:`hourly_sums`.

    It keeps the sums in the table ``hours`` and corrects the rows of ``moods`` in the week after a changed hour. An
    hour that departs from its week for the first time is added to ``alerts``, in the folder of its batch; a replayed
    batch writes that folder again, so every alert is published once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_root(spark)
        changed = batch.withColumn("bucket_date", F.to_date("bucket_start")).checkpoint(eager=True)
        low, high = changed.agg(F.min("bucket_date"), F.max("bucket_date")).head()
        if low is None:
            return
        sums, rows = (spark.createDataFrame([], schema).schema for schema in (HOURS, MOODS))
        store.merge_by_key(spark, store.make_folder(spark, hours), changed, KEY, "bucket_date", sums)
        week = timedelta(days=insights.USUAL_DAYS)
        near = spark.read.schema(sums).parquet(hours).where(F.col("bucket_date").between(low - week, high + week))
        near = near.join(changed.select("symbol").distinct(), "symbol", "left_semi")
        found = insights.mood_shifts(near).withColumn("bucket_date", F.to_date("bucket_start"))
        found = found.where(F.col("bucket_date") >= F.lit(low)).checkpoint(eager=True)
        store.merge_by_key(spark, store.make_folder(spark, moods), found, KEY, "bucket_date", rows)
        published = spark.read.schema(ALERTS).parquet(store.make_folder(spark, alerts)).where(F.col("batch_id") < batch_id)
        new = found.where("alert").join(published.select(*KEY), KEY, "left_anti")
        new = new.select(*KEY, "avg_sentiment", "usual_sentiment", "shift").checkpoint(eager=True)
        if not new.isEmpty():
            new.coalesce(1).write.mode("overwrite").parquet(f"{alerts}/batch_id={batch_id}")

    return lambda writer: writer.foreachBatch(write)
