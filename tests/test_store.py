"""The result store: keyed upserts into date partitions."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from moodline.plans import store

UTC = dt.timezone.utc
RESULTS = "symbol string, bucket_start timestamp, close double, avg_sentiment double, n_posts bigint, last_post_at timestamp"


def _rows(spark, items):
    """Made-up result rows."""
    return spark.createDataFrame(
        [(s, t, c, a, n, t) for s, t, c, a, n in items], RESULTS
    )


def test_upsert_replaces_keys_and_is_repeatable(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "results")
    d1 = dt.datetime(2026, 10, 12, 14, tzinfo=UTC)
    d2 = dt.datetime(2026, 10, 13, 14, tzinfo=UTC)
    store.upsert(spark, path, _rows(spark, [("A", d1, 1.0, 2.0, 3), ("B", d2, 1.0, 2.0, 3)]))
    new_b = _rows(spark, [("B", d2, 9.0, 4.0, 7)])
    store.upsert(spark, path, new_b)
    store.upsert(spark, path, new_b)
    got = sorted((r.symbol, r.close, r.n_posts) for r in store.read_store(spark, path).collect())
    assert got == [("A", 1.0, 3), ("B", 9.0, 7)]
    assert sorted(p for p in os.listdir(path) if p.startswith("bucket_date=")) == ["bucket_date=2026-10-12", "bucket_date=2026-10-13"]


def test_upsert_leaves_untouched_dates_alone(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "results")
    d1 = dt.datetime(2026, 10, 12, 14, tzinfo=UTC)
    d2 = dt.datetime(2026, 10, 13, 14, tzinfo=UTC)
    store.upsert(spark, path, _rows(spark, [("A", d1, 1.0, 2.0, 3)]))
    before = sorted(os.listdir(os.path.join(path, "bucket_date=2026-10-12")))
    store.upsert(spark, path, _rows(spark, [("A", d2, 5.0, 2.0, 3)]))
    assert sorted(os.listdir(os.path.join(path, "bucket_date=2026-10-12"))) == before
    assert store.read_store(spark, path).count() == 2


def test_store_without_success_file_keeps_its_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "results")
    days = [dt.datetime(2026, 10, d, 14, tzinfo=UTC) for d in (12, 13, 14)]
    for day in days:
        store.upsert(spark, path, _rows(spark, [("A", day, 1.0, 2.0, 3)]))
        if os.path.exists(os.path.join(path, "_SUCCESS")):
            os.remove(os.path.join(path, "_SUCCESS"))
    assert store.read_store(spark, path).count() == 3


def test_upsert_reads_only_folders_near_the_new_dates(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "results")
    day = dt.datetime(2026, 10, 12, 14, tzinfo=UTC)
    store.upsert(spark, path, _rows(spark, [("A", day, 1.0, 2.0, 3)]))
    stored = spark.read.schema(store.STORE_SCHEMA).parquet(path)
    touched = spark.createDataFrame([(day.date(),)], "bucket_date date")
    plan = store.on_dates_of(stored, touched, "bucket_date")._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters") :].split("]")[0]
    assert ">=" in filters and "<=" in filters
