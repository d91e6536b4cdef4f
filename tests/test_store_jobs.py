"""Upsert and backfill jobs against the stored table and the flagship's statement.

The write time (written_at) is not fixed, so every other column is compared.
"""

from __future__ import annotations

from landed_tables import assert_same_rows, duck_rows, duck_views, scale_dir, spark_rows
from moodline.plans import jobs, reference_sql

COLUMNS = "symbol, bucket_start, timegen, close, avg_sentiment, n_posts, last_post_at"


def _merged_sql(range_filter: str) -> str:
    new_rows = reference_sql.SENTIMENT_PRICE_BATCH.replace(
        "SELECT * FROM results", f"SELECT * FROM results WHERE {range_filter}"
    )
    return f"""
WITH new AS ({new_rows})
SELECT symbol, bucket_start, CAST(timezone('Europe/Stockholm', bucket_start) AS TIMESTAMP) AS timegen,
       close, avg_sentiment, n_posts, last_post_at FROM new
UNION ALL
SELECT {COLUMNS} FROM stored_series s
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.symbol = s.symbol AND n.bucket_start = s.bucket_start)"""


def _job_rows(df):
    return spark_rows(df.select(*[c.strip() for c in COLUMNS.split(",")]))


def test_upsert_results_replaces_new_keys_and_keeps_the_rest(spark):
    folder = scale_dir("sf0.01")
    expected = duck_rows(duck_views(folder), _merged_sql("TRUE"))
    assert_same_rows(_job_rows(jobs.upsert_results(spark, folder)), expected)


def test_backfill_rewrites_only_the_range(spark):
    folder = scale_dir("sf0.01")
    in_range = "bucket_start >= TIMESTAMPTZ '2026-10-19 00:00:00+00' AND bucket_start < TIMESTAMPTZ '2026-10-24 00:00:00+00'"
    expected = duck_rows(duck_views(folder), _merged_sql(in_range))
    assert_same_rows(_job_rows(jobs.backfill_results(spark, folder)), expected)


def test_running_the_merge_twice_changes_nothing(spark, tmp_path):
    folder = scale_dir("sf0.01")
    target = str(tmp_path / "results")
    once = _job_rows(jobs.upsert_results(spark, folder, results_path=target))
    twice = _job_rows(jobs.upsert_results(spark, folder, results_path=target))
    assert once == twice
