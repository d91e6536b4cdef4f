"""Every job with a reference statement returns exactly the statement's rows.

Batch jobs run on the sf0.01 tables and on the small odd tables (nulls,
repeated rows, repeated keys, copies of a post that miss fields); streaming
jobs run on sf0.01 read as one backlog.
"""

from __future__ import annotations

import pytest

from landed_tables import assert_same_rows, duck_rows, duck_views, scale_dir, spark_rows
from moodline.plans import jobs, reference_sql

QUERIES = sorted(reference_sql.BY_QUERY)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request):
    folder = scale_dir(request.param)
    return folder, duck_views(folder)


@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_reference(spark, dataset, name):
    folder, con = dataset
    expected = duck_rows(con, reference_sql.BY_QUERY[name])
    actual = spark_rows(getattr(jobs, name)(spark, folder))
    assert_same_rows(actual, expected)
