"""Declared-schema scans refuse files that do not match."""

from __future__ import annotations

import os
import tempfile

import pytest

from landed_tables import POSTS_TYPES, write_parquet_file
from moodline.sources import tables as src


# Landed files in these tests are made up, some with deliberately wrong columns.


def test_scan_refuses_a_changed_column_type(spark):
    folder = tempfile.mkdtemp(prefix="landed-")
    types = dict(POSTS_TYPES, post_id="string")
    write_parquet_file(os.path.join(folder, "posts.parquet"), [{"post_id": "x1", "text": "hi"}], types)
    with pytest.raises(src.SchemaMismatch):
        src.scan_posts(spark, folder)


def test_scan_refuses_a_missing_column(spark):
    folder = tempfile.mkdtemp(prefix="landed-")
    types = {k: v for k, v in POSTS_TYPES.items() if k != "received_at"}
    write_parquet_file(os.path.join(folder, "posts.parquet"), [{"post_id": 1, "text": "hi"}], types)
    with pytest.raises(src.SchemaMismatch):
        src.scan_posts(spark, folder)


def test_scan_keeps_every_row_as_landed(spark):
    folder = tempfile.mkdtemp(prefix="landed-")
    rows = [{"post_id": 1, "text": " x "}, {"post_id": 1, "text": " x "}, {"post_id": 2, "text": None}]
    write_parquet_file(os.path.join(folder, "posts.parquet"), rows, POSTS_TYPES)
    got = sorted((r.post_id, r.text) for r in src.scan_posts(spark, folder).collect())
    assert got == [(1, " x "), (1, " x "), (2, None)]
