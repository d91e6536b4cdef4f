"""Landed tables for tests: DuckDB views over them, small made-up ones, row comparison."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["posts", "quote_payloads", "quote_messages", "watchlist", "lexicon", "sentiment_labels", "stored_series"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_views(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.astimezone(tz=__import__("datetime").timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    return v


def spark_rows(df) -> list[tuple]:
    """Rows as tuples of comparable values; Spark instants become naive UTC."""
    return sorted((tuple(_norm(x) for x in r) for r in df.toLocalIterator()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (a, e)
            else:
                assert x == y, (a, e)


def write_parquet_file(path: str, rows: list[dict], types: dict[str, str]) -> None:
    """Write one parquet file (not a folder) with the given column types; made-up rows for tests."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    arrow = {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "string": pa.string(),
        "boolean": pa.bool_(),
        "double": pa.float64(),
        "timestamp": pa.timestamp("us", tz="UTC"),
        "timestamp_ntz": pa.timestamp("us"),
    }
    schema = pa.schema([(name, arrow[t]) for name, t in types.items()])
    columns = {name: [r.get(name) for r in rows] for name in types}
    pq.write_table(pa.table(columns, schema=schema), path)


POSTS_TYPES = {
    "post_id": "bigint", "created_at": "timestamp", "received_at": "timestamp", "author_id": "bigint",
    "lang": "string", "is_retweet": "boolean", "text": "string",
}
LEXICON_TYPES = {"term": "string", "weight": "int", "is_negator": "boolean"}
WATCHLIST_TYPES = {
    "symbol": "string", "company": "string", "exchange": "string", "feed": "string", "market_zone": "string", "added_at": "timestamp",
}
MESSAGE_TYPES = {"key": "string", "value": "string", "topic": "string", "partition": "int", "offset": "bigint", "timestamp": "timestamp"}
PAYLOAD_TYPES = {"symbol": "string", "seq": "bigint", "fetched_at": "timestamp", "feed": "string", "interval_min": "int", "body": "string"}

# The small word list of the hand-worked cases.
TEST_LEXICON = [
    {"term": "terrible", "weight": -2, "is_negator": False},
    {"term": "bad", "weight": -1, "is_negator": False},
    {"term": "weak", "weight": -1, "is_negator": False},
    {"term": "good", "weight": 1, "is_negator": False},
    {"term": "excellent", "weight": 2, "is_negator": False},
    {"term": "not", "weight": 0, "is_negator": True},
]
