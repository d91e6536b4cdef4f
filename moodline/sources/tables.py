"""Declared-schema scans of the landed tables.

Each scan states its schema instead of inferring one. Before reading, the
footer schema of the files is compared with the declaration, and files that
lack a declared column or carry it with another type are refused, so a
producer that changes its output fails loudly rather than feeding nulls into
every job downstream. Only the footer is read for that check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from moodline import schemas
from moodline.session import use_utc


class SchemaMismatch(ValueError):
    """Landed files do not carry the declared columns and types."""


def _same_type(declared: T.DataType, found: T.DataType) -> bool:
    if declared == found:
        return True
    # Parquet writers differ on whether an instant carries a zone adjustment.
    instants = (T.TimestampType, T.TimestampNTZType)
    return isinstance(declared, T.TimestampNTZType) and isinstance(found, instants)


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise :class:`SchemaMismatch` unless every declared field is present with its type."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif not _same_type(field.dataType, by_name[field.name]):
            problems.append(
                f"column {field.name} is {by_name[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read files at ``path`` with a declared schema, refusing mismatching files."""
    use_utc(spark)
    if fmt == "parquet":
        check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.format(fmt).schema(schema).load(path)


# Dealing out this much costs less than reading it on one core.
SPREAD_BYTES = 256 << 20


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when its files give fewer splits than the cluster has slots.

    Parquet splits at row groups, so a small landing written as one row group
    is read by a single task and everything up to the first shuffle (text
    scoring, JSON parsing) would run on one core. Only files of up to
    ``SPREAD_BYTES`` together are dealt out; the rows are the same either way.
    """
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism) if size <= SPREAD_BYTES else df


# A task that works long on each row gets about this much.
SHARE_BYTES = 16 << 20
# Spark gives sizes beyond this where it knows none.
UNKNOWN_BYTES = 1 << 50


def share_out(df: DataFrame) -> DataFrame:
    """Deal out a large table for a step that takes far longer than reading it.

    One task reads a whole row group, however large, so its time would grow with
    the table. Tables of up to ``SPREAD_BYTES`` are left to :func:`spread`, those of
    unknown size stay as they are.
    """
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return df.repartition(-(-size // SHARE_BYTES)) if SPREAD_BYTES < size < UNKNOWN_BYTES else df


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed posts, every row as landed (repeats, nulls and blank text included)."""
    return spread(read_declared(spark, table_path(data_dir, "posts"), schemas.POSTS))


def scan_quote_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed quote API responses; ``body`` stays raw text."""
    return spread(read_declared(spark, table_path(data_dir, "quote_payloads"), schemas.QUOTE_PAYLOADS))


def scan_quote_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quote message topic as landed: key and value text, partition, offset, broker time."""
    return read_declared(spark, table_path(data_dir, "quote_messages"), schemas.QUOTE_MESSAGES)


def scan_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "watchlist"), schemas.WATCHLIST)


def scan_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "lexicon"), schemas.LEXICON)


def scan_sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "sentiment_labels"), schemas.SENTIMENT_LABELS)


def scan_stored_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "stored_series"), schemas.STORED_SERIES)
