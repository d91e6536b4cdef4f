"""The quote message sink and source: a folder of keyed messages, or a Kafka topic.

Messages are ``(key, value, seq)`` rows. The folder form writes them
clustered by key and sorted by ``seq`` inside each file; readers that need
order sort by ``seq``. The Kafka form writes ``key`` and ``value`` to a topic
and needs the Kafka connector on the class path.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGES = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType()), T.StructField("seq", T.LongType())]
)


def write_messages(produced: DataFrame, path: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Publish ``(key, value, seq)`` rows keyed by symbol.

    A folder is read back and compared with what was sent; a difference is an error.
    """
    rows = produced.select("key", "value", "seq")
    if fmt == "kafka":
        rows.select("key", "value").write.format("kafka").options(**(options or {})).save()
        return
    # Range partitioning on (key, seq) keeps a key's messages contiguous and in
    # seq order across files while splitting a busy key over several tasks.
    ordered = rows.repartitionByRange("key", "seq").sortWithinPartitions("key", "seq")
    digest = F.count("*").alias("n"), F.sum(F.xxhash64("key", "value", "seq").cast("decimal(38,0)")).alias("hashes")
    sent = Observation()
    ordered.observe(sent, *digest).write.format(fmt).save(path)
    landed = read_messages(produced.sparkSession, path, fmt).agg(*digest).head().asDict()
    if sent.get != landed:
        raise RuntimeError(f"messages in {path} are not those that were sent: {landed}, sent {sent.get}")


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).schema(MESSAGES).load(path)


def read_topic(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Read a Kafka topic from its earliest offset as the quote message table's columns."""
    raw = spark.read.format("kafka").options(**{"startingOffsets": "earliest", **options}).load()
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


class Topic(NamedTuple):
    """Where streams publish and read messages: a folder of files, or a topic of a message broker.

    ``options`` go to Spark's reader and writer of ``fmt``: ``path`` for files; for ``kafka``
    the servers, ``topic`` to write to and ``subscribe`` to read from.
    """

    fmt: str
    options: dict[str, str]

    @classmethod
    def folder(cls, path: str, fmt: str = "parquet") -> Topic:
        return cls(fmt, {"path": path})

    def sink(self, writer):
        """Publish a stream of ``(key, value, seq)``. Files of a batch count once, also when the batch is repeated.

        A broker may get a repeated batch twice; readers keep one quote for each symbol and time.
        """
        return writer.format(self.fmt).options(**self.options)

    def stream(self, spark: SparkSession) -> DataFrame:
        """The topic as a stream with the columns of the quote message table; in files, ``seq`` is the offset."""
        if self.fmt == "kafka":
            raw = spark.readStream.format("kafka").options(**{"startingOffsets": "earliest", **self.options}).load()
            text = {c: F.col(c).cast("string") for c in ("key", "value")}
            return raw.withColumns(text).select("key", "value", "topic", "partition", "offset", "timestamp")
        files = spark.readStream.format(self.fmt).schema(MESSAGES).options(**self.options).load()
        own = F.lit(self.options["path"]).alias("topic"), F.lit(0).alias("partition"), F.col("seq").alias("offset")
        return files.select("key", "value", *own, F.lit(None).cast("timestamp").alias("timestamp"))
