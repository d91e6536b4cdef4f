"""From raw documents to packed training sequences, one written table after another.

``STAGES`` lists the steps. Each takes ``(spark, docs, tables_dir)`` and works on
all documents that the step before it kept; all but the last return the columns
of ``documents``. ``doc_id`` identifies a document: rows that repeat an id share
its fate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm import jaccard, language, packing, repeats
from moodline.llm.queries import BYTE_TOKENIZER, END_ID
from moodline.llm.tables import materialize, read_table
from moodline.llm.tokens import tokenizer_file
from moodline.session import ship_library

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def label_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the predicted language into ``lang``; documents without any letter go.

    Where no document has a label to learn from, all keep the ``lang`` that they have.
    """
    ship_library(spark)
    found = language.identify(docs, language.train_on_documents(docs), keep=COLUMNS)
    known = F.col("lang_pred") != language.UNDETERMINED
    found = found.where(known | F.col("text").rlike(r"\p{L}"))
    return found.withColumn("lang", F.when(known, F.col("lang_pred")).otherwise(F.col("lang"))).select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    ship_library(spark)
    kept = jaccard.near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.select(*COLUMNS).join(kept, "doc_id", "left_semi")


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    ship_library(spark)
    cut = repeats.remove_repeats(docs, keep=("doc_id", "lang", "source")).where("n_words > n_removed")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document in sequences of 1024 tokens."""
    ship_library(spark)
    return packing.pack_documents(docs, tokenizer_file(BYTE_TOKENIZER), END_ID)


STAGES = [
    ("language", label_language),
    ("near_duplicates", keep_one_of_each_group),
    ("repeats", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
