"""Corpus jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm import alignment, bpe, embeddings, fingerprints, jaccard, language, licenses, packing, phrase_index, repeats, token_files
from moodline.llm.tables import read_table
from moodline.llm.tokens import tokenizer_file
from moodline.session import shared_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_ID = 2


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in documents, to know under which terms a text came."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, and digests of ids and decoded text to compare corpora by."""
    return bpe.token_digests(read_table(spark, tables_dir, "documents"), tokenizer_file(WORD_TOKENIZER))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token files, read them back and list where each document stands."""
    folder = shared_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer_file(BYTE_TOKENIZER), END_ID)
    return token_files.read_token_files(spark, folder)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of all documents; a third is held out from learning, to measure accuracy."""
    return language.identify_held_out(read_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, to see how likeness falls with edits."""
    return fingerprints.compare_edited(read_table(spark, tables_dir, "documents"))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document an earlier one already has, and a digest of those that stay, joined by single spaces."""
    kept = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    words = F.trim(F.regexp_replace("text", r"\s+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode(words, "UTF-8"), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return jaccard.near_duplicates(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(BYTE_TOKENIZER), END_ID)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicate embedding vectors that each vector belongs to."""
    return embeddings.near_vectors(read_table(spark, tables_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in test texts, and which: such documents would spoil a model's test results."""
    leaks = phrase_index.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return leaks.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers go together in every document, to carry embeddings over from one vocabulary to the other."""
    documents = read_table(spark, tables_dir, "documents")
    return alignment.align_tokens(documents, tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER))
