"""The trained sentiment model: held-out accuracy, saved-model reuse, determinism."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from landed_tables import scale_dir
from moodline.operators import model
from moodline.plans import jobs
from moodline.sources import tables as src

CUTOFF = "2026-10-26 00:00:00"


@pytest.fixture(scope="module")
def trained(spark):
    folder = scale_dir("sf0.1")
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "model")
    return folder, model.train(src.scan_posts(spark, folder), src.scan_sentiment_labels(spark, folder), CUTOFF, path)


def test_held_out_accuracy_beats_majority(trained):
    _, t = trained
    assert t.n_test > 1000 and t.n_train > 1000
    assert t.test_accuracy >= 0.40
    assert t.test_accuracy >= t.majority_share + 0.10


def test_held_out_accuracy_with_few_labels(spark):
    folder = scale_dir("sf0.01")
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "model")
    t = model.train(src.scan_posts(spark, folder), src.scan_sentiment_labels(spark, folder), CUTOFF, path)
    assert t.test_accuracy >= 0.40
    assert t.test_accuracy >= t.majority_share + 0.10


def test_saved_model_gives_the_same_classes(spark, trained):
    folder, t = trained
    posts = src.scan_posts(spark, folder)
    in_memory = model.classify(t.model, posts).withColumnRenamed("class", "a")
    loaded = model.classify(model.load(t.path), posts).withColumnRenamed("class", "b")
    joined = in_memory.join(loaded, "post_id", "full")
    assert joined.where(F.col("a").isNull() | F.col("b").isNull() | (F.col("a") != F.col("b"))).count() == 0
    assert joined.where((F.col("a") < 0) | (F.col("a") > 4)).count() == 0


def test_class_depends_only_on_text(spark, trained):
    _, t = trained
    # Made-up posts: the same text twice under different ids and times.
    rows = [(1, "2026-10-27 10:00:00", "KVX is not good today"), (2, "2026-10-28 11:00:00", "KVX is not good today"), (3, "2026-10-28 11:00:00", "KVX soaring, great quarter")]
    posts = spark.createDataFrame(rows, "post_id bigint, t string, text string").select(
        "post_id", F.to_timestamp("t").alias("created_at"), F.to_timestamp("t").alias("received_at"),
        F.lit(1).cast("bigint").alias("author_id"), F.lit("en").alias("lang"), F.lit(False).alias("is_retweet"), "text",
    )
    got = {r.post_id: r["class"] for r in model.classify(t.model, posts.repartition(3)).collect()}
    assert got[1] == got[2]


def test_report_counts_each_label_once(spark, trained):
    folder, t = trained
    posts, labels = src.scan_posts(spark, folder), src.scan_sentiment_labels(spark, folder)
    rows = sorted(model.test_report(t.model, posts, labels, CUTOFF).collect(), key=lambda r: r["class"])
    classes = {r.post_id: (r["class"], r.created_at) for r in model.classified_posts(t.model, posts).collect()}
    start = spark.sql(f"SELECT timestamp '{CUTOFF}' AS t").head().t
    tested = [(r.label, classes[r.post_id][0]) for r in labels.where("label is not null").collect() if r.post_id in classes and classes[r.post_id][1] >= start]
    hits = sum(a == b for a, b in tested)
    assert [r["class"] for r in rows] == [0, 1, 2, 3, 4]
    for r in rows:
        assert r.n_labels == sum(a == r["class"] for a, _ in tested)
        assert r.n_predicted == sum(b == r["class"] for _, b in tested)
        assert r.n_correct == sum(a == b == r["class"] for a, b in tested)
        assert r.accuracy == pytest.approx(hits / len(tested))
        assert r.majority_share == pytest.approx(max(x.n_labels for x in rows) / len(tested))


def test_report_without_test_labels_has_five_rows(spark, trained):
    folder, t = trained
    no_labels = src.scan_sentiment_labels(spark, folder).limit(0)
    rows = model.test_report(t.model, src.scan_posts(spark, folder), no_labels, CUTOFF).collect()
    assert len(rows) == 5 and all(r.n_labels == 0 and r.recall is None and r.accuracy is None for r in rows)


def test_saved_model_is_used_and_never_trained_again(spark, monkeypatch):
    folder = scale_dir("sf0.01")
    first = {(r.post_id, r["class"]) for r in jobs.train_sentiment_model(spark, folder).collect()}

    def fail(*args, **kwargs):
        raise AssertionError("trained again")

    monkeypatch.setattr(model, "train", fail)
    assert {(r.post_id, r["class"]) for r in jobs.score_with_model(spark, folder).collect()} == first


def test_tuning_uses_each_training_label_once_as_test(spark):
    folder = scale_dir("sf0.01")
    rows = jobs.tune_sentiment_model(spark, folder).collect()
    labels = model.training_rows(src.scan_posts(spark, folder), src.scan_sentiment_labels(spark, folder), CUTOFF).count()
    assert [(r.setting, r.fold) for r in rows] == [(s, f) for s in (1, 2, 3) for f in range(5)]
    hits = {s: sum(r.n_correct for r in rows if r.setting == s) for s in (1, 2, 3)}
    for r in rows:
        assert r.n_train + r.n_test == labels and 0 <= r.n_correct <= r.n_test
        assert r.chosen == (r.setting == min(hits, key=lambda s: (-hits[s], s)))
    assert all(sum(r.n_test for r in rows if r.setting == s) == labels for s in hits)


def test_without_labels_every_post_is_neutral(spark):
    folder = scale_dir("sf0.01")
    posts, labels = src.scan_posts(spark, folder), src.scan_sentiment_labels(spark, folder).limit(0)
    trained = model.train(posts, labels, CUTOFF, os.path.join(tempfile.mkdtemp(prefix="model-"), "model"))
    assert {r["class"] for r in model.classify(trained.model, posts).select("class").distinct().collect()} == {2}
    rows = model.cross_validate(model.training_rows(posts, labels, CUTOFF))
    assert len(rows) == 15 and not any(r["n_correct"] or r["n_test"] for r in rows)


def test_each_weight_belongs_to_a_word_of_the_training_texts(spark):
    rows = [("good day", 4.0), ("bad day", 0.0), ("...", 2.0)]
    fitted = model.fit(spark.createDataFrame(rows, "text string, label double"))
    assert fitted.stages[-1].numFeatures == 3  # good, bad and day
    wordless = model.fit(spark.createDataFrame([("...", 2.0)], "text string, label double"))
    assert wordless.transform(spark.createDataFrame([("good",)], "text string")).head().prediction == 2


def test_labels_of_two_classes_in_a_session_that_has_observed_a_query(spark):
    spark.range(3).observe(Observation(), F.count("*").alias("n")).collect()
    # Made-up labels: even ids are good days.
    rows = [(k, ("bad day", "good day")[k % 2 == 0], float(k % 2 == 0)) for k in range(20)]
    found = model.cross_validate(spark.createDataFrame(rows, "post_id long, text string, label double"))
    assert sum(r["n_correct"] for r in found) == 3 * 20


def test_large_tables_are_shared_out_for_scoring(spark, monkeypatch, tmp_path):
    spark.range(10_000).coalesce(1).write.parquet(str(tmp_path / "one"))
    table = spark.read.parquet(str(tmp_path / "one"))
    assert src.share_out(table).rdd.getNumPartitions() == 1
    monkeypatch.setattr(src, "SPREAD_BYTES", 1000)
    monkeypatch.setattr(src, "SHARE_BYTES", 1000)
    shared = src.share_out(table)
    assert shared.rdd.getNumPartitions() > 5 and shared.distinct().count() == 10_000
