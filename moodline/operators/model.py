"""A trained five-class sentiment model over post text (MLlib).

The pipeline marks negation the classic way (the word after "not", "no",
"never" and the like becomes its own ``not<word>`` token), tokenizes like the
lexicon scorer does (runs of ``[a-z0-9]``), hashes word presence (binary, as
suits short texts) into a sparse vector and fits an L2-regularized
multinomial logistic regression. Places that are the same in all training texts
have no weight and are left out, which keeps each step of the fit and each score small. Training and scoring are MLlib stages, so
they run inside Spark tasks; the fitted model is saved to a folder and
loaded once per job, and MLlib ships its coefficients to the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer, VarianceThresholdSelector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodline.functions import text as tx
from moodline.operators.posts import first_known, once_per_post
from moodline.sources.tables import share_out

FEATURE_BITS = 16
# Common English negation words; the word right after one is marked as negated.
NEGATION_WORDS = ("not", "no", "never", "hardly", "nothing", "none", "cannot", "dont", "isnt", "wasnt")
NEGATED_WORD = r"(?<![a-z0-9])(" + "|".join(NEGATION_WORDS) + r")[^a-z0-9]+([a-z0-9]+)"


# Regularization of the settings that cross-validation compares, the first being the default.
SETTINGS = (0.1, 0.03, 0.3)
FOLDS = 5


def build_pipeline(max_iter: int = 50, reg: float = SETTINGS[0]) -> Pipeline:
    marked = SQLTransformer(
        statement=f"SELECT *, regexp_replace(lower(text), '{NEGATED_WORD}', '$1 not$2') AS marked_text FROM __THIS__"
    )
    words = RegexTokenizer(inputCol="marked_text", outputCol="words", pattern=tx.TOKEN_PATTERN, gaps=False, toLowercase=True)
    presence = HashingTF(inputCol="words", outputCol="presence", numFeatures=1 << FEATURE_BITS, binary=True)
    varied = VarianceThresholdSelector(featuresCol="presence", outputCol="features", varianceThreshold=0.0)
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", predictionCol="prediction", family="multinomial",
        maxIter=max_iter, regParam=reg, elasticNetParam=0.0,
    )
    return Pipeline(stages=[marked, words, presence, varied, lr])


def fit_features(rows: DataFrame) -> PipelineModel:
    """The steps before the regression; where no two texts differ in a word, all places stay."""
    *steps, varied, _ = build_pipeline().getStages()
    found = PipelineModel(steps)
    selected = None if rows.isEmpty() else varied.fit(found.transform(rows))
    if selected is None or not selected.selectedFeatures:
        selected = SQLTransformer(statement="SELECT *, presence AS features FROM __THIS__")
    return PipelineModel([*steps, selected])


def fit(rows: DataFrame, reg: float = SETTINGS[0]) -> PipelineModel:
    """The whole model, learned from ``text`` and ``label`` of ``rows``."""
    features = fit_features(rows)
    return PipelineModel([*features.stages, build_pipeline(reg=reg).getStages()[-1].fit(features.transform(rows))])


@dataclass
class TrainedModel:
    model: PipelineModel
    path: str
    test_accuracy: float | None
    majority_share: float | None
    n_train: int
    n_test: int


def labelled_rows(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Every non-null label with its post's text and creation time (two labels give two rows)."""
    labelled = posts.where(F.col("text").isNotNull()).join(labels.select("post_id"), "post_id", "left_semi")
    texts = once_per_post(labelled, "created_at", "text")
    return labels.where(F.col("label").isNotNull()).join(texts, "post_id").select(
        "post_id", "created_at", "text", F.col("label").cast("double").alias("label")
    )


def training_rows(posts: DataFrame, labels: DataFrame, cutoff: str) -> DataFrame:
    """``post_id, text, label`` for labels of posts written before ``cutoff`` whose first delivery has a usable text."""
    known = labels.where(F.col("label").between(0, 4)).select("post_id", F.col("label").cast("double").alias("label"))
    first = posts.join(known.select("post_id"), "post_id", "left_semi").groupBy("post_id")
    first = first.agg(F.min_by(F.struct("created_at", "text"), "received_at").alias("p")).select("post_id", "p.*")
    usable = first.where((F.col("created_at") < F.to_timestamp(F.lit(cutoff))) & tx.reject_reason(F.col("text")).isNull())
    return known.join(usable, "post_id").select("post_id", "text", "label")


def one_part_a_core(rows: DataFrame) -> DataFrame:
    """Every step of a fit adds up one gradient from each part, so more parts than cores only cost time."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def cross_validate(rows: DataFrame, settings: tuple[float, ...] = SETTINGS, folds: int = FOLDS) -> list[dict]:
    """Fit each setting on all folds but one and count its hits in that one; one row for each pair of them.

    The setting with the most hits is ``chosen``, of equal ones the first. A fold's rows are predicted by none if no others are left.
    """
    # Told of all classes, a fit doesn't take labels of two for a model of two, which holds on to its session.
    label = F.col("label").alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": 5}})
    dealt = fit_features(rows).transform(rows).select(label, "features", F.pmod("post_id", F.lit(folds)).cast("int").alias("fold"))
    dealt = one_part_a_core(dealt).persist()
    sizes = {r.fold: r["count"] for r in dealt.groupBy("fold").count().collect()}

    def hits(pair: tuple[int, int]) -> int:
        setting, fold = pair
        if not sizes.get(fold) or sum(sizes.values()) == sizes[fold]:
            return 0
        fitted = build_pipeline(reg=settings[setting]).getStages()[-1].fit(dealt.where(F.col("fold") != fold))
        return fitted.transform(dealt.where(F.col("fold") == fold)).where("prediction = label").count()

    pairs = [(s, f) for s in range(len(settings)) for f in range(folds)]
    try:
        with ThreadPool(folds) as pool:  # fits are Spark jobs that run beside each other
            correct = dict(zip(pairs, pool.map(hits, pairs)))
    finally:
        dealt.unpersist()
    best = max(range(len(settings)), key=lambda s: (sum(correct[s, f] for f in range(folds)), -s))
    total = sum(sizes.values())
    return [
        {"setting": s + 1, "fold": f, "n_train": total - sizes.get(f, 0), "n_test": sizes.get(f, 0), "n_correct": correct[s, f], "chosen": s == best}
        for s, f in pairs
    ]


def train(posts: DataFrame, labels: DataFrame, cutoff: str, path: str, reg: float = SETTINGS[0]) -> TrainedModel:
    """Fit on labels of posts written before ``cutoff``, test on the rest, save to ``path``.

    Without labels to fit on, the model finds every post neutral.
    """
    rows = one_part_a_core(labelled_rows(posts, labels)).persist()
    c = F.to_timestamp(F.lit(cutoff))
    train_rows = rows.where(F.col("created_at") < c)
    test_rows = rows.where(F.col("created_at") >= c)
    neutral = train_rows.sparkSession.range(1).select(F.lit("").alias("text"), F.lit(2.0).alias("label"))
    model = fit(neutral if train_rows.isEmpty() else train_rows, reg)
    model.save(path)
    # A newly fitted model of two classes holds on to its session, which can't go to executors once it has observed a query.
    model = load(path)
    stats = (
        model.transform(test_rows)
        .agg(
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
            F.count(F.lit(1)).alias("n"),
        )
        .first()
    )
    majority = test_rows.groupBy("label").count().agg(F.max("count").alias("m")).first().m
    n_test = stats.n or 0
    n_train = train_rows.count()
    rows.unpersist()
    return TrainedModel(
        model=model,
        path=path,
        test_accuracy=stats.accuracy,
        majority_share=(majority / n_test) if n_test else None,
        n_train=n_train,
        n_test=n_test,
    )


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def classified_posts(model: PipelineModel, posts: DataFrame, lang: str = "en") -> DataFrame:
    """``post_id, created_at, class`` for every usable English post; the class depends only on the text.

    Each delivery is classified in its row, so that no text is shuffled.
    """
    rows = posts.where((F.col("lang") == F.lit(lang)) | F.col("lang").isNull())
    usable = tx.reject_reason(F.col("text")).isNull()
    rows = rows.select("post_id", "created_at", "received_at", "lang", usable.alias("usable"), F.coalesce("text", F.lit("")).alias("text"))
    folded = model.transform(share_out(rows)).groupBy("post_id").agg(
        first_known("lang"),
        F.min_by("created_at", "received_at").alias("created_at"),
        F.min_by("prediction", F.when(F.col("usable"), F.col("received_at"))).cast("int").alias("class"),
    )
    return folded.where((F.col("lang") == F.lit(lang)) & F.col("class").isNotNull()).select("post_id", "created_at", "class")


def classify(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """``(post_id, class)`` for every usable English post."""
    return classified_posts(model, posts).select("post_id", "class")


def test_report(model: PipelineModel, posts: DataFrame, labels: DataFrame, cutoff: str) -> DataFrame:
    """One row per class: labels, predictions and hits on posts written from ``cutoff`` on, and the rates they give."""
    known = labels.where(F.col("label").between(0, 4)).select("post_id", "label")
    found = classified_posts(model, posts.join(known, "post_id", "left_semi"))
    tested = found.where(F.col("created_at") >= F.to_timestamp(F.lit(cutoff))).join(known, "post_id")
    pairs = tested.groupBy("label", F.col("class").alias("predicted")).agg(F.count("*").alias("n"))
    classes = posts.sparkSession.range(5).select(F.col("id").cast("int").alias("class"))
    n = F.coalesce("n", F.lit(0))
    hit = F.col("label") == F.col("class")
    guessed = F.col("predicted") == F.col("class")
    # At most 25 pairs of label and prediction meet the five classes.
    rows = classes.join(F.broadcast(pairs), hit | guessed, "left").groupBy("class").agg(
        F.sum(F.when(hit, n).otherwise(0)).alias("n_labels"),
        F.sum(F.when(guessed, n).otherwise(0)).alias("n_predicted"),
        F.sum(F.when(hit & guessed, n).otherwise(0)).alias("n_correct"),
    )
    every = Window.partitionBy(F.lit(0))
    return rows.select(
        "*",
        F.try_divide("n_correct", "n_predicted").alias("precision"),
        F.try_divide("n_correct", "n_labels").alias("recall"),
        F.try_divide(F.sum("n_correct").over(every), F.sum("n_labels").over(every)).alias("accuracy"),
        F.try_divide(F.max("n_labels").over(every), F.sum("n_labels").over(every)).alias("majority_share"),
    )
