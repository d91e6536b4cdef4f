"""Forecast whether a price will be higher an hour later from the posts and prices of the hour before."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.operators.reports import sentiment_before_quotes

FEATURES = ["mood", "weighted_mood", "rise"]
REGULARIZATION = 0.1


class Forecaster(NamedTuple):
    """``model`` is None where the training cases don't have both outcomes; the share of rises is the forecast then."""

    model: PipelineModel | None
    base_up: float


def cases(facts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Quotes that have another one exactly an hour later, with features of the hour before and ``went_up``."""
    hour = F.expr("INTERVAL 60 MINUTES")
    later = quotes.select("symbol", (F.col("quote_ts") - hour).alias("quote_ts"), F.col("close").alias("later"))
    earlier = quotes.select("symbol", (F.col("quote_ts") + hour).alias("quote_ts"), F.col("close").alias("earlier"))
    mood = sentiment_before_quotes(facts, quotes).select("symbol", "quote_ts", "avg_sentiment", "n_posts")
    rows = quotes.select("symbol", "quote_ts", "close").join(later, ["symbol", "quote_ts"])
    rows = rows.join(earlier, ["symbol", "quote_ts"], "left").join(mood, ["symbol", "quote_ts"])
    rows = rows.withColumn("mood", F.coalesce(F.col("avg_sentiment") - 2, F.lit(0.0)))
    rise = F.coalesce(F.try_divide(F.col("close") - F.col("earlier"), F.abs("earlier")), F.lit(0.0))
    rows = rows.withColumns({"weighted_mood": F.col("mood") * F.log1p("n_posts"), "rise": rise})
    return rows.select("symbol", "quote_ts", "close", *FEATURES, (F.col("later") > F.col("close")).alias("went_up"))


def fit(training: DataFrame) -> Forecaster:
    n, ups = training.agg(F.count("*"), F.count_if("went_up")).head()
    if ups in (0, n):
        return Forecaster(None, ups / n if n else 0.5)
    regression = LogisticRegression(labelCol="label", regParam=REGULARIZATION)
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression])
    return Forecaster(pipeline.fit(training.withColumn("label", F.col("went_up").cast("double"))), ups / n)


def saved(forecaster: Forecaster, path: str) -> Forecaster:
    """Save the model to ``path`` and go on with what was written.

    A newly fitted model of two outcomes holds on to its session, which can't go to executors once the session has observed a query.
    """
    if forecaster.model is None:
        return forecaster
    forecaster.model.save(path)
    return forecaster._replace(model=PipelineModel.load(path))


def forecast(forecaster: Forecaster, rows: DataFrame) -> DataFrame:
    """``rows`` of :func:`cases` with the chance of a rise and the share of rises among the training cases."""
    chance = F.lit(forecaster.base_up)
    if forecaster.model is not None:
        rows, chance = forecaster.model.transform(rows), F.get(vector_to_array("probability"), F.lit(1))
    return rows.select("symbol", "quote_ts", "close", chance.alias("p_up"), F.lit(forecaster.base_up).alias("base_up"), "went_up")


def mean_errors(forecasts: DataFrame) -> DataFrame:
    """Mean squared error of the forecast and of the plain share of rises."""
    error = lambda column: F.avg(F.pow(F.col(column) - F.col("went_up").cast("double"), 2))
    return forecasts.agg(error("p_up").alias("forecast_error"), error("base_up").alias("base_error"), F.count("*").alias("n_cases"))
