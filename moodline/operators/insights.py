"""What moved a stock's mood, when it left its usual range, and what was known at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodline.functions import text as tx
from moodline.functions import times
from moodline.operators.messages import ARRIVAL_ORDER

ALERT_SHIFT = 3.0
USUAL_DAYS = 7


def with_word_pulls(scored: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``pulls``: each weighted word of ``main_sentence`` with what the class would lose if the word weighed 0."""
    weigh = tx.Lexicon.from_table(lexicon).signed_weights
    rows = scored.withColumn("word", tx.tokens(F.col("main_sentence"))).withColumn("weight", weigh(F.col("word")))
    rows = rows.withColumn("used", F.filter(F.arrays_zip("word", "weight"), lambda part: part["weight"] != 0))

    def pull(word: Column) -> Column:
        others = F.transform(F.filter("used", lambda part: part["word"] != word), lambda part: part["weight"])
        return F.struct(word.alias("word"), (F.col("class") - tx.clamp_class(tx.add_up(others))).alias("pull"))

    return rows.withColumn("pulls", F.transform(F.array_distinct("used.word"), pull)).drop("word", "weight", "used")


def sentiment_drivers(facts: DataFrame) -> DataFrame:
    """Per symbol, UTC day and word, how far the word moved the day's mean class.

    ``facts`` are counted posts with the ``pulls`` of :func:`with_word_pulls`. Each post also gives one row without
    a word, so the day's totals come out of the same aggregation as those of its words.
    """
    whole = F.struct(F.lit(None).cast("string").alias("word"), F.col("class").alias("pull"))
    rows = facts.select("symbol", F.to_date("created_at").alias("day"), F.explode(F.array_append("pulls", whole)).alias("part"))
    sums = rows.groupBy("symbol", "day", "part.word").agg(F.count("*").alias("n_posts"), F.sum("part.pull").alias("pull"))
    day = Window.partitionBy("symbol", "day")
    of_day = lambda column: F.max(F.when(F.col("word").isNull(), F.col(column))).over(day)
    sums = sums.withColumns({"all_posts": of_day("n_posts"), "all_classes": of_day("pull")}).where("word is not null")
    mean, effect = F.col("all_classes") / F.col("all_posts"), F.col("pull") / F.col("all_posts")
    return sums.select("symbol", "day", "word", "n_posts", mean.alias("avg_sentiment"), effect.alias("effect"))


def results_as_known(facts: DataFrame, valid: DataFrame, interval_min: int = 5, delay_min: int = 1) -> DataFrame:
    """Each result beside what it was ``delay_min`` minutes after its interval closed.

    ``facts`` carry the ``received_at`` of the delivery that counts, ``valid`` are readable quote messages with their
    broker time. What arrived later plays no part in the ``known_`` columns.
    """
    wait = F.expr(f"INTERVAL {times.check_interval(interval_min) + delay_min} MINUTES")
    posts = facts.withColumn("bucket_start", times.bucket_start(F.col("created_at"), interval_min))
    known = F.col("received_at") <= F.col("bucket_start") + wait
    means = posts.groupBy("symbol", "bucket_start").agg(
        F.avg(F.when(known, F.col("class"))).alias("known_avg_sentiment"),
        F.avg("class").alias("avg_sentiment"),
        F.count_if(known).alias("known_n_posts"),
        F.count("*").alias("n_posts"),
    )
    order = F.struct(*ARRIVAL_ORDER)
    quotes = valid.where(times.on_grid(F.col("quote_ts"), interval_min)).groupBy("symbol", F.col("quote_ts").alias("bucket_start"))
    closes = quotes.agg(
        F.max_by("close", F.when(F.col("timestamp") <= F.col("quote_ts") + wait, order)).alias("known_close"),
        F.max_by("close", order).alias("close"),
    )
    both = means.join(closes, ["symbol", "bucket_start"]).withColumn("known_at", F.col("bucket_start") + wait)
    pairs = [prefix + c for c in ("close", "avg_sentiment", "n_posts") for prefix in ("known_", "")]
    return both.select("symbol", "bucket_start", "known_at", *pairs)


def class_sums() -> list[Column]:
    """Aggregates of posts from which :func:`mood_shifts` gets means and deviations exactly."""
    value = F.col("class").cast("long")
    return [F.sum(value).alias("total"), F.sum(value * value).alias("squares"), F.count("*").alias("n_posts")]


def mood_shifts(hours: DataFrame) -> DataFrame:
    """How far each hour's mean class is from the symbol's own week before it, in standard errors.

    ``hours`` has :func:`class_sums` by ``symbol, bucket_start``. The week's posts weigh the same. ``shift`` is null
    without posts in that week or when all their classes are equal.
    """
    week = Window.partitionBy("symbol").orderBy(F.unix_seconds("bucket_start")).rangeBetween(-USUAL_DAYS * 86400, -1)
    before = {f"usual_{c}": F.coalesce(F.sum(c).over(week), F.lit(0)) for c in ("total", "squares", "n_posts")}
    rows = hours.withColumns(before)
    n, total = F.col("usual_n_posts"), F.col("usual_total")
    spread = n * F.col("usual_squares") - total * total  # the variance times n * n, in whole numbers
    rows = rows.withColumns({"avg_sentiment": F.col("total") / F.col("n_posts"), "usual_sentiment": F.when(n > 0, total / n)})
    apart = (F.col("avg_sentiment") - F.col("usual_sentiment")) * F.sqrt("n_posts")
    rows = rows.withColumn("shift", F.when(spread > 0, apart / (F.sqrt(spread) / n)))
    alert = F.coalesce(F.abs("shift") >= ALERT_SHIFT, F.lit(False)).alias("alert")
    return rows.select("symbol", "bucket_start", "avg_sentiment", "n_posts", "usual_sentiment", n.alias("n_usual"), "shift", alert)


def without_author(facts: DataFrame, erased: DataFrame, interval_min: int = 60) -> DataFrame:
    """Interval means without the posts in ``erased`` (``post_id``), for intervals that counted one; ``n_posts`` may be 0."""
    marked = facts.join(erased.select("post_id", F.lit(True).alias("gone")), "post_id", "left")
    stays = F.col("gone").isNull()
    sums = marked.groupBy("symbol", times.bucket_start(F.col("created_at"), interval_min).alias("bucket_start")).agg(
        F.avg(F.when(stays, F.col("class"))).alias("avg_sentiment"),
        F.count_if(stays).alias("n_posts"),
        F.max(F.when(stays, F.col("created_at"))).alias("last_post_at"),
        F.count("gone").alias("n_gone"),
    )
    return sums.where("n_gone > 0").drop("n_gone")
