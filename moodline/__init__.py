"""moodline: stock sentiment beside intraday prices, built on Spark DataFrames.

The library reads landed social posts and quote feeds, scores each post on a
five-point scale, averages the scores per symbol and time interval, cleans the
quote feeds onto UTC instants and joins both sides into a keyed result table.
Every step is a DataFrame transformation, so the same code serves batch jobs
over history and Structured Streaming jobs over live landings.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
