"""Run one job from the command line or spark-submit.

    python -m moodline sentiment_price_batch /data/landed --param interval_min=15 --write /data/out/results
    spark-submit --py-files moodline.zip -m moodline interval_sentiment /data/landed --show 20

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings passed to spark-submit apply; without them Spark runs locally.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from moodline.plans import insights
from moodline.plans import jobs as batch_jobs
from moodline.streaming import jobs as stream_jobs


def _registry() -> dict:
    found = {}
    for module in (batch_jobs, insights, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    found[name] = fn
    return found


def _value(text: str):
    for convert in (int, float):
        try:
            return convert(text)
        except ValueError:
            pass
    if "," in text:
        return [t for t in text.split(",") if t]
    return text


def main(argv: list[str] | None = None) -> int:
    registry = _registry()
    parser = argparse.ArgumentParser(prog="moodline", description="Run one moodline job over a folder of landed tables.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir", help="folder holding posts.parquet, quote_messages.parquet, ...")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE", help="job keyword argument")
    parser.add_argument("--show", type=int, default=0, metavar="N", help="print the first N result rows")
    parser.add_argument("--write", metavar="PATH", help="write the result as Parquet to PATH")
    args = parser.parse_args(argv)

    kwargs = {}
    for item in args.param:
        name, _, value = item.partition("=")
        kwargs[name] = _value(value)
    spark = SparkSession.builder.appName(f"moodline-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir, **kwargs)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.write and not args.show:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
