"""Substring keyword tagging."""

from __future__ import annotations

from moodline.operators.posts import last_keyword_column


def test_greatest_symbol_inside_text(spark):
    # Made-up posts and symbols.
    posts = spark.createDataFrame(
        [(1, "$KVXQ ripping"), (2, "abcd.b and kvx"), (3, None), (4, "nothing here"), (5, "AB then ABC"), (6, "ÅBC kvx"), (7, "")],
        "post_id bigint, text string",
    )
    watchlist = spark.createDataFrame([("KVX",), ("ABCD.B",), ("AB",), ("ABC",), ("KV",), (None,)], "symbol string")
    expected = {1: "KVX", 2: "KVX", 3: "None", 4: "None", 5: "ABC", 6: "KVX", 7: "None"}
    found = posts.select("post_id", last_keyword_column(watchlist).alias("k"))
    assert {r.post_id: r.k for r in found.collect()} == expected
    more = watchlist.union(spark.range(3000).selectExpr("concat('ZZ', id, 'Q')"))
    assert {r.post_id: r.k for r in posts.select("post_id", last_keyword_column(more).alias("k")).collect()} == expected
