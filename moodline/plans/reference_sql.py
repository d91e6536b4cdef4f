"""Reference SQL (DuckDB dialect) stating what each job returns.

These statements are a second, independent formulation of the jobs' rules,
used by the test suite: DuckDB runs them over the landed tables registered
as views under their own names, and the Spark jobs must return the same
rows. They are written for clarity, not speed, and are not used by the jobs.
Instants are handled as UTC epoch microseconds, so the statements do not
depend on the DuckDB session's time zone.
"""

from __future__ import annotations

# One row per post: first non-null tags in delivery order; text of the earliest
# delivery with scorable text, else of the earliest with any text.
_POSTS_ONCE = """
posts_once AS (
  SELECT post_id, arg_min(created_at, received_at) AS created_at,
         arg_min(lang, received_at) FILTER (WHERE lang IS NOT NULL) AS lang,
         arg_min(is_retweet, received_at) FILTER (WHERE is_retweet IS NOT NULL) AS is_retweet,
         arg_min(text, (CASE WHEN text = '' OR regexp_matches(text, '^[ \\t\\r\\n]*\\z') THEN 1 ELSE 0 END, received_at))
           FILTER (WHERE text IS NOT NULL) AS text
  FROM posts GROUP BY post_id
)"""

# Posts with scorable text, their longest sentence and its lexicon class.
_SCORED = _POSTS_ONCE + """,
lex AS (SELECT lower(term) AS term, weight, is_negator FROM lexicon),
sent AS (
  SELECT post_id, created_at, lang, is_retweet, text,
         list_reduce(
           list_transform(regexp_extract_all(text, '[^ \\t\\r\\n][^\\n]*?(?:[.!?]+(?:[ \\t\\r\\n]|\\z)|\\n|\\z)'),
                          lambda s: regexp_replace(s, '[ \\t\\r\\n]+\\z', '')),
           lambda a, b: CASE WHEN length(b) > length(a) THEN b ELSE a END) AS main_sentence
  FROM posts_once
  WHERE text IS NOT NULL AND NOT regexp_matches(text, '^[ \\t\\r\\n]*\\z')
),
toks AS (
  SELECT post_id, unnest(regexp_extract_all(lower(main_sentence), '[a-z0-9]+')) AS tok,
         unnest(generate_series(1, len(regexp_extract_all(lower(main_sentence), '[a-z0-9]+')))) AS i
  FROM sent
),
weights AS (
  SELECT t.post_id,
         sum(CASE WHEN coalesce(n.is_negator, false) THEN -coalesce(l.weight, 0) ELSE coalesce(l.weight, 0) END) AS total
  FROM toks t
  LEFT JOIN lex l ON l.term = t.tok
  LEFT JOIN toks p ON p.post_id = t.post_id AND p.i = t.i - 1
  LEFT JOIN lex n ON n.term = p.tok
  GROUP BY t.post_id
),
scored AS (
  SELECT s.*, CAST(greatest(0, least(4, 2 + coalesce(w.total, 0))) AS INTEGER) AS class
  FROM sent s LEFT JOIN weights w USING (post_id)
)"""

# Counted (post, symbol) pairs: English, scorable, symbol among the text's tokens.
_FACTS = _SCORED + """,
post_tokens AS (
  SELECT DISTINCT post_id, unnest(regexp_extract_all(lower(text), '[a-z0-9]+')) AS tok
  FROM scored WHERE lang = 'en'
),
facts AS (
  SELECT s.post_id, w.symbol, s.created_at, s.is_retweet, s.class,
         epoch_us(s.created_at) AS t_us
  FROM scored s
  JOIN post_tokens pt ON pt.post_id = s.post_id
  JOIN watchlist w ON lower(w.symbol) = pt.tok
  WHERE s.lang = 'en'
)"""


def _bucket(us: str, minutes: int) -> str:
    width = minutes * 60_000_000
    return f"to_timestamp(CAST(({us} // {width}) * {minutes * 60} AS BIGINT))"


# Valid quote messages with symbol, close and UTC instant.
_MESSAGES = """
msg AS (
  SELECT coalesce(key, 'KVX') AS symbol, value, "partition", "offset", "timestamp",
         string_split(value, ',')[1] AS price_text, string_split(value, ',')[2] AS time_text
  FROM quote_messages
),
msg_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(regexp_replace(replace(price_text, '"', ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+\\z', '', 'g'),
                                '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(replace(price_text, '"', ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+\\z', '', 'g') AS DOUBLE) END AS close,
    CASE WHEN regexp_full_match(regexp_replace(time_text, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+\\z', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(regexp_replace(time_text, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+\\z', '', 'g'), '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(regexp_replace(time_text, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+\\z', '', 'g'), '[0-9]{4}:[0-9]{2}:[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(regexp_replace(time_text, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+\\z', '', 'g'), '%Y:%m:%d %H:%M:%S') END AS market_time
  FROM msg
),
msg_valid AS (
  SELECT symbol, "partition", "offset", "timestamp", close, market_time,
         timezone('America/New_York', market_time) AS quote_ts
  FROM msg_parsed
  WHERE close IS NOT NULL AND market_time IS NOT NULL
),
decoded AS (
  SELECT symbol, quote_ts, arg_max(close, ("timestamp", "offset", "partition")) AS close,
         arg_max("partition", ("timestamp", "offset", "partition")) AS "partition",
         arg_max("offset", ("timestamp", "offset", "partition")) AS "offset"
  FROM msg_valid GROUP BY symbol, quote_ts
)"""


def _interval_sentiment(minutes: int) -> str:
    return f"""
  SELECT symbol, {_bucket('t_us', minutes)} AS bucket_start, avg(class) AS avg_sentiment,
         count(*) AS n_posts, max(created_at) AS last_post_at
  FROM facts GROUP BY 1, 2"""


SCORE_POSTS = "WITH " + _SCORED + """
SELECT post_id, created_at, main_sentence, class FROM scored"""

LABEL_SENTIMENT = "WITH " + _SCORED + """
SELECT post_id, class,
       CASE WHEN class IN (0, 1) THEN 'NEGATIVE' WHEN class = 2 THEN 'NEUTRAL' WHEN class IN (3, 4) THEN 'POSITIVE' END AS label
FROM scored"""

INTERVAL_SENTIMENT = "WITH " + _FACTS + _interval_sentiment(60)

ORIGINAL_POST_SENTIMENT = "WITH " + _FACTS.replace("WHERE s.lang = 'en'\n)", "WHERE s.lang = 'en' AND NOT coalesce(s.is_retweet, false)\n)") + _interval_sentiment(60)

MULTI_INTERVAL_SENTIMENT = "WITH " + _FACTS + "\n  UNION ALL".join(
    f"""
  SELECT {n} AS interval_min, symbol, {_bucket('t_us', n)} AS bucket_start, avg(class) AS avg_sentiment,
         count(*) AS n_posts, max(created_at) AS last_post_at
  FROM facts GROUP BY 2, 3"""
    for n in (1, 5, 15, 30, 60)
)

LAST_POST_TIME = "WITH " + _FACTS + f"""
SELECT symbol, {_bucket('t_us', 60)} AS bucket_start, max(created_at) AS last_post_at,
       arg_max(post_id, (t_us, post_id)) AS last_post_id
FROM facts GROUP BY 1, 2"""

SENTIMENT_LABEL_SHARES = "WITH " + _FACTS + f"""
SELECT symbol, {_bucket('t_us', 60)} AS bucket_start,
       count(*) FILTER (WHERE class IN (0, 1)) AS n_negative,
       count(*) FILTER (WHERE class = 2) AS n_neutral,
       count(*) FILTER (WHERE class IN (3, 4)) AS n_positive,
       avg(class) AS avg_sentiment
FROM facts GROUP BY 1, 2"""

TRACKED_POST_FACTS = "WITH " + _FACTS + f"""
SELECT post_id, symbol, created_at, {_bucket('t_us', 60)} AS bucket_60, class,
       CASE WHEN class IN (0, 1) THEN 'NEGATIVE' WHEN class = 2 THEN 'NEUTRAL' WHEN class IN (3, 4) THEN 'POSITIVE' END AS label,
       is_retweet
FROM facts"""

KEYWORD_SENTIMENT = "WITH " + _FACTS + """,
kw AS (
  SELECT s.post_id, s.class,
         coalesce((SELECT max(w.symbol) FROM watchlist w WHERE contains(lower(s.text), lower(w.symbol))), 'None') AS keyword
  FROM scored s
  WHERE s.lang = 'en' AND NOT coalesce(s.is_retweet, false)
    AND s.post_id IN (SELECT post_id FROM facts)
)
SELECT keyword, avg(class) AS avg_sentiment, count(*) AS n_posts FROM kw GROUP BY keyword"""

DECODE_QUOTE_MESSAGES = "WITH " + _MESSAGES + """
SELECT symbol, quote_ts, close, "partition", "offset" FROM decoded"""

QUOTE_ARRIVAL_LAG = "WITH " + _MESSAGES + """
SELECT "partition", "offset", symbol, quote_ts,
       CAST(floor((epoch_us("timestamp") - epoch_us(quote_ts)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM msg_valid"""

CHANGED_QUOTES = "WITH " + _MESSAGES + """,
ordered AS (
  SELECT *, lag(quote_ts) OVER w AS prev_ts, lag(close) OVER w AS prev_close,
         row_number() OVER w AS rn
  FROM msg_valid
  WINDOW w AS (PARTITION BY symbol ORDER BY "timestamp", "offset", "partition")
)
SELECT symbol, quote_ts, close, "partition", "offset"
FROM ordered
WHERE rn = 1 OR prev_ts IS DISTINCT FROM quote_ts OR prev_close IS DISTINCT FROM close"""

_FLAGSHIP = "WITH " + _FACTS + "," + _MESSAGES + """,
means AS (""" + _interval_sentiment(60) + """
),
results AS (
  SELECT m.symbol, m.bucket_start, d.close, m.avg_sentiment, m.n_posts, m.last_post_at
  FROM means m JOIN decoded d ON d.symbol = m.symbol AND d.quote_ts = m.bucket_start
)"""

SENTIMENT_PRICE_BATCH = _FLAGSHIP + """
SELECT * FROM results"""

SENTIMENT_PRICE_CORRELATION = _FLAGSHIP + """,
pairs AS (
  SELECT r.symbol, r.bucket_start, r.avg_sentiment, (n.close - r.close) / r.close AS ret
  FROM results r JOIN results n ON n.symbol = r.symbol AND n.bucket_start = r.bucket_start + INTERVAL 60 MINUTE
  WHERE r.close > 0
)
SELECT symbol, CAST(timezone('America/New_York', bucket_start) AS DATE) AS trade_date, count(*) AS n_pairs,
       corr(avg_sentiment, ret) AS corr, avg(avg_sentiment) AS mean_sentiment, avg(ret) AS mean_return
FROM pairs GROUP BY 1, 2"""

PREVIEW_RESULTS = _FLAGSHIP + """
SELECT CAST(row_number() OVER (ORDER BY symbol, bucket_start) AS INTEGER) AS pos, *
FROM results ORDER BY symbol, bucket_start LIMIT 10"""

PACK_RESULT = _FLAGSHIP + """
SELECT strftime(timezone('Europe/Stockholm', bucket_start), '%Y-%m-%dT%H:%M') AS timegen,
       {'symbol': symbol, 'close': close, 'avg_sentiment': avg_sentiment} AS tuplevalue
FROM results"""

MULTI_INTERVAL_RESULTS = "WITH " + _FACTS + "," + _MESSAGES + """,
means AS (""" + "\n  UNION ALL".join(
    f"""
  SELECT {n} AS interval_min, symbol, {_bucket('t_us', n)} AS bucket_start, avg(class) AS avg_sentiment,
         count(*) AS n_posts, max(created_at) AS last_post_at
  FROM facts GROUP BY 2, 3"""
    for n in (5, 15, 30, 60)
) + """
)
SELECT m.interval_min, m.symbol, m.bucket_start, d.close, m.avg_sentiment, m.n_posts, m.last_post_at
FROM means m JOIN decoded d ON d.symbol = m.symbol AND d.quote_ts = m.bucket_start"""

UNMATCHED_BUCKETS = "WITH " + _FACTS + "," + _MESSAGES + """,
means AS (""" + _interval_sentiment(60) + """
)
SELECT m.symbol, m.bucket_start, m.avg_sentiment, m.n_posts,
       EXISTS (SELECT 1 FROM decoded d WHERE d.symbol = m.symbol AND d.quote_ts >= m.bucket_start
               AND d.quote_ts < m.bucket_start + INTERVAL 60 MINUTE) AS has_any_quote
FROM means m
WHERE NOT EXISTS (SELECT 1 FROM decoded d WHERE d.symbol = m.symbol AND d.quote_ts = m.bucket_start)"""

DEDUPE_POSTS = """
SELECT post_id, created_at, received_at, author_id, lang, is_retweet, text
FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at) AS rn FROM posts)
WHERE rn = 1"""

VALIDATE_TEXT = "WITH " + _POSTS_ONCE + """
SELECT post_id, reason IS NULL AS valid, reason AS reject_reason
FROM (SELECT post_id,
             CASE WHEN text IS NULL THEN 'null_text' WHEN text = '' THEN 'empty_text'
                  WHEN regexp_matches(text, '^[ \\t\\r\\n]*\\z') THEN 'blank_text' END AS reason
      FROM posts_once)"""

FILTER_LANGUAGE = "WITH " + _POSTS_ONCE + """
SELECT post_id, lang FROM posts_once WHERE lang = 'en'"""

DROP_RETWEETS = "WITH " + _POSTS_ONCE + """
SELECT post_id, is_retweet FROM posts_once WHERE NOT coalesce(is_retweet, false)"""

TAG_SYMBOL = """
SELECT DISTINCT p.post_id, w.symbol
FROM (SELECT post_id, unnest(regexp_extract_all(lower(text), '[a-z0-9]+')) AS tok FROM posts) p
JOIN watchlist w ON lower(w.symbol) = p.tok"""

TRACK_KEYWORDS = """
SELECT post_id, arg_min(created_at, received_at) AS created_at
FROM (SELECT post_id, created_at, received_at, unnest(regexp_extract_all(lower(text), '[a-z0-9]+')) AS tok FROM posts) p
WHERE tok IN (SELECT lower(symbol) FROM watchlist)
GROUP BY post_id"""

TAG_LAST_KEYWORD = "WITH " + _POSTS_ONCE + """
SELECT post_id,
       coalesce((SELECT max(w.symbol) FROM watchlist w WHERE contains(lower(p.text), lower(w.symbol))), 'None') AS keyword
FROM posts_once p"""

POST_ARRIVAL_LAG = """
SELECT post_id, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(min(created_at))) / 1000000.0) AS BIGINT) AS lag_seconds,
       received_at = min(min(received_at)) OVER (PARTITION BY post_id) AS first_delivery
FROM posts GROUP BY post_id, received_at"""

BUCKET_TIME = "WITH " + _POSTS_ONCE + "\n  UNION ALL".join(
    f"""
  SELECT post_id, {n} AS interval_min, {_bucket('epoch_us(created_at)', n)} AS bucket_start FROM posts_once"""
    for n in (1, 5, 15, 30, 60)
)

SPLIT_SENTENCES = "WITH " + _POSTS_ONCE + """,
s AS (
  SELECT post_id,
         list_transform(regexp_extract_all(text, '[^ \\t\\r\\n][^\\n]*?(?:[.!?]+(?:[ \\t\\r\\n]|\\z)|\\n|\\z)'),
                        lambda x: regexp_replace(x, '[ \\t\\r\\n]+\\z', '')) AS sents
  FROM posts_once WHERE text IS NOT NULL
)
SELECT post_id, CAST(unnest(generate_series(0, len(sents) - 1)) AS INTEGER) AS pos, unnest(sents) AS sentence,
       CAST(length(unnest(sents)) AS INTEGER) AS n_chars
FROM s"""

TOKENIZE_POSTS = "WITH " + _POSTS_ONCE + """,
t AS (SELECT post_id, regexp_extract_all(lower(text), '[a-z0-9]+') AS toks FROM posts_once WHERE text IS NOT NULL)
SELECT post_id, CAST(unnest(generate_series(0, len(toks) - 1)) AS INTEGER) AS pos, unnest(toks) AS token FROM t"""

SCORE_SENTENCES = "WITH " + _POSTS_ONCE + """,
lex AS (SELECT lower(term) AS term, weight, is_negator FROM lexicon),
s AS (
  SELECT post_id,
         list_transform(regexp_extract_all(text, '[^ \\t\\r\\n][^\\n]*?(?:[.!?]+(?:[ \\t\\r\\n]|\\z)|\\n|\\z)'),
                        lambda x: regexp_replace(x, '[ \\t\\r\\n]+\\z', '')) AS sents
  FROM posts_once WHERE text IS NOT NULL
),
sentences AS (
  SELECT post_id, CAST(unnest(generate_series(0, len(sents) - 1)) AS INTEGER) AS pos, unnest(sents) AS sentence FROM s
),
toks AS (
  SELECT post_id, pos, unnest(regexp_extract_all(lower(sentence), '[a-z0-9]+')) AS tok,
         unnest(generate_series(1, len(regexp_extract_all(lower(sentence), '[a-z0-9]+')))) AS i
  FROM sentences
),
weights AS (
  SELECT t.post_id, t.pos,
         sum(CASE WHEN coalesce(n.is_negator, false) THEN -coalesce(l.weight, 0) ELSE coalesce(l.weight, 0) END) AS total
  FROM toks t
  LEFT JOIN lex l ON l.term = t.tok
  LEFT JOIN toks p ON p.post_id = t.post_id AND p.pos = t.pos AND p.i = t.i - 1
  LEFT JOIN lex n ON n.term = p.tok
  GROUP BY t.post_id, t.pos
)
SELECT s.post_id, s.pos, s.sentence, CAST(greatest(0, least(4, 2 + coalesce(w.total, 0))) AS INTEGER) AS class
FROM sentences s LEFT JOIN weights w USING (post_id, pos)"""

SPLIT_QUOTE_MESSAGES = """
SELECT "partition", "offset", string_split(value, ',')[1] AS price_text, string_split(value, ',')[2] AS time_text
FROM quote_messages"""

PARSE_PRICE = "WITH " + _MESSAGES + """
SELECT "partition", "offset", close FROM msg_parsed"""

PARSE_QUOTE_TIME = "WITH " + _MESSAGES + """
SELECT "partition", "offset", market_time FROM msg_parsed"""

CONVERT_ZONES = "WITH " + _MESSAGES + """
SELECT "partition", "offset", market_time, timezone('America/New_York', market_time) AS quote_ts,
       timezone('Europe/Stockholm', timezone('America/New_York', market_time)) AS display_time
FROM msg_parsed WHERE market_time IS NOT NULL"""

FORMAT_LOCAL_TIME = """
SELECT symbol, bucket_start, strftime(timezone('Europe/Stockholm', bucket_start), '%Y-%m-%dT%H:%M') AS time_text
FROM stored_series"""

CHART_SERIES = """
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY bucket_start) AS INTEGER) AS pos, bucket_start,
       strftime(timezone('Europe/Stockholm', bucket_start), '%Y-%m-%dT%H:%M') AS time_text, close, avg_sentiment
FROM stored_series"""

ORDER_SERIES = """
SELECT row_number() OVER (ORDER BY bucket_start, symbol) AS pos, symbol, bucket_start, close, avg_sentiment
FROM stored_series"""

UNPACK_SERIES = """
SELECT strftime(timezone('Europe/Stockholm', bucket_start), '%Y-%m-%dT%H:%M') AS timegen_text, symbol, close, avg_sentiment
FROM stored_series"""

# Landed responses once per (symbol, seq), parsed; feed A bars by key, feed B bars by position.
_PAYLOADS = """
pay AS (
  SELECT symbol, seq, any_value(feed) AS feed, any_value(interval_min) AS interval_min, any_value(body) AS body
  FROM quote_payloads GROUP BY symbol, seq
),
pay_parsed AS (
  SELECT symbol, seq, feed, interval_min, json_valid(body) AS is_json,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
              THEN json_extract(body, '$."Time Series (' || interval_min || 'min)"') END AS series,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS bars
  FROM pay
),
keyed AS (
  SELECT symbol, seq, interval_min, k,
         CASE WHEN regexp_full_match(k, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(k, '%Y-%m-%d %H:%M:%S') END AS market_time,
         json_extract_string(series, '$."' || k || '"."4. close"') AS close_text,
         CASE WHEN regexp_full_match(regexp_replace(json_extract_string(series, '$."' || k || '"."4. close"'), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+\\z', '', 'g'),
                                     '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(regexp_replace(json_extract_string(series, '$."' || k || '"."4. close"'), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+\\z', '', 'g') AS DOUBLE) END AS close
  FROM pay_parsed, unnest(json_keys(series)) t(k)
  WHERE feed = 'A' AND json_type(series) = 'OBJECT'
),
arrayed AS (
  SELECT symbol, seq, interval_min, CAST(i - 1 AS INTEGER) AS pos,
         CASE WHEN json_type(e, '$.close') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract_string(e, '$.close') AS DOUBLE) END AS close,
         CASE WHEN regexp_full_match(json_extract_string(e, '$.date'), '[0-9]{8}')
               AND regexp_full_match(json_extract_string(e, '$.minute'), '[0-9]{2}:[0-9]{2}')
              THEN try_strptime(json_extract_string(e, '$.date') || ' ' || json_extract_string(e, '$.minute'), '%Y%m%d %H:%M') END AS market_time,
         len(bars) AS n
  FROM pay_parsed, unnest(bars) WITH ORDINALITY t(e, i)
  WHERE feed = 'B'
),
newest_keyed AS (
  SELECT symbol, seq, close, close_text, market_time, max_key, n FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, seq ORDER BY market_time DESC NULLS LAST, k DESC) AS rn,
           max(k) OVER (PARTITION BY symbol, seq) AS max_key, count(*) OVER (PARTITION BY symbol, seq) AS n
    FROM keyed)
  WHERE rn = 1
),
last_arrayed AS (SELECT * FROM arrayed WHERE pos = n - 1),
payload_checks AS (
  SELECT p.symbol, p.seq, p.feed,
         CASE WHEN NOT p.is_json THEN 'not_json'
              WHEN p.feed = 'A' THEN
                CASE WHEN p.series IS NULL OR json_type(p.series) <> 'OBJECT' THEN 'no_series'
                     WHEN len(json_keys(p.series)) = 0 THEN 'empty_series'
                     WHEN nk.close IS NULL THEN 'no_close' END
              WHEN p.feed = 'B' THEN
                CASE WHEN p.bars IS NULL THEN 'no_series'
                     WHEN len(p.bars) = 0 THEN 'empty_series'
                     WHEN la.close IS NULL THEN 'no_close' END
              ELSE 'unknown_feed' END AS reason,
         CASE WHEN p.feed = 'A' THEN len(json_keys(p.series)) ELSE len(p.bars) END AS n
  FROM pay_parsed p
  LEFT JOIN newest_keyed nk ON nk.symbol = p.symbol AND nk.seq = p.seq AND p.feed = 'A'
  LEFT JOIN last_arrayed la ON la.symbol = p.symbol AND la.seq = p.seq AND p.feed = 'B'
)"""

VALIDATE_PAYLOADS = "WITH " + _PAYLOADS + """
SELECT symbol, seq, feed, reason AS reject_reason, CAST(CASE WHEN reason IS NULL THEN n END AS INTEGER) AS n_bars
FROM payload_checks"""

EXTRACT_KEYED_BARS = "WITH " + _PAYLOADS + """
SELECT symbol, seq, interval_min, market_time, close FROM keyed"""

EXTRACT_ARRAY_BARS = "WITH " + _PAYLOADS + """
SELECT symbol, seq, pos, interval_min, market_time, close FROM arrayed"""

NEWEST_KEYED_BAR = "WITH " + _PAYLOADS + """
SELECT symbol, seq, market_time, close FROM newest_keyed"""

LAST_ARRAY_BAR = "WITH " + _PAYLOADS + """
SELECT symbol, seq, pos, market_time, close FROM last_arrayed"""

TRUNCATE_PRICE = "WITH " + _PAYLOADS + """
SELECT symbol, seq, CAST(trunc(close) AS INTEGER) AS close_int FROM last_arrayed"""

FILTER_ON_GRID = "WITH " + _PAYLOADS + """
SELECT symbol, seq, pos, market_time, close FROM arrayed WHERE minute(market_time) % interval_min = 0"""

LATEST_REVISION = "WITH " + _PAYLOADS + """
SELECT symbol, interval_min, market_time, arg_max(close, seq) AS close, max(seq) AS seq, count(*) AS n_versions
FROM keyed WHERE close IS NOT NULL GROUP BY symbol, interval_min, market_time"""

_MERGED_QUOTES = _PAYLOADS + """,
candidates AS (
  SELECT symbol, seq, market_time, close, 'A' AS feed FROM keyed WHERE interval_min = 5
  UNION ALL
  SELECT symbol, seq, market_time, close, 'B' AS feed FROM arrayed WHERE minute(market_time) % 5 = 0
),
merged AS (
  SELECT symbol, timezone('America/New_York', market_time) AS quote_ts, arg_max(close, seq) AS close,
         max(seq) AS seq, arg_max(feed, seq) AS feed
  FROM candidates WHERE close IS NOT NULL AND market_time IS NOT NULL
  GROUP BY 1, 2
)"""

MERGE_QUOTE_FEEDS = "WITH " + _MERGED_QUOTES + """
SELECT symbol, quote_ts, close, seq, feed FROM merged"""

SENTIMENT_PRICE_FROM_PAYLOADS = "WITH " + _FACTS + "," + _MERGED_QUOTES + """,
means AS (""" + _interval_sentiment(5) + """
)
SELECT m.symbol, m.bucket_start, q.close, m.avg_sentiment, m.n_posts, m.last_post_at
FROM means m JOIN merged q ON q.symbol = m.symbol AND q.quote_ts = m.bucket_start"""

_PRODUCED = _PAYLOADS + """,
cand_a AS (
  SELECT nk.symbol, nk.seq, '"' || (json_extract_string(p.series, '$."' || nk.max_key || '"."4. close"')) || '",' || nk.max_key AS value
  FROM newest_keyed nk JOIN pay_parsed p ON p.symbol = nk.symbol AND p.seq = nk.seq
),
cand_b AS (
  SELECT la.symbol, la.seq,
         regexp_replace(CAST(la.close AS VARCHAR), '\\.0$', '') || ',' || strftime(la.market_time, '%Y-%m-%d %H:%M:00') AS value
  FROM last_arrayed la
  WHERE la.close IS NOT NULL AND la.market_time IS NOT NULL AND minute(la.market_time) % la.interval_min = 0
),
msgs_a AS (
  SELECT symbol, value, seq FROM (
    SELECT *, lag(value) OVER (PARTITION BY symbol ORDER BY seq) AS prev FROM cand_a WHERE value IS NOT NULL)
  WHERE prev IS NULL OR prev <> value
),
msgs_b AS (
  SELECT symbol, value, seq FROM (
    SELECT *, lag(value) OVER (PARTITION BY symbol ORDER BY seq) AS prev FROM cand_b WHERE value IS NOT NULL)
  WHERE prev IS NULL OR prev <> value
)"""

FEED_A_TO_MESSAGES = "WITH " + _PRODUCED + """
SELECT symbol, value, seq FROM msgs_a"""

FEED_B_TO_MESSAGES = "WITH " + _PRODUCED + """
SELECT symbol, value, seq FROM msgs_b"""

WRITE_QUOTE_MESSAGES = "WITH " + _PRODUCED + """
SELECT symbol AS key, value, seq FROM msgs_a UNION ALL SELECT symbol AS key, value, seq FROM msgs_b"""

ENCODE_QUOTES = "WITH " + _MESSAGES + """
SELECT symbol, quote_ts,
       regexp_replace(CAST(close AS VARCHAR), '\\.0$', '') || ',' || strftime(timezone('America/New_York', quote_ts), '%Y-%m-%d %H:%M:%S') AS value
FROM decoded"""

QUARANTINE_REPORT = "WITH " + _POSTS_ONCE + "," + _PAYLOADS + """,
post_reasons AS (
  SELECT CASE WHEN text IS NULL THEN 'null_text' WHEN text = '' THEN 'empty_text'
              WHEN regexp_matches(text, '^[ \\t\\r\\n]*\\z') THEN 'blank_text' END AS reason
  FROM posts_once
),
message_reasons AS (
  SELECT CASE WHEN value IS NULL OR regexp_replace(value, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+\\z', '', 'g') = '' THEN 'no_value'
              WHEN NOT contains(value, ',') THEN 'no_time'
              WHEN price IS NULL THEN 'bad_price'
              WHEN wall IS NULL THEN 'bad_time' END AS reason
  FROM (
    SELECT value,
      CASE WHEN regexp_full_match(regexp_replace(replace(string_split(value, ',')[1], '"', ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+\\z', '', 'g'),
                                  '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(regexp_replace(replace(string_split(value, ',')[1], '"', ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+\\z', '', 'g') AS DOUBLE) END AS price,
      CASE WHEN regexp_full_match(regexp_replace(string_split(value, ',')[2], '^[ \\t\\r\\n]+|[ \\t\\r\\n]+\\z', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(regexp_replace(string_split(value, ',')[2], '^[ \\t\\r\\n]+|[ \\t\\r\\n]+\\z', '', 'g'), '%Y-%m-%d %H:%M:%S')
           WHEN regexp_full_match(regexp_replace(string_split(value, ',')[2], '^[ \\t\\r\\n]+|[ \\t\\r\\n]+\\z', '', 'g'), '[0-9]{4}:[0-9]{2}:[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(regexp_replace(string_split(value, ',')[2], '^[ \\t\\r\\n]+|[ \\t\\r\\n]+\\z', '', 'g'), '%Y:%m:%d %H:%M:%S') END AS wall
    FROM quote_messages)
),
all_reasons AS (
  SELECT 'posts' AS source, reason FROM post_reasons
  UNION ALL SELECT 'quote_payloads', reason FROM payload_checks
  UNION ALL SELECT 'quote_messages', reason FROM message_reasons
)
SELECT source, reason, count(*) AS n FROM all_reasons WHERE reason IS NOT NULL GROUP BY 1, 2"""

LATE_POST_REFRESH = "WITH " + _FACTS + f""",
arrivals AS (SELECT post_id, min(received_at) AS first_in, min(created_at) AS c_at FROM posts GROUP BY post_id),
late AS (SELECT post_id FROM arrivals WHERE first_in >= TIMESTAMPTZ '2026-10-26 00:00:00+00' AND c_at < TIMESTAMPTZ '2026-10-26 00:00:00+00'),
per_bucket AS (
  SELECT symbol, {_bucket('t_us', 60)} AS bucket_start, avg(class) AS avg_sentiment, count(*) AS n_posts,
         max(created_at) AS last_post_at, count(*) FILTER (WHERE post_id IN (SELECT post_id FROM late)) AS n_late
  FROM facts GROUP BY 1, 2
)
SELECT * FROM per_bucket WHERE n_late > 0"""


# Closed 5-minute intervals of the event-time join: those ending at or before
# W = min(latest counted post, latest valid quote) - 4 days.
STREAM_SENTIMENT_VS_PRICE = "WITH " + _FACTS + "," + _MESSAGES + """,
means AS (""" + _interval_sentiment(5) + """
),
results AS (
  SELECT m.symbol, m.bucket_start, d.close, m.avg_sentiment, m.n_posts, m.last_post_at
  FROM means m JOIN decoded d ON d.symbol = m.symbol AND d.quote_ts = m.bucket_start
),
w AS (SELECT least((SELECT max(created_at) FROM facts), (SELECT max(quote_ts) FROM msg_valid)) - INTERVAL 96 HOUR AS w)
SELECT r.* FROM results r, w WHERE r.bucket_start + INTERVAL 5 MINUTE <= w.w"""

STREAM_SCORE_POSTS = "WITH " + _SCORED + """,
first_scored AS (
  SELECT p.post_id, min(p.received_at) AS received_at
  FROM posts p
  WHERE p.text IS NOT NULL AND NOT regexp_matches(p.text, '^[ \\t\\r\\n]*\\z')
  GROUP BY p.post_id
)
SELECT s.post_id, s.created_at, f.received_at, s.main_sentence, s.class
FROM scored s JOIN first_scored f USING (post_id)"""

STREAM_POST_QUARANTINE = """
WITH flagged AS (
  SELECT post_id, received_at,
         text IS NULL OR regexp_matches(text, '^[ \\t\\r\\n]*\\z') AS no_text,
         row_number() OVER (PARTITION BY post_id ORDER BY received_at) AS rn
  FROM posts
)
SELECT post_id, received_at, CASE WHEN no_text THEN 'no_text' ELSE 'repeat' END AS reason
FROM flagged WHERE no_text OR rn > 1"""

STREAM_QUOTE_INGEST = "WITH " + _PRODUCED + """
SELECT symbol, 'A' AS feed, value, seq FROM msgs_a UNION ALL SELECT symbol, 'B' AS feed, value, seq FROM msgs_b"""

# Streaming jobs whose final output a statement gives (read as one backlog).
QUOTE_GAP_REPORT = "WITH " + _FACTS + "," + _MERGED_QUOTES + ",\nmeans AS (" + _interval_sentiment(5) + """
),
buckets AS (
  SELECT symbol, bucket_start, timezone('America/New_York', bucket_start) AS wall FROM means
),
causes AS (
  SELECT b.symbol, CAST(b.wall AS DATE) AS trading_day,
         CASE WHEN EXISTS (SELECT 1 FROM merged m WHERE m.symbol = b.symbol AND m.quote_ts = b.bucket_start) THEN 'quote'
              WHEN count(c.seq) = 0 THEN 'no_poll'
              WHEN count(*) FILTER (WHERE c.reason IS NULL) = 0 THEN 'rejected' ELSE 'off_grid' END AS cause
  FROM buckets b
  LEFT JOIN (SELECT p.symbol, p.fetched_at, k.seq, k.reason FROM quote_payloads p JOIN payload_checks k USING (symbol, seq)) c
    ON c.symbol = b.symbol AND c.fetched_at >= b.bucket_start AND c.fetched_at < b.bucket_start + INTERVAL 5 MINUTE
  WHERE isodow(b.wall) <= 5 AND CAST(b.wall AS TIME) >= TIME '09:30:00' AND CAST(b.wall AS TIME) < TIME '16:00:00'
  GROUP BY b.symbol, b.bucket_start, b.wall
)
SELECT symbol, trading_day, count(*) AS n_buckets, count(*) FILTER (WHERE cause = 'no_poll') AS n_no_poll,
       count(*) FILTER (WHERE cause = 'rejected') AS n_rejected, count(*) FILTER (WHERE cause = 'off_grid') AS n_off_grid
FROM causes GROUP BY symbol, trading_day"""

SENTIMENT_BEFORE_QUOTE = "WITH " + _FACTS + "," + _MESSAGES + """
SELECT d.symbol, d.quote_ts, any_value(d.close) AS close, avg(f.class) AS avg_sentiment, count(f.post_id) AS n_posts
FROM decoded d
LEFT JOIN facts f ON f.symbol = d.symbol AND f.created_at < d.quote_ts AND f.created_at >= d.quote_ts - INTERVAL 60 MINUTE
GROUP BY d.symbol, d.quote_ts"""

STALE_RESULTS = _FLAGSHIP + """
SELECT * FROM (
  SELECT symbol, bucket_start,
         CASE WHEN s.n_posts IS NULL THEN 'missing' WHEN r.n_posts IS NULL THEN 'orphan'
              WHEN (s.close IS NULL) <> (r.close IS NULL) OR abs(s.close - r.close) > 0.000001
                OR abs(s.avg_sentiment - r.avg_sentiment) > 0.000001
                OR s.n_posts <> r.n_posts OR s.last_post_at <> r.last_post_at THEN 'changed' END AS status,
         s.close, r.close, s.avg_sentiment, r.avg_sentiment, s.n_posts, r.n_posts
  FROM stored_series s FULL JOIN results r USING (symbol, bucket_start)
) WHERE status IS NOT NULL"""

WORD_LABEL_REPORT = "WITH " + _SCORED + """,
words AS (
  SELECT DISTINCT t.post_id, t.tok FROM toks t
  LEFT JOIN toks p ON p.post_id = t.post_id AND p.i = t.i - 1
  WHERE coalesce(p.tok NOT IN (SELECT term FROM lex WHERE is_negator), true)
)
SELECT w.tok AS word, count(*) AS n_labels, avg(l.label) AS mean_label, any_value(x.weight) AS weight
FROM words w JOIN sentiment_labels l ON l.post_id = w.post_id AND l.label IS NOT NULL
LEFT JOIN lex x ON x.term = w.tok
GROUP BY w.tok"""

# Counted posts as the streams take them: each post as in its first English delivery with a sentence.
_FIRST_DELIVERIES = """
posts_once AS (
  SELECT post_id, arg_min(created_at, received_at) AS created_at, min(received_at) AS received_at, 'en' AS lang,
         arg_min(coalesce(is_retweet, false), received_at) AS is_retweet, arg_min(text, received_at) AS text
  FROM posts
  WHERE lang = 'en' AND text IS NOT NULL AND NOT (text = '' OR regexp_matches(text, '^[ \\t\\r\\n]*\\z'))
  GROUP BY post_id
)"""
_DELIVERED = _FACTS.replace(_POSTS_ONCE, _FIRST_DELIVERIES)

SENTIMENT_DRIVERS = "WITH " + _DELIVERED + """,
signed AS (
  SELECT t.post_id, t.tok, CASE WHEN coalesce(n.is_negator, false) THEN -l.weight ELSE l.weight END AS weight
  FROM toks t
  JOIN lex l ON l.term = t.tok AND l.weight <> 0
  LEFT JOIN toks p ON p.post_id = t.post_id AND p.i = t.i - 1
  LEFT JOIN lex n ON n.term = p.tok
),
used AS (SELECT post_id, tok, sum(weight) AS weight FROM signed GROUP BY post_id, tok),
pulls AS (
  SELECT u.post_id, u.tok, s.class - greatest(0, least(4, 2 + w.total - u.weight)) AS pull
  FROM used u JOIN weights w USING (post_id) JOIN scored s USING (post_id)
),
days AS (
  SELECT symbol, CAST(created_at AS DATE) AS day, avg(class) AS avg_sentiment, count(*) AS n FROM facts GROUP BY ALL
)
SELECT f.symbol, d.day, p.tok AS word, count(*) AS n_posts, any_value(d.avg_sentiment) AS avg_sentiment,
       CAST(sum(p.pull) AS DOUBLE) / any_value(d.n) AS effect
FROM facts f
JOIN days d ON d.symbol = f.symbol AND d.day = CAST(f.created_at AS DATE)
JOIN pulls p ON p.post_id = f.post_id
GROUP BY f.symbol, d.day, p.tok"""

RESULTS_AS_KNOWN = "WITH " + _DELIVERED + "," + _MESSAGES + f""",
arrived AS (SELECT f.*, p.received_at, {_bucket('t_us', 5)} AS bucket_start FROM facts f JOIN posts_once p USING (post_id)),
means AS (
  SELECT symbol, bucket_start, bucket_start + INTERVAL 6 MINUTE AS known_at, avg(class) AS avg_sentiment, count(*) AS n_posts,
         avg(class) FILTER (WHERE received_at <= bucket_start + INTERVAL 6 MINUTE) AS known_avg_sentiment,
         count(*) FILTER (WHERE received_at <= bucket_start + INTERVAL 6 MINUTE) AS known_n_posts
  FROM arrived GROUP BY symbol, bucket_start
),
early AS (
  SELECT symbol, quote_ts, arg_max(close, ("timestamp", "offset", "partition")) AS close
  FROM msg_valid WHERE "timestamp" <= quote_ts + INTERVAL 6 MINUTE GROUP BY symbol, quote_ts
)
SELECT m.symbol, m.bucket_start, m.known_at, e.close AS known_close, d.close, m.known_avg_sentiment, m.avg_sentiment,
       m.known_n_posts, m.n_posts
FROM means m
JOIN decoded d ON d.symbol = m.symbol AND d.quote_ts = m.bucket_start
LEFT JOIN early e ON e.symbol = m.symbol AND e.quote_ts = m.bucket_start"""

MOOD_SHIFT_ALERTS = "WITH " + _DELIVERED + ",\nmeans AS (" + _interval_sentiment(60) + """
),
usual AS (
  SELECT m.symbol, m.bucket_start, avg(f.class) AS mean, count(f.class) AS n, stddev_pop(f.class) AS s,
         count(DISTINCT f.class) > 1 AS differ
  FROM means m
  LEFT JOIN facts f ON f.symbol = m.symbol AND f.created_at < m.bucket_start AND f.created_at >= m.bucket_start - INTERVAL 168 HOUR
  GROUP BY m.symbol, m.bucket_start
),
shifts AS (
  SELECT m.symbol, m.bucket_start, m.avg_sentiment, m.n_posts, u.mean AS usual_sentiment, u.n AS n_usual,
         CASE WHEN u.differ THEN (m.avg_sentiment - u.mean) * sqrt(m.n_posts) / u.s END AS shift
  FROM means m JOIN usual u ON u.symbol = m.symbol AND u.bucket_start = m.bucket_start
)
SELECT *, coalesce(abs(shift) >= 3, false) AS alert FROM shifts"""

STREAM_BY_QUERY = {
}

# Query name -> reference statement.
BY_QUERY = {
    "score_posts": SCORE_POSTS,
    "label_sentiment": LABEL_SENTIMENT,
    "interval_sentiment": INTERVAL_SENTIMENT,
    "original_post_sentiment": ORIGINAL_POST_SENTIMENT,
    "multi_interval_sentiment": MULTI_INTERVAL_SENTIMENT,
    "last_post_time": LAST_POST_TIME,
    "sentiment_label_shares": SENTIMENT_LABEL_SHARES,
    "tracked_post_facts": TRACKED_POST_FACTS,
    "keyword_sentiment": KEYWORD_SENTIMENT,
    "decode_quote_messages": DECODE_QUOTE_MESSAGES,
    "quote_arrival_lag": QUOTE_ARRIVAL_LAG,
    "changed_quotes": CHANGED_QUOTES,
    "sentiment_price_batch": SENTIMENT_PRICE_BATCH,
    "preview_results": PREVIEW_RESULTS,
    "sentiment_price_correlation": SENTIMENT_PRICE_CORRELATION,
    "pack_result": PACK_RESULT,
    "multi_interval_results": MULTI_INTERVAL_RESULTS,
    "unmatched_buckets": UNMATCHED_BUCKETS,
    "dedupe_posts": DEDUPE_POSTS,
    "validate_text": VALIDATE_TEXT,
    "filter_language": FILTER_LANGUAGE,
    "drop_retweets": DROP_RETWEETS,
    "tag_symbol": TAG_SYMBOL,
    "track_keywords": TRACK_KEYWORDS,
    "tag_last_keyword": TAG_LAST_KEYWORD,
    "post_arrival_lag": POST_ARRIVAL_LAG,
    "bucket_time": BUCKET_TIME,
    "split_sentences": SPLIT_SENTENCES,
    "tokenize_posts": TOKENIZE_POSTS,
    "score_sentences": SCORE_SENTENCES,
    "split_quote_messages": SPLIT_QUOTE_MESSAGES,
    "parse_price": PARSE_PRICE,
    "parse_quote_time": PARSE_QUOTE_TIME,
    "convert_zones": CONVERT_ZONES,
    "format_local_time": FORMAT_LOCAL_TIME,
    "chart_series": CHART_SERIES,
    "order_series": ORDER_SERIES,
    "unpack_series": UNPACK_SERIES,
    "validate_payloads": VALIDATE_PAYLOADS,
    "extract_keyed_bars": EXTRACT_KEYED_BARS,
    "extract_array_bars": EXTRACT_ARRAY_BARS,
    "newest_keyed_bar": NEWEST_KEYED_BAR,
    "last_array_bar": LAST_ARRAY_BAR,
    "truncate_price": TRUNCATE_PRICE,
    "filter_on_grid": FILTER_ON_GRID,
    "latest_revision": LATEST_REVISION,
    "merge_quote_feeds": MERGE_QUOTE_FEEDS,
    "sentiment_price_from_payloads": SENTIMENT_PRICE_FROM_PAYLOADS,
    "feed_a_to_messages": FEED_A_TO_MESSAGES,
    "feed_b_to_messages": FEED_B_TO_MESSAGES,
    "write_quote_messages": WRITE_QUOTE_MESSAGES,
    "encode_quotes": ENCODE_QUOTES,
    "quarantine_report": QUARANTINE_REPORT,
    "late_post_refresh": LATE_POST_REFRESH,
    "quote_gap_report": QUOTE_GAP_REPORT,
    "sentiment_before_quote": SENTIMENT_BEFORE_QUOTE,
    "stale_results": STALE_RESULTS,
    "word_label_report": WORD_LABEL_REPORT,
}

INSIGHTS_BY_QUERY = {
    "sentiment_drivers": SENTIMENT_DRIVERS,
    "results_as_known": RESULTS_AS_KNOWN,
}
