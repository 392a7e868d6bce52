"""Reference SQL for DuckDB, stating what each review query returns.

The statements run over the Parquet tables registered as views under their
own names (``product_reviews``, ``stopwords``, ``lemmas``, ``lexicon``,
``modifiers``, ``feature_terms``). They spell every rule out relationally
(tokens as rows, previous tokens by ``lag``), independently of the Spark
plans, so a match is evidence that both read the rules the same way.

White space follows Unicode (``\\s`` is ASCII in DuckDB's regex engine), and
NaN is turned into NULL first because DuckDB orders NaN above every number.
"""

from __future__ import annotations

# Unicode white space, spelled out for DuckDB's regex engine.
WS = r"\t\n\x{0B}\f\r\x{1c}-\x{1f}\x{85}\p{Z}"

FEED = """feed AS (
  SELECT * REPLACE (
    CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
    CASE WHEN isnan(num_helpful) THEN NULL ELSE num_helpful END AS num_helpful)
  FROM product_reviews)"""

ANALYSIS = "name, brand, categories, text, rating, do_recommend, num_helpful, date_raw, title, username, user_city, user_province"
ALL_COLUMNS = (
    "review_id, product_id, name, brand, categories, text, rating, do_recommend, num_helpful, date_raw, "
    "title, username, user_city, user_province, ingested_at"
)

DEDUP = f"""dedup AS (
  SELECT min(review_id) AS review_id, min_by(product_id, review_id) AS product_id, {ANALYSIS}
  FROM feed GROUP BY {ANALYSIS})"""


def parsed_ts(raw: str) -> str:
    """Wall-clock timestamp of review date text; NULL when it does not parse."""
    s = f"regexp_replace({raw}, '^[{WS}]+|[{WS}]+$', '', 'g')"
    iso = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?"
    clock = r"[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)"
    us = r"[0-9]{2}/[0-9]{2}/[0-9]{4}"
    return f"""(CASE
    WHEN regexp_full_match({s}, '{iso}') AND substr({s}, 1, 4) <> '0000'
      THEN TRY_CAST(substr({s}, 1, 10) || ' ' || coalesce(nullif(regexp_extract({s}, '{clock}', 1), ''), '00:00:00') AS TIMESTAMP)
    WHEN regexp_full_match({s}, '{us}') AND substr({s}, 7, 4) <> '0000'
      THEN TRY_CAST(substr({s}, 7, 4) || '-' || substr({s}, 1, 2) || '-' || substr({s}, 4, 2) AS TIMESTAMP)
  END)"""


def zone_minutes(raw: str) -> str:
    s = f"regexp_replace({raw}, '^[{WS}]+|[{WS}]+$', '', 'g')"
    zone = f"regexp_extract({s}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', 1)"
    return f"""(CASE WHEN {zone} = 'Z' THEN 0
    WHEN {zone} <> '' THEN (CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END)
      * (CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(substr({zone}, 5, 2) AS INTEGER)) END)"""


FILLED = f"""parsed AS (SELECT *, {parsed_ts('date_raw')} AS ts FROM dedup),
mean_ts AS (SELECT CASE WHEN count(ts) > 0 THEN make_timestamp(CAST(sum(epoch_us(ts))::HUGEINT // count(ts) AS BIGINT)) END AS m FROM parsed),
flag_mode AS (
  SELECT (SELECT do_recommend FROM dedup WHERE do_recommend IS NOT NULL
          GROUP BY do_recommend ORDER BY count(*) DESC, do_recommend LIMIT 1) AS m),
prepared AS (
  SELECT review_id, product_id, name, brand, categories, text,
    coalesce(rating, 0.0) AS rating, coalesce(do_recommend, (SELECT m FROM flag_mode)) AS do_recommend,
    coalesce(num_helpful, 0.0) AS num_helpful, coalesce(title, 'Untitled') AS title,
    coalesce(username, 'Unknown') AS username, ts IS NULL AS filled,
    coalesce(ts, (SELECT m FROM mean_ts)) AS review_ts
  FROM parsed)"""


def time_text(ts: str) -> str:
    micros = f"(epoch_us({ts}) % 1000000)"
    return f"(strftime({ts}, '%H:%M:%S') || CASE WHEN {micros} <> 0 THEN '.' || lpad(CAST({micros} AS VARCHAR), 6, '0') ELSE '' END)"


def cleaned(src: str, column: str, out: str) -> str:
    """CTEs ending in ``{out}(rid, {out})``: the cleaning chain over ``src(rid, {column})``.

    Contractions all hold an apostrophe and punctuation is already gone
    when they are expanded, so that step changes nothing here.
    """
    bare = f"regexp_replace(regexp_replace(lower({column}), '[^\\p{{L}}\\p{{N}}_{WS}]', '', 'g'), '\\p{{Nd}}', '', 'g')"
    split = f"list_filter(string_split_regex({bare}, '[{WS}]+'), lambda x: x <> '')"
    fused = f"flatten(list_transform({split}, lambda x: CASE WHEN x = 'cannot' THEN ['can', 'not'] ELSE [x] END))"
    return f"""{out}_t AS (SELECT rid, {fused} AS toks FROM {src}),
{out}_u AS (SELECT rid, UNNEST(toks) AS tok, generate_subscripts(toks, 1) AS pos FROM {out}_t),
{out}_k AS (
  SELECT u.rid, u.pos, coalesce(l.lemma, u.tok) AS w FROM {out}_u u
  LEFT JOIN stopwords s ON s.word = u.tok LEFT JOIN lemmas l ON l.form = u.tok
  WHERE s.word IS NULL OR u.tok = 'not'),
{out}_j AS (SELECT rid, string_agg(w, ' ' ORDER BY pos) AS j FROM {out}_k GROUP BY rid),
{out} AS (SELECT t.rid, CASE WHEN t.toks IS NULL THEN NULL ELSE coalesce(j.j, '') END AS {out}
  FROM {out}_t t LEFT JOIN {out}_j j ON j.rid = t.rid)"""


def _step(prev: str, k: int, factor: float) -> str:
    active = f"(p{k} IS NOT NULL AND val{k} IS NULL)"
    boosted = f"(CASE WHEN {active} THEN {prev} + coalesce(b{k}, 0) * {factor} * sign({prev}) ELSE {prev} END)"
    return f"(CASE WHEN {active} AND coalesce(n{k}, false) THEN {boosted} * -0.74 ELSE {boosted} END)"


def scored(src: str, column: str) -> str:
    """CTEs ending in ``scored(rid, compound)`` over ``src(rid, {column})``."""
    lags = ",\n    ".join(
        f"lag(val, {k}) OVER w AS val{k}, lag(boost, {k}) OVER w AS b{k}, lag(neg, {k}) OVER w AS n{k}, lag(pos, {k}) OVER w AS p{k}"
        for k in (1, 2, 3)
    )
    return f"""sw AS (SELECT rid, list_filter(string_split({column}, ' '), lambda x: x <> '') AS ws FROM {src} WHERE {column} IS NOT NULL),
su AS (SELECT rid, UNNEST(ws) AS w, generate_subscripts(ws, 1) AS pos FROM sw),
sa AS (SELECT su.rid, su.pos, lx.valence AS val, m.boost AS boost, m.negates AS neg
  FROM su LEFT JOIN lexicon lx ON lx.word = su.w LEFT JOIN modifiers m ON m.word = su.w),
sl AS (SELECT rid, pos, CASE WHEN val IS NOT NULL AND NOT coalesce(NOT neg, false) THEN val END AS v0,
    {lags}
  FROM sa WINDOW w AS (PARTITION BY rid ORDER BY pos)),
sv1 AS (SELECT *, {_step('v0', 1, 1.0)} AS v1 FROM sl),
sv2 AS (SELECT *, {_step('v1', 2, 0.95)} AS v2 FROM sv1),
sv3 AS (SELECT *, {_step('v2', 3, 0.9)} AS v3 FROM sv2),
ssum AS (SELECT rid, sum(coalesce(v3, 0.0)) AS s FROM sv3 GROUP BY rid),
scored AS (SELECT c.rid, CASE WHEN c.{column} IS NULL THEN NULL
    ELSE round(coalesce(s.s, 0.0) / sqrt(coalesce(s.s, 0.0) * coalesce(s.s, 0.0) + 15), 4) END AS compound
  FROM {src} c LEFT JOIN ssum s ON s.rid = c.rid)"""


LABEL = """CASE WHEN compound >= 0.05 THEN 'positive' WHEN compound <= -0.05 THEN 'negative'
    WHEN compound IS NOT NULL THEN 'neutral' END"""

LABELLED = f"""{FEED},
{DEDUP},
{FILLED},
src AS (SELECT review_id AS rid, text, title FROM prepared),
{cleaned('src', 'text', 'cleaned_review')},
{cleaned('src', 'title', 'cleaned_title')},
body AS (SELECT r.rid, r.cleaned_review FROM cleaned_review r),
{scored('body', 'cleaned_review')},
labelled AS (
  SELECT p.*, r.cleaned_review, t.cleaned_title, s.compound, {LABEL} AS sentiment
  FROM prepared p JOIN cleaned_review r ON r.rid = p.review_id JOIN cleaned_title t ON t.rid = p.review_id
  JOIN scored s ON s.rid = p.review_id),
lab AS (
  SELECT *, CASE WHEN sentiment = 'positive' THEN 1 WHEN sentiment IN ('negative', 'neutral') THEN 0 END AS sentiment_binary,
    CASE WHEN sentiment = 'negative' THEN -1 WHEN sentiment = 'positive' THEN 1 ELSE 0 END AS sentiment_multiple
  FROM labelled)"""

SENTIMENT_DOMAIN = "(VALUES ('positive'), ('negative'), ('neutral')) AS dom(sentiment)"


def _top_terms(keys: list[str], k: int = 200) -> str:
    key_list = ", ".join(keys)
    by = f"PARTITION BY {key_list}" if keys else ""
    sel = f"{key_list}, " if keys else ""
    join_on = " AND ".join([f"c.{x} = p.{x}" for x in keys] + ["p.term = c.singular"])
    return f"""toks AS (SELECT {sel}UNNEST(list_filter(string_split(cleaned_review, ' '), lambda x: x <> '')) AS term FROM lab
  {"WHERE sentiment IS NOT NULL" if keys else "WHERE cleaned_review IS NOT NULL"}),
counts AS (SELECT {sel}term, count(*) AS n FROM toks GROUP BY ALL),
cand AS (SELECT *, CASE WHEN term LIKE '%s' AND term NOT LIKE '%ss' AND length(term) > 1 THEN substr(term, 1, length(term) - 1) END AS singular FROM counts),
resolved AS (SELECT {", ".join("c." + x for x in keys) + ", " if keys else ""}CASE WHEN p.term IS NOT NULL THEN c.singular ELSE c.term END AS term, c.n
  FROM cand c LEFT JOIN counts p ON {join_on}),
merged AS (SELECT {sel}term, sum(n) AS n FROM resolved GROUP BY ALL),
ranked AS (SELECT {sel}term, n, row_number() OVER ({by} ORDER BY n DESC, term) AS rank,
  max(n) OVER ({by}) AS top FROM merged)
SELECT {sel}CAST(rank AS INTEGER) AS rank, term, CAST(n AS BIGINT) AS count, n / top AS weight
FROM ranked WHERE rank <= {k}"""


STARS = """stars AS (
  SELECT 'binary' AS task, review_id, sentiment_binary AS label, CASE WHEN rating >= 4 THEN 1 ELSE 0 END AS prediction,
    rating / 5 AS score FROM lab WHERE sentiment IS NOT NULL AND rating IN (1, 2, 3, 4, 5)
  UNION ALL
  SELECT 'ternary', review_id, sentiment_multiple,
    CASE WHEN rating <= 2 THEN -1 WHEN rating = 3 THEN 0 ELSE 1 END, NULL FROM lab
  WHERE sentiment IS NOT NULL AND rating IN (1, 2, 3, 4, 5)),
classes AS (SELECT * FROM (VALUES ('binary', 0), ('binary', 1), ('ternary', -1), ('ternary', 0), ('ternary', 1)) AS c(task, cls)),
cm AS (
  SELECT a.task, a.cls AS label, b.cls AS prediction, count(s.review_id) AS n
  FROM classes a JOIN classes b ON a.task = b.task
  LEFT JOIN stars s ON s.task = a.task AND s.label = a.cls AND s.prediction = b.cls
  GROUP BY ALL),
per_class AS (
  SELECT c.task, c.cls,
    sum(CASE WHEN cm.label = c.cls THEN n ELSE 0 END) AS support,
    sum(CASE WHEN cm.label = c.cls AND cm.prediction = c.cls THEN n ELSE 0 END) AS tp,
    sum(CASE WHEN cm.prediction = c.cls THEN n ELSE 0 END) AS predicted
  FROM classes c JOIN cm ON cm.task = c.task GROUP BY ALL),
prf AS (
  SELECT task, cls, support,
    CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
    CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall
  FROM per_class),
prf1 AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM prf)"""


def _auc(rows: str, keys: str) -> str:
    """AUC per ``keys`` over ``rows(keys, positive, score)``."""
    return f"""per_score AS (SELECT {keys}, score, count(*) FILTER (WHERE positive) AS p, count(*) FILTER (WHERE NOT positive) AS n
  FROM {rows} GROUP BY ALL),
below AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY {keys} ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM per_score),
auc AS (SELECT {keys}, CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (nb + 0.5 * n)) / (sum(p) * sum(n)) END AS auc
  FROM below GROUP BY ALL)"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


def reference_sql() -> dict[str, str]:
    """DuckDB SQL per query name, for queries whose result the SQL can state exactly."""
    q: dict[str, str] = {}
    q["scan_reviews"] = _with(FEED) + f"SELECT {ALL_COLUMNS} FROM feed"
    q["write_stage"] = q["scan_reviews"]
    q["select_columns"] = _with(FEED) + f"SELECT review_id, {ANALYSIS} FROM feed"
    q["filter_equals"] = _with(FEED) + "SELECT review_id, rating, do_recommend FROM feed WHERE rating = 5"
    q["drop_duplicates"] = _with(FEED, DEDUP) + f"SELECT review_id, {ANALYSIS} FROM dedup"
    q["duplicate_rows"] = _with(FEED) + f"""SELECT review_id, first_id FROM (
  SELECT review_id, min(review_id) OVER g AS first_id, row_number() OVER (g ORDER BY review_id) AS k
  FROM feed WINDOW g AS (PARTITION BY {ANALYSIS})) WHERE k > 1"""
    cols = [c.strip() for c in ALL_COLUMNS.split(",")]
    q["null_counts"] = _with(FEED) + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM feed" for c in cols
    )
    types = {"review_id": "bigint", "product_id": "bigint", "rating": "double", "do_recommend": "boolean",
             "num_helpful": "double", "ingested_at": "timestamp_ntz"}
    q["schema_profile"] = _with(FEED) + "\nUNION ALL\n".join(
        f"SELECT {i} AS position, '{c}' AS \"column\", '{types.get(c, 'string')}' AS data_type, count({c}) AS non_null FROM feed"
        for i, c in enumerate(cols)
    )
    q["drop_empty_columns"] = _with(FEED) + f"""SELECT "column", CAST(row_number() OVER (ORDER BY i) AS INTEGER) AS position FROM (
  {" UNION ALL ".join(f"SELECT {i} AS i, '{c}' AS \"column\", count({c}) AS n FROM feed" for i, c in enumerate(cols))}
) WHERE n > 0"""
    q["parse_timestamp"] = _with(FEED) + f"SELECT review_id, date_raw, {parsed_ts('date_raw')} AS review_ts FROM feed"
    q["strip_timezone"] = _with(FEED) + f"""SELECT * FROM (
  SELECT review_id, date_raw, {parsed_ts('date_raw')} AS review_ts, CAST({zone_minutes('date_raw')} AS INTEGER) AS offset_minutes FROM feed)
WHERE review_ts IS NOT NULL AND offset_minutes IS NOT NULL"""
    q["fill_constants"] = _with(FEED, DEDUP) + """SELECT review_id, coalesce(username, 'Unknown') AS username,
  coalesce(title, 'Untitled') AS title, coalesce(rating, 0.0) AS rating, coalesce(num_helpful, 0.0) AS num_helpful FROM dedup"""
    q["fill_mode"] = _with(FEED, DEDUP, FILLED) + "SELECT review_id, do_recommend FROM prepared"
    q["fill_mean_timestamp"] = _with(FEED, DEDUP, FILLED) + "SELECT review_id, review_ts, filled FROM prepared"
    q["split_date_time"] = _with(FEED, DEDUP, FILLED) + f"SELECT review_id, CAST(review_ts AS DATE) AS review_date, {time_text('review_ts')} AS review_time FROM prepared"
    q["prepare_reviews"] = _with(FEED, DEDUP, FILLED) + f"""SELECT review_id, name, brand, categories, text, rating, do_recommend, num_helpful,
  title, username, review_ts, CAST(review_ts AS DATE) AS review_date, {time_text('review_ts')} AS review_time FROM prepared"""
    stats = [("count", "CAST(count({c}) AS DOUBLE)"), ("mean", "avg({c})"), ("std", "stddev_samp({c})"), ("min", "min({c})"),
             ("25%", "quantile_cont({c}, 0.25)"), ("50%", "quantile_cont({c}, 0.5)"), ("75%", "quantile_cont({c}, 0.75)"), ("max", "max({c})")]
    q["describe_numeric"] = _with(FEED, DEDUP, FILLED) + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS statistic, {expr.format(c='rating')} AS rating, {expr.format(c='num_helpful')} AS num_helpful FROM prepared"
        for name, expr in stats
    )
    q["range_checks"] = _with(FEED, DEDUP, FILLED) + """SELECT 'rating_range' AS "check", count(*) FILTER (WHERE rating < 0 OR rating > 5) AS violations FROM prepared
UNION ALL SELECT 'helpful_negative', count(*) FILTER (WHERE num_helpful < 0) FROM prepared"""
    q["rating_distribution"] = _with(FEED, DEDUP, FILLED) + """SELECT CAST(r AS INTEGER) AS rating, count(p.review_id) AS count
FROM range(6) t(r) LEFT JOIN prepared p ON p.rating = r GROUP BY r"""
    q["recommend_distribution"] = _with(FEED, DEDUP, FILLED) + """SELECT d AS do_recommend, count(p.review_id) AS count,
  round(100.0 * count(p.review_id) / nullif(sum(count(p.review_id)) OVER (), 0), 1) AS percent
FROM (VALUES (true), (false)) AS dom(d) LEFT JOIN prepared p ON p.do_recommend = d GROUP BY d"""
    q["lowercase"] = _with(FEED) + "SELECT review_id, lower(text) AS lowered FROM feed"
    q["strip_punctuation"] = _with(FEED) + f"SELECT review_id, regexp_replace(text, '[^\\p{{L}}\\p{{N}}_{WS}]', '', 'g') AS stripped FROM feed"
    q["strip_digits"] = _with(FEED) + "SELECT review_id, regexp_replace(text, '\\p{Nd}', '', 'g') AS stripped FROM feed"
    q["clean_text"] = _with(
        FEED, "src AS (SELECT row_number() OVER () AS rid, review_id, text, title FROM feed)",
        cleaned("src", "text", "cleaned_review"), cleaned("src", "title", "cleaned_title"),
    ) + """SELECT s.review_id, r.cleaned_review, t.cleaned_title FROM src s
JOIN cleaned_review r ON r.rid = s.rid JOIN cleaned_title t ON t.rid = s.rid"""
    q["sentiment_score"] = _with(LABELLED) + "SELECT review_id, compound FROM lab"
    q["sentiment_label"] = _with(LABELLED) + "SELECT review_id, sentiment FROM lab"
    q["label_binary"] = _with(LABELLED) + "SELECT review_id, sentiment_binary FROM lab"
    q["label_ternary"] = _with(LABELLED) + "SELECT review_id, sentiment_multiple FROM lab"
    q["sentiment_distribution"] = _with(LABELLED) + f"""SELECT dom.sentiment, count(l.review_id) AS count,
  round(100.0 * count(l.review_id) / nullif(sum(count(l.review_id)) OVER (), 0), 1) AS percent
FROM {SENTIMENT_DOMAIN} LEFT JOIN lab l ON l.sentiment = dom.sentiment GROUP BY dom.sentiment"""
    q["rating_sentiment_agreement"] = _with(LABELLED) + f"""SELECT CAST(r AS INTEGER) AS rating, dom.sentiment, count(l.review_id) AS count
FROM range(6) t(r) CROSS JOIN {SENTIMENT_DOMAIN}
LEFT JOIN lab l ON l.rating = r AND l.sentiment = dom.sentiment GROUP BY ALL"""
    q["helpful_by_sentiment"] = _with(LABELLED) + f"""SELECT dom.sentiment, count(l.review_id) AS reviews,
  coalesce(sum(l.num_helpful), 0.0) AS total_helpful, avg(l.num_helpful) AS mean_helpful
FROM {SENTIMENT_DOMAIN} LEFT JOIN lab l ON l.sentiment = dom.sentiment GROUP BY dom.sentiment"""
    counts = ", ".join(f"count(*) FILTER (WHERE sentiment = '{s}') AS {s}" for s in ("positive", "negative", "neutral"))
    q["product_sentiment_summary"] = _with(LABELLED) + f"""SELECT product_id, count(*) AS reviews,
  avg(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END) AS mean_rating, avg(CAST(do_recommend AS DOUBLE)) AS recommend_share,
  {counts} FROM lab GROUP BY product_id"""
    q["brand_monthly_sentiment"] = _with(LABELLED) + f"""SELECT lower(regexp_replace(brand, '^[{WS}]+|[{WS}]+$', '', 'g')) AS brand_key,
  CAST(date_trunc('month', review_ts) AS DATE) AS month, count(*) AS reviews, avg(compound) AS mean_compound
FROM lab GROUP BY ALL"""
    q["category_sentiment"] = _with(
        LABELLED,
        f"""cats AS (SELECT UNNEST(list_distinct(list_filter(list_transform(string_split(categories, ','),
    lambda x: regexp_replace(x, '^[{WS}]+|[{WS}]+$', '', 'g')), lambda x: x <> ''))) AS category, sentiment FROM lab)""",
    ) + f"SELECT category, count(*) AS reviews, {counts} FROM cats GROUP BY category"
    q["reviewer_activity"] = _with(LABELLED) + """SELECT username, reviews, products, mean_rating, positive_share,
  CAST(row_number() OVER (ORDER BY reviews DESC, username) AS INTEGER) AS rank FROM (
  SELECT username, count(*) AS reviews, count(DISTINCT product_id) AS products,
    avg(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END) AS mean_rating,
    CASE WHEN count(sentiment) > 0 THEN count(*) FILTER (WHERE sentiment = 'positive') / count(sentiment) END AS positive_share
  FROM lab GROUP BY username)"""
    q["term_frequencies"] = _with(LABELLED, _top_terms([]))
    q["top_terms_by_sentiment"] = _with(LABELLED, _top_terms(["sentiment"])).replace(
        "SELECT sentiment, CAST(rank AS INTEGER) AS rank", "SELECT sentiment, CAST(rank AS INTEGER) AS rank"
    )
    vocab_counts = """vocab AS (SELECT DISTINCT term FROM feature_terms WHERE term IS NOT NULL),
vtoks AS (SELECT review_id, UNNEST(regexp_extract_all(cleaned_review, '[\\p{L}\\p{N}_]{2,}')) AS term FROM lab WHERE cleaned_review IS NOT NULL),
vcounts AS (SELECT review_id, term, count(*) AS count FROM vtoks WHERE term IN (SELECT term FROM vocab) GROUP BY ALL)"""
    q["vocabulary_counts"] = _with(LABELLED, vocab_counts) + "SELECT review_id, term, count FROM vcounts"
    q["aspect_sentiment"] = _with(LABELLED, vocab_counts) + """SELECT v.term, count(l.review_id) AS reviews, avg(l.compound) AS mean_compound,
  avg(CASE WHEN l.review_id IS NULL THEN NULL WHEN l.sentiment = 'negative' THEN 1.0 ELSE 0.0 END) AS share_negative
FROM vocab v LEFT JOIN vcounts c ON c.term = v.term LEFT JOIN lab l ON l.review_id = c.review_id GROUP BY v.term"""
    tfidf_parts = []
    for field, column in (("review", "cleaned_review"), ("title", "cleaned_title")):
        tfidf_parts.append(f"""SELECT '{field}' AS field, review_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS weight FROM (
  SELECT c.review_id, c.term, c.n * (ln((1 + (SELECT count(*) FROM lab WHERE {column} IS NOT NULL)) / (1 + d.df)) + 1) AS raw
  FROM (SELECT review_id, term, count(*) AS n FROM (
      SELECT review_id, UNNEST(regexp_extract_all({column}, '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term FROM lab WHERE {column} IS NOT NULL)
    WHERE term IN (SELECT term FROM vocab) GROUP BY ALL) c
  JOIN (SELECT term, count(DISTINCT review_id) AS df FROM (
      SELECT review_id, UNNEST(regexp_extract_all({column}, '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term FROM lab WHERE {column} IS NOT NULL)
    WHERE term IN (SELECT term FROM vocab) GROUP BY term) d ON d.term = c.term)""")
    q["tfidf"] = _with(LABELLED, vocab_counts) + "\nUNION ALL\n".join(tfidf_parts)
    q["confusion_matrix"] = _with(LABELLED, STARS) + "SELECT task, label, prediction, n AS count FROM cm"
    q["accuracy"] = _with(LABELLED, STARS) + """SELECT t.task, avg(CASE WHEN s.label = s.prediction THEN 1.0 ELSE 0.0 END) AS accuracy
FROM (VALUES ('binary'), ('ternary')) AS t(task) LEFT JOIN stars s ON s.task = t.task GROUP BY t.task"""
    q["weighted_metrics"] = _with(LABELLED, STARS) + """SELECT task, sum(precision * support) / sum(support) AS precision,
  sum(recall * support) / sum(support) AS recall, sum(f1 * support) / sum(support) AS f1 FROM prf1 GROUP BY task"""
    q["classification_report"] = _with(LABELLED, STARS) + """SELECT task, CAST(cls AS VARCHAR) AS "row", precision, recall, f1, CAST(support AS BIGINT) AS support FROM prf1
UNION ALL SELECT task, 'accuracy', NULL, NULL, sum(tp) / sum(support), CAST(sum(support) AS BIGINT) FROM per_class GROUP BY task
UNION ALL SELECT task, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM prf1 GROUP BY task
UNION ALL SELECT task, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM prf1 GROUP BY task"""
    binary_rows = "brows AS (SELECT task, label = 1 AS positive, score FROM stars WHERE task = 'binary')"
    tern_rows = """trows AS (SELECT s.task, c.cls, s.label = c.cls AS positive, CASE WHEN s.prediction = c.cls THEN 1.0 ELSE 0.0 END AS score
  FROM stars s JOIN classes c ON c.task = s.task WHERE s.task = 'ternary')"""
    q["roc_auc"] = _with(LABELLED, STARS, binary_rows, _auc("brows", "task")) + f""", b AS (SELECT * FROM auc),
{tern_rows.replace('trows AS', 'trows2 AS')}
SELECT task, auc FROM b
UNION ALL
SELECT 'ternary' AS task, sum(a.auc * sup.n) / sum(sup.n) AS auc FROM (
  SELECT cls, CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (nb + 0.5 * n)) / (sum(p) * sum(n)) END AS auc FROM (
    SELECT cls, score, p, n, coalesce(sum(n) OVER (PARTITION BY cls ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
    FROM (SELECT cls, score, count(*) FILTER (WHERE positive) AS p, count(*) FILTER (WHERE NOT positive) AS n FROM trows2 GROUP BY ALL))
  GROUP BY cls) a
JOIN (SELECT label AS cls, count(*) AS n FROM stars WHERE task = 'ternary' GROUP BY label) sup ON sup.cls = a.cls
WHERE a.auc IS NOT NULL"""
    q["data_quality_report"] = _with(FEED, DEDUP) + f"""SELECT measure, CAST(value AS BIGINT) AS value FROM (
  SELECT 'rows' AS measure, count(*) AS value FROM feed
  UNION ALL SELECT 'distinct_rows', count(*) FROM dedup
  UNION ALL SELECT 'duplicate_rows', (SELECT count(*) FROM feed) - (SELECT count(*) FROM dedup)
  UNION ALL {" UNION ALL ".join(f"SELECT 'null_{c}', count(*) FILTER (WHERE {c} IS NULL) FROM feed" for c in cols)}
  UNION ALL SELECT 'rating_range', count(*) FILTER (WHERE rating < 0 OR rating > 5) FROM feed
  UNION ALL SELECT 'helpful_negative', count(*) FILTER (WHERE num_helpful < 0) FROM feed
  UNION ALL SELECT 'unparsable_dates', count(*) FILTER (WHERE date_raw IS NOT NULL AND {parsed_ts('date_raw')} IS NULL) FROM feed)"""
    q["late_arrivals"] = _with(FEED) + f"""SELECT product_id, count(*) AS late_reviews, max(delay) AS max_delay_days FROM (
  SELECT review_id, any_value(product_id) AS product_id, max(delay) AS delay FROM (
    SELECT review_id, product_id,
      CAST(floor(date_diff('microsecond', {parsed_ts('date_raw')}, ingested_at) / 86400000000.0) AS BIGINT) AS delay FROM feed)
  WHERE delay > 30 GROUP BY review_id) GROUP BY product_id"""
    q["recrawled_reviews"] = _with(FEED) + f"""SELECT p.review_id, g.first_id,
  CAST(floor(date_diff('microsecond', g.first_seen, p.seen) / 86400000000.0) AS BIGINT) AS delay_days
FROM (SELECT {ANALYSIS}, review_id, min(ingested_at) AS seen FROM feed GROUP BY ALL) p
JOIN (SELECT {ANALYSIS}, min(review_id) AS first_id, min_by(seen, review_id) AS first_seen, count(*) AS ids
      FROM (SELECT {ANALYSIS}, review_id, min(ingested_at) AS seen FROM feed GROUP BY ALL) GROUP BY ALL) g
  ON {" AND ".join(f"p.{c} IS NOT DISTINCT FROM g.{c}" for c in ANALYSIS.split(", "))}
WHERE g.ids > 1 AND p.review_id > g.first_id"""
    q["stream_delivery_counts"] = _with(FEED) + """SELECT product_id, CAST(ingested_at AS DATE) AS day, count(*) AS deliveries,
  count(DISTINCT review_id) AS distinct_reviews FROM feed GROUP BY ALL"""
    stream_scored = _with(
        FEED, "src AS (SELECT review_id AS rid, text, date_raw FROM (SELECT DISTINCT review_id, text, date_raw FROM feed))",
        cleaned("src", "text", "cleaned_review"), scored("cleaned_review", "cleaned_review"),
    )
    q["stream_sentiment_scoring"] = stream_scored + f"SELECT rid AS review_id, compound, {LABEL} AS sentiment FROM scored"
    q["stream_daily_sentiment"] = stream_scored + f"""SELECT day, {counts} FROM (
  SELECT CAST({parsed_ts('s.date_raw')} AS DATE) AS day, {LABEL.replace('compound', 'c.compound')} AS sentiment
  FROM src s JOIN scored c ON c.rid = s.rid)
WHERE day IS NOT NULL AND sentiment IS NOT NULL GROUP BY day"""
    return q
