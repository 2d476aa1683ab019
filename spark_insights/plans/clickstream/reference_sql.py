"""Reference SQL (DuckDB dialect) stating what the clickstream jobs return.

Tests run these over the same Parquet tables and compare with the Spark jobs.
"""

CLICKS_CTE = """
c AS (
    SELECT session, ts, item_id, category,
           CASE WHEN category = 'S' THEN -1
                WHEN category IN ('1','2','3','4','5','6','7','8','9','10','11','12') THEN CAST(category AS INTEGER)
                ELSE 13 END AS cat_code
    FROM click_log
    WHERE session IS NOT NULL AND ts IS NOT NULL AND item_id IS NOT NULL
),
bl AS (
    SELECT * FROM buy_log WHERE session IS NOT NULL AND ts IS NOT NULL AND item_id IS NOT NULL
)"""

DAY_PART = """CASE WHEN {h} <= 4 THEN 'Late Night' WHEN {h} <= 8 THEN 'Early Morning' WHEN {h} <= 12 THEN 'Morning'
            WHEN {h} <= 16 THEN 'Noon' WHEN {h} <= 20 THEN 'Evening' ELSE 'Night' END"""

TIMING_CTE = """
s AS (
    SELECT session, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_clicks,
           list(item_id ORDER BY ts, item_id, cat_code) AS items,
           list(cat_code ORDER BY ts, item_id, cat_code) AS categories,
           count(DISTINCT item_id) AS n_items,
           count(DISTINCT category) AS n_raw_categories
    FROM c GROUP BY session
),
t AS (
    SELECT *, (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS dwell_seconds,
           CAST(hour(start_ts AT TIME ZONE 'UTC') AS INTEGER) AS hr
    FROM s
)"""

TIMING_COLUMNS = """t.session, start_ts, end_ts, dwell_seconds, n_clicks,
       CASE WHEN dwell_seconds > 0 THEN n_clicks / dwell_seconds ELSE 0.0 END AS clicks_per_second,
       CAST(isodow(start_ts AT TIME ZONE 'UTC') - 1 AS INTEGER) AS weekday,
       CAST(day(start_ts AT TIME ZONE 'UTC') AS INTEGER) AS day,
       hr AS hour, """ + DAY_PART.format(h="hr") + " AS day_part"

CLICK_POP_CTE = """
pop AS (
    SELECT item_id, round_even(count(*) / (SELECT count(*) FROM c) * 100000.0, 0) / 100000.0 AS pop
    FROM c GROUP BY item_id
)"""

SESSION_FEATURES_SQL = f"""
WITH {CLICKS_CTE}, {CLICK_POP_CTE}, {TIMING_CTE},
b AS (SELECT DISTINCT session FROM bl)
SELECT {TIMING_COLUMNS},
       items[1] AS first_item, items[len(items)] AS last_item,
       n_items, n_raw_categories, items, categories,
       CAST(len(categories) AS INTEGER) AS n_categories,
       CAST(list_contains(categories, -1) AS INTEGER) AS special_offer,
       CAST(b.session IS NOT NULL AS INTEGER) AS is_buy,
       coalesce(p1.pop, 0.0) AS first_pop, coalesce(p2.pop, 0.0) AS last_pop
FROM t
LEFT JOIN b ON b.session = t.session
LEFT JOIN pop p1 ON p1.item_id = items[1]
LEFT JOIN pop p2 ON p2.item_id = items[len(items)]
"""

SESSION_TIMING_SQL = f"""
WITH {CLICKS_CTE}, {TIMING_CTE}
SELECT {TIMING_COLUMNS} FROM t
"""

SESSION_ITEMS_SQL = f"""
WITH {CLICKS_CTE}, {TIMING_CTE}
SELECT session, items[1] AS first_item, items[len(items)] AS last_item, n_items, n_raw_categories FROM s
"""

SESSION_SEQUENCES_SQL = f"""
WITH {CLICKS_CTE}, {TIMING_CTE}
SELECT session, items, CAST(len(items) AS INTEGER) AS n FROM s
"""

SESSION_CATEGORIES_SQL = f"""
WITH {CLICKS_CTE}, {TIMING_CTE}
SELECT session, categories, CAST(len(categories) AS INTEGER) AS n_categories,
       CAST(list_contains(categories, -1) AS INTEGER) AS special_offer
FROM s
"""

SESSION_PURCHASES_SQL = f"""
WITH {CLICKS_CTE}
SELECT session, count(*) AS n_buys, list_sort(list(DISTINCT item_id)) AS bought, 1 AS is_buy
FROM bl GROUP BY session
"""

ITEM_POPULARITY_CTE = """
ip AS (
    SELECT coalesce(x.item_id, y.item_id) AS item_id,
           coalesce(x.n, 0) AS n_clicks, coalesce(y.n, 0) AS n_buys,
           coalesce(round_even(x.n / (SELECT count(*) FROM c) * 100000.0, 0) / 100000.0, 0.0) AS click_pop,
           coalesce(round_even(y.n / (SELECT count(*) FROM bl) * 100000.0, 0) / 100000.0, 0.0) AS buy_pop
    FROM (SELECT item_id, count(*) AS n FROM c GROUP BY item_id) x
    FULL OUTER JOIN (SELECT item_id, count(*) AS n FROM bl GROUP BY item_id) y ON x.item_id = y.item_id
)"""

ITEM_POPULARITY_SQL = f"""
WITH {CLICKS_CTE}, {ITEM_POPULARITY_CTE}
SELECT item_id, n_clicks, n_buys, click_pop, buy_pop FROM ip
"""

SESSION_ITEM_CTE = f"""
{ITEM_POPULARITY_CTE},
buying AS (SELECT DISTINCT session FROM bl),
cb AS (SELECT * FROM c WHERE session IN (SELECT session FROM buying)),
catc AS (
    SELECT session, item_id, cat_code, count(*) AS k FROM cb GROUP BY session, item_id, cat_code
),
modal AS (
    SELECT session, item_id, cat_code AS category FROM (
        SELECT *, row_number() OVER (PARTITION BY session, item_id ORDER BY k DESC, cat_code) AS rn FROM catc
    ) WHERE rn = 1
),
pi AS (
    SELECT session, item_id, count(*) AS n_clicks, max(ts) AS last_ts FROM cb GROUP BY session, item_id
),
edges AS (
    SELECT session,
           (list(item_id ORDER BY ts, item_id))[1] AS first_item,
           (list(item_id ORDER BY ts DESC, item_id DESC))[1] AS last_item,
           count(*) AS total, max(ts) AS end_ts
    FROM cb GROUP BY session
),
dd AS (
    SELECT pi.*, e.first_item, e.last_item, e.total,
           (epoch_us(e.end_ts) - epoch_us(pi.last_ts)) / 1e6 AS d
    FROM pi JOIN edges e USING (session)
),
sif AS (
    SELECT dd.session, dd.item_id, dd.n_clicks, m.category,
           coalesce(ip.click_pop, 0.0) AS click_pop, coalesce(ip.buy_pop, 0.0) AS buy_pop,
           CAST(dd.item_id = dd.first_item AS INTEGER) AS is_first,
           CAST(dd.item_id = dd.last_item AS INTEGER) AS is_last,
           dd.n_clicks / dd.total AS click_ratio,
           CAST(m.category = -1 AS INTEGER) AS special_offer,
           CASE WHEN max(d) OVER (PARTITION BY dd.session) = 0 THEN 1.0
                ELSE 1.0 - d / max(d) OVER (PARTITION BY dd.session) END AS recency,
           CAST(EXISTS (SELECT 1 FROM bl WHERE bl.session = dd.session AND bl.item_id = dd.item_id) AS INTEGER)
               AS was_purchased
    FROM dd
    JOIN modal m USING (session, item_id)
    LEFT JOIN ip USING (item_id)
)"""

SESSION_ITEM_FEATURES_SQL = f"""
WITH {CLICKS_CTE}, {SESSION_ITEM_CTE}
SELECT * FROM sif
"""

RECS_CTE = """
recs AS (
    SELECT session, CAST(rn AS INTEGER) AS rank, item_id, score FROM (
        SELECT session, item_id, 0.7 * recency + 0.3 * click_ratio AS score,
               row_number() OVER (PARTITION BY session ORDER BY 0.7 * recency + 0.3 * click_ratio DESC, item_id) AS rn
        FROM sif
    ) WHERE rn <= 2
)"""

RECENCY_RECOMMENDATIONS_SQL = f"""
WITH {CLICKS_CTE}, {SESSION_ITEM_CTE}, {RECS_CTE}
SELECT * FROM recs
"""

RECOMMENDATION_HIT_RATE_SQL = f"""
WITH {CLICKS_CTE}, {SESSION_ITEM_CTE}, {RECS_CTE},
hits AS (SELECT DISTINCT r.session FROM recs r JOIN bl ON bl.session = r.session AND bl.item_id = r.item_id),
agg AS (
    SELECT count(*) AS n_sessions, count(h.session) AS n_hits
    FROM buying b LEFT JOIN hits h ON h.session = b.session
)
SELECT n_sessions, n_hits, CASE WHEN n_sessions > 0 THEN n_hits / n_sessions ELSE 0.0 END AS hit_rate FROM agg
"""

EDGE_ITEM_CONVERSION_SQL = f"""
WITH {CLICKS_CTE}, {TIMING_CTE},
e AS (
    SELECT s.session, items[1] AS f, items[len(items)] AS l FROM s
    WHERE s.session IN (SELECT session FROM bl)
),
flags AS (
    SELECT session,
           CAST(EXISTS (SELECT 1 FROM bl WHERE bl.session = e.session AND bl.item_id = e.f) AS INTEGER) AS bf,
           CAST(EXISTS (SELECT 1 FROM bl WHERE bl.session = e.session AND bl.item_id = e.l) AS INTEGER) AS bla
    FROM e
)
SELECT count(*) AS n_sessions, avg(bf) AS bought_first, avg(bla) AS bought_last,
       avg(greatest(bf, bla)) AS bought_either
FROM flags
"""

CONVERSION_BY_DAY_PART_SQL = f"""
WITH {CLICKS_CTE}, {TIMING_CTE},
b AS (SELECT DISTINCT session FROM bl),
f AS (
    SELECT {TIMING_COLUMNS}, CAST(b.session IS NOT NULL AS INTEGER) AS is_buy
    FROM t LEFT JOIN b ON b.session = t.session
),
tagged AS (
    SELECT 'day_part' AS dimension, day_part AS value, is_buy, dwell_seconds FROM f
    UNION ALL
    SELECT 'weekday', CAST(weekday AS VARCHAR), is_buy, dwell_seconds FROM f
)
SELECT dimension, value, count(*) AS n_sessions, count_if(is_buy = 1) AS n_buying,
       count_if(is_buy = 1) / count(*) AS buy_ratio, avg(dwell_seconds) AS mean_dwell
FROM tagged GROUP BY dimension, value
"""

ITEM_SIMILARITY_SQL = f"""
WITH {CLICKS_CTE},
si AS (SELECT DISTINCT session, item_id FROM c),
sz AS (SELECT item_id, count(*) AS n FROM si GROUP BY item_id),
pairs AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_both
    FROM si a JOIN si b ON a.session = b.session AND a.item_id < b.item_id
    GROUP BY 1, 2
)
SELECT item_a, item_b, x.n AS n_a, y.n AS n_b, n_both, n_both / (x.n + y.n - n_both) AS jaccard
FROM pairs JOIN sz x ON x.item_id = item_a JOIN sz y ON y.item_id = item_b
"""

TOP_BOUGHT_ITEMS_SQL = f"""
WITH {CLICKS_CTE},
per AS (SELECT item_id, CAST(count(*) AS DOUBLE) AS rows, CAST(sum(qty) AS DOUBLE) AS qty FROM bl GROUP BY item_id),
long AS (SELECT 'rows' AS measure, item_id, rows AS value FROM per UNION ALL SELECT 'qty', item_id, qty FROM per),
ranked AS (
    SELECT measure, CAST(row_number() OVER (PARTITION BY measure ORDER BY value DESC NULLS LAST, item_id) AS INTEGER)
           AS rank, item_id, value FROM long
)
SELECT * FROM ranked WHERE rank <= 10
"""

TOP_ITEM_PRICES_SQL = f"""
WITH {CLICKS_CTE},
p AS (SELECT DISTINCT item_id, price FROM bl),
r AS (SELECT CAST(row_number() OVER (ORDER BY price DESC NULLS LAST, item_id) AS INTEGER) AS rank, item_id, price FROM p)
SELECT * FROM r WHERE rank <= 10
"""

CLICK_CATEGORY_COUNTS_SQL = f"""
WITH {CLICKS_CTE}
SELECT cat_code AS category, count(*) AS n, count(*) / (SELECT count(*) FROM c) AS share
FROM c GROUP BY cat_code
"""

CLICK_TIME_PARTS_SQL = f"""
WITH {CLICKS_CTE}
SELECT session, ts, item_id,
       CAST(isodow(ts AT TIME ZONE 'UTC') - 1 AS INTEGER) AS weekday,
       dayname(ts AT TIME ZONE 'UTC') AS weekday_name,
       CAST(day(ts AT TIME ZONE 'UTC') AS INTEGER) AS day,
       CAST(hour(ts AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       CAST(minute(ts AT TIME ZONE 'UTC') AS INTEGER) AS minute,
       (epoch_us(ts) - epoch_us(min(ts) OVER (PARTITION BY session))) / 1e6 AS since_start
FROM c
"""

DWELL_HISTOGRAM_SQL = f"""
WITH {CLICKS_CTE}, {TIMING_CTE},
st AS (SELECT min(dwell_seconds) AS lo0, max(dwell_seconds) AS hi0, count(*) AS total,
              (max(dwell_seconds) - min(dwell_seconds)) / 20.0 AS w FROM t),
binned AS (
    SELECT CASE WHEN st.w > 0 THEN CAST(least(floor((dwell_seconds - st.lo0) / st.w) + 1, 20) AS INTEGER) ELSE 1 END AS bin
    FROM t, st
),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin),
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21))
SELECT g.bin, st.lo0 + (g.bin - 1) * st.w AS lo,
       CASE WHEN g.bin = 20 THEN st.hi0 ELSE st.lo0 + g.bin * st.w END AS hi,
       coalesce(counts.n, 0) AS n,
       CASE WHEN st.w > 0 THEN coalesce(counts.n, 0) / (st.total * st.w) END AS density
FROM grid g CROSS JOIN st LEFT JOIN counts ON counts.bin = g.bin
WHERE st.total > 0
"""

_CORR_COLS = ["dwell_seconds", "n_clicks", "clicks_per_second", "n_items", "n_raw_categories",
              "n_categories", "first_pop", "last_pop", "is_buy"]

SESSION_FEATURE_CORRELATIONS_SQL = f"""
WITH f AS ({SESSION_FEATURES_SQL}),
long AS (
    SELECT x.name AS x, y.name AS y, x.v AS xv, y.v AS yv
    FROM (SELECT session, unnest(['{"','".join(_CORR_COLS)}']) AS name,
                 unnest([{",".join(f"CAST({c} AS DOUBLE)" for c in _CORR_COLS)}]) AS v FROM f) x
    JOIN (SELECT session, unnest(['{"','".join(_CORR_COLS)}']) AS name,
                 unnest([{",".join(f"CAST({c} AS DOUBLE)" for c in _CORR_COLS)}]) AS v FROM f) y
      ON x.session = y.session
)
SELECT x, y, regr_count(yv, xv) AS n,
       CASE WHEN regr_count(yv, xv) >= 2 AND regr_sxx(yv, xv) > 0 AND regr_syy(yv, xv) > 0
            THEN regr_sxy(yv, xv) / sqrt(regr_sxx(yv, xv) * regr_syy(yv, xv)) END AS r
FROM long GROUP BY x, y
"""

SCORED_CTE = f"""
{SESSION_ITEM_CTE},
scored AS (SELECT was_purchased AS y, 0.7 * recency + 0.3 * click_ratio AS score FROM sif),
sc AS (
    SELECT score AS t, count_if(y = 1) AS pos, count_if(y <> 1) AS neg FROM scored GROUP BY score
),
cum AS (
    SELECT t, pos, neg,
           coalesce(sum(pos) OVER (ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pa,
           coalesce(sum(neg) OVER (ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS na
    FROM sc
),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM sc)"""

RECENCY_SCORE_ROC_SQL = f"""
WITH {CLICKS_CTE}, {SCORED_CTE},
auc AS (SELECT CASE WHEN P > 0 AND N > 0 THEN (SELECT sum(neg * (pa + pos / 2.0)) FROM cum) / (P * N) END AS auc FROM tot),
pts AS (
    SELECT CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
    UNION ALL
    SELECT t, CASE WHEN N > 0 THEN (na + neg) / N END, CASE WHEN P > 0 THEN (pa + pos) / P END FROM cum, tot
)
SELECT threshold, fpr, tpr, auc FROM pts, auc
"""

RECENCY_SCORE_BEST_THRESHOLD_SQL = f"""
WITH {CLICKS_CTE}, {SCORED_CTE},
pts AS (SELECT t AS threshold, (pa + pos) / P AS tpr, (na + neg) / N AS fpr FROM cum, tot)
SELECT threshold, tpr, fpr, tpr - fpr AS j FROM pts
ORDER BY tpr - fpr DESC, threshold DESC LIMIT 1
"""

RECENCY_SCORE_PR_CURVE_SQL = f"""
WITH {CLICKS_CTE}, {SCORED_CTE},
steps AS (
    SELECT t, (pa + pos) / ((pa + pos) + (na + neg)) AS prec,
           CASE WHEN pa + na > 0 THEN pa / (pa + na) ELSE 1.0 END AS prev_prec,
           CASE WHEN P > 0 THEN (pa + pos) / P END AS rec, pos, P
    FROM cum, tot
),
area AS (SELECT CASE WHEN max(P) > 0 THEN sum(pos / P * (prec + prev_prec) / 2.0) END AS area FROM steps),
pts AS (
    SELECT CAST(NULL AS DOUBLE) AS threshold, 1.0 AS precision, 0.0 AS recall
    UNION ALL SELECT t, prec, rec FROM steps
)
SELECT threshold, precision, recall, area FROM pts, area
"""

RECENCY_SCORE_REPORT_SQL = f"""
WITH {CLICKS_CTE}, {SESSION_ITEM_CTE},
s AS (SELECT was_purchased AS y, CAST(0.7 * recency + 0.3 * click_ratio >= 0.5 AS INTEGER) AS p FROM sif),
k AS (SELECT count_if(y = 1 AND p = 1) AS tp1, count_if(y = 0 AND p = 1) AS fp1,
             count_if(y = 1 AND p = 0) AS fn1, count_if(y = 0 AND p = 0) AS tn1 FROM s),
pc AS (
    SELECT '0' AS class, tn1 AS tp, fn1 AS fp, fp1 AS fn FROM k
    UNION ALL SELECT '1', tp1, fp1, fn1 FROM k
),
m AS (
    SELECT class, tp, fp, fn, tp + fn AS support,
           CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
           CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
    FROM pc
),
m2 AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM m)
SELECT class, tp, fp, fn, support, precision, recall, f1 FROM m2
UNION ALL SELECT 'macro', NULL, NULL, NULL, NULL, avg(precision), avg(recall), avg(f1) FROM m2
UNION ALL SELECT 'weighted', NULL, NULL, NULL, NULL, sum(precision * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support) FROM m2
UNION ALL SELECT 'accuracy', NULL, NULL, NULL, sum(support), sum(tp) / sum(support), sum(tp) / sum(support),
       sum(tp) / sum(support) FROM m2
"""

RECENCY_SCORE_LOG_LOSS_SQL = f"""
WITH {CLICKS_CTE}, {SESSION_ITEM_CTE},
s AS (SELECT was_purchased AS y, least(greatest(0.7 * recency + 0.3 * click_ratio, 1e-15), 1 - 1e-15) AS p FROM sif)
SELECT count(*) AS n, avg(CASE WHEN y = 1 THEN -ln(p) ELSE -ln(1 - p) END) AS log_loss,
       avg(CAST(CAST(p >= 0.5 AS INTEGER) = y AS DOUBLE)) AS accuracy
FROM s
"""
