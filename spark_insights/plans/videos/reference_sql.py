"""Reference SQL (DuckDB dialect) stating what the video jobs return."""

_COUNT = ("coalesce(CASE WHEN regexp_full_match(trim(json_extract_string(body, '$.items[0].statistics.{f}')), "
          "'[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(body, '$.items[0].statistics.{f}')) AS BIGINT) END, 0)")

FLAT_CTE = f"""
flat AS (
    SELECT video_id, fetched_at,
           {_COUNT.format(f="viewCount")} AS views,
           {_COUNT.format(f="likeCount")} AS likes,
           {_COUNT.format(f="commentCount")} AS comments
    FROM video_responses
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.items') = 'ARRAY' AND json_array_length(body, '$.items') >= 1
)"""

REPORT_CTE = f"""
{FLAT_CTE},
latest AS (
    SELECT video_id, fetched_at, views, likes, comments FROM (
        SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, views DESC, likes DESC,
                                     comments DESC) AS rn FROM flat
    ) WHERE rn = 1
),
report AS (
    SELECT video_id, fetched_at, views, likes, comments,
           CASE WHEN views <> 0 THEN 100.0 * likes / views ELSE 0.0 END AS like_rate,
           CASE WHEN views <> 0 THEN 100.0 * (likes + comments) / views END AS engagement,
           CAST(dense_rank() OVER (ORDER BY views DESC) AS INTEGER) AS views_rank
    FROM latest
)"""

VIDEO_STATS_FLATTEN_SQL = f"""
WITH {FLAT_CTE}
SELECT * FROM flat
"""

VIDEO_ENGAGEMENT_REPORT_SQL = f"""
WITH {REPORT_CTE}
SELECT * FROM report
"""

VIDEO_EXTREMES_SQL = f"""
WITH {REPORT_CTE},
mx AS (SELECT 'max' AS which, * FROM report ORDER BY views DESC, video_id LIMIT 1),
mn AS (SELECT 'min' AS which, * FROM report ORDER BY views, video_id LIMIT 1)
SELECT which, video_id, views, likes, comments, CAST(minute(fetched_at AT TIME ZONE 'UTC') AS INTEGER) AS minute
FROM (SELECT * FROM mx UNION ALL SELECT * FROM mn)
"""

VIDEO_VIEWS_HISTOGRAM_SQL = f"""
WITH {REPORT_CTE},
v AS (SELECT log10(views) AS x FROM report WHERE views > 0),
st AS (SELECT min(x) AS lo0, max(x) AS hi0, count(*) AS total, (max(x) - min(x)) / 20.0 AS w FROM v),
b AS (SELECT CASE WHEN st.w > 0 THEN CAST(least(floor((x - st.lo0) / st.w) + 1, 20) AS INTEGER) ELSE 1 END AS bin
      FROM v, st),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT g.bin, st.lo0 + (g.bin - 1) * st.w AS lo, CASE WHEN g.bin = 20 THEN st.hi0 ELSE st.lo0 + g.bin * st.w END AS hi,
       coalesce(c.n, 0) AS n
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21)) g CROSS JOIN st LEFT JOIN c ON c.bin = g.bin
WHERE st.total > 0
"""

SCORED_CTE = r"""
toks AS (
    SELECT comment_id, video_id, text,
           list_filter(list_transform(string_split_regex(lower(text), '\s+'),
               lambda t: regexp_replace(t, '^[!"#$%&''()*+,\-./:;<=>?@\[\\\]^_`{|}~]+|[!"#$%&''()*+,\-./:;<=>?@\[\\\]^_`{|}~]+$', '', 'g')),
               lambda t: t <> '') AS t
    FROM video_comments
),
pos AS (
    SELECT comment_id, i, t[i] AS tok, CASE WHEN i > 1 THEN t[i - 1] END AS prev
    FROM toks, range(1, len(t) + 1) r(i)
),
hits AS (
    SELECT comment_id, count(*) AS n_terms,
           sum(valence * CASE WHEN prev IN ('not', 'no', 'never', 'isn''t', 'don''t', 'wasn''t') THEN -0.74 ELSE 1.0 END) AS s
    FROM pos JOIN sentiment_terms st ON st.term = pos.tok GROUP BY comment_id
),
scored AS (
    SELECT c.comment_id, c.video_id,
           CAST(CASE WHEN c.text IS NULL THEN 0 ELSE coalesce(h.n_terms, 0) END AS INTEGER) AS n_terms,
           CASE WHEN c.text IS NOT NULL THEN coalesce(h.s, 0.0) END AS s,
           CASE WHEN c.text IS NOT NULL THEN
                CASE WHEN coalesce(h.n_terms, 0) > 0 THEN h.s / sqrt(h.s * h.s + 15.0) ELSE 0.0 END END AS score
    FROM video_comments c LEFT JOIN hits h USING (comment_id)
)"""

COMMENT_SENTIMENT_SQL = f"""
WITH {SCORED_CTE}
SELECT * FROM scored
"""

SENTIMENT_BY_VIDEO_SQL = f"""
WITH {SCORED_CTE}, {REPORT_CTE},
per AS (SELECT video_id, count(*) AS n_scored, avg(score) AS mean_score FROM scored WHERE score IS NOT NULL GROUP BY video_id),
top AS (SELECT video_id FROM per ORDER BY mean_score DESC, video_id LIMIT 10)
SELECT per.video_id, n_scored, mean_score, r.views, r.likes,
       CAST(per.video_id IN (SELECT video_id FROM top) AS INTEGER) AS top10
FROM per LEFT JOIN report r USING (video_id)
"""

SENTIMENT_POLARITY_SUMMARY_SQL = f"""
WITH {SCORED_CTE},
s AS (SELECT score, CASE WHEN score > 0.05 THEN 'positive' WHEN score < -0.05 THEN 'negative' ELSE 'neutral' END AS polarity
      FROM scored WHERE score IS NOT NULL),
k AS (SELECT * FROM (VALUES ('positive'), ('neutral'), ('negative')) t(polarity)),
c AS (SELECT polarity, count(*) AS n FROM s GROUP BY polarity),
o AS (SELECT count(*) AS total, avg(score) AS m, quantile_cont(score, 0.5) AS med FROM s)
SELECT k.polarity, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       CASE WHEN total > 0 THEN 100.0 * coalesce(c.n, 0) / total END AS pct, m AS overall_mean, med AS overall_median
FROM k LEFT JOIN c USING (polarity), o
"""

WORD_TOKENS = r"""list_filter(regexp_extract_all(lower({c}), '[\p{{L}}\p{{N}}]+'),
                   lambda w: w NOT IN ('the','a','an','and','or','of','to','in','it','is','this','that','so','just'))"""

COMMENT_TOP_NGRAMS_SQL = f"""
WITH t AS (SELECT {WORD_TOKENS.format(c="text")} AS t FROM video_comments WHERE text IS NOT NULL),
g AS (
    SELECT 2 AS n, array_to_string(t[i:i + 1], ' ') AS ngram FROM t, range(1, len(t)) r(i)
    UNION ALL
    SELECT 3, array_to_string(t[i:i + 2], ' ') FROM t, range(1, len(t) - 1) r(i)
),
c AS (SELECT n, ngram, count(*) AS count FROM g GROUP BY n, ngram),
r AS (SELECT CAST(n AS INTEGER) AS n, CAST(row_number() OVER (PARTITION BY n ORDER BY count DESC, ngram) AS INTEGER) AS rank,
             ngram, count FROM c)
SELECT * FROM r WHERE rank <= 10
"""
