"""Reference SQL (DuckDB dialect) stating what the descriptive statistics return."""

from spark_insights.plans.measures.missing import MEASURES

MEASURES_CTE = """
m AS (
    SELECT 'bookings.months_as_member' AS measure, CAST(months_as_member AS DOUBLE) AS value FROM bookings
    UNION ALL SELECT 'bookings.weight', weight FROM bookings
    UNION ALL SELECT 'price_bars.close', close FROM price_bars
    UNION ALL SELECT 'price_bars.volume', CAST(volume AS DOUBLE) FROM price_bars
)"""

DESCRIBE_MEASURES_SQL = f"""
WITH {MEASURES_CTE}
SELECT measure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max
FROM m WHERE value IS NOT NULL GROUP BY measure
"""

MEASURE_MODES_SQL = """
WITH m AS (
    SELECT 'months_as_member' AS col, CAST(months_as_member AS DOUBLE) AS value FROM bookings
    UNION ALL SELECT 'weight', weight FROM bookings
),
c AS (SELECT col, value, count(*) AS cnt FROM m WHERE value IS NOT NULL GROUP BY ALL)
SELECT col AS "column", value, cnt AS count FROM c
WHERE cnt = (SELECT max(cnt) FROM c c2 WHERE c2.col = c.col)
"""

CENTRAL_TENDENCY_SQL = f"""
WITH {MEASURES_CTE}
SELECT measure, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
       CASE WHEN avg(value) <> 0 THEN quantile_cont(value, 0.5) / avg(value) END AS ratio,
       stddev_pop(value) AS sd_pop
FROM m GROUP BY measure
"""

IQR_OUTLIERS_SQL = f"""
WITH {MEASURES_CTE},
q AS (SELECT measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM m GROUP BY measure),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.measure, q1, q3, iqr, lower, upper,
       count_if(value < lower OR value > upper) AS n_out,
       100.0 * count_if(value < lower OR value > upper) / count(value) AS pct_out,
       min(value) FILTER (WHERE value >= lower AND value <= upper) AS whisker_lo,
       max(value) FILTER (WHERE value >= lower AND value <= upper) AS whisker_hi
FROM f JOIN m USING (measure) WHERE value IS NOT NULL
GROUP BY f.measure, q1, q3, iqr, lower, upper
"""

SHAPE_MOMENTS_SQL = f"""
WITH {MEASURES_CTE},
mu AS (SELECT measure, avg(value) AS mu FROM m GROUP BY measure),
c AS (
    SELECT measure, count(value) AS n, avg(pow(value - mu, 2)) AS m2, avg(pow(value - mu, 3)) AS m3,
           avg(pow(value - mu, 4)) AS m4
    FROM m JOIN mu USING (measure) WHERE value IS NOT NULL GROUP BY measure
),
g AS (SELECT *, CASE WHEN m2 > 0 THEN m3 / pow(m2, 1.5) END AS g1,
                CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS g2 FROM c)
SELECT measure, n, g1 AS skew_pop,
       CASE WHEN n >= 3 THEN g1 * sqrt(n * (n - 1)) / (n - 2) END AS skew,
       CASE WHEN n >= 4 THEN (n - 1) * ((n + 1) * g2 + 6) / ((n - 2) * (n - 3)) END AS kurtosis
FROM g
"""

PEARSON_SKEWNESS_SQL = """
WITH v AS (
    SELECT 'raw' AS scale, CAST(months_as_member AS DOUBLE) AS value FROM bookings
    UNION ALL SELECT 'log', CASE WHEN months_as_member > 0 THEN ln(months_as_member) END FROM bookings
),
c AS (SELECT scale, value, count(*) AS cnt FROM v WHERE value IS NOT NULL GROUP BY ALL),
mo AS (SELECT scale, value AS mode FROM (
    SELECT *, row_number() OVER (PARTITION BY scale ORDER BY cnt DESC, value) AS rn FROM c) WHERE rn = 1),
b AS (SELECT scale, avg(value) AS mean, quantile_cont(value, 0.5) AS median, stddev_samp(value) AS s
      FROM v GROUP BY scale)
SELECT scale, mean, mode, median, s,
       CASE WHEN s <> 0 THEN (mean - mode) / s END AS mode_skew,
       CASE WHEN s <> 0 THEN 3 * (mean - median) / s END AS median_skew
FROM b JOIN mo USING (scale)
"""

RANK_CORRELATION_SQL = """
WITH b AS (SELECT close AS x, CAST(volume AS DOUBLE) AS y FROM price_bars WHERE close IS NOT NULL AND volume IS NOT NULL),
r AS (SELECT x, y, rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM b)
SELECT regr_count(y, x) AS n,
       CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS pearson,
       CASE WHEN regr_sxx(ry, rx) > 0 AND regr_syy(ry, rx) > 0 THEN regr_sxy(ry, rx) / sqrt(regr_sxx(ry, rx) * regr_syy(ry, rx)) END AS spearman
FROM r
"""

EVENT_TYPE_COUNTS_SQL = """
SELECT event_type, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM events WHERE event_type IS NOT NULL GROUP BY event_type
"""

MISSING_VALUE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}.{c}' AS measure, count(*) AS n_rows,
       count(*) FILTER (WHERE {c} IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan({c}::DOUBLE)) AS n_nan,
       count(*) FILTER (WHERE isinf({c}::DOUBLE)) AS n_infinite,
       min({c}::DOUBLE) FILTER (WHERE isfinite({c}::DOUBLE)) AS min,
       max({c}::DOUBLE) FILTER (WHERE isfinite({c}::DOUBLE)) AS max,
       avg({c}::DOUBLE) FILTER (WHERE isfinite({c}::DOUBLE)) AS mean,
       avg(CASE WHEN isfinite({c}::DOUBLE) THEN {c}::DOUBLE ELSE 0 END) AS mean_filled
FROM {table}""" for table, columns in MEASURES.items() for c in columns)
