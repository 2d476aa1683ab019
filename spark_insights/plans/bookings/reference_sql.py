"""Reference SQL (DuckDB dialect) stating what the booking jobs return."""

CLEAN_CTE = """
p AS (
    SELECT booking_id, months_as_member, weight,
           TRY_CAST(regexp_extract(days_before, '^\\s*(\\S+)', 1) AS BIGINT) AS days_before,
           substr(day_of_week, 1, 3) AS day_of_week, time,
           CASE WHEN category = '-' THEN 'Other' ELSE category END AS category, attended
    FROM bookings
),
gm AS (SELECT category, round_even(avg(weight), 0) AS m FROM p GROUP BY category),
clean AS (
    SELECT booking_id,
           CASE WHEN months_as_member > 100 THEN 100 ELSE months_as_member END AS months_as_member,
           CASE WHEN coalesce(weight, gm.m) > 140 THEN 140.0 ELSE coalesce(weight, gm.m) END AS weight,
           CASE WHEN days_before > 20 THEN 20 ELSE days_before END AS days_before,
           day_of_week, time, p.category, attended
    FROM p LEFT JOIN gm ON gm.category IS NOT DISTINCT FROM p.category
)"""

BOOKING_CLEANING_SQL = f"""
WITH {CLEAN_CTE}
SELECT * FROM clean
"""

ATTENDANCE_CROSSTAB_SQL = f"""
WITH {CLEAN_CTE},
t AS (
    SELECT 'category' AS feature, category AS value, attended FROM clean
    UNION ALL SELECT 'day_of_week', day_of_week, attended FROM clean
    UNION ALL SELECT 'time', time, attended FROM clean
),
c AS (SELECT feature, value, attended, count(*) AS n FROM t GROUP BY ALL)
SELECT feature, value, attended, n, n / sum(n) OVER (PARTITION BY feature, value) AS rate FROM c
"""

BOOKING_ENCODING_SQL = f"""
WITH {CLEAN_CTE},
e AS (
    SELECT *, list_position(['Mon','Tue','Wed','Thu','Fri','Sat','Sun'], day_of_week) - 1 AS i FROM clean
)
SELECT booking_id,
       CAST(coalesce(time = 'AM', false) AS INTEGER) AS time_am,
       CAST(coalesce(time = 'PM', false) AS INTEGER) AS time_pm,
       CAST(coalesce(category = 'Aqua', false) AS INTEGER) AS cat_aqua,
       CAST(coalesce(category = 'Cycling', false) AS INTEGER) AS cat_cycling,
       CAST(coalesce(category = 'HIIT', false) AS INTEGER) AS cat_hiit,
       CAST(coalesce(category = 'Other', false) AS INTEGER) AS cat_other,
       CAST(coalesce(category = 'Strength', false) AS INTEGER) AS cat_strength,
       CAST(coalesce(category = 'Yoga', false) AS INTEGER) AS cat_yoga,
       CASE WHEN i >= 0 THEN sin(2 * pi() / 7 * i) END AS dow_sin,
       CASE WHEN i >= 0 THEN cos(2 * pi() / 7 * i) END AS dow_cos,
       CASE WHEN months_as_member > 0 THEN ln(months_as_member) END AS log_months,
       attended
FROM e
"""

BOOKING_PROFILE_SQL = """
WITH cells AS (
    SELECT 'booking_id' AS col, CAST(booking_id AS VARCHAR) AS s, CAST(booking_id AS DOUBLE) AS d FROM bookings
    UNION ALL SELECT 'months_as_member', CAST(months_as_member AS VARCHAR), CAST(months_as_member AS DOUBLE) FROM bookings
    UNION ALL SELECT 'weight', CAST(weight AS VARCHAR), weight FROM bookings
    UNION ALL SELECT 'days_before', days_before, NULL FROM bookings
    UNION ALL SELECT 'day_of_week', day_of_week, NULL FROM bookings
    UNION ALL SELECT 'time', time, NULL FROM bookings
    UNION ALL SELECT 'category', category, NULL FROM bookings
    UNION ALL SELECT 'attended', CAST(attended AS VARCHAR), CAST(attended AS DOUBLE) FROM bookings
),
meta AS (
    SELECT * FROM (VALUES ('booking_id', 'Numerical', 'bigint'), ('months_as_member', 'Numerical', 'bigint'),
        ('weight', 'Numerical', 'double'), ('days_before', 'Categorical', 'string'),
        ('day_of_week', 'Categorical', 'string'), ('time', 'Categorical', 'string'),
        ('category', 'Categorical', 'string'), ('attended', 'Numerical', 'int')) t(col, kind, dtype)
),
counts AS (SELECT col, s, d, count(*) AS cnt FROM cells GROUP BY ALL),
modes AS (
    SELECT col, s AS mode, cnt AS mode_count FROM (
        SELECT *, row_number() OVER (PARTITION BY col ORDER BY cnt DESC, d, s) AS rn FROM counts WHERE s IS NOT NULL
    ) WHERE rn = 1
),
per AS (
    SELECT col, sum(CASE WHEN s IS NULL THEN cnt ELSE 0 END) AS n_missing,
           count_if(s IS NOT NULL) AS n_distinct, sum(cnt) AS rows
    FROM counts GROUP BY col
)
SELECT meta.col AS "column", kind, dtype, CAST(n_missing AS BIGINT) AS n_missing,
       round_even(100.0 * n_missing / rows * 100, 0) / 100 AS pct_missing,
       n_distinct, round_even(100.0 * n_distinct / rows * 100, 0) / 100 AS pct_distinct,
       mode, mode_count
FROM meta JOIN per USING (col) LEFT JOIN modes USING (col)
"""

BOOKING_SIGMA_BOUNDS_SQL = """
WITH long AS (
    SELECT 'months_as_member' AS col, CAST(months_as_member AS DOUBLE) AS v FROM bookings
    UNION ALL SELECT 'weight', weight FROM bookings
),
s AS (SELECT col, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd FROM long GROUP BY col)
SELECT s.col AS "column", n, mean, sd, mean - 3 * sd AS lower, mean + 3 * sd AS upper,
       (SELECT count(*) FROM long l WHERE l.col = s.col AND (l.v < mean - 3 * sd OR l.v > mean + 3 * sd)) AS n_outside
FROM s
"""

QUANTILE_BINS_SQL = """
WITH e AS (
    SELECT list_sort(list_distinct([min(weight), quantile_cont(weight, 0.25), quantile_cont(weight, 0.5),
                                 quantile_cont(weight, 0.75), max(weight)])) AS edges
    FROM bookings
)
SELECT booking_id, weight,
       CASE WHEN weight IS NOT NULL AND weight >= edges[1] AND weight <= edges[len(edges)]
            THEN CAST(greatest(len(list_filter(edges, lambda x: x < weight)), 1) AS INTEGER) END AS bin
FROM bookings, e
"""

CLASS_DENSITY_SQL = """
WITH v AS (SELECT attended, weight AS x FROM bookings WHERE weight IS NOT NULL),
bw AS (SELECT attended, stddev_samp(x) * pow(count(*), -0.2) AS h FROM v GROUP BY attended),
rng AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
grid AS (SELECT CAST(range AS INTEGER) AS i, lo + (hi - lo) * range / 49.0 AS gx FROM range(0, 50), rng)
SELECT v.attended, CAST(i + 1 AS INTEGER) AS point, gx AS x,
       avg(exp(-pow((gx - x) / h, 2) / 2.0) / (h * sqrt(2 * pi()))) AS density
FROM v JOIN bw USING (attended), grid
GROUP BY v.attended, i, gx
"""

BINNED_CTE = f"""
{CLEAN_CTE},
edges AS (
    SELECT 'months_as_member' AS feature, list_sort(list_distinct([min(months_as_member)::DOUBLE,
           quantile_cont(months_as_member, 0.25), quantile_cont(months_as_member, 0.5),
           quantile_cont(months_as_member, 0.75), max(months_as_member)::DOUBLE])) AS edges FROM clean
    UNION ALL SELECT 'weight', list_sort(list_distinct([min(weight), quantile_cont(weight, 0.25),
           quantile_cont(weight, 0.5), quantile_cont(weight, 0.75), max(weight)])) FROM clean
    UNION ALL SELECT 'days_before', list_sort(list_distinct([min(days_before)::DOUBLE,
           quantile_cont(days_before, 0.25), quantile_cont(days_before, 0.5),
           quantile_cont(days_before, 0.75), max(days_before)::DOUBLE])) FROM clean
),
nums AS (
    SELECT booking_id, attended, 'months_as_member' AS feature, CAST(months_as_member AS DOUBLE) AS x FROM clean
    UNION ALL SELECT booking_id, attended, 'weight', weight FROM clean
    UNION ALL SELECT booking_id, attended, 'days_before', CAST(days_before AS DOUBLE) FROM clean
),
binned AS (
    SELECT booking_id, attended, feature,
           CASE WHEN x IS NOT NULL AND x >= edges[1] AND x <= edges[len(edges)]
                THEN CAST(greatest(len(list_filter(edges, lambda e: e < x)), 1) AS VARCHAR) END AS bin
    FROM nums JOIN edges USING (feature)
    UNION ALL SELECT booking_id, attended, 'day_of_week', day_of_week FROM clean
    UNION ALL SELECT booking_id, attended, 'time', time FROM clean
    UNION ALL SELECT booking_id, attended, 'category', category FROM clean
)"""

WOE_CTE = f"""
{BINNED_CTE},
cells AS (
    SELECT feature, bin, count(*) AS n, count_if(attended = 1) AS events, count(*) - count_if(attended = 1) AS non_events
    FROM binned WHERE bin IS NOT NULL GROUP BY feature, bin
),
shares AS (
    SELECT *, (CASE WHEN events > 0 THEN events ELSE 0.5 END) / sum(events) OVER (PARTITION BY feature) AS es,
              (CASE WHEN non_events > 0 THEN non_events ELSE 0.5 END) / sum(non_events) OVER (PARTITION BY feature) AS ns
    FROM cells
),
woe AS (
    SELECT feature, bin, n, events, non_events, events / n AS event_rate, ln(ns / es) AS woe,
           sum((ns - es) * ln(ns / es)) OVER (PARTITION BY feature) AS iv
    FROM shares
)"""

WOE_BINS_SQL = f"""
WITH {WOE_CTE}
SELECT * FROM woe
"""

WOE_TRANSFORM_SQL = f"""
WITH {WOE_CTE},
scored AS (
    SELECT b.booking_id, b.attended, b.feature, coalesce(w.woe, 0.0) AS v
    FROM binned b LEFT JOIN woe w ON w.feature = b.feature AND w.bin = b.bin
)
SELECT booking_id,
       coalesce(max(v) FILTER (WHERE feature = 'months_as_member'), 0.0) AS months_as_member,
       coalesce(max(v) FILTER (WHERE feature = 'weight'), 0.0) AS weight,
       coalesce(max(v) FILTER (WHERE feature = 'days_before'), 0.0) AS days_before,
       coalesce(max(v) FILTER (WHERE feature = 'day_of_week'), 0.0) AS day_of_week,
       coalesce(max(v) FILTER (WHERE feature = 'time'), 0.0) AS time,
       coalesce(max(v) FILTER (WHERE feature = 'category'), 0.0) AS category,
       attended
FROM scored GROUP BY booking_id, attended
"""

MUTUAL_INFORMATION_SQL = f"""
WITH {BINNED_CTE},
j AS (SELECT feature, bin, attended, count(*) AS nxy FROM binned WHERE bin IS NOT NULL GROUP BY ALL),
t AS (
    SELECT feature, nxy, sum(nxy) OVER (PARTITION BY feature) AS n,
           sum(nxy) OVER (PARTITION BY feature, bin) AS nx,
           sum(nxy) OVER (PARTITION BY feature, attended) AS ny
    FROM j
),
mi AS (SELECT feature, sum(nxy / n * ln(nxy * n / (nx * ny))) AS mi FROM t GROUP BY feature)
SELECT feature, mi, CAST(row_number() OVER (ORDER BY mi DESC, feature) AS INTEGER) AS rank FROM mi
"""

BOOKING_WEIGHT_BOXES_SQL = f"""
WITH {CLEAN_CTE},
q AS (
    SELECT attended, quantile_cont(weight, 0.25) AS q1, quantile_cont(weight, 0.5) AS median,
           quantile_cont(weight, 0.75) AS q3
    FROM clean WHERE weight IS NOT NULL GROUP BY attended
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.attended, min(c.weight) FILTER (WHERE c.weight BETWEEN lo AND hi) AS whisker_lo, q1, median, q3,
       max(c.weight) FILTER (WHERE c.weight BETWEEN lo AND hi) AS whisker_hi,
       count(*) FILTER (WHERE c.weight < lo OR c.weight > hi) AS n_out
FROM f JOIN clean c ON c.attended = f.attended AND c.weight IS NOT NULL
GROUP BY f.attended, q1, median, q3
"""
