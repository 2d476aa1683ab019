"""Reference SQL (DuckDB dialect) stating what the price-series jobs return."""

CLEAN_CTE = """
d AS (SELECT DISTINCT * FROM price_bars WHERE close IS NOT NULL AND close > 0),
clean AS (
    SELECT ticker, trade_date, open, high, low, close, adj_close, volume FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY volume DESC NULLS LAST,
               close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
               adj_close DESC NULLS LAST) AS rn
        FROM d
    ) WHERE rn = 1
),
sp AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY ticker ORDER BY trade_date)
                        <= floor(count(*) OVER (PARTITION BY ticker) * 0.8) THEN 'train' ELSE 'test' END AS split
    FROM clean
)"""

PRICE_CLEANING_SQL = f"""
WITH {CLEAN_CTE}
SELECT * FROM clean
"""

PRICE_WINDOWS_SQL = f"""
WITH {CLEAN_CTE},
w AS (
    SELECT ticker, trade_date,
           list(close) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS inputs,
           close AS target, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS i
    FROM clean
)
SELECT ticker, trade_date, inputs, target FROM w WHERE i > 10
"""

PRICE_SCALING_SQL = f"""
WITH {CLEAN_CTE},
r AS (SELECT ticker, min(close) AS lo, max(close) AS hi FROM sp WHERE split = 'train' GROUP BY ticker)
SELECT ticker, trade_date, split, close, CASE WHEN hi <> lo THEN (close - lo) / (hi - lo) END AS scaled
FROM sp LEFT JOIN r USING (ticker)
"""

NAIVE_FORECAST_ERRORS_SQL = f"""
WITH {CLEAN_CTE},
e AS (SELECT ticker, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) - close AS err FROM clean)
SELECT ticker, count(*) AS n, avg(abs(err)) AS mae, sqrt(avg(err * err)) AS rmse
FROM e WHERE err IS NOT NULL GROUP BY ticker
"""
