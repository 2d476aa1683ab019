"""Reference SQL (DuckDB dialect) stating what the shop jobs return."""

LINES_CTE = """
ul AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id) AS rn FROM shop_sale_lines) WHERE rn = 1)"""

STOCK_AFTER_SALES_SQL = f"""
WITH {LINES_CTE},
sold AS (SELECT product_id, sum(quantity) AS sold FROM ul GROUP BY product_id)
SELECT p.product_id, p.stock_quantity, CAST(coalesce(sold, 0) AS BIGINT) AS sold,
       CAST(p.stock_quantity - coalesce(sold, 0) AS BIGINT) AS stock
FROM shop_products p LEFT JOIN sold USING (product_id)
"""

LOYALTY_POINTS_SQL = f"""
WITH {LINES_CTE},
sales AS (
    SELECT sale_id, any_value(customer_id) AS customer_id,
           CAST(sum(CAST(quantity AS DECIMAL(18,2)) * CAST(price_each AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount
    FROM ul GROUP BY sale_id
)
SELECT customer_id, count(*) AS n_sales, CAST(sum(amount) AS DECIMAL(18,2)) AS amount,
       CAST(sum(trunc(amount)) AS BIGINT) AS points
FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

SHOP_CONSTRAINT_CHECK_SQL = """
SELECT * FROM (VALUES
    ('products_pk', (SELECT count(*) - count(DISTINCT product_id) FROM shop_products)),
    ('products_name_not_null', (SELECT count(*) FILTER (WHERE name IS NULL) FROM shop_products)),
    ('products_category_not_null', (SELECT count(*) FILTER (WHERE category IS NULL) FROM shop_products)),
    ('products_price_not_null', (SELECT count(*) FILTER (WHERE price IS NULL) FROM shop_products)),
    ('lines_pk', (SELECT count(*) - count(DISTINCT line_id) FROM shop_sale_lines)),
    ('lines_product_fk', (SELECT count(*) FROM shop_sale_lines l WHERE l.product_id IS NOT NULL
                           AND l.product_id NOT IN (SELECT product_id FROM shop_products)))
) t(rule, n_violations)
"""

LOW_STOCK_PRODUCTS_SQL = """
SELECT product_id, name, category, stock_quantity FROM shop_products WHERE stock_quantity < 15
"""

SALES_BY_CATEGORY_SQL = f"""
WITH {LINES_CTE},
cats AS (SELECT product_id, any_value(category) AS category FROM shop_products GROUP BY product_id),
l AS (SELECT ul.*, cats.category, lower(trim(payment_method)) AS payment FROM ul LEFT JOIN cats USING (product_id))
SELECT category, payment, count(*) AS n_lines, count(DISTINCT sale_id) AS n_sales,
       count(DISTINCT customer_id) AS n_customers,
       CAST(sum(CAST(quantity AS DECIMAL(18,2)) * CAST(price_each AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM l GROUP BY category, payment
"""
