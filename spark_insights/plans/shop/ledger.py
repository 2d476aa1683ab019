"""Stock and loyalty balances from sale lines, constraint checks and sales reports.

Sale lines may be replayed (exact copies of a ``line_id``); every job counts a line
once. Money is summed as ``DECIMAL(18,2)`` so totals are exact to the cent and do not
depend on the order in which partial sums are combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.operators.relational import sequential_ids
from spark_insights.session import scratch_path
from spark_insights.sources.tables import read_table

LOW_STOCK = 15
MONEY = "decimal(18,2)"


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id`` (replayed copies are identical, so any copy will do)."""
    return lines.dropDuplicates(["line_id"])


def line_amount() -> Column:
    """Quantity times unit price, exact to the cent."""
    return (F.col("quantity").cast(MONEY) * F.col("price_each").cast(MONEY)).cast(MONEY)


def stock_after_sales(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Stock minus quantity sold per product (may go negative); unknown products are ignored."""
    sold = unique_lines(lines).groupBy("product_id").agg(F.sum("quantity").alias("sold"))
    out = products.select("product_id", "stock_quantity").join(sold, "product_id", "left")
    return out.select("product_id", "stock_quantity", F.coalesce("sold", F.lit(0)).cast("bigint").alias("sold"),
                      (F.col("stock_quantity") - F.coalesce("sold", F.lit(0))).cast("bigint").alias("stock"))


def sale_amounts(lines: DataFrame) -> DataFrame:
    """One row per sale: its customer and the exact sum of its lines."""
    return lines.groupBy("sale_id").agg(F.first("customer_id", ignorenulls=True).alias("customer_id"),
                                        F.sum(line_amount()).cast(MONEY).alias("amount"))


def loyalty_points(lines: DataFrame) -> DataFrame:
    """Per customer: sales, total amount, and points = sum of each sale's amount truncated."""
    sales = sale_amounts(unique_lines(lines)).where(F.col("customer_id").isNotNull())
    return sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("amount").cast(MONEY).alias("amount"),
        F.sum(F.col("amount").cast("bigint")).cast("bigint").alias("points"))


def constraint_violations(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Violations of the key, not-null and reference rules, one row per rule.

    Key rules count rows beyond the first per key; a null key reference passes.
    """
    p = products.agg(
        (F.count(F.lit(1)) - F.count_distinct("product_id")).alias("products_pk"),
        F.count_if(F.col("name").isNull()).alias("products_name_not_null"),
        F.count_if(F.col("category").isNull()).alias("products_category_not_null"),
        F.count_if(F.col("price").isNull()).alias("products_price_not_null"))
    lpk = lines.agg((F.count(F.lit(1)) - F.count_distinct("line_id")).alias("n"))
    fk = lines.where(F.col("product_id").isNotNull()) \
        .join(products.select("product_id").distinct(), "product_id", "left_anti").agg(F.count(F.lit(1)).alias("n"))
    rules = [(name, p.select(F.col(name)).scalar()) for name in
             ("products_pk", "products_name_not_null", "products_category_not_null", "products_price_not_null")]
    rules += [("lines_pk", lpk.select("n").scalar()), ("lines_product_fk", fk.select("n").scalar())]
    spark = products.sparkSession
    base = spark.range(len(rules)).select(F.col("id").cast("int").alias("i"))
    rule = F.element_at(F.array(*[F.lit(r) for r, _ in rules]), F.col("i") + 1)
    count = F.element_at(F.array(*[c.cast("bigint") for _, c in rules]), F.col("i") + 1)
    return base.select(rule.alias("rule"), count.alias("n_violations"))


def low_stock(products: DataFrame, threshold: int = LOW_STOCK) -> DataFrame:
    return products.where(F.col("stock_quantity") < threshold) \
        .select("product_id", "name", "category", "stock_quantity")


def sales_by_category(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines, sales, customers and exact revenue per (product category, payment method).

    Lines are first reduced to one row per (category, payment, sale); a sale has one
    customer, so the second aggregate needs only one distinct count.
    """
    cats = products.select("product_id", "category").dropDuplicates(["product_id"])
    l = unique_lines(lines).join(cats, "product_id", "left") \
        .withColumn("payment", F.lower(F.trim("payment_method")))
    per_sale = l.groupBy("category", "payment", "sale_id").agg(
        F.count(F.lit(1)).alias("n"), F.first("customer_id", ignorenulls=True).alias("customer_id"),
        F.sum(line_amount()).alias("revenue"))
    return per_sale.groupBy("category", "payment").agg(
        F.sum("n").cast("bigint").alias("n_lines"), F.count(F.lit(1)).alias("n_sales"),
        F.count_distinct("customer_id").alias("n_customers"), F.sum("revenue").cast(MONEY).alias("revenue"))


def append_rows(base: DataFrame, batch: DataFrame, defaults: dict, id_col: str,
                order_by: Sequence[Column]) -> DataFrame:
    """The base table plus ``batch``: omitted columns take ``defaults`` (else null) and new
    rows get ids above the base's current maximum, in ``order_by`` order."""
    present = set(batch.columns)
    filled = batch.select(*[
        (F.col(f.name) if f.name in present else
         F.lit(defaults.get(f.name))).cast(f.dataType).alias(f.name)
        for f in base.schema.fields if f.name != id_col])
    start = base.select(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    numbered = sequential_ids(filled, order_by, start, id_col)
    return base.unionByName(numbered.select(*base.columns))


def upcoming_appointments(appointments: DataFrame, customers: DataFrame, services: DataFrame, as_of) -> DataFrame:
    """Scheduled appointments on or after ``as_of`` with the customer's full name and the
    service, ordered by date (then appointment id)."""
    due = appointments.where((F.col("status") == "Scheduled") & (F.col("appointment_date") >= F.lit(as_of)))
    out = due.join(customers, "customer_id").join(services, "service_id")
    return out.select("appointment_id", "appointment_date",
                      F.concat_ws(" ", "first_name", "last_name").alias("customer_name"),
                      F.col("service_name"), "status") \
        .orderBy("appointment_date", "appointment_id")


# Jobs ----------------------------------------------------------------------------------

def _tables(spark: SparkSession, root: str):
    return read_table(spark, root, "shop_products"), read_table(spark, root, "shop_sale_lines")


def stock_after_sales_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    products, lines = _tables(spark, root)
    result = stock_after_sales(products, lines)
    out = out or scratch_path(spark, "stock")
    if out:
        result.write.parquet(out)
        return spark.read.parquet(out)
    return result


def loyalty_points_job(spark: SparkSession, root: str) -> DataFrame:
    return loyalty_points(read_table(spark, root, "shop_sale_lines"))


def shop_constraint_check_job(spark: SparkSession, root: str) -> DataFrame:
    return constraint_violations(*_tables(spark, root))


def low_stock_products_job(spark: SparkSession, root: str) -> DataFrame:
    return low_stock(read_table(spark, root, "shop_products"))


def sales_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_category(*_tables(spark, root))
