"""Session and session-item features from a click log and a buy log.

Clicks are ordered by ``(ts, item_id)`` inside a session; every row counts, exact
repeats included. All per-session measures come out of a single ``groupBy("session")``
so the click log is shuffled once for them, and item popularity is a partial
(map-side) aggregate, so a hot item costs one counter per task, not one row per click.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_insights.functions import day_part, recode_category, round_half_even, seconds_between
from spark_insights.session import scratch_path
from spark_insights.sources import read_buys, read_clicks

POP_PLACES = 5


def with_category_code(clicks: DataFrame) -> DataFrame:
    return clicks.withColumn("cat_code", recode_category("category"))


def _calendar(start_col: str = "start_ts") -> list:
    hour = F.hour(start_col)
    return [
        F.weekday(start_col).alias("weekday"),
        F.dayofmonth(start_col).alias("day"),
        hour.alias("hour"),
        day_part(hour).alias("day_part"),
    ]


def _timing_columns() -> list:
    dwell = seconds_between("start_ts", "end_ts")
    return [
        "session", "start_ts", "end_ts",
        dwell.alias("dwell_seconds"),
        "n_clicks",
        F.when(dwell > 0, F.col("n_clicks") / dwell).otherwise(F.lit(0.0)).alias("clicks_per_second"),
        *_calendar(),
    ]


def session_timing(clicks: DataFrame) -> DataFrame:
    """Start, end, dwell, click count and rate, and calendar parts of the start, per session."""
    agg = clicks.groupBy("session").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("n_clicks"))
    return agg.select(*_timing_columns())


def session_items(clicks: DataFrame) -> DataFrame:
    """First and last item, distinct items and distinct raw categories, per session.

    ``min_by``/``max_by`` over ``(ts, item_id)`` keep one candidate per task and group,
    so no per-session list is built.
    """
    order = F.struct("ts", "item_id")
    return clicks.groupBy("session").agg(
        F.min_by("item_id", order).alias("first_item"),
        F.max_by("item_id", order).alias("last_item"),
        F.size(F.collect_set("item_id")).cast("bigint").alias("n_items"),
        F.size(F.collect_set("category")).cast("bigint").alias("n_raw_categories"),
    )


def _ordered_clicks():
    return F.sort_array(F.collect_list(F.struct("ts", "item_id", "cat_code")))


def session_sequences(clicks: DataFrame) -> DataFrame:
    """Each session's items in click order, repeats kept, and the list length."""
    agg = with_category_code(clicks).groupBy("session").agg(_ordered_clicks().alias("o"))
    return agg.select("session", F.transform("o", lambda x: x["item_id"]).alias("items"),
                      F.size("o").alias("n"))


def session_categories(clicks: DataFrame) -> DataFrame:
    """Each session's recoded categories in click order, their count and the special-offer flag."""
    agg = with_category_code(clicks).groupBy("session").agg(_ordered_clicks().alias("o"))
    cats = F.transform("o", lambda x: x["cat_code"])
    return agg.select("session", cats.alias("categories"), F.size("o").alias("n_categories"),
                      F.array_contains(cats, -1).cast("int").alias("special_offer"))


def session_purchases(buys: DataFrame) -> DataFrame:
    """Purchase rows, sorted distinct bought items and ``is_buy = 1`` per buying session."""
    return buys.groupBy("session").agg(
        F.count(F.lit(1)).alias("n_buys"),
        F.sort_array(F.collect_set("item_id")).alias("bought"),
    ).withColumn("is_buy", F.lit(1))


def click_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per item and each item's rounded share of all clicks."""
    counts = clicks.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_clicks"))
    total = counts.select(F.sum("n_clicks")).scalar()
    return counts.withColumn("click_pop", round_half_even(F.col("n_clicks") / total, POP_PLACES))


def buy_counts(buys: DataFrame) -> DataFrame:
    """Purchase rows per item and each item's rounded share of all purchase rows."""
    counts = buys.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_buys"))
    total = counts.select(F.sum("n_buys")).scalar()
    return counts.withColumn("buy_pop", round_half_even(F.col("n_buys") / total, POP_PLACES))


def item_popularity(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """Each item's share of all clicks and of all purchase rows (0 where it has none)."""
    joined = click_counts(clicks).join(buy_counts(buys), "item_id", "full")
    return joined.select(
        "item_id",
        F.coalesce("n_clicks", F.lit(0)).cast("bigint").alias("n_clicks"),
        F.coalesce("n_buys", F.lit(0)).cast("bigint").alias("n_buys"),
        F.coalesce("click_pop", F.lit(0.0)).alias("click_pop"),
        F.coalesce("buy_pop", F.lit(0.0)).alias("buy_pop"),
    )


def session_features(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """One model-ready row per clicked session.

    One aggregate per session produces timing, ordered lists, distinct counts and the
    first and last item; the buy flag and the popularity of the first and last item are
    joins against per-session and per-item aggregates (small, so adaptive execution
    broadcasts them when their measured size allows; otherwise skew-split sort-merge).
    """
    coded = with_category_code(clicks)
    agg = coded.groupBy("session").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("n_clicks"),
        _ordered_clicks().alias("o"),
        F.size(F.collect_set("category")).cast("bigint").alias("n_raw_categories"),
    )
    items = F.transform("o", lambda x: x["item_id"])
    cats = F.transform("o", lambda x: x["cat_code"])
    sessions = agg.select(
        *_timing_columns(),
        F.col("o")[0]["item_id"].alias("first_item"),
        F.element_at("o", -1)["item_id"].alias("last_item"),
        F.size(F.array_distinct(items)).cast("bigint").alias("n_items"),
        "n_raw_categories",
        items.alias("items"),
        cats.alias("categories"),
        F.size("o").alias("n_categories"),
        F.array_contains(cats, -1).cast("int").alias("special_offer"),
    )
    buyers = buys.select("session").distinct().withColumn("is_buy", F.lit(1))
    pop = click_counts(clicks).select("item_id", "click_pop")
    out = (sessions
           .join(buyers, "session", "left")
           .join(pop.withColumnsRenamed({"item_id": "first_item", "click_pop": "first_pop"}), "first_item", "left")
           .join(pop.withColumnsRenamed({"item_id": "last_item", "click_pop": "last_pop"}), "last_item", "left"))
    return out.select(
        "session", "start_ts", "end_ts", "dwell_seconds", "n_clicks", "clicks_per_second",
        "weekday", "day", "hour", "day_part", "first_item", "last_item", "n_items",
        "n_raw_categories", "items", "categories", "n_categories", "special_offer",
        F.coalesce("is_buy", F.lit(0)).cast("int").alias("is_buy"),
        F.coalesce("first_pop", F.lit(0.0)).alias("first_pop"),
        F.coalesce("last_pop", F.lit(0.0)).alias("last_pop"),
    )


def session_item_features(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """One row per item clicked in each buying session (a session present in both logs).

    Popularity is computed over the whole logs before the buying-session filter. The
    semi join shuffles clicks by session; the ``(session, item_id)`` aggregate and the
    per-session windows then reuse that partitioning instead of shuffling again.
    """
    pop = item_popularity(clicks, buys).select("item_id", "click_pop", "buy_pop")
    buying = buys.select("session").distinct()
    coded = with_category_code(clicks.join(buying, "session", "left_semi"))
    per_item = coded.groupBy("session", "item_id").agg(
        F.count(F.lit(1)).alias("n_clicks"),
        F.mode("cat_code", True).alias("category"),
        F.max("ts").alias("last_ts"),
        F.min(F.struct("ts", "item_id")).alias("first_click"),
        F.max(F.struct("ts", "item_id")).alias("last_click"),
    )
    w = Window.partitionBy("session")
    d = seconds_between("last_ts", F.max("last_ts").over(w))
    staged = per_item.select(
        "session", "item_id", "n_clicks", "category",
        (F.min("first_click").over(w)["item_id"] == F.col("item_id")).cast("int").alias("is_first"),
        (F.max("last_click").over(w)["item_id"] == F.col("item_id")).cast("int").alias("is_last"),
        (F.col("n_clicks") / F.sum("n_clicks").over(w)).alias("click_ratio"),
        d.alias("d"),
    )
    max_d = F.max("d").over(w)
    staged = staged.withColumn(
        "recency", F.when(max_d == 0, F.lit(1.0)).otherwise(F.lit(1.0) - F.col("d") / max_d))
    bought = buys.select("session", "item_id").distinct().withColumn("was_purchased", F.lit(1))
    out = (staged.join(pop, "item_id", "left")
           .join(bought, ["session", "item_id"], "left"))
    return out.select(
        "session", "item_id", "n_clicks", F.col("category").cast("int").alias("category"),
        F.coalesce("click_pop", F.lit(0.0)).alias("click_pop"),
        F.coalesce("buy_pop", F.lit(0.0)).alias("buy_pop"),
        "is_first", "is_last", "click_ratio",
        (F.col("category") == -1).cast("int").alias("special_offer"),
        "recency",
        F.coalesce("was_purchased", F.lit(0)).cast("int").alias("was_purchased"),
    )


# Jobs over the raw tables -------------------------------------------------------------

def _written(df: DataFrame, out: str) -> DataFrame:
    """Write ``df`` as Parquet to ``out`` (which must not exist) and read the table back."""
    df.write.parquet(out)
    return df.sparkSession.read.parquet(out)


def session_features_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The session feature table, written to ``out`` (default: a new folder under the
    checkpoint directory) and read back."""
    return _written(session_features(read_clicks(spark, root), read_buys(spark, root)),
                    out or scratch_path(spark, "session-features"))


def session_timing_job(spark: SparkSession, root: str) -> DataFrame:
    return session_timing(read_clicks(spark, root))


def session_items_job(spark: SparkSession, root: str) -> DataFrame:
    return session_items(read_clicks(spark, root))


def session_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    return session_sequences(read_clicks(spark, root))


def session_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return session_categories(read_clicks(spark, root))


def session_purchases_job(spark: SparkSession, root: str) -> DataFrame:
    return session_purchases(read_buys(spark, root))


def item_popularity_job(spark: SparkSession, root: str) -> DataFrame:
    return item_popularity(read_clicks(spark, root), read_buys(spark, root))


def session_item_features_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _written(session_item_features(read_clicks(spark, root), read_buys(spark, root)),
                    out or scratch_path(spark, "session-item-features"))
