"""Price-bar cleaning, sliding windows, scaling and forecasts, many tickers at once.

Windows are partitioned by ticker. A ticker's series is bounded by the calendar (one
bar per trading day), not by the data volume, so each partition stays small however
many tickers there are; tickers spread over tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_insights.operators.evaluation import forecast_errors
from spark_insights.operators.sampling import time_split
from spark_insights.session import scratch_path
from spark_insights.sources.tables import read_table

TRAIN_SHARE = 0.8
WINDOW = 10
AR_ORDER = 5
BAR_COLUMNS = ["ticker", "trade_date", "open", "high", "low", "close", "adj_close", "volume"]


def clean_bars(bars: DataFrame) -> DataFrame:
    """Drop exact repeats and non-positive or missing closes; keep one bar per ticker and
    date (largest volume, then largest close, nulls last)."""
    valid = bars.distinct().where(F.col("close").isNotNull() & (F.col("close") > 0))
    w = Window.partitionBy("ticker", "trade_date").orderBy(
        F.col("volume").desc_nulls_last(), F.col("close").desc_nulls_last(),
        F.col("open").desc_nulls_last(), F.col("high").desc_nulls_last(), F.col("low").desc_nulls_last(),
        F.col("adj_close").desc_nulls_last())
    return valid.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").select(*BAR_COLUMNS)


def with_split(clean: DataFrame, train: float = TRAIN_SHARE) -> DataFrame:
    return time_split(clean, ["ticker"], [F.col("trade_date")], train)


def sliding_examples(clean: DataFrame, length: int = WINDOW) -> DataFrame:
    """The previous ``length`` closes (oldest first) as inputs and the close as target."""
    w = Window.partitionBy("ticker").orderBy("trade_date")
    frame = w.rowsBetween(-length, -1)
    return clean.select("ticker", "trade_date", F.collect_list("close").over(frame).alias("inputs"),
                        F.col("close").alias("target"), F.row_number().over(w).alias("__i")) \
        .where(F.col("__i") > length).drop("__i")


def train_ranges(split: DataFrame) -> DataFrame:
    return split.where("split = 'train'").groupBy("ticker").agg(F.min("close").alias("lo"),
                                                                 F.max("close").alias("hi"))


def min_max_scaled(value, lo="lo", hi="hi"):
    return F.when(F.col(hi) != F.col(lo), (value - F.col(lo)) / (F.col(hi) - F.col(lo)))


def price_scaling(clean: DataFrame) -> DataFrame:
    """Closes scaled by each ticker's training minimum and maximum, unclipped."""
    split = with_split(clean)
    return split.join(train_ranges(split), "ticker", "left").select(
        "ticker", "trade_date", "split", "close", min_max_scaled(F.col("close")).alias("scaled"))


def naive_errors(clean: DataFrame) -> DataFrame:
    """Errors of forecasting each close by the previous close of the same ticker."""
    prev = F.lag("close").over(Window.partitionBy("ticker").orderBy("trade_date"))
    pairs = clean.select("ticker", "close", prev.alias("forecast"))
    return forecast_errors(pairs, "close", "forecast", ["ticker"])


FORECAST_SCHEMA = "ticker string, trade_date date, actual double, forecast double"


def _ar_forecast(pdf: pd.DataFrame) -> pd.DataFrame:
    """Least-squares AR(p) with intercept on first differences of the training closes, then a
    recursive forecast over the test dates. Without a single equation, too few closes to
    fit anything, the last close stays.

    Takes only the group's frame: ``applyInPandas`` passes the grouping key as well to a
    function of two parameters.
    """
    p = AR_ORDER
    pdf = pdf.sort_values("trade_date")
    train = pdf[pdf["split"] == "train"]["close"].to_numpy(dtype=float)
    test = pdf[pdf["split"] == "test"]
    if test.empty or len(train) == 0:
        return pd.DataFrame(columns=["ticker", "trade_date", "actual", "forecast"])
    diffs = np.diff(train)
    history = list(diffs)
    coef = None
    if len(diffs) > p:
        X = np.column_stack([np.ones(len(diffs) - p)] + [diffs[p - k - 1:len(diffs) - k - 1] for k in range(p)])
        y = diffs[p:]
        coef, *_ = np.linalg.lstsq(X, y, rcond=None)
    level = train[-1]
    out = []
    for _ in range(len(test)):
        if coef is None:
            step = 0.0
        else:
            lags = history[-p:][::-1]
            step = float(coef[0] + np.dot(coef[1:], lags))
        history.append(step)
        level = level + step
        out.append(level)
    return pd.DataFrame({"ticker": test["ticker"].to_numpy(), "trade_date": test["trade_date"].to_numpy(),
                         "actual": test["close"].to_numpy(dtype=float), "forecast": out})


def ar_forecasts(clean: DataFrame) -> DataFrame:
    """Per-date recursive forecasts of every test bar, one pandas call per ticker."""
    split = with_split(clean).select("ticker", "trade_date", "close", "split")
    return split.groupBy("ticker").applyInPandas(_ar_forecast, FORECAST_SCHEMA)


def price_forecast(clean: DataFrame, out: str | None = None) -> DataFrame:
    """Training and test sizes and forecast errors per ticker."""
    fc = ar_forecasts(clean)
    if out:
        fc.write.parquet(f"{out}/forecasts")
        fc = clean.sparkSession.read.parquet(f"{out}/forecasts")
    sizes = with_split(clean).groupBy("ticker").agg(F.count_if(F.col("split") == "train").alias("n_train"),
                                                    F.count_if(F.col("split") == "test").alias("n_test"))
    errs = forecast_errors(fc, "actual", "forecast", ["ticker"])
    result = sizes.join(errs, "ticker", "left").select("ticker", "n_train", "n_test", "mae", "rmse")
    if out:
        result.write.parquet(f"{out}/errors")
    return result


def window_forecaster(clean: DataFrame) -> DataFrame:
    """One linear regressor over all tickers from ten scaled lagged closes; test errors in
    price units per ticker. A ticker whose training closes are all equal is forecast to stay."""
    split = with_split(clean)
    ranges = train_ranges(split)
    ex = sliding_examples(clean).join(split.select("ticker", "trade_date", "split"), ["ticker", "trade_date"]) \
        .join(ranges, "ticker", "left")
    flat = F.col("hi") == F.col("lo")
    span = F.when(flat, 1.0).otherwise(F.col("hi") - F.col("lo"))
    scaled_inputs = F.transform("inputs", lambda v: (v - F.col("lo")) / span)
    ex = ex.select(
        "ticker", "trade_date", "split", "target", "lo", "hi",
        *[scaled_inputs[i].alias(f"lag{WINDOW - i}") for i in range(WINDOW)],
        ((F.col("target") - F.col("lo")) / span).alias("label"))
    lags = [f"lag{k}" for k in range(WINDOW, 0, -1)]
    data = VectorAssembler(inputCols=lags, outputCol="features").transform(ex)
    model = LinearRegression(featuresCol="features", labelCol="label").fit(data.where((F.col("split") == "train") & ~flat))
    pred = model.transform(data.where("split = 'test'")).withColumn(
        "forecast", F.when(flat, F.col("lo")).otherwise(F.col("prediction") * span + F.col("lo")))
    return forecast_errors(pred, "target", "forecast", ["ticker"]).withColumnRenamed("n", "n_test")


# Jobs ----------------------------------------------------------------------------------

def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_bars(read_table(spark, root, "price_bars"))


def price_cleaning_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    clean = _clean(spark, root)
    out = out or scratch_path(spark, "price-bars")
    if out:
        clean.write.parquet(out)
        return spark.read.parquet(out)
    return clean


def price_windows_job(spark: SparkSession, root: str) -> DataFrame:
    return sliding_examples(_clean(spark, root))


def price_scaling_job(spark: SparkSession, root: str) -> DataFrame:
    return price_scaling(_clean(spark, root))


def naive_forecast_errors_job(spark: SparkSession, root: str) -> DataFrame:
    return naive_errors(_clean(spark, root))


def price_forecast_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return price_forecast(_clean(spark, root), out or scratch_path(spark, "price-forecast"))


def window_forecaster_job(spark: SparkSession, root: str) -> DataFrame:
    return window_forecaster(_clean(spark, root))
