"""Compare forecasts of each ticker's last closes: autoregressive, seasonal and last close.

A ticker's series is one bar per trading day, so it fits a task however many tickers there
are; each is fitted and forecast on its own.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_insights.plans.prices.series import clean_bars, with_split
from spark_insights.session import scratch_path
from spark_insights.sources.tables import read_table


class Autoregression(NamedTuple):
    """A least-squares regression of differenced values on their own past.

    ``differences`` are the lags at which values are subtracted, one after the other:
    ``[1]`` for changes, ``[1, 12]`` for changes against those a season ago. ``lags`` are the
    past values that the regression sees.
    """

    differences: list[int]
    lags: list[int]

    def least(self) -> int:
        """The fewest values that give one equation."""
        return sum(self.differences) + max(self.lags, default=0) + 1

    def forecast(self, values: np.ndarray, steps: int) -> np.ndarray:
        """The next ``steps`` values, each from those before it, forecast ones included."""
        levels = [list(values)]
        for gap in self.differences:
            x = np.array(levels[-1])
            levels.append(list(x[gap:] - x[:-gap]))
        last, most = levels[-1], max(self.lags, default=0)
        seen = np.array([[1.0, *[last[t - k] for k in self.lags]] for t in range(most, len(last))])
        weights, *_ = np.linalg.lstsq(seen, np.array(last[most:]), rcond=None)
        for _ in range(steps):
            last.append(float(weights @ [1.0, *[last[-k] for k in self.lags]]))
            for at in range(len(self.differences) - 1, -1, -1):
                levels[at].append(levels[at][-self.differences[at]] + levels[at + 1][-1])
        return np.array(levels[0][len(values):])


#: The compared models; without lags or differences, the last value stays.
MODELS = {"ar": Autoregression([1], [1, 2, 3, 4, 5]), "seasonal": Autoregression([1, 12], [1, 2, 3, 4, 5, 12]), "last_close": None}


def _forecasts(models: dict[str, Autoregression | None]):
    def run(bars: pd.DataFrame) -> pd.DataFrame:
        bars = bars.sort_values("trade_date")
        train, test = bars.loc[bars["split"] == "train", "close"].to_numpy(float), bars[bars["split"] == "test"]
        parts = []
        for name, model in models.items():
            if len(train) < (model.least() if model else 1):
                ahead = np.full(len(test), None, object)
            else:
                ahead = model.forecast(train, len(test)) if model else np.full(len(test), train[-1])
            parts.append(pd.DataFrame({"ticker": test["ticker"], "trade_date": test["trade_date"], "model": name,
                                       "actual": test["close"], "forecast": ahead}))
        return pd.concat(parts)
    return run


def compare_forecasts(clean: DataFrame, out: str, models: dict[str, Autoregression | None] = MODELS) -> DataFrame:
    """Errors of each model per ticker over its test period, ``best`` = 1 for the lowest ``rmse``.

    The first four fifths of a ticker's bars train. A model that they are too few for has
    null errors. Writes forecasts per date to ``<out>/forecasts`` and the result to ``<out>/errors``.
    """
    spark, split = clean.sparkSession, with_split(clean).select("ticker", "trade_date", "close", "split")
    split.groupBy("ticker").applyInPandas(_forecasts(models), "ticker string, trade_date date, model string, actual double, forecast double") \
        .write.parquet(f"{out}/forecasts")
    error = F.col("forecast") - F.col("actual")
    errors = spark.read.parquet(f"{out}/forecasts").groupBy("ticker", "model").agg(
        F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"))
    sizes = split.groupBy("ticker").agg(F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test"))
    rows = sizes.withColumn("model", F.explode(F.array(*map(F.lit, models)))).join(errors, ["ticker", "model"], "left")
    place = F.row_number().over(Window.partitionBy("ticker").orderBy(F.col("rmse").asc_nulls_last(), "model"))
    rows.select("ticker", "model", "n_train", "n_test", "mae", "rmse", ((place == 1) & F.col("rmse").isNotNull()).cast("int").alias("best")) \
        .write.parquet(f"{out}/errors")
    return spark.read.parquet(f"{out}/errors")


def forecast_model_comparison_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return compare_forecasts(clean_bars(read_table(spark, root, "price_bars")), out or scratch_path(spark, "forecast-comparison"))
