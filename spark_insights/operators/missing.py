"""Missing numbers: null, NaN and infinity told apart, counted and cleared."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _kinds(column: str) -> tuple[Column, Column, Column]:
    """Whether a number is null, NaN or infinite."""
    x = F.col(column).cast("double")
    return x.isNull(), F.coalesce(F.isnan(x), F.lit(False)), F.coalesce(F.abs(x) == float("inf"), F.lit(False))


def clear_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with NaN and infinite values of ``columns`` as null."""
    return df.withColumns({c: F.when(~(_kinds(c)[1] | _kinds(c)[2]), F.col(c)) for c in columns})


def missing_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``n_rows``, counts of null, NaN and infinite values, and the rest's summary.

    ``min``, ``max`` and ``mean`` are of present values, null if there are none.
    ``mean_filled`` takes missing values as 0. All columns are counted in one pass.
    """
    totals, rows = [F.count(F.lit(1)).alias("n_rows")], []
    for i, c in enumerate(columns):
        null, nan, infinite = _kinds(c)
        present = F.when(~(null | nan | infinite), F.col(c).cast("double"))
        totals += [F.struct(
            F.count_if(null).alias("n_null"), F.count_if(nan).alias("n_nan"), F.count_if(infinite).alias("n_infinite"),
            F.min(present).alias("min"), F.max(present).alias("max"), F.avg(present).alias("mean"),
            F.avg(F.coalesce(present, F.lit(0.0))).alias("mean_filled")).alias(f"c{i}")]
        rows.append(F.struct(F.lit(c).alias("measure"), F.col("n_rows"), F.col(f"c{i}").alias("of")))
    return df.agg(*totals).select(F.explode(F.array(*rows)).alias("r")).select("r.measure", "r.n_rows", "r.of.*")
