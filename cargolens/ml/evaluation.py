"""Error metrics of value predictions, computed as distributed aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAPE_FLOOR = 1e-7


def mae(y: Column, p: Column) -> Column:
    return F.avg(F.abs(y - p))


def mape(y: Column, p: Column) -> Column:
    """Mean absolute percentage error with the denominator floored at 1e-7."""
    return F.lit(100.0) * F.avg(F.abs(y - p) / F.greatest(F.abs(y), F.lit(MAPE_FLOOR)))


def total_diff_pct(y: Column, p: Column) -> Column:
    """Error of the grand total in percent."""
    return F.lit(100.0) * F.abs(F.try_divide(F.sum(y) - F.sum(p), F.sum(y)))


def split_metrics(df: DataFrame, value: str, pred: str, keys: Sequence[str] = ("split",)) -> DataFrame:
    """Per group: rows, mae, mape and total_diff_pct."""
    y, p = F.col(value).cast("double"), F.col(pred).cast("double")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        mae(y, p).alias("mae"),
        mape(y, p).alias("mape"),
        total_diff_pct(y, p).alias("total_diff_pct"),
    )


def row_errors(df: DataFrame, value: str, pred: str) -> DataFrame:
    """Absolute error and signed percentage error ``(y - p) / y * 100`` per row."""
    y, p = F.col(value).cast("double"), F.col(pred)
    return df.withColumns(
        {"abs_error": F.abs(y - p), "pct_error": F.try_divide((y - p) * 100.0, y)}
    )


def error_report(df: DataFrame, keys: Sequence[str], value: str, pred: str) -> DataFrame:
    """Per group: rows, MAPE, mean signed % error, means and totals of truth and prediction."""
    y, p = F.col(value).cast("double"), F.col(pred)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.lit(100.0) * F.avg(F.abs(y - p) / y)).alias("mape"),
        F.avg((y - p) / y * 100.0).alias("mean_pct_error"),
        F.avg(y).alias("value_mean"),
        F.avg(p).alias("pred_mean"),
        F.sum(y).alias("value_total"),
        F.sum(p).alias("pred_total"),
    )


def group_mean_baseline(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Errors of predicting each group's own mean: rows, mean, mae, mape, rmse."""
    means = df.groupBy(*keys).agg(F.avg(value).alias("mean_value"))
    joined = df.join(means, list(keys))
    y, m = F.col(value).cast("double"), F.col("mean_value")
    return joined.groupBy(*keys, "mean_value").agg(
        F.count(F.lit(1)).alias("rows"),
        mae(y, m).alias("mae"),
        mape(y, m).alias("mape"),
        F.sqrt(F.avg((y - m) * (y - m))).alias("rmse"),
    )
