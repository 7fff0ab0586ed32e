"""What the value model's inputs are worth, and how fast it ages.

Both jobs fit the same linear model of log value on features built from a list of
inputs, so their results differ only by the inputs or the years they were given.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.functions.dates import month_abbrev, year_range
from cargolens.functions.text import normalize_text
from cargolens.ml.evaluation import mae, mape, total_diff_pct
from cargolens.operators.joins import inflation_ratios
from cargolens.plans.cleaning import complete
from cargolens.plans.modeling import MODEL_INPUTS, log_run, model_rows
from cargolens.session import cut_lineage
from cargolens.sources.tables import PROVIDER_COLUMNS, read_shipments, read_table

# The words that each input adds to a bill. Weight adds its order of magnitude in
# half powers of two; its logarithm is a feature of its own besides.
INPUT_WORDS = {
    "ade_month": "array(concat('month ', ade_month))",
    "hscode_04": "array(concat('code ', hscode_04), concat('chapter ', left(hscode_04, 2)))",
    "description": "array_distinct(transform(split(lower(description), ' +'), w -> concat('word ', w)))",
    "weight": "array(concat('weight ', CAST(round(2 * log2(1 + weight)) AS STRING)))",
}
HASHED_WORDS = 1 << 16


def fit_from_spec(train: DataFrame, inputs: Sequence[str]) -> PipelineModel:
    """Fit log value (``label``) on the named inputs alone; adds ``log_pred`` and ``pred``."""
    words = ", ".join(INPUT_WORDS[i] for i in inputs)
    size = "ln(1 + CAST(weight AS DOUBLE))" if "weight" in inputs else "0D"
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, filter(concat({words}), w -> w IS NOT NULL) AS _words, {size} AS _size FROM __THIS__"),
        HashingTF(numFeatures=HASHED_WORDS, binary=True, inputCol="_words", outputCol="_hashed"),
        VectorAssembler(inputCols=["_hashed", "_size"], outputCol="_features"),
        LinearRegression(
            featuresCol="_features", labelCol="label", predictionCol="log_pred", solver="l-bfgs", maxIter=15,
            regParam=0.01, standardization=False,
        ),
        SQLTransformer(statement="SELECT *, exp(log_pred) AS pred FROM __THIS__"),
    ]).fit(train)


def _errors(scored: DataFrame, key: str) -> DataFrame:
    y, p = F.col("value").cast("double"), F.col("pred")
    return scored.groupBy(key).agg(
        F.count("*").alias("rows"), F.avg(F.abs(F.col("label") - F.col("log_pred"))).alias("log_mae"),
        mae(y, p).alias("mae"), mape(y, p).alias("mape"), total_diff_pct(y, p).alias("total_diff_pct"),
    )


def compare_feature_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of models that each lack one input, beside those of a model with all of them.

    Every spec and its errors are logged as a run.
    """
    specs = {"all": MODEL_INPUTS}
    for name, left_out in zip(("no_month", "no_code", "no_description", "no_weight"), MODEL_INPUTS):
        specs[name] = [i for i in MODEL_INPUTS if i != left_out]
    rows, found = model_rows(spark, data_dir), []
    for name, inputs in specs.items():
        model = fit_from_spec(rows.where("split = 'train'"), inputs)
        errors = cut_lineage(_errors(model.transform(rows.where("split != 'train'")), "split"))
        log_run(spark, {"inputs": inputs}, [], errors, {"model": "linear", "spec": name})
        found.append(errors.withColumns({"spec": F.lit(name), "inputs": F.array(*map(F.lit, inputs))}))
    return reduce(DataFrame.union, found).select(
        "spec", "split", "inputs", "rows", "log_mae", "mae", "mape", "total_diff_pct"
    )


def dated_bills(
    bills: DataFrame, price_index: DataFrame, first: int = 2016, last: int = 2022, more: Sequence[Column] = ()
) -> DataFrame:
    """Distinct complete bills of the given years with the model's inputs and their value in 2022 dollars.

    ``more`` holds named aggregates over equal bills that come along as further columns.
    """
    whole = bills.where(
        year_range("date_estimated_arrival", first, last) & complete(bills) & (F.col("harmonized_weight") > 0) & (F.col("harmonized_value") > 0)
    )
    distinct = whole.groupBy(*PROVIDER_COLUMNS).agg(F.min("record_id").alias("record_id"), *more)
    others = [c for c in distinct.columns if c not in PROVIDER_COLUMNS]
    distinct = distinct.withColumn("year", F.year("date_estimated_arrival"))
    value = F.col("harmonized_value") * F.col("_ratio")
    return distinct.join(F.broadcast(inflation_ratios(price_index)), F.col("year") == F.col("_year")).select(
        *others, "year", month_abbrev("date_estimated_arrival").alias("ade_month"), "hscode_04",
        normalize_text("container_description_text").alias("description"), F.col("harmonized_weight").alias("weight"),
        value.alias("value"), F.log(value).alias("label"),
    ).where("label IS NOT NULL")


def backtest_value_model(spark: SparkSession, data_dir: str, cutoffs: Sequence[int] = (2018, 2019, 2020, 2021)) -> DataFrame:
    """Errors in each later year of models that know only the bills up to a cutoff year.

    A cutoff without earlier bills has no model and no rows.
    """
    price = read_table(spark, data_dir, "price_index", ["year", "index"])
    bills = cut_lineage(dated_bills(read_shipments(spark, data_dir), price))
    found = [_errors(bills.where("false").withColumns({"log_pred": F.lit(0.0), "pred": F.lit(0.0)}), "year").withColumn("cutoff", F.lit(0))]
    for cutoff in cutoffs:
        known = bills.where(F.col("year") <= cutoff)
        if not known.isEmpty():
            scored = fit_from_spec(known, MODEL_INPUTS).transform(bills.where(F.col("year") > cutoff))
            found.append(_errors(scored, "year").withColumn("cutoff", F.lit(cutoff)))
    return reduce(DataFrame.union, found).select(
        "cutoff", F.col("year").alias("test_year"), "rows", "log_mae", "mae", "total_diff_pct"
    )
