"""Keeping a value model current: yearly versions, each continued from the one before."""

from __future__ import annotations


from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.ml.evaluation import split_metrics
from cargolens.plans.experiments import dated_bills, fit_from_spec
from cargolens.plans.modeling import MODEL_INPUTS, log_run
from cargolens.session import cut_lineage, fresh_path
from cargolens.sources.tables import PROVIDER_COLUMNS, read_table

# One bill in so many is held out for tests.
HELD_OUT = 5
FIRST_YEAR = 2018


def continue_model(model: PipelineModel, rows: DataFrame) -> PipelineModel:
    """The model with one more boosting round: a linear fit of what it misses on new rows.

    The earlier rounds stay as they are, so new rows correct the model and old ones
    need not be read again.
    """
    out = f"_round{len(model.stages)}"
    missed = model.transform(rows).withColumn("_missed", F.col("label") - F.col("log_pred"))
    step = LinearRegression(
        featuresCol="_features", labelCol="_missed", predictionCol=out, solver="l-bfgs", maxIter=50, regParam=0.1, standardization=False
    ).fit(missed)
    total = f"SELECT * EXCEPT (log_pred, pred), log_pred + {out} AS log_pred, exp(log_pred + {out}) AS pred FROM __THIS__"
    return PipelineModel([*model.stages, step, SQLTransformer(statement=total)])


def loaded_bills(bills: DataFrame, price_index: DataFrame) -> DataFrame:
    """Distinct bills with the year they were first loaded (``loaded_year``, at least 2018) and ``held_out``.

    Whether a bill is held out depends on its provider columns alone, so a bill that is
    loaded again, in any later year, stays on its side.
    """
    held_out = F.pmod(F.xxhash64(*PROVIDER_COLUMNS), F.lit(HELD_OUT)) == 0
    loaded = F.greatest(F.year(F.min("loaded_at")), F.lit(FIRST_YEAR))
    return dated_bills(bills, price_index, more=[loaded.alias("loaded_year"), held_out.alias("held_out")])


def _mean_error(model: PipelineModel, rows: DataFrame) -> float | None:
    return model.transform(rows).agg(F.avg(F.abs(F.col("label") - F.col("log_pred")))).first()[0]


def update_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of the value model: the first from bills loaded by 2018, then one for each year with new bills.

    Each version goes on from the saved one before it, is saved beside it and is tested
    on that year's held-out bills, which no version ever learns from. Its errors are logged
    as a run. Years without training bills before the first version are passed over.
    """
    columns = ["record_id", "loaded_at", *PROVIDER_COLUMNS]
    bills = loaded_bills(read_table(spark, data_dir, "bol_shipments", columns), read_table(spark, data_dir, "price_index"))
    bills = cut_lineage(bills)
    counts = bills.groupBy("loaded_year").agg(F.count_if(~F.col("held_out")).alias("new"), F.count_if("held_out").alias("test"))
    folder, versions, saved = fresh_path(spark, "value-model-versions"), [], None
    for year, new, test in counts.orderBy("loaded_year").collect():
        own = bills.where(F.col("loaded_year") == year)
        train, held_out = own.where("NOT held_out"), own.where("held_out")
        if saved is None and new == 0:
            continue
        before = PipelineModel.load(saved) if saved else None
        model = before if new == 0 else continue_model(before, train) if before else fit_from_spec(train, MODEL_INPUTS)
        saved = f"{folder}/version-{len(versions) + 1}"
        model.write().save(saved)
        errors = _mean_error(before, held_out) if before else None, _mean_error(model, held_out)
        versions.append((len(versions) + 1, year, new, test, *errors))
        split = F.when(F.col("held_out"), "test").otherwise("train").alias("split")
        metrics = split_metrics(model.transform(own).select("value", "pred", split), "value", "pred")
        log_run(spark, {"inputs": MODEL_INPUTS}, [], cut_lineage(metrics), {"model": "value", "version": len(versions), "path": saved})
    return spark.createDataFrame(
        versions, "version int, loaded_year int, new_rows bigint, test_rows bigint, log_mae_before double, log_mae double"
    )
