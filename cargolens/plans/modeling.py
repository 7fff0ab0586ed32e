"""Model jobs: prepared model rows, the saved value model, its evaluation,
embeddings and the simpler linear presets.

The value model is trained once per data folder and saved under the shared
folder (keyed by the folder, the state of its files, the library version and the
training config); jobs that need "the saved value model" load it from there and
train it only when it is missing.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens import __version__
from cargolens.functions.numeric import ERROR_BAND_EDGES, log_target, weight_band
from cargolens.ml import tracking
from cargolens.ml.encoders import moments
from cargolens.ml.evaluation import error_report, group_mean_baseline, row_errors, split_metrics
from cargolens.ml.models import (
    UNKNOWN_SLOT,
    FittedValueModel,
    ValueModelConfig,
    bigrams_sql,
    code_vectors,
    fit_absolute_preset,
    fit_linear_preset,
    fit_value_model,
    tokens_sql,
)
from cargolens.ml.vocab import frequency_vocabulary, sorted_vocabulary, term_counts
from cargolens.operators.dedup import keep_first
from cargolens.operators.splits import stratified_split, uniform_sample
from cargolens.plans.cleaning import valid_shipments
from cargolens.plans.preparation import chapter_split, read_prepared
from cargolens.plans.sqlparts import VALID_CTE
from cargolens.session import cut_lineage, is_complete, shared_dir
from cargolens.sources.tables import read_shipments, read_table, table_path

SEED = 42
MODEL_INPUTS = ["ade_month", "hscode_04", "description", "weight"]


def build_model_rows(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Prepared shipments for modelling with a ``split`` column.

    One row per bill (a bill listed under two sections is kept once, with the
    smaller section); 80/20 split by chapter into train and test, then a
    month-stratified fifth of train held out as validation. ``value`` is the
    value in 2022 dollars and ``label`` its natural log.
    """
    prepared = read_prepared(spark, data_dir)
    first = keep_first(
        prepared, ["record_id"], ["hssection"],
        ["hscode_02", "ade_month", "hscode_04", "hscode_04_desc_short", "description", "weight", "value_2022"],
    )
    rows = first.select(
        "record_id", "hscode_02", "ade_month", "hscode_04", "hscode_04_desc_short", "description", "weight",
        F.col("value_2022").alias("value"), log_target("value_2022").alias("label"),
    ).where(F.col("label").isNotNull())
    split = chapter_split(rows, seed)
    train = stratified_split(
        split.where(F.col("split") == "train").drop("split"), "ade_month", "record_id", 0.8, seed + 1,
        "train", "validation",
    )
    return train.unionByName(split.where(F.col("split") == "test"))


def input_state(spark: SparkSession, data_dir: str) -> list[int]:
    """A number for each table that the model rows come from; it changes with the table's files."""

    def state(name: str) -> int:
        files = spark.read.parquet(table_path(data_dir, name)).select("_metadata.file_path", "_metadata.file_modification_time")
        total = F.sum(F.xxhash64("file_path", "file_modification_time").cast("decimal(38,0)"))
        return int(files.distinct().agg(total).first()[0] or 0)

    return [state(name) for name in ("bol_shipments", "hs_sections", "price_index")]


def model_rows(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """The model rows of ``data_dir``, written once to the shared folder for each
    state of the input files and read back by every later job (the written table
    also cuts the long lineage of the preparation). Rows are dealt evenly over its
    files: tasks read whole files, and training waits for the largest."""
    state = [os.path.abspath(data_dir), input_state(spark, data_dir), __version__, seed]
    key = hashlib.sha1(json.dumps(state).encode()).hexdigest()[:16]
    path = f"{shared_dir(spark)}/model-rows-{key}"
    if not is_complete(spark, path):
        files = 3 * spark.sparkContext.defaultParallelism
        build_model_rows(spark, data_dir, seed).repartition(files, "record_id").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _model_key(spark: SparkSession, data_dir: str, cfg: ValueModelConfig) -> str:
    """Differs for each state of the input files: rows are split anew when bills
    change, and an older model may have learned from rows that are then test rows."""
    state = [os.path.abspath(data_dir), input_state(spark, data_dir), SEED, __version__, asdict(cfg)]
    raw = json.dumps(state, sort_keys=True)
    return hashlib.sha1(raw.encode()).hexdigest()[:16]


def model_path(spark: SparkSession, data_dir: str, cfg: ValueModelConfig = ValueModelConfig()) -> str:
    return f"{shared_dir(spark)}/value-model-{_model_key(spark, data_dir, cfg)}"


def runs_root(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/runs"


def save_fitted(spark: SparkSession, fitted: FittedValueModel, path: str) -> None:
    fitted.model.write().overwrite().save(f"{path}/model")
    meta = {"history": fitted.history, "best_round": fitted.best_round, "encoders": {
        "months": fitted.encoders.months, "codes": fitted.encoders.codes,
        "weight_splits": fitted.encoders.weight_splits, "label_mean": fitted.encoders.label_mean,
    }}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").parquet(
        f"{path}/meta"
    )


def load_fitted(spark: SparkSession, path: str, cfg: ValueModelConfig = ValueModelConfig()) -> FittedValueModel:
    from cargolens.ml.models import Encoders

    model = PipelineModel.load(f"{path}/model")
    meta = json.loads(spark.read.parquet(f"{path}/meta").first()["meta"])
    e = meta["encoders"]
    tokens = list(model.stages[3].vocabulary)
    enc = Encoders(e["months"], e["codes"], tokens, e["weight_splits"], e["label_mean"])
    return FittedValueModel(model, enc, meta["history"], meta["best_round"], cfg)


def train_and_save(spark: SparkSession, data_dir: str, cfg: ValueModelConfig = ValueModelConfig()) -> tuple[FittedValueModel, DataFrame]:
    rows = model_rows(spark, data_dir)
    fitted = fit_value_model(rows.where("split = 'train'"), rows.where("split = 'validation'"), cfg)
    save_fitted(spark, fitted, model_path(spark, data_dir, cfg))
    return fitted, rows


def saved_value_model(spark: SparkSession, data_dir: str, cfg: ValueModelConfig = ValueModelConfig()) -> tuple[FittedValueModel, DataFrame]:
    """The saved value model for ``data_dir`` (trained first if missing) and the model rows."""
    return saved_model_only(spark, data_dir, cfg), model_rows(spark, data_dir)


def saved_model_only(spark: SparkSession, data_dir: str, cfg: ValueModelConfig = ValueModelConfig()) -> FittedValueModel:
    """The saved value model alone, for jobs that only score new records.

    It is trained only if none was saved; a failure to read a saved one is raised.
    """
    path = model_path(spark, data_dir, cfg)
    if is_complete(spark, f"{path}/meta"):
        return load_fitted(spark, path, cfg)
    return train_and_save(spark, data_dir, cfg)[0]


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted, rows = saved_value_model(spark, data_dir)
    return fitted.model.transform(rows).select(*rows.columns, "log_pred", "pred")


def log_run(spark: SparkSession, fitted_spec: dict, history: list[dict], metrics: DataFrame, params: dict) -> str:
    root = runs_root(spark)
    run_id = tracking.new_run_id()
    tracking.log_params(spark, root, run_id, {**params, "feature_spec": fitted_spec})
    tracking.log_history(spark, root, run_id, history)
    tracking.log_metrics(root, run_id, metrics)
    return run_id


# --- training jobs ------------------------------------------------------------

def _logged_training(spark: SparkSession, data_dir: str) -> tuple[FittedValueModel, DataFrame]:
    """Fit and save the value model and log the run; returns it with its errors per split."""
    cfg = ValueModelConfig()
    fitted, rows = train_and_save(spark, data_dir, cfg)
    metrics = cut_lineage(split_metrics(fitted.model.transform(rows), "value", "pred"))
    log_run(spark, fitted.spec(), fitted.history, metrics, {"model": "value", "best_round": fitted.best_round})
    return fitted, metrics


def train_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the value model, keep its best round, save it, log the run and report
    per-split errors in USD."""
    _, metrics = _logged_training(spark, data_dir)
    return metrics.select("split", "rows", "mae", "mape", "total_diff_pct")


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the value model and return its rounds: loss, validation MAPE and which was best."""
    fitted, _ = _logged_training(spark, data_dir)
    rows = [(h["round"], h["loss"], h["val_mape"], h["round"] == fitted.best_round) for h in fitted.history]
    return spark.createDataFrame(rows, "round int, loss double, val_mape double, best boolean")


def training_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the value model as a new run; return the metrics table of all runs."""
    train_value_model(spark, data_dir)
    return tracking.read_log(spark, runs_root(spark), "metrics")


def predict_shipment_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value estimates (USD, 2022 dollars) of the prepared test shipments."""
    return scored_rows(spark, data_dir).where("split = 'test'").select("record_id", "value", "pred")


def model_reload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the value model, load it in a fresh reader and compare test scores."""
    fitted, rows = saved_value_model(spark, data_dir)
    test = rows.where("split = 'test'")
    path = f"{model_path(spark, data_dir)}-reload-{tracking.new_run_id()[:8]}"
    fitted.model.write().save(path)
    again = PipelineModel.load(path)
    a = fitted.model.transform(test).select("record_id", F.col("pred").alias("a"))
    b = again.transform(test).select("record_id", F.col("pred").alias("b"))
    d = a.join(b, "record_id").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.max(F.abs(F.col("a") - F.col("b"))), F.lit(0.0)).alias("max_abs_diff")
    )
    return d.withColumn("equal", F.col("max_abs_diff") == 0)


def assemble_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training row's model input vector built from the fitted feature spec."""
    fitted, rows = saved_value_model(spark, data_dir)
    from cargolens.ml.models import feature_stages

    feats = PipelineModel(feature_stages(fitted.encoders)).transform(rows.where("split = 'train'"))
    return feats.select("record_id", "split", "fm_features")


# --- evaluation jobs ------------------------------------------------------------

def errors_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test errors per right-closed weight band (14 bands)."""
    test = scored_rows(spark, data_dir).where("split = 'test'").withColumn(
        "bin", weight_band("weight", ERROR_BAND_EDGES)
    )
    return error_report(test, ["bin"], "value", "pred")


def errors_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test errors per HS code."""
    test = scored_rows(spark, data_dir).where("split = 'test'")
    return error_report(test, ["hscode_04"], "value", "pred")


def section_of_chapter(hs: DataFrame) -> DataFrame:
    """``(hscode_02, hssection)``: one upper-cased section per chapter, the
    smallest when a chapter is listed under several, as in the model rows."""
    return (
        hs.where(F.col("hssection").isNotNull())
        .groupBy(F.upper("hscode_02").alias("hscode_02"))
        .agg(F.min(F.upper("hssection")).alias("hssection"))
    )


def errors_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test errors per HS section, to show in which kinds of goods the value
    model is weakest. The section table has one row per chapter (at most a
    hundred two-digit chapters), so it is broadcast."""
    test = scored_rows(spark, data_dir).where("split = 'test'")
    hs = read_table(spark, data_dir, "hs_sections", ["hscode_02", "hssection"])
    with_section = test.join(F.broadcast(section_of_chapter(hs)), "hscode_02", "left")
    return error_report(with_section, ["hssection"], "value", "pred")


def residual_sample(spark: SparkSession, data_dir: str, n: int = 14_000, seed: int = SEED) -> DataFrame:
    """Seeded sample of test rows with actual, predicted and residual values."""
    test = scored_rows(spark, data_dir).where("split = 'test'")
    s = uniform_sample(test, n, "record_id", seed)
    return s.select(
        "record_id", F.col("value").alias("actual"), F.col("pred").alias("predicted"),
        (F.col("value") - F.col("pred")).alias("residual"),
    )


def spot_check_predictions(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = SEED) -> DataFrame:
    """A seeded sample of test rows scored, with per-row absolute and % errors; the
    sample's MAPE and total difference are added to the table of spot checks."""
    test = scored_rows(spark, data_dir).where("split = 'test'")
    s = row_errors(uniform_sample(test, n, "record_id", seed), "value", "pred")
    sample = cut_lineage(s.select("record_id", "value", "pred", "abs_error", "pct_error"))
    spot_check_summary(sample).write.mode("append").parquet(f"{shared_dir(spark)}/spot-checks")
    return sample


def spot_check_summary(sample: DataFrame) -> DataFrame:
    """MAPE and total difference in percent of a spot-check sample."""
    from cargolens.ml.evaluation import mape, total_diff_pct

    y, p = F.col("value").cast("double"), F.col("pred")
    return sample.agg(mape(y, p).alias("mape"), total_diff_pct(y, p).alias("total_diff_pct"))


MEAN_BASELINE_METRICS_SQL = f"""
WITH {VALID_CTE},
r AS (SELECT CAST(year(date_estimated_arrival) AS INTEGER) AS ade_year, harmonized_value AS v FROM valid),
m AS (SELECT ade_year, avg(v) AS mean_value FROM r GROUP BY ade_year)
SELECT r.ade_year, count(*) AS rows, m.mean_value, avg(abs(v - mean_value)) AS mae,
       100 * avg(abs(v - mean_value) / greatest(abs(v), 1e-7)) AS mape,
       sqrt(avg((v - mean_value) * (v - mean_value))) AS rmse
FROM r JOIN m ON r.ade_year = m.ade_year GROUP BY r.ade_year, m.mean_value
"""


def mean_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of predicting each arrival year's own mean value (the baseline)."""
    valid = valid_shipments(read_shipments(spark, data_dir)).select(
        F.year("date_estimated_arrival").alias("ade_year"), F.col("harmonized_value").alias("value")
    )
    return group_mean_baseline(valid, ["ade_year"], "value").select(
        "ade_year", "rows", "mean_value", "mae", "mape", "rmse"
    )


def hs_code_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned code vectors of the value model (factor rows of the code slots)."""
    fitted, _ = saved_value_model(spark, data_dir)
    rows = code_vectors(fitted)
    out = spark.createDataFrame(rows, "id int, code string, vector array<double>")
    out.write.mode("overwrite").parquet(f"{model_path(spark, data_dir)}/code_vectors")
    return out


# --- linear presets -------------------------------------------------------------

def _desc_terms_sql(col: str, ngrams: bool, first: int | None = None) -> str:
    t = tokens_sql(col)
    if first:
        t = f"slice({t}, 1, {first})"
    if ngrams:
        return f"concat({t}, {bigrams_sql(t)})"
    return t


def _preset_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_rows(spark, data_dir)


def linear_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of log value on month, code, code-description tokens and
    standardized weight; per-split errors.

    The log of the weight is an input too: without it, predictions for heavy bills
    grow without bound and the model is worse than the training mean."""
    rows = _preset_rows(spark, data_dir)
    train = rows.where("split = 'train'")
    months = [r["term"] for r in frequency_vocabulary(term_counts(train, "ade_month")).orderBy("id").collect()]
    codes = [UNKNOWN_SLOT] + [r["term"] for r in sorted_vocabulary(train, "hscode_04").orderBy("id").collect()]
    terms = train.select(F.explode_outer(F.expr(_desc_terms_sql("hscode_04_desc_short", False, 16))).alias("term"))
    toks = [r["term"] for r in frequency_vocabulary(term_counts(terms), max_terms=20_000).orderBy("id").collect()]
    m = moments(train.withColumn("weight", F.col("weight").cast("double")), "weight").first()
    sd = max((m["_var"] or 0.0) ** 0.5, 1e-7)
    stages = [
        SQLTransformer(statement=(
            "SELECT *, array(ade_month) AS _m, array(hscode_04) AS _c, "
            f"{_desc_terms_sql('hscode_04_desc_short', False, 16)} AS _t, "
            f"(CAST(weight AS DOUBLE) - {m['_mean']!r}) / {sd!r} AS _z, "
            "ln(1 + CAST(weight AS DOUBLE)) AS _lw FROM __THIS__")),
        CountVectorizerModel.from_vocabulary(months, "_m", "_mv", binary=True),
        CountVectorizerModel.from_vocabulary(codes, "_c", "_cv", binary=True),
        CountVectorizerModel.from_vocabulary(toks or [UNKNOWN_SLOT], "_t", "_tv", binary=True),
        VectorAssembler(inputCols=["_mv", "_cv", "_tv", "_z", "_lw"], outputCol="lin_features", handleInvalid="keep"),
    ]
    model = fit_linear_preset(train, stages, "lin_features")
    model.write().overwrite().save(f"{shared_dir(spark)}/linear-model-{tracking.new_run_id()[:8]}")
    metrics = cut_lineage(split_metrics(model.transform(rows), "value", "pred"))
    log_run(spark, {"x": ["ade_month", "hscode_04", "hscode_04_desc_short", "weight"], "y": ["value"]}, [], metrics,
            {"model": "linear"})
    return metrics.select("split", "rows", "mae", "mape", "total_diff_pct")


def ngram_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute-loss fit of log value on month, code, weight bins and
    description unigram and bigram presence; per-split errors."""
    from cargolens.ml.models import _edges

    rows = _preset_rows(spark, data_dir)
    train = rows.where("split = 'train'")
    months = [r["term"] for r in frequency_vocabulary(term_counts(train, "ade_month")).orderBy("id").collect()]
    codes = [UNKNOWN_SLOT] + [r["term"] for r in sorted_vocabulary(train, "hscode_04").orderBy("id").collect()]
    terms = train.select(F.explode_outer(F.expr(_desc_terms_sql("description", True))).alias("term"))
    grams = [r["term"] for r in frequency_vocabulary(term_counts(terms), max_terms=20_000).orderBy("id").collect()]
    splits = _edges(train, "weight", 32)
    from pyspark.ml.feature import Bucketizer

    stages = [
        SQLTransformer(statement=(
            "SELECT *, array(ade_month) AS _m, array(hscode_04) AS _c, "
            f"{_desc_terms_sql('description', True)} AS _g, CAST(weight AS DOUBLE) AS _w FROM __THIS__")),
        CountVectorizerModel.from_vocabulary(months, "_m", "_mv", binary=True),
        CountVectorizerModel.from_vocabulary(codes, "_c", "_cv", binary=True),
        CountVectorizerModel.from_vocabulary(grams or [UNKNOWN_SLOT], "_g", "_gv", binary=True),
        Bucketizer(splits=splits, inputCol="_w", outputCol="_wb", handleInvalid="keep"),
        VectorAssembler(inputCols=["_mv", "_cv", "_wb", "_gv"], outputCol="ng_features", handleInvalid="keep"),
    ]
    model, losses = fit_absolute_preset(train, stages, "ng_features")
    model.write().overwrite().save(f"{shared_dir(spark)}/ngram-model-{tracking.new_run_id()[:8]}")
    metrics = cut_lineage(split_metrics(model.transform(rows), "value", "pred"))
    log_run(spark, {"x": ["ade_month", "hscode_04", "weight", "description"], "y": ["value"]}, [], metrics,
            {"model": "ngram", "losses": losses})
    return metrics.select("split", "rows", "mae", "mape", "total_diff_pct")
