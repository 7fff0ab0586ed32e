"""Shipment value models built from MLlib stages.

The value model predicts the natural log of a shipment's value from arrival
month, HS code, weight and description, and reports ``exp`` of its output.
It is one ``PipelineModel`` of built-in stages, so it saves, loads and scores
on executors like any MLlib model:

1. a ``SQLTransformer`` that derives token and one-element arrays,
2. ``CountVectorizerModel``s holding the month, code and token vocabularies
   (fitted on training rows only; the code vocabulary keeps slot 0 for
   unknown codes),
3. a ``Bucketizer`` with 32 equal-frequency weight edges,
4. a factorization machine (``FMRegressionModel``, Rendle 2010) on the wide sparse
   encoding; its factor rows for the code slots are the learned code vectors,
5. absolute-loss gradient-boosted trees (``GBTRegressor``) that correct the
   factorization machine's log prediction round by round. Rounds stop when the
   validation percentage error has not improved for ``patience`` rounds, and
   the model keeps the best round.

Only bounded fitted state reaches the driver: vocabularies (capped), weight
edges, the label mean and the model coefficients.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.functions.dates import MONTHS
from cargolens.functions.text import ASCII_PUNCTUATION, TOKEN
from cargolens.ml.encoders import quantile_edges_exact
from cargolens.ml.evaluation import MAPE_FLOOR
from cargolens.ml.factorization import fit_factorization_machine
from cargolens.ml.vocab import frequency_vocabulary, sorted_vocabulary, term_counts

UNKNOWN_SLOT = "\u0000unknown"


@dataclass(frozen=True)
class ValueModelConfig:
    """Training parameters of the value model."""

    weight_bins: int = 32
    max_tokens: int = 20_000
    fm_iters: int = 40
    fm_step: float = 0.05
    fm_reg: float = 0.001
    rounds: int = 24
    patience: int = 4
    depth: int = 4
    learning_rate: float = 0.1
    seed: int = 42


def tokens_sql(col: str) -> str:
    """Spark SQL spelling of :func:`cargolens.functions.text.tokens`."""
    return f"regexp_extract_all(regexp_replace(lower({col}), r'{ASCII_PUNCTUATION}', ''), r'{TOKEN}', 0)"


def bigrams_sql(arr: str) -> str:
    n = f"greatest(size({arr}) - 1, 0)"
    return f"zip_with(slice({arr}, 1, {n}), slice({arr}, 2, {n}), (a, b) -> concat_ws(' ', a, b))"


def _month_num_sql(col: str) -> str:
    months = ", ".join(f"'{m}'" for m in MONTHS)
    return f"CAST(array_position(array({months}), {col}) AS DOUBLE)"


def _collect_terms(vocab: DataFrame) -> list[str]:
    return [r["term"] for r in vocab.orderBy("id").select("term").collect()]


def _edges(train: DataFrame, col: str, bins: int) -> list[float]:
    edges = quantile_edges_exact(train, col, bins).first()["edges"]
    uniq = sorted({float(e) for e in edges if e is not None})
    return [-math.inf, *uniq, math.inf]


@dataclass
class Encoders:
    """Vocabularies and edges fitted on training rows."""

    months: list[str]
    codes: list[str]
    tokens: list[str]
    weight_splits: list[float]
    label_mean: float

    @property
    def code_dim(self) -> int:
        """Embedding width: integer part of sqrt(code vocabulary incl. unknown)."""
        return max(1, int(math.isqrt(len(self.codes))))


def fit_encoders(train: DataFrame, cfg: ValueModelConfig) -> Encoders:
    """Fit vocabularies, weight edges and the label mean on training rows only."""
    months = _collect_terms(frequency_vocabulary(term_counts(train, "ade_month")))
    codes = [UNKNOWN_SLOT, *_collect_terms(sorted_vocabulary(train, "hscode_04"))]
    toks = train.select(F.explode_outer(F.expr(tokens_sql("description"))).alias("term"))
    tokens = _collect_terms(frequency_vocabulary(term_counts(toks), max_terms=cfg.max_tokens))
    splits = _edges(train, "weight", cfg.weight_bins)
    mean = train.agg(F.avg("label")).first()[0]
    return Encoders(months, codes, tokens, splits, float(mean))


def feature_stages(enc: Encoders) -> list:
    """Stages turning (ade_month, hscode_04, description, weight) into ``fm_features``."""
    derive = SQLTransformer(
        statement=(
            "SELECT *, array(ade_month) AS _month_arr, array(hscode_04) AS _code_arr, "
            f"{tokens_sql('description')} AS _tokens, CAST(weight AS DOUBLE) AS _weight, "
            f"{_month_num_sql('ade_month')} AS _month_num FROM __THIS__"
        )
    )
    month = CountVectorizerModel.from_vocabulary(enc.months, "_month_arr", "_month_vec", binary=True)
    code = CountVectorizerModel.from_vocabulary(enc.codes, "_code_arr", "_code_vec", binary=True)
    tok = CountVectorizerModel.from_vocabulary(enc.tokens or [UNKNOWN_SLOT], "_tokens", "_token_vec", binary=True)
    bins = Bucketizer(splits=enc.weight_splits, inputCol="_weight", outputCol="_weight_bin", handleInvalid="keep")
    scale = SQLTransformer(
        statement=f"SELECT *, _weight_bin / {max(1, len(enc.weight_splits) - 2)} AS _weight_scaled FROM __THIS__"
    )
    assemble = VectorAssembler(
        inputCols=["_month_vec", "_code_vec", "_weight_scaled", "_token_vec"],
        outputCol="fm_features",
        handleInvalid="keep",
    )
    return [derive, month, code, tok, bins, scale, assemble]


def _fm_output_stages(mean: float) -> list:
    shift = SQLTransformer(statement=f"SELECT *, _fm_out + {mean!r} AS fm_log FROM __THIS__")
    dense = VectorAssembler(
        inputCols=["fm_log", "_weight_bin", "_month_num"], outputCol="gbt_features", handleInvalid="keep"
    )
    return [shift, dense]


def _final_stage() -> SQLTransformer:
    return SQLTransformer(
        statement="SELECT *, fm_log + _gbt_out AS log_pred, exp(fm_log + _gbt_out) AS pred FROM __THIS__"
    )


def _gbt(cfg: ValueModelConfig, rounds: int) -> GBTRegressor:
    return GBTRegressor(
        featuresCol="gbt_features",
        labelCol="_residual",
        predictionCol="_gbt_out",
        lossType="absolute",
        maxIter=rounds,
        maxDepth=cfg.depth,
        stepSize=cfg.learning_rate,
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
        seed=cfg.seed,
    )


def first_rounds(gbt_model, rounds: int, features_col: str = "gbt_features", out: str = "_gbt_out") -> list:
    """Stages scoring the first ``rounds`` trees of a fitted boosted model: one
    stage per tree, then their weighted sum as ``out``.

    Boosting without row or feature subsampling is deterministic, so these
    stages predict exactly what a fresh fit with ``rounds`` rounds would, and
    early stopping needs no second fit.
    """
    trees, weights = gbt_model.trees[:rounds], gbt_model.treeWeights[:rounds]
    stages = [
        t.copy().setFeaturesCol(features_col).setPredictionCol(f"_round{j}") for j, t in enumerate(trees)
    ]
    total = " + ".join(f"{float(w)!r} * _round{j}" for j, w in enumerate(weights))
    stages.append(SQLTransformer(statement=f"SELECT *, {total} AS {out} FROM __THIS__"))
    return stages


def _round_history(gbt_model, train: DataFrame, val: DataFrame) -> list[dict]:
    """Training loss (log-scale MAE) and validation MAPE after each round."""
    losses = gbt_model.evaluateEachIteration(train, "absolute")
    scored, y, errors = val.withColumn("_p", F.col("fm_log")), F.col("label"), []
    for j, (tree, weight) in enumerate(zip(gbt_model.trees, gbt_model.treeWeights)):
        scored = tree.copy().setFeaturesCol("gbt_features").setPredictionCol("_t").transform(scored)
        p = F.col("_p") + F.col("_t") * weight
        err = F.abs(y - p) / F.greatest(F.abs(y), F.lit(MAPE_FLOOR))
        scored = scored.withColumns({"_p": p, f"_e{j}": err}).drop("_t")
        errors.append((F.lit(100.0) * F.avg(f"_e{j}")).alias(f"_e{j}"))
    mapes = scored.agg(*errors).first()
    return [{"round": j, "loss": float(losses[j]), "val_mape": float(mape)} for j, mape in enumerate(mapes)]


def early_stop(history: list[dict], patience: int) -> tuple[int, list[dict]]:
    """Best round (smallest val_mape, earliest on ties) and the rounds actually run:
    stop once ``patience`` rounds pass without improvement or a loss is not a number."""
    best, best_val, run = None, math.inf, []
    for h in history:
        run.append(h)
        if math.isnan(h["loss"]) or math.isnan(h["val_mape"]):
            break
        if h["val_mape"] < best_val:
            best, best_val = h["round"], h["val_mape"]
        elif best is not None and h["round"] - best >= patience:
            break
    return (best if best is not None else 0), run


@dataclass
class FittedValueModel:
    model: PipelineModel
    encoders: Encoders
    history: list[dict]
    best_round: int
    config: ValueModelConfig

    def spec(self) -> dict:
        return {
            "x": ["ade_month", "hscode_04", "weight", "description"],
            "y": ["value"],
            "x_type": {"ade_month": "one_hot", "hscode_04": "multi_hot", "weight": "quantile_bins",
                       "description": "token_presence"},
            "y_type": {"value": "log"},
            "vocab_sizes": {"ade_month": len(self.encoders.months), "hscode_04": len(self.encoders.codes),
                            "description": len(self.encoders.tokens)},
            "config": asdict(self.config),
        }


def fit_value_model(train: DataFrame, validation: DataFrame, cfg: ValueModelConfig = ValueModelConfig()) -> FittedValueModel:
    """Fit the value model on ``train``; choose the boosting round on ``validation``.

    Both inputs need ade_month, hscode_04, description, weight and label (log value).
    """
    enc = fit_encoders(train, cfg)
    features = PipelineModel(feature_stages(enc))
    needed = ["label", "fm_features", "_weight_bin", "_month_num"]
    tr = features.transform(train).select(*needed, (F.col("label") - F.lit(enc.label_mean)).alias("_fm_label"))
    tr = tr.persist(StorageLevel.MEMORY_AND_DISK)
    fm = fit_factorization_machine(
        tr, "fm_features", "_fm_label", "_fm_out", len(enc.months) + len(enc.codes) + 1 + max(1, len(enc.tokens)),
        enc.code_dim, cfg.fm_iters, cfg.fm_step, cfg.fm_reg, cfg.seed,
    )
    head = PipelineModel([fm, *_fm_output_stages(enc.label_mean)])
    scored = ["label", "fm_log", "gbt_features"]
    tr2 = head.transform(tr).select(*scored, (F.col("label") - F.col("fm_log")).alias("_residual")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    va = head.transform(features.transform(validation)).select(*scored).persist(StorageLevel.MEMORY_AND_DISK)
    full = _gbt(cfg, cfg.rounds).fit(tr2)
    history = _round_history(full, tr2, va)
    best, run = early_stop(history, cfg.patience)
    boost = [full] if best + 1 == cfg.rounds else first_rounds(full, best + 1)
    model = PipelineModel([*feature_stages(enc), fm, *_fm_output_stages(enc.label_mean), *boost, _final_stage()])
    for d in (tr, tr2, va):
        d.unpersist()
    return FittedValueModel(model, enc, run, best, cfg)


def code_vectors(fitted: FittedValueModel) -> list[tuple[int, str | None, list[float]]]:
    """(id, code, vector) for every slot of the code vocabulary; id 0 is unknown."""
    fm = fitted.model.stages[len(feature_stages(fitted.encoders))]
    factors = fm.factors.toArray()
    offset = len(fitted.encoders.months)
    rows = []
    for i, code in enumerate(fitted.encoders.codes):
        rows.append((i, None if i == 0 else code, [float(x) for x in factors[offset + i]]))
    return rows


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Score ``df`` (ade_month, hscode_04, description, weight): adds ``pred`` in USD."""
    out = model.transform(df)
    return out.select(*df.columns, "pred")


# --- simpler presets ---------------------------------------------------------

def _linear(features_col: str, weight_col: str | None = None, huber: bool = False) -> LinearRegression:
    weight = {"weightCol": weight_col} if weight_col else {}
    return LinearRegression(
        featuresCol=features_col,
        labelCol="label",
        predictionCol="log_pred",
        loss="huber" if huber else "squaredError",
        regParam=1e-2,
        elasticNetParam=0.0,
        # Rare terms must not get weights as large as their inverse spread.
        standardization=False,
        maxIter=100,
        **weight,
    )


def _with_output(stages: list, fitted) -> PipelineModel:
    out = SQLTransformer(statement="SELECT *, exp(log_pred) AS pred FROM __THIS__")
    return PipelineModel([*stages, fitted, out])


def fit_linear_preset(train: DataFrame, stages: list, features_col: str, huber: bool = False) -> PipelineModel:
    """Least-squares (or Huber) linear fit of ``label`` on ``features_col``."""
    return _with_output(stages, _linear(features_col, huber=huber).fit(PipelineModel(stages).transform(train)))


# Residuals below this count as this large, so that no row gets unbounded weight.
LEAST_RESIDUAL = 0.05


def fit_absolute_preset(
    train: DataFrame, stages: list, features_col: str, most_rounds: int = 8, tolerance: float = 1e-3
) -> tuple[PipelineModel, list[float]]:
    """Linear fit of ``label`` with absolute loss, by iteratively reweighted least squares.

    Each round fits least squares with every row weighted by the inverse of its last
    residual, so that squares count like absolute values. Rounds end once the loss
    falls by less than ``tolerance`` of itself. Returns the model of the smallest loss
    and the mean absolute residual after each round.
    """
    rows = PipelineModel(stages).transform(train).select("label", features_col).persist(StorageLevel.MEMORY_AND_DISK)
    weighted, losses, best = rows.withColumn("_w", F.lit(1.0)), [], None
    for _ in range(most_rounds):
        fitted = _linear(features_col, "_w").fit(weighted)
        residual = F.abs(F.col("label") - F.col("log_pred"))
        scored = fitted.transform(rows)
        losses.append(scored.agg(F.avg(residual)).first()[0])
        if losses[-1] == min(losses):
            best = fitted
        if len(losses) > 1 and losses[-2] - losses[-1] < tolerance * losses[-2]:
            break
        weighted = scored.withColumn("_w", 1 / F.greatest(residual, F.lit(LEAST_RESIDUAL))).drop("log_pred")
    rows.unpersist()
    return _with_output(stages, best), losses
