"""A document quality classifier trained with co-training (Blum and Mitchell, 1998).

One logistic regression model uses a document's content features and another uses its page metadata. Both are
first trained on the labelled documents. In each round, each model scores all unlabelled documents, and a sample
of its high-confidence predictions is added to the other's training set as pseudo-labels. Finally, both models
are calibrated and then combined on held-out labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.columns import ColumnOrName
from sluiceway.llm.frames import bounded_sample, limit_arrow_batches, uniform
from sluiceway.llm.quality_views import document_views, unpack_view
from sluiceway.llm.texts import struct_array
from sluiceway.operators.joins import join_by_key
from sluiceway.sources.scratch import materialize

VIEWS = ("content", "metadata")

_CALIBRATION_SHARE = 0.2
_WEIGHT_PENALTY = 0.02
_CALIBRATION_PENALTY = 2.0
_NEWTON_STEPS = 50


class CoTrainingConfig(NamedTuple):
    """Co-training hyperparameters. Each model trains on at most ``max_labelled + exchanges * pseudo_labels`` rows."""

    max_labelled: int = 10_000
    exchanges: int = 3
    pseudo_labels: int = 1_000
    confidence: float = 0.95


class LogisticModel(NamedTuple):
    """A linear model of the log-odds that a document is high quality."""

    weights: np.ndarray
    bias: float = 0.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row."""
        return features @ self.weights + self.bias


class QualityModel(NamedTuple):
    """A calibrated model per view, the model that combines them, and the pseudo-label count per view."""

    views: dict[str, LogisticModel]
    combination: LogisticModel
    pseudo_labelled: dict[str, int]


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    attributes: Sequence[ColumnOrName] = ("source", "lang"),
    config: CoTrainingConfig = CoTrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Score every document, training on ``labels`` of 1 (high quality) or 0 for a subset of the ids.

    ``attributes`` are the page metadata columns, as in :func:`document_views`. Labels other than 0 or 1,
    conflicting labels and labels with a null id are ignored. If there are no labels, every score is 0.5.

    Returns one row per input row: its id, ``content_score``, ``metadata_score``, the combined probability
    ``quality_score``, and ``keep``, which is true when that probability is at least 0.5.
    """
    limit_arrow_batches(documents.sparkSession)
    examples = build_labelled_views(
        documents, labels, attributes, id_column, text_column, label_column
    )
    model = co_train(examples, config)
    logits = examples.select("id", _logits(model.views).alias("logits"))
    view_logits = [F.col("logits")[view] for view in VIEWS]
    weights, bias = model.combination
    combined_logit = (
        sum(logit * float(weight) for logit, weight in zip(view_logits, weights)) + bias
    )
    scores = ((1 + F.tanh(logit / 2)) / 2 for logit in (*view_logits, combined_logit))
    return logits.select("id", *scores, combined_logit >= 0).toDF(
        id_column, "content_score", "metadata_score", "quality_score", "keep"
    )


def build_labelled_views(
    documents: DataFrame,
    labels: DataFrame,
    attributes: Sequence[ColumnOrName] = ("source", "lang"),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Materialize each document's ``id``, two feature views and nullable ``label``. The texts are read only once."""
    raw_labels = labels.select(id_column, F.col(label_column).try_cast("double")).toDF(
        "id", "label"
    )
    valid_labels = raw_labels.filter(F.isnotnull("id") & F.col("label").isin(0, 1))
    consistent_labels = (
        valid_labels.groupBy("id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    views = documents.select(id_column, document_views(text_column, attributes)).toDF(
        "id", "views"
    )
    return materialize(
        join_by_key(views.select("id", "views.*"), consistent_labels, ["id"], "left")
    )


def co_train(
    examples: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Co-train and calibrate the models on the output of :func:`build_labelled_views`."""
    row_key = ["id", *VIEWS]
    labelled = bounded_sample(
        examples.dropna(subset="label"), config.max_labelled, row_key
    )
    labelled = (
        labelled.withColumn("draw", uniform(-1, "content")).toArrow().sort_by("draw")
    )
    is_held_out = labelled["draw"].to_numpy() < _CALIBRATION_SHARE
    train_batches = {
        view: [labelled.filter(~is_held_out).select([view, "label"])] for view in VIEWS
    }
    models = {view: _fit_view(view, train_batches[view]) for view in VIEWS}

    margin = float(np.log(config.confidence / (1 - config.confidence)))
    for round_index in range(config.exchanges):
        scored = examples.filter(F.isnull("label")).withColumn(
            "logits", _logits(models)
        )
        is_confident = {view: F.abs(F.col("logits")[view]) >= margin for view in VIEWS}
        confident_counts = scored.agg(
            *(F.count_if(is_confident[view]).alias(view) for view in VIEWS)
        ).first()
        for teacher, student in (VIEWS, VIEWS[::-1]):
            confident = scored.filter(is_confident[teacher])
            sampled = bounded_sample(
                confident,
                config.pseudo_labels,
                row_key,
                round_index,
                confident_counts[teacher],
            )
            pseudo_label = (F.col("logits")[teacher] > 0).cast("double").alias("label")
            train_batches[student].append(
                sampled.select(student, pseudo_label).toArrow()
            )
        models = {
            view: _fit_view(view, train_batches[view], models[view]) for view in VIEWS
        }

    pseudo_label_counts = {
        view: sum(map(len, train_batches[view][1:])) for view in VIEWS
    }
    return QualityModel(
        *_calibrate(models, labelled.filter(is_held_out)), pseudo_label_counts
    )


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    prior: LogisticModel,
    penalty: float,
    init: LogisticModel | None = None,
) -> LogisticModel:
    """Fit a logistic regression by the damped Newton method, with an L2 ``penalty`` centred on ``prior``."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    prior_params = np.append(*prior)
    params = np.append(*(init or prior))

    def loss(candidate: np.ndarray) -> float:
        logits = design_matrix @ candidate
        return np.sum(np.logaddexp(0, logits) - labels * logits) + penalty / 2 * np.sum(
            (candidate - prior_params) ** 2
        )

    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(design_matrix @ params / 2)) / 2
        gradient = design_matrix.T @ (probabilities - labels) + penalty * (
            params - prior_params
        )
        weighted_design = (
            design_matrix * np.sqrt(probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + penalty * np.eye(len(params)),
            gradient,
        )
        if gradient @ step < 1e-6:
            break
        while loss(params - step) > loss(params):
            step /= 2
        params = params - step
    return LogisticModel(params[:-1], float(params[-1]))


def _fit_view(
    view: str, batches: Sequence[pa.Table], init: LogisticModel | None = None
) -> LogisticModel:
    table = pa.concat_tables(batches, promote_options="default").sort_by(
        [(view, "ascending"), ("label", "ascending")]
    )
    features = unpack_view(table[view], view)
    return fit_logistic(
        features,
        table["label"].to_numpy(),
        LogisticModel(np.zeros(features.shape[1])),
        _WEIGHT_PENALTY,
        init,
    )


def _calibrate(
    models: dict[str, LogisticModel], held_out: pa.Table
) -> tuple[dict[str, LogisticModel], LogisticModel]:
    """Calibrate each model (Platt, 1999), then fit a combiner. With few labels, it stays close to their mean logit."""
    labels = held_out["label"].to_numpy()
    calibrated = {}
    features = {view: unpack_view(held_out[view], view) for view in VIEWS}
    for view, model in models.items():
        (slope,), intercept = fit_logistic(
            model.logits(features[view])[:, None],
            labels,
            LogisticModel(np.ones(1)),
            _CALIBRATION_PENALTY,
        )
        calibrated[view] = LogisticModel(
            slope * model.weights, slope * model.bias + intercept
        )
    logits = np.column_stack(
        [calibrated[view].logits(features[view]) for view in VIEWS]
    )
    return calibrated, fit_logistic(
        logits, labels, LogisticModel(np.full(2, 0.5)), _CALIBRATION_PENALTY
    )


def _logits(models: dict[str, LogisticModel]) -> Column:
    def predict(*vectors: pa.Array) -> pa.Array:
        return struct_array(
            **{
                view: models[view].logits(unpack_view(col, view))
                for view, col in zip(VIEWS, vectors)
            }
        )

    return F.arrow_udf(predict, "content double, metadata double")(*VIEWS)
