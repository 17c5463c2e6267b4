"""Labelled samples and calibration shared by the text classifiers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from academetrics.llm.common import fold, id_and_text

FOLDS = 5


def _usable(labels: DataFrame, column: str) -> DataFrame:
    """``doc_id, label, h``: labels 0 and 1 of rows outside fold 0, and a hash of the id."""
    return (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(column).cast("int").alias("label"))
        .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & (fold("doc_id", FOLDS) != 0))
        .groupBy("doc_id").agg(F.max("label").alias("label"))
        .withColumn("h", F.xxhash64("doc_id"))
    )


def _with_part(chosen: DataFrame) -> DataFrame:
    return chosen.select("doc_id", "label", F.pmod(F.xxhash64("h"), F.lit(4)).cast("int").alias("part"))


def labelled_texts(docs: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """``doc_id, text, label, part`` of every document with a usable label.

    Only labels 0 and 1 of rows outside fold 0 are used.  ``part`` (0 to 3) is
    a hash of the id, to keep what a model learns from apart from what
    calibrates it.
    """
    # labels grow with the documents, so they are merged at any size: the driver holds none, and disk use grows in proportion
    return id_and_text(docs).join(_with_part(_usable(labels, column)).hint("merge"), "doc_id")


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, per_class: int) -> DataFrame:
    """Like :func:`labelled_texts`, of at most ``per_class`` documents of each label, chosen by a hash of their id."""
    known = _usable(labels, column)
    # the limits bound what is broadcast: two numbers for each sampled document
    chosen = known.where("label = 0").orderBy("h").limit(per_class).union(known.where("label = 1").orderBy("h").limit(per_class))
    return id_and_text(docs).join(F.broadcast(_with_part(chosen)), "doc_id")


def positive_share(labels: DataFrame, column: str) -> float:
    """The share of label 1 among the usable labels; one half without labels."""
    share = labels.where(F.col(column).isin(0, 1) & (fold("doc_id", FOLDS) != 0)).agg(F.avg(column)).first()[0]
    return 0.5 if share is None else float(share)


@dataclass
class Calibration:
    """A logistic curve over a few features."""

    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-(features @ self.weights[1:] + self.weights[0])))


def calibrate(features: np.ndarray, labels: np.ndarray, share: float, ridge: float = 0.1) -> Calibration:
    """Fit the curve by Newton's method, weighing the sample back to the true ``share`` of label 1.

    With one label only, every score is that share, smoothed.
    """
    positive = labels.mean() if len(labels) else 0.0
    if positive in (0.0, 1.0):
        share = min(max(share, 0.001), 0.999)
        return Calibration(np.r_[np.log(share / (1 - share)), np.zeros(features.shape[1])])
    scale = features.std(axis=0)
    scale[scale == 0] = 1
    x = np.column_stack([np.ones(len(features)), features / scale])
    weight = np.where(labels == 1, share / positive, (1 - share) / (1 - positive))

    def sums(w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        return x.T @ (weight * (p - labels)), (x * (weight * p * (1 - p))[:, None]).T @ x

    return _newton(sums, scale, ridge)


def calibrate_table(measured: DataFrame, features: Sequence[str], share: float, ridge: float = 0.1) -> Calibration:
    """Like :func:`calibrate`, for a table of ``label`` and feature columns of any size.

    Each step of Newton's method is one aggregation; the driver sees its sums only.
    """
    first = measured.agg(F.avg("label"), *[F.stddev_pop(name) for name in features]).first()
    positive = first[0] or 0.0
    if positive in (0.0, 1.0):
        return calibrate(np.zeros((1, len(features))), np.array([positive]), share, ridge)
    scale = np.array([value or 1.0 for value in first[1:]])
    x = ["1D", *[f"{name} / {size!r}D" for name, size in zip(features, scale.tolist())]]
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1)]

    def sums(w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        line = " + ".join(f"{term} * ({value!r}D)" for term, value in zip(x, w.tolist()))
        rows = measured.selectExpr(
            "label", f"IF(label = 1, {share / positive!r}D, {(1 - share) / (1 - positive)!r}D) AS _weight",
            f"1 / (1 + exp(-greatest(-30D, least(30D, {line})))) AS _p", *[f"{term} AS _x{i}" for i, term in enumerate(x)],
        )
        found = rows.selectExpr(
            *[f"sum(_weight * (_p - label) * _x{i})" for i in range(len(x))],
            *[f"sum(_weight * _p * (1 - _p) * _x{i} * _x{j})" for i, j in pairs],
        ).first()
        bend = np.zeros((len(x), len(x)))
        for (i, j), value in zip(pairs, found[len(x) :]):
            bend[i, j] = bend[j, i] = value
        return np.array(found[: len(x)]), bend

    return _newton(sums, scale, ridge)


def _newton(sums: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], scale: np.ndarray, ridge: float) -> Calibration:
    """The curve where the slope of the loss is zero; ``sums`` gives slope and second derivatives at some weights."""
    penalty = np.r_[1e-6, np.full(len(scale), ridge)]
    w = np.zeros(len(penalty))
    for _ in range(50):
        slope, bend = sums(w)
        step = np.linalg.solve(bend + np.diag(penalty), slope + penalty * w)
        w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-300))
        if np.abs(step).max() < 1e-8:
            break
    return Calibration(np.r_[w[0], w[1:] / scale])
