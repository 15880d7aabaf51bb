"""Quality classifier: a Gaussian kernel over text statistics, fitted in closed form.

Random Fourier features turn the kernel into a linear model, whose normal
equations are sums over rows: each partition adds up its own, and the sums
are solved once.  Isotonic regression then turns scores into probabilities.  It
learns from scores that every labelled text gets from a model fitted without it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.llm.language_divergence import text_profiles
from tributary.llm.text import may_be_in, staged

FEATURES = 256
#: The labelled rows are dealt into so many parts, and each is scored by a model of the others.
FOLDS = 5


def text_statistics(docs: DataFrame, *kept: Column) -> DataFrame:
    """The ``kept`` columns and ``statistics``, an array of numbers that depend on the text alone."""
    def per_word(name: str) -> Column:
        return F.col(name) / F.greatest("n_words", F.lit(1))

    return text_profiles(docs, F.lit(None).cast("string"), F.struct(*kept).alias("kept")).select(
        "kept.*",
        F.concat(
            F.array(
                F.log1p("n_words"), per_word("word_chars"), per_word("n_repeat_words"), per_word("n_dup_lines")
            ),
            F.coalesce("classes", F.array_repeat(F.lit(0.0), 6)),
        ).alias("statistics"),
    )


@dataclass
class QualityModel:
    """Without weights, where nothing was learnt, every text has a score of one half."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None
    scores: np.ndarray
    chances: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        waves = np.cos((statistics - self.mean) / self.scale @ self.directions + self.phases)
        return np.column_stack([np.ones(len(waves)), waves * np.sqrt(2 / FEATURES)])

    def raw_scores(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def predict(self, statistics: np.ndarray) -> np.ndarray:
        """The chance, 0 to 1, that each text is a good one."""
        if self.weights is None:
            return np.full(len(statistics), 0.5)
        return np.interp(self.raw_scores(statistics), self.scores, self.chances)


def isotonic_steps(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean score and smoothed share of positive labels of each level of the rising fit.

    Rows of equal score are one level from the start.
    """
    distinct, at = np.unique(scores, return_inverse=True)
    positives, rows = np.bincount(at, labels), np.bincount(at).astype(float)
    levels: list[list[float]] = []  # score sum, positives, rows
    for level in zip((distinct * rows).tolist(), positives.tolist(), rows.tolist()):
        levels.append(list(level))
        while len(levels) > 1 and levels[-2][1] * levels[-1][2] >= levels[-1][1] * levels[-2][2]:
            last = levels.pop()
            levels[-1] = [a + b for a, b in zip(levels[-1], last)]
    total = np.array(levels)
    share = labels.mean()
    return total[:, 0] / total[:, 2], (total[:, 1] + share) / (total[:, 2] + 1)


def sampled_labels(labels: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """(doc_id, label): one label per doc_id, and of more than ``max_rows`` an even share chosen by a hash.

    Null labels teach nothing; of several for a doc_id the smallest counts.
    """
    known = labels.where("label is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    share = max_rows / max(known.count(), 1)
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6 < share)


def fit_quality(statistics: DataFrame, labels: DataFrame, max_rows: int = 200_000, ridge: float = 1e-3) -> QualityModel:
    """Learn ``labels`` (doc_id, label 0 or 1) from ``statistics`` (doc_id, statistics).

    At most about ``max_rows`` labels are used, see ``sampled_labels``.  Without
    any labelled row the model scores every text one half.
    """
    fold = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(FOLDS)).cast("int").alias("fold")
    rows = statistics.join(sampled_labels(labels, max_rows), "doc_id").select(
        "statistics", F.col("label").cast("double").alias("label"), fold
    )
    rows = staged(statistics.sparkSession, rows.repartition(FOLDS), "labelled-statistics")
    first = rows.first()
    if first is None:
        return QualityModel(*[np.zeros(0)] * 4, None, *[np.zeros(0)] * 2)
    width = len(first["statistics"])
    moments = rows.agg(*[f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(width)]).first()
    mean, scale = np.array(moments[:width]), np.array(moments[width:])
    random = np.random.default_rng(11)
    model = QualityModel(
        mean, np.where(scale > 0, scale, 1.0), random.normal(size=(width, FEATURES)) / np.sqrt(width),
        random.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1),
    )

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            folds = batch.column("fold").to_numpy()
            for fold in np.unique(folds):
                part = batch.filter(pa.array(folds == fold))
                x = model.features(np.array(part.column("statistics").to_pylist()))
                total[fold] += x.T @ np.column_stack([x, part.column("label").to_numpy()])
        held = np.flatnonzero(total[:, 0, 0])
        yield pa.record_batch([pa.array(held, pa.int32()), pa.array([total[f].tobytes() for f in held], pa.binary())], ["fold", "sums"])

    def solve(total: np.ndarray) -> np.ndarray:
        penalty = ridge * max(total[0, 0], 1.0) / FEATURES * np.eye(FEATURES + 1)
        return np.linalg.solve(total[:, :-1] + penalty, total[:, -1])

    by_fold = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
    for part in rows.mapInArrow(sums, "fold int, sums binary").collect():  # FOLDS small matrices a file at most
        by_fold[part["fold"]] += np.frombuffer(part["sums"]).reshape(FEATURES + 1, -1)
    total = by_fold.sum(axis=0)
    model.weights = solve(total)

    checked = rows.toPandas()  # the bounded sample
    raw = np.zeros(len(checked))
    for fold, own in enumerate(by_fold):
        mine = np.flatnonzero(checked["fold"] == fold)
        if len(mine):
            raw[mine] = model.features(np.stack(checked["statistics"].iloc[mine])) @ solve(total - own)
    scores, chances = isotonic_steps(raw, checked["label"].to_numpy())
    # Beyond the levels, scores go on towards 0 and 1, so that they keep their order.
    model.scores = np.concatenate([[scores[0] - 1], scores, [scores[-1] + 1]])
    model.chances = np.concatenate([[0.0], chances, [1.0]])
    return model


def quality_score(model: QualityModel) -> Column:
    """The model's score of the ``statistics`` column."""

    @F.pandas_udf("double")
    def score(statistics: pd.Series) -> pd.Series:
        return pd.Series(model.predict(np.stack(statistics)) if len(statistics) else [])

    return score("statistics")


def keep_good_texts(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents whose quality score is ``least`` or more, columns unchanged.

    Null and empty texts are scored like others; rows with equal or null
    doc_ids each count for themselves.  Without labelled documents all stay.
    The model is fitted on the sampled labelled texts alone.
    """
    sample = staged(docs.sparkSession, sampled_labels(labels), "sampled-labels")
    asked = sample.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"))
    labelled = docs.where(may_be_in(asked, "doc_id"))  # no text leaves its task for this
    model = fit_quality(text_statistics(labelled, F.col("doc_id")), sample)
    document = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    known = text_statistics(docs, document)

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                good = model.predict(np.array(batch.column("statistics").to_pylist())) >= least
                yield batch.select(["document"]).filter(pa.array(good))

    return known.mapInArrow(accept, StructType([known.schema["document"]])).select("document.*")
