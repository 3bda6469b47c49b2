"""Document quality by Bradley-Terry ranking.

Every text is described by a few measures of its characters, words and lines. A preference pair
is one document labelled good and one labelled poor; the model is a weight per measure, learnt
by logistic loss on the difference of a pair's measures, so that the good document of a pair
scores higher. The cut between good and poor is a quantile of the scores of all labelled
documents: the share of them that is labelled poor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.llm.text_tables import filter_texts, hashed_sample, map_texts, saved

#: Characters whose shares of a text are measured, one group per measure.
CHARACTER_GROUPS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                    "0123456789", "*$&%#@^~", "!?", "|<>{}[]\\", ".,;:")
_GROUPS = np.array([[chr(b) in g for g in CHARACTER_GROUPS] for b in range(256)], np.float64)
_GROUPS = np.hstack([_GROUPS, (np.arange(256) >= 128)[:, None]])

N_MEASURES = _GROUPS.shape[1] + 5


class QualityModel(NamedTuple):
    """``score = 1 / (1 + exp(cut - weights . (measures - mean) / spread))``."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float = 0.0

    def standard(self, measures: np.ndarray) -> np.ndarray:
        return np.clip((measures - self.mean) / self.spread, -5, 5)

    def rank(self, measures: np.ndarray) -> np.ndarray:
        """The learnt order: higher is better, without a fixed zero."""
        return self.standard(measures) @ self.weights

    def score(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(self.cut - self.rank(measures), -500, 500)))


def measures(texts: list[bytes]) -> np.ndarray:
    """One row of measures per text; an empty text has zeros but for its ratios, which are 1."""
    out = np.empty((len(texts), N_MEASURES))
    for row, text in zip(out, texts, strict=True):
        words, lines = text.split(), [x for x in text.split(b"\n") if x and not x.isspace()]
        shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _GROUPS / max(len(text), 1)
        row[:-5] = shares
        row[-5:] = (np.log1p(len(words)), np.log1p(len(text) / max(len(words), 1)), len(set(words)) / len(words) if words else 1,
                    len(set(lines)) / len(lines) if lines else 1, np.log1p(len(words) / max(len(lines), 1)))
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, sample_per_label: int = 20_000, pairs: int = 200_000,
                seed: int = 7, penalty: float = 1.0) -> QualityModel:
    """Learn from ``docs (doc_id, text)`` and ``labels (doc_id, quality)`` with quality 1 or 0.

    The weights come from at most ``sample_per_label`` documents of each label, chosen by a hash
    of their id, in ``pairs`` random pairs; these bounds hold at any corpus size. The cut comes
    from the scores of all labelled documents. Null ids or labels are ignored, a repeated label
    counts each time; without both labels every document scores 0.5.
    """
    rows = map_texts(docs, lambda t: {"measures": pa.array(list(measures(t)))}, "measures array<double>")
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).filter(F.col("quality").isin(0, 1))
    labelled = saved(rows.join(known, "doc_id").select("doc_id", "quality", "measures"), "quality_measures")
    counts = {r.quality: r["count"] for r in labelled.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return QualityModel(np.zeros(N_MEASURES), np.ones(N_MEASURES), np.zeros(N_MEASURES))
    poor, good = (np.array([r.measures for r in hashed_sample(labelled.filter(F.col("quality") == q), "doc_id", sample_per_label,
                                                              counts[q]).select("measures").collect()]) for q in (0, 1))
    both = np.vstack([poor, good])
    model = QualityModel(both.mean(0), both.std(0) + 1e-6, np.zeros(N_MEASURES))
    rng = np.random.default_rng(seed)
    gap = (model.standard(good)[rng.integers(len(good), size=pairs)]
           - model.standard(poor)[rng.integers(len(poor), size=pairs)])
    model = model._replace(weights=_fit_pairs(gap, penalty))

    share = counts[0] / (counts[0] + counts[1])
    around = [max(0.0, share - 0.01), min(1.0, share + 0.01)]
    ranks = F.aggregate(F.zip_with("measures", F.lit(list(range(N_MEASURES))), lambda x, i: _weighed(x, i, model)),
                        F.lit(0.0), lambda a, x: a + x)
    low, high = labelled.select(F.percentile_approx(ranks, around, 10_000)).first()[0]
    return model._replace(cut=(low + high) / 2)


def _weighed(x: F.Column, i: F.Column, model: QualityModel) -> F.Column:
    mean, spread, weights = (F.lit([float(v) for v in part]) for part in model[:3])
    z = (x - F.get(mean, i)) / F.get(spread, i)
    return F.greatest(F.lit(-5.0), F.least(F.lit(5.0), z)) * F.get(weights, i)


def _fit_pairs(gap: np.ndarray, penalty: float) -> np.ndarray:
    """Weights with the least logistic loss of ``gap`` (good minus poor), by Newton's method."""
    weights = np.zeros(gap.shape[1])
    for _ in range(30):
        wins = 1 / (1 + np.exp(-np.clip(gap @ weights, -500, 500)))
        slope = gap.T @ (1 - wins) - penalty * weights
        bend = (gap * (wins * (1 - wins))[:, None]).T @ gap + penalty * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score, predicted``: a score from 0 to 1 and whether it is at least 0.5.

    Every row gets a score; a null text is an empty one.
    """
    def scored(texts: list[bytes]) -> dict:
        score = model.score(measures(texts))
        return {"score": pa.array(score), "predicted": pa.array((score >= 0.5).astype(np.int32))}

    return map_texts(docs, scored, "score double, predicted int")


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs``, in all their columns, that score at least 0.5."""
    return filter_texts(docs, lambda t: pa.array(model.score(measures(t)) >= 0.5))
