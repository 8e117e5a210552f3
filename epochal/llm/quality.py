"""A text quality classifier: naive Bayes log-count ratios as features of a linear support vector machine.

A text becomes a set of n-grams over the shapes of its words, so that it learns how a text is written
and not what it is about: letters are reduced to their case, a repeated word to a sign, and single
shapes come with the band of their share of the text. Each n-gram's indicator is scaled by how much
more often it occurs in good than in bad documents, counted over all labelled documents. The hinge
loss over these features is minimised by dual coordinate descent, and the margin is turned into a
probability by a logistic curve.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epochal.llm.shared import utf8
from epochal.session import Scratch

BUCKETS = 1 << 16
# The most labelled documents the support vector machine is fitted on, those with the smallest hashes.
FIT_ROWS = 20_000
PASSES = 30
PENALTY = 0.1


def _shape(byte: int) -> int:
    char = bytes([byte])
    if byte >= 128 or char.islower():
        return ord("a")
    return ord("A") if char.isupper() else ord("0") if char.isdigit() else byte


SHAPES = bytes(map(_shape, range(256)))
RUNS = re.compile(rb"([aA0])\1+")


def ngrams(text: bytes) -> list[int]:
    """The distinct n-grams of a text as bucket numbers; an empty text has one of its own."""
    words = text.split()
    shapes = RUNS.sub(rb"\1", text.translate(SHAPES)).split()
    for i, same in enumerate(map(bytes.__eq__, words, words[1:]), 1):
        if same:
            shapes[i] = b"="
    found = {b"%b %d" % (s, (len(shapes) // n).bit_length()) for s, n in Counter(shapes).items()}
    found.update(a + b" " + b for a, b in set(zip(shapes, shapes[1:])))
    return sorted({zlib.crc32(g) % BUCKETS for g in found or {b""}})


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def ngrams_of(texts: pa.Array) -> pa.Array:
    return pa.array([ngrams(t.as_py()) for t in texts], pa.list_(pa.int32()))


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, text: str) -> Column:
        """The probability that the text in this column is of good quality."""
        model = self

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            margins = np.array([_margin(model.weights, model.bias, ngrams(t.as_py())) for t in texts])
            return pa.array(1 / (1 + np.exp(-np.clip(model.slope * margins + model.shift, -500, 500))))

        return scored(utf8(text))


def smallest_hashes(rows: DataFrame, most: int) -> DataFrame:
    """At most `most` of the rows, those whose `id` has the smallest hashes.

    The greatest hash that is let in comes from counts per range of hashes, so nothing is sorted and the
    driver gets no more than one number a range."""
    place = F.shiftrightunsigned(F.xxhash64("id"), 48)
    total, last = 0, -1
    for r in sorted(rows.groupBy(place.alias("place")).count().collect()):
        total += r["count"]
        if total > most and last >= 0:
            break
        last = r.place
    return rows.where(place <= last).limit(most)


def fit_quality_model(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """A model of `label` (1 good, 0 bad) learnt from the documents that `labels` has an id for.

    Rows with a missing id or label teach nothing. Counts cover all labelled documents, the margin
    is fitted on at most `FIT_ROWS` of them. With no labelled document, or none of one kind, the
    model gives the share of good ones among those it saw to every text (one half if it saw none)."""
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(id).alias("id"), F.col(label).cast("int").alias("good"))
    taught = docs.select(F.col(id).alias("id"), ngrams_of(utf8(text)).alias("grams")).join(known, "id")
    with Scratch(docs.sparkSession) as scratch:
        taught = scratch.save(taught)
        counts = taught.select("good", F.explode("grams").alias("gram")).groupBy("gram").agg(F.sum("good"), F.count("*")).collect()
        sample = smallest_hashes(taught, FIT_ROWS).select("grams", "good").collect()
    good = np.ones(BUCKETS)
    bad = np.ones(BUCKETS)
    for gram, ones, all_ in counts:
        good[gram] += ones
        bad[gram] += all_ - ones
    ratio = np.log(good / good.sum()) - np.log(bad / bad.sum())
    kinds = np.array([r.good for r in sample])
    if not len(kinds) or kinds.min() == kinds.max():
        share = np.clip(kinds.mean() if len(kinds) else 0.5, 0.01, 0.99)
        return QualityModel(np.zeros(BUCKETS), 0.0, 0.0, float(np.log(share / (1 - share))))
    rows = [np.array(r.grams) for r in sample]
    weights, bias = _hinge_fit([ratio[r] for r in rows], rows, 2 * kinds - 1)
    weights = weights * ratio
    slope, shift = _logistic_fit(np.array([_margin(weights, bias, r) for r in rows]), kinds)
    return QualityModel(weights, bias, slope, shift)


def _margin(weights: np.ndarray, bias: float, grams: list[int]) -> float:
    """The mean weight of a text's n-grams, so that long and short texts compare."""
    return weights[grams].sum() / np.sqrt(len(grams)) + bias


def _hinge_fit(values: list[np.ndarray], rows: list[np.ndarray], signs: np.ndarray) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the hinge loss: one multiplier per document, within its penalty."""
    values = [v / np.sqrt(len(v)) for v in values]
    norms = [v @ v + 1 for v in values]
    # both kinds weigh the same in total
    most = np.where(signs > 0, PENALTY / (signs > 0).mean(), PENALTY / (signs < 0).mean())
    duals, weights, bias = np.zeros(len(rows)), np.zeros(BUCKETS), 0.0
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        moved = 0.0
        for i in order.permutation(len(rows)):
            slack = 1 - signs[i] * (weights[rows[i]] @ values[i] + bias)
            step = min(max(duals[i] + slack / norms[i], 0.0), most[i]) - duals[i]
            if step:
                duals[i] += step
                weights[rows[i]] += step * signs[i] * values[i]
                bias += step * signs[i]
                moved = max(moved, abs(step))
        if moved < 1e-3 * PENALTY:
            break
    return weights, bias


def _logistic_fit(margins: np.ndarray, kinds: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits best, by Newton steps on softened targets."""
    ones = kinds.sum()
    target = np.where(kinds == 1, (ones + 1) / (ones + 2), 1 / (len(kinds) - ones + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (target - p) - 1e-6 * at)
        at = at + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])
