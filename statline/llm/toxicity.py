"""Toxicity of texts: a linear classifier over character n-grams scaled by naive Bayes.

A text is its share of each character n-gram. Every n-gram is scaled by the
logarithm of how much more common it is in toxic than in other texts, and a
logistic regression weighs the scaled shares. Both fold into one weight per
n-gram, so scoring a text is one lookup per character and order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from statline.session import stage_table

ORDERS = (3, 4, 5)
SLOTS_LOG2 = 20
BYTES_AT_ONCE = 1_000_000
SMOOTHING = 1e-5


def _slots(data: np.ndarray) -> Iterator[np.ndarray]:
    """Per order, the table slot of the n-gram that starts at each byte."""
    code = data.astype(np.uint64)
    for order in range(1, max(ORDERS) + 1):
        if order > 1:
            code = (code[:-1] << np.uint64(8)) | data[order - 1:]
        if order in ORDERS:
            salted = (code + np.uint64(order << 48)) * np.uint64(0x9E3779B97F4A7C15)
            yield (salted >> np.uint64(64 - SLOTS_LOG2)).astype(np.int64)


def _plain(text: str | None) -> bytes:
    """Lower case, with single blanks around and between words."""
    return f" {' '.join((text or '').lower().split())} ".encode("utf-8", "replace")


def _parts(text: str | None) -> Iterator[np.ndarray]:
    data = np.frombuffer(_plain(text), np.uint8)
    for at in range(0, len(data), BYTES_AT_ONCE):
        yield data[at:at + BYTES_AT_ONCE + max(ORDERS) - 1]


def shares(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The slots of a text's n-grams and the share of each."""
    found = [np.unique(np.concatenate(list(_slots(p))), return_counts=True) for p in _parts(text)]
    slots, where = np.unique(np.concatenate([s for s, _ in found]), return_inverse=True)
    counts = np.bincount(where, np.concatenate([c for _, c in found]))
    return slots, counts / max(1.0, counts.sum())


class ToxicityModel:
    """One weight per n-gram slot and an offset."""

    def __init__(self, weights: np.ndarray, offset: float):
        self.weights, self.offset = weights, offset

    def score(self, text: str | None) -> float:
        total = count = 0
        for part in _parts(text):
            for slots in _slots(part):
                total += self.weights[slots].sum(dtype=float)
                count += len(slots)
        return float(1 / (1 + np.exp(-np.clip(self.offset + total / max(1, count), -30, 30))))


def fit(texts: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, penalty: float = 3e-5, steps: int = 150) -> ToxicityModel:
    """Fit the model to (slots, shares) of texts and their labels."""
    toxic = toxic.astype(float)
    row = np.repeat(np.arange(len(texts)), [len(s) for s, _ in texts])
    used, column = np.unique(np.concatenate([s for s, _ in texts]), return_inverse=True)
    value = np.concatenate([v for _, v in texts])
    mean = lambda chosen: np.bincount(column, value * chosen[row], len(used)) / max(1.0, chosen.sum()) + SMOOTHING
    ratio = np.log(mean(toxic) / mean(1 - toxic))
    scaled = value * ratio[column]
    size = np.sqrt(np.mean(np.bincount(row, scaled ** 2, len(texts)))) or 1.0
    scaled /= size
    # Both labels weigh the same; accelerated gradient steps on the logistic loss.
    each = np.where(toxic == 1, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (1 - toxic).sum()))
    weights, offset, before, pace = np.zeros(len(used)), 0.0, (np.zeros(len(used)), 0.0), 1.0
    for step in range(steps):
        ahead = step / (step + 3)
        w, b = weights + ahead * (weights - before[0]), offset + ahead * (offset - before[1])
        error = each * (1 / (1 + np.exp(-np.clip(np.bincount(row, scaled * w[column], len(texts)) + b, -30, 30))) - toxic)
        before = weights, offset
        weights = w - pace * (np.bincount(column, scaled * error[row], len(used)) + penalty * w)
        offset = b - pace * error.sum()
    table = np.zeros(1 << SLOTS_LOG2, np.float32)
    table[used] = weights * ratio / size
    return ToxicityModel(table, offset)


def sample_labelled(docs: DataFrame, labels: DataFrame, learn: Column, per_label: int) -> list:
    """(toxic, slots, shares) of at most ``per_label`` texts of each label, chosen by a hash of doc_id."""
    known = docs.select("doc_id").where("doc_id IS NOT NULL").distinct()
    usable = labels.where(learn & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic")) \
        .join(known, "doc_id", "left_semi")
    chosen = [usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for label in (0, 1)]
    chosen = stage_table(chosen[0].union(chosen[1]), "labelled-sample").withColumnRenamed("doc_id", "chosen_id")

    def measured(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [shares(t) for t in frame["text"]]
            yield pd.DataFrame({"toxic": frame["toxic"], "id": frame["doc_id"],
                                "slots": [s.astype("<i4").tobytes() for s, _ in found],
                                "shares": [v.astype("<f4").tobytes() for _, v in found]})
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id")) \
        .select("doc_id", "toxic", "text").mapInPandas(measured, "toxic int, id long, slots binary, shares binary")
    return sorted(rows.toArrow().to_pylist(), key=lambda r: (r["id"], r["slots"]))


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, per_label: int = 500, threshold: float = 0.7) -> DataFrame:
    """doc_id, ``score`` from 0 to 1 and ``predicted`` (1 from ``threshold`` on) for every document.

    The model learns from the rows of ``labels`` (doc_id, toxic) that meet ``learn``, at most
    ``per_label`` of each label. Only the text enters a score. Null and empty texts get the score
    of a text without n-grams of note; without labels of both kinds every score is 0.5. Repeated
    rows score alike; an empty table gives an empty result.
    """
    rows = sample_labelled(docs, labels, learn, per_label)
    toxic = np.array([r["toxic"] for r in rows])
    if len(set(toxic.tolist())) == 2:
        model = fit([(np.frombuffer(r["slots"], "<i4"), np.frombuffer(r["shares"], "<f4").astype(float)) for r in rows], toxic)
        # Texts for which both labels are equally likely get the threshold as their score.
        model.offset += float(np.log(threshold / (1 - threshold)))
    else:
        model = ToxicityModel(np.zeros(1 << SLOTS_LOG2, np.float32), 0.0)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype=float)
    return docs.select("doc_id", scored("text").alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
