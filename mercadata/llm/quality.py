"""Quality scores from trusted good texts and unlabelled web text (positive-unlabelled learning).

A text is described by its shape alone: which kinds of characters follow each other, how often a
word repeats the one before it, and how varied its words are. Two thirds of the description of a
language drop out this way, so one model serves all languages. A logistic model minimises the
non-negative unbiased risk: with the share ``prior`` of good texts,

    prior * risk(good as good) + max(0, risk(web as bad) - prior * risk(good as bad)).

Fitting uses at most ``GOOD`` trusted and ``WEB`` unlabelled texts, drawn by a hash of the id;
every text is scored whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercadata.llm import spans

GOOD, WEB = 5_000, 10_000
KINDS = np.full(256, 1, np.int64)  # other controls
KINDS[128:] = 0
KINDS[[9, 10, 32]] = 2, 3, 4
_marks = [b for b in range(33, 127) if not chr(b).isalnum()]
KINDS[_marks] = np.arange(8, 8 + len(_marks))
KINDS[48:58], KINDS[65:91], KINDS[97:123] = 5, 6, 7
N_KINDS = 8 + len(_marks)
N_FEATURES = N_KINDS**2 + 3


def features(texts: pa.Array) -> np.ndarray:
    """Root shares of character kind pairs, and of repeated and distinct words, one row per text."""
    buf, offsets = spans.buffer_of(texts)
    n, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
    out = np.zeros((n, N_FEATURES), np.float32)
    kind = KINDS[buf]
    pairs = kind * N_KINDS + np.append(kind[1:], 0)
    pairs += np.repeat(np.arange(n) * N_KINDS**2, np.diff(offsets))
    out[:, :-3] = np.sqrt(np.bincount(pairs, minlength=n * N_KINDS**2).reshape(n, -1) / size[:, None])
    words = spans.words_of(buf, offsets)
    h = spans.span_hashes(buf, words.start, words.end)
    count = np.maximum(np.diff(words.first), 1)
    again = np.append(False, (h[1:] == h[:-1]) & (words.doc[1:] == words.doc[:-1]))[:len(h)]
    order = np.lexsort((h, words.doc))
    new = np.append(True, (h[order][1:] != h[order][:-1]) | (words.doc[order][1:] != words.doc[order][:-1]))[:len(h)]
    out[:, -3] = np.sqrt(np.bincount(words.doc, again, n) / count)
    out[:, -2] = np.bincount(words.doc[order], new, n) / count
    out[:, -1] = 1
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(good: np.ndarray, web: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05,
        decay: float = 1e-4) -> np.ndarray:
    """Weights of least non-negative unbiased risk, by full-batch gradient steps with moments."""
    used = good.any(0) | web.any(0)  # most pairs of characters never occur
    out = np.zeros(good.shape[1], np.float32)
    good, web, weights, first, second = good[:, used], web[:, used], out[used], 0.0, 0.0
    for step in range(1, steps + 1):
        good_x, web_x = good @ weights, web @ weights
        p, u = sigmoid(good_x), sigmoid(web_x)
        # Logistic loss: d risk(as good) = -(1 - p) x, d risk(as bad) = p x.
        bad = np.logaddexp(0, web_x).mean() - prior * np.logaddexp(0, good_x).mean()
        gradient = u @ web / len(web) - prior * (p @ good) / len(good)
        # Below zero the model has started to memorise the web texts: step back from that.
        gradient = gradient - prior * ((1 - p) @ good) / len(good) if bad > 0 else -gradient
        gradient = gradient + decay * weights
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        move = (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights = (weights - rate * move).astype(np.float32)
    out[used] = weights
    return out


def train(docs: DataFrame, labels: DataFrame, usable: Column, good: int = GOOD, web: int = WEB) -> np.ndarray:
    """Weights learned from ``labels`` (``doc_id``, ``quality``) where ``usable`` holds, and from web text.

    The prior is the share of good texts among the usable labels. Without any trusted text or any
    web text the weights are 0, which scores every text 0.5.
    """
    known = labels.where(usable & F.col("quality").isNotNull()).select("doc_id", "quality")
    prior = known.agg(F.avg("quality")).first()[0]
    draw = F.xxhash64("doc_id")
    # Both samples are bounded, so they may go to every task.
    chosen = known.where("quality = 1").orderBy(draw).limit(good).select("doc_id", F.lit(True).alias("good")).union(
        docs.where(usable & F.col("doc_id").isNotNull()).select("doc_id").orderBy(draw).limit(web)
        .select("doc_id", F.lit(False).alias("good")))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("good", "text")

    def described(batches):
        for batch in batches:
            for part in spans.slices(batch):
                rows = features(part["text"]).astype(np.float16)
                yield pa.RecordBatch.from_pydict({"good": part["good"], "row": pa.array([r.tobytes() for r in rows], pa.binary())})

    def fitted(table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table["row"].to_pylist()), np.float16).reshape(-1, N_FEATURES).astype(np.float32)
        chosen = table["good"].to_numpy()
        if prior is None or chosen.all() or not chosen.any():
            return pa.table({"weights": pa.array([[0.0] * N_FEATURES])})
        return pa.table({"weights": pa.array([fit(rows[chosen], rows[~chosen], float(prior)).tolist()])})

    rows = sample.mapInArrow(described, "good boolean, row binary").withColumn("model", F.lit(0)).groupBy(
        "model").applyInArrow(fitted, "weights array<double>").collect()
    return np.array(rows[0][0] if rows else [0.0] * N_FEATURES, np.float32)


def score(docs: DataFrame, weights: np.ndarray, keep: list[str] | None = None, name: str = "score") -> DataFrame:
    """Add ``name``, the probability that a text is good, to every row; missing texts are empty.

    ``keep`` names the columns that stay, by default all. An older column of that name is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != name]
    rows = docs.select(*keep, F.col("text").alias("__text"))

    def scored(batches):
        for batch in batches:
            for part in spans.slices(batch, "__text"):
                value = sigmoid(features(part["__text"]) @ weights).astype(np.float64)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in keep), pa.array(value)], [*keep, name])

    schema = T.StructType([rows.schema[c] for c in keep] + [T.StructField(name, T.DoubleType())])
    return rows.mapInArrow(scored, schema)
