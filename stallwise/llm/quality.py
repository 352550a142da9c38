"""Quality classifier: hashed word and character n-gram vectors.

Every word, every run of three or four bytes within a word and its borders,
and every immediate repetition of a word has a learned vector, found by hash.
A document is the average of its vectors; a softmax layer turns the average
into the probability of good quality. Vectors and layer are fitted by
stochastic gradient descent on a bounded sample of labelled documents, and
scoring then needs one number per hash bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stallwise.llm.text import SPACES, labelled_sample, map_texts, slice_words, slices, sorted_columns

BUCKET_BITS = 17
REPEATED_WORD = 0  # bucket of the vector for a word that repeats the one before
GRAM_SIZES = (3, 4)


def _features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(first feature of every text and the end, buckets) for words, repetitions and each n-gram size."""
    at, hashes = slice_words(data, offsets, fold=False)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[at[:-1][at[:-1] < len(hashes)]] = False
    places = np.flatnonzero(again)
    out = [(at, (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)),
           (np.searchsorted(places, at), np.full(len(places), REPEATED_WORD, np.int32))]
    space, wide = SPACES[data], data.astype(np.uint32)
    text_of_end = np.zeros(len(data) + 1, bool)
    text_of_end[offsets] = True
    for size in GRAM_SIZES:
        n = max(len(data) - size + 1, 0)
        grams, valid = np.full(n, size, np.uint32), np.ones(n, bool)
        for k in range(size):
            grams = grams ^ (wide[k:k + n] << np.uint32(8 * k))
            if k:
                valid &= ~text_of_end[k:k + n]
            if 0 < k < size - 1:
                valid &= ~space[k:k + n]
        grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x9E3779B1 + 2 * size)
        places = np.flatnonzero(valid)
        out.append((np.searchsorted(places, offsets), (grams[places] >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)))
    return out


def _feature_shares(texts: pa.Array) -> list:
    """Each text's buckets and their shares of its features, as packed int32 and float32 values."""
    buckets, shares = [], []
    for _, _, data, offsets in slices(texts):
        kinds = _features(data, offsets)
        for i in range(len(offsets) - 1):
            ids, n = np.unique(np.concatenate([f[at[i]:at[i + 1]] for at, f in kinds]), return_counts=True)
            buckets.append(ids.astype(np.int32).tobytes())
            shares.append((n / n.sum()).astype(np.float32).tobytes())
    return [pa.array(buckets, pa.binary()), pa.array(shares, pa.binary())]


@dataclass(frozen=True)
class QualityModel:
    """``weights[bucket]`` is what one occurrence adds to the logit before averaging."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, documents: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 4000,
            width: int = 16, epochs: int = 6, rate: float = 0.5, seed: int = 7) -> QualityModel:
        """Learn from at most ``sample_rows`` labelled documents. Without any
        labelled document every score is 0.5."""
        fields = [T.StructField("buckets", T.BinaryType()), T.StructField("shares", T.BinaryType())]
        rows = map_texts(labelled_sample(documents, labels, label, sample_rows), fields, _feature_shares, keep=["label"])
        rng = np.random.default_rng(seed)
        vectors = rng.uniform(-1 / width, 1 / width, (1 << BUCKET_BITS, width)).astype(np.float32)
        layer, bias = np.zeros((2, width), np.float32), np.zeros(2, np.float32)
        columns = sorted_columns(rows, ["buckets", "label"], "buckets", "shares", "label")
        examples = [(np.frombuffer(b, np.int32), np.frombuffer(s, np.float32), int(y > 0)) for b, s, y in zip(*columns, strict=True) if b.size]
        steps, done = max(1, epochs * len(examples)), 0
        for _ in range(epochs):
            for i in rng.permutation(len(examples)):
                ids, share, target = examples[i]
                step = rate * (1 - done / steps)
                mean = share @ vectors[ids]
                odds = np.exp(layer @ mean + bias - (layer @ mean + bias).max())
                error = odds / odds.sum()
                error[target] -= 1
                back = error @ layer
                layer -= step * np.outer(error, mean)
                bias -= 0.1 * step * error
                # shares are small: the step on the vectors is scaled to the largest of them
                vectors[ids] -= (step / share.max()) * share[:, None] * back
                done += 1
        return cls(vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0]))

    def score(self, documents: DataFrame, name: str = "score", keep: list[str] | None = None) -> DataFrame:
        """Add the probability of good quality (0 to 1) of every whole text.
        Null counts as empty; an empty text gets the score of the bias alone."""
        model = documents.sparkSession.sparkContext.broadcast((self.weights, self.bias))

        def work(texts: pa.Array) -> list:
            weights, bias = model.value
            scores = np.empty(len(texts))
            for first, end, data, offsets in slices(texts):
                total, n = np.zeros(end - first), np.zeros(end - first)
                for at, buckets in _features(data, offsets):
                    sums = np.concatenate([[0.0], np.cumsum(weights[buckets], dtype=np.float64)])
                    total += sums[at[1:]] - sums[at[:-1]]
                    n += np.diff(at)
                scores[first:end] = 1 / (1 + np.exp(-np.clip(total / np.maximum(n, 1) + bias, -30, 30)))
            return [scores]

        return map_texts(documents, [T.StructField(name, T.DoubleType())], work, keep=keep)


def quality_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.7,
                   keep: list[str] | None = None, **fit) -> DataFrame:
    """Every document with ``score`` and ``predicted`` (1: good, from ``threshold`` up)."""
    scored = QualityModel.fit(documents, labels, **fit).score(documents, keep=keep)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def good_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.7, examples: DataFrame | None = None,
                   **fit) -> DataFrame:
    """The documents whose quality score reaches ``threshold``, columns unchanged.
    ``examples`` has the texts of the labelled documents (default: ``documents``)."""
    name = "_quality_score"
    scored = QualityModel.fit(documents if examples is None else examples, labels, **fit).score(documents, name)
    return scored.filter(F.col(name) >= threshold).select(*documents.columns)
