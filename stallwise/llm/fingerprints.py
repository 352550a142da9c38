"""Document fingerprints by consistent weighted sampling.

A text is its words with their counts. For each of ``SAMPLES`` samples every word
has fixed gamma and uniform random numbers, found by hash, and the word and
weight level with the smallest sampled value is kept. Two texts agree in a
sample with a probability equal to their generalised Jaccard similarity: the
sum of the smaller counts over the sum of the larger ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stallwise.llm.text import map_texts, mix, slice_words, slices

SAMPLES = 64
DIGITS = 4  # hexadecimal digits of a fingerprint that one sample takes
_TERMS_AT_ONCE = 1 << 14


def _gamma_quantiles() -> np.ndarray:
    """The gamma distribution of shape 2 at the middle of 65,536 equal shares."""
    x = np.concatenate([np.geomspace(1e-4, 1, 20_000), np.linspace(1, 20, 80_000)[1:]])
    return np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


_GAMMA = _gamma_quantiles()
_LOG_GAMMA = np.log(_GAMMA)


def _sampled_values(terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The logarithm of every term's value in every sample."""
    noise = mix(terms[:, None] + np.arange(1, SAMPLES + 1, dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15))
    low = np.uint64(0xFFFF)
    r = _GAMMA[noise & low]
    c = _LOG_GAMMA[(noise >> np.uint64(16)) & low]
    beta = (noise >> np.uint64(32)).astype(np.float32) / np.float32(1 << 32)
    level = np.floor(np.log(counts).astype(np.float32)[:, None] / r + beta)
    return c - r * (level - beta + 1)


def _fingerprints(texts: pa.Array) -> list:
    out = []
    for _, _, data, offsets in slices(texts):
        at, hashes = slice_words(data, offsets)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(at))
        order = np.lexsort((hashes, text))
        text, hashes = text[order], hashes[order]
        first = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])])[:len(hashes)])
        counts, terms, text = np.diff(np.append(first, len(hashes))), hashes[first], text[first]
        least = np.full((len(offsets) - 1, SAMPLES), np.inf, np.float32)
        for k in range(0, len(terms), _TERMS_AT_ONCE):
            part = slice(k, k + _TERMS_AT_ONCE)
            starts = np.flatnonzero(np.diff(text[part], prepend=-1))
            rows = text[part][starts]
            least[rows] = np.minimum(least[rows], np.minimum.reduceat(_sampled_values(terms[part], counts[part]), starts))
        # the smallest value names its word and level: equal values mean equal samples
        bits = (mix(least.view(np.uint32).astype(np.uint64)) >> np.uint64(48)).astype(">u2")
        out.extend(row.tobytes().hex() for row in bits)
    return [pa.array(out, pa.string())]


def add_fingerprint(documents: DataFrame, text: str = "text", name: str = "fingerprint", keep: list[str] | None = None) -> DataFrame:
    """Add the fingerprint of every whole text. Equal texts have equal ones, and so
    have all texts without words (null included). A column named ``name`` is replaced."""
    return map_texts(documents, [T.StructField(name, T.StringType())], _fingerprints, text=text, keep=keep)


def likeness(one: str, other: str) -> Column:
    """Share of equal samples of two fingerprint columns: an estimate of the texts' generalised Jaccard similarity."""
    parts = [(f"substring({one}, {k}, {DIGITS})", f"substring({other}, {k}, {DIGITS})") for k in range(1, SAMPLES * DIGITS, DIGITS)]
    return F.expr(f"({' + '.join(f'int({a} = {b})' for a, b in parts)}) / {float(SAMPLES)}D")
