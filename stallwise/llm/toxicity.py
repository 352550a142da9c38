"""Toxicity by nearest labelled examples.

A bounded sample of labelled documents is indexed over all its terms: whole
words and word beginnings (which catch inflected forms). A document is compared
with the examples by exact TF-IDF cosine over whole texts, in which terms that
mark toxic text weigh more. The inverted index keeps each term's largest weight
per block of examples, so blocks that cannot hold one of the nearest are never
opened; terms that many examples share are multiplied for many documents at
once. A neighbour's label counts by a power of its similarity, next to the
share of toxic text among all examples: few or distant neighbours leave a score low.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stallwise.llm.text import NON_LETTERS, labelled_sample, map_texts, slice_words, slices, sorted_columns

PREFIXES = (4, 5, 6)
BLOCK = 64
COMMON = 0.05  # share of the examples from which on a term is common
AT_ONCE = 128  # texts whose common terms are multiplied together
CLOSENESS = 2  # power of the cosine by which a neighbour counts
DOUBT = 0.1  # how much the share of toxic examples counts next to the neighbours


def _term_counts(texts: pa.Array) -> list:
    """Each text's distinct terms and how often each occurs, packed."""
    terms, counts = [], []
    for _, _, data, offsets in slices(texts):
        at, *kinds = slice_words(data, offsets, NON_LETTERS, prefixes=PREFIXES)
        for i in range(len(offsets) - 1):
            found = np.concatenate([k[at[i]:at[i + 1]] for k in kinds])
            ids, n = np.unique(found[found != 0], return_counts=True)
            terms.append(ids.tobytes())
            counts.append(n.astype(np.float32).tobytes())
    return [pa.array(terms, pa.binary()), pa.array(counts, pa.binary())]


def _spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(span, place) of every place from each start to its end."""
    sizes = ends - starts
    span = np.repeat(np.arange(len(sizes)), sizes)
    return span, np.arange(len(span)) + (starts - np.cumsum(sizes) + sizes)[span]


def _changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before; the first does."""
    changes = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changes[1:])
    return changes


@dataclass
class BlockMaxIndex:
    """Examples' unit vectors by term, with the largest weight per term and block.

    ``terms`` are sorted hashes with their ``idf``. Term t has the cells
    ``cells[t]`` to ``cells[t + 1]``, one per block with the term; cell c has
    the postings ``starts[c]`` to ``starts[c + 1]``. ``common`` terms are in so
    many of the ``size`` examples that all their weights are multiplied at once."""

    terms: np.ndarray
    idf: np.ndarray
    cells: np.ndarray
    blocks: np.ndarray
    most: np.ndarray
    starts: np.ndarray
    examples: np.ndarray
    weights: np.ndarray
    size: int
    common: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))
    _dense: np.ndarray | None = None

    @classmethod
    def build(cls, terms: np.ndarray, idf: np.ndarray, examples: list[tuple[np.ndarray, np.ndarray]]) -> BlockMaxIndex:
        """``examples`` has each one's sorted distinct terms and their counts. Terms are counted first, so every weight
        goes straight to its place and nothing is held twice or sorted."""
        index = cls(terms, idf.astype(np.float32), *[np.zeros(0)] * 6, len(examples))
        sizes = np.zeros(len(terms), np.int64)
        for found, counts in examples:
            sizes[index.vector(found, counts)[0]] += 1
        free = np.cumsum(sizes) - sizes
        example, weight = np.zeros(sizes.sum(), np.int32), np.zeros(sizes.sum(), np.float32)
        for i, (found, counts) in enumerate(examples):
            at, own = index.vector(found, counts)
            example[free[at]], weight[free[at]] = i, own
            free[at] += 1
        term, block = np.repeat(np.arange(len(terms), dtype=np.int32), sizes), example // BLOCK
        heads = np.flatnonzero(_changes(term) | _changes(block))
        index.blocks = block[heads]
        index.cells = np.searchsorted(term[heads], np.arange(len(terms) + 1, dtype=np.int32)).astype(np.int32)
        del term, block
        index.most = np.maximum.reduceat(weight, heads) if len(heads) else weight
        index.starts = np.full(len(heads) + 1, len(weight), np.int32)
        index.starts[:-1] = heads
        index.examples, index.weights = example, weight
        sizes = np.diff(index.starts[index.cells])
        index.common = np.flatnonzero(sizes > max(COMMON * len(examples), BLOCK)).astype(np.int32)
        return index

    def common_weights(self) -> np.ndarray:
        """(example, common term) weights of the terms that so many examples have that lists of them save nothing."""
        if self._dense is None:
            dense = np.zeros((self.size, len(self.common)), np.float32)
            for column, term in enumerate(self.common):
                own = slice(self.starts[self.cells[term]], self.starts[self.cells[term + 1]])
                dense[self.examples[own], column] = self.weights[own]
            self._dense = dense
        return self._dense

    def split(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """(what common terms add to the cosine with every example, the other terms) of several unit vectors."""
        dense, rest = np.zeros((len(vectors), len(self.common)), np.float32), []
        for row, (at, weight) in enumerate(vectors):
            column = np.minimum(np.searchsorted(self.common, at), max(len(self.common) - 1, 0))
            hit = self.common[column] == at if len(self.common) else np.zeros(len(at), bool)
            dense[row, column[hit]] = weight[hit]
            rest.append((at[~hit], weight[~hit]))
        return dense @ self.common_weights().T, rest

    def vector(self, found: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unit TF-IDF vector of (sorted distinct term hashes, counts): term positions and weights."""
        if not len(self.terms) or not len(found):
            return np.zeros(0, np.int64), np.zeros(0, np.float32)
        at = np.minimum(np.searchsorted(self.terms, found), len(self.terms) - 1)
        hit = self.terms[at] == found
        # terms that no example has make a text longer all the same
        unknown = (((1 + np.log(counts[~hit])) * self.idf.max()) ** 2).sum() if len(found) > hit.sum() else 0.0
        at, weight = at[hit], (1 + np.log(counts[hit])) * self.idf[at[hit]]
        return at, weight / max(np.sqrt((weight ** 2).sum() + unknown), 1e-12)

    def nearest(self, at: np.ndarray, weight: np.ndarray, k: int, base: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of the largest cosine above 0 (ties: the earlier example), and the cosines. ``base`` is
        what the terms besides ``at`` add for every example."""
        best, cosines = np.zeros(0, np.int64), np.zeros(0)
        if not self.size:
            return best, cosines
        span, cell = _spans(self.cells[at], self.cells[at + 1])
        block, weight = self.blocks[cell], weight[span]
        heads = np.arange(0, self.size, BLOCK)
        bounds = np.maximum.reduceat(base, heads) + np.bincount(block, weight * self.most[cell], len(heads))
        opened = np.zeros(len(heads), bool)
        opened[np.argmax(bounds)] = True
        left = ~opened
        for _ in range(2):  # the most promising block, then all that can still hold one of the nearest
            own = np.flatnonzero(opened[block])
            span, place = _spans(self.starts[cell[own]], self.starts[cell[own] + 1])
            scores = base + np.bincount(self.examples[place], weight[own][span] * self.weights[place], self.size)
            hit = np.flatnonzero((scores > 0) & np.repeat(opened, BLOCK)[:self.size])
            if len(hit) > k:  # enough to sort those that reach the k-th
                hit = hit[scores[hit] >= np.partition(scores[hit], -k)[-k] - 1e-5]
            best, cosines = np.concatenate([best, hit]), np.concatenate([cosines, scores[hit]])
            order = np.lexsort((best, -np.round(cosines, 5)))[:k]
            best, cosines = best[order], cosines[order]
            opened = left & (bounds >= (cosines[-1] - 1e-5 if len(best) == k else 0))
        return best, cosines


def _weighted_terms(examples: list[tuple[np.ndarray, np.ndarray, int]], marking: float) -> tuple[np.ndarray, np.ndarray]:
    """(all terms of the examples, their IDF). Terms in at least three toxic
    examples and hardly any other weigh ``marking`` times as much."""
    every = np.concatenate([e[0] for e in examples] + [np.zeros(0, np.uint64)])
    every.sort()  # in place: this is the largest array of the fit
    first = np.flatnonzero(_changes(every))
    terms, df = every[first], np.diff(first, append=len(every))
    del every
    found = np.concatenate([e[0] for e in examples if e[2]] + [np.zeros(0, np.uint64)])
    toxic = np.bincount(np.searchsorted(terms, found), minlength=len(terms))
    marks = (toxic >= 3) & (toxic >= 0.85 * (df + 0.5))
    return terms, np.log((len(examples) + 1) / (df + 0.5)) * np.where(marks, marking, 1.0)


@dataclass(frozen=True)
class ToxicityModel:
    index: BlockMaxIndex
    toxic: np.ndarray
    ids: np.ndarray
    prior: float
    neighbours: int = 15

    @classmethod
    def fit(cls, documents: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = 5000,
            marking: float = 8.0, neighbours: int = 15) -> ToxicityModel:
        """Index at most ``sample_rows`` labelled documents over all their terms;
        those that mark toxic text weigh ``marking`` times as much. Without toxic examples every score is the prior."""
        fields = [T.StructField("terms", T.BinaryType()), T.StructField("counts", T.BinaryType())]
        rows = map_texts(labelled_sample(documents, labels, label, sample_rows), fields, _term_counts,
                         keep=["doc_id", "label"])
        terms, counts, ids, toxic = sorted_columns(rows, ["doc_id", "terms"], "terms", "counts", "doc_id", "label")
        examples = [(np.frombuffer(t, np.uint64), np.frombuffer(n, np.float32), int(y > 0)) for t, n, y in zip(terms, counts, toxic, strict=True)]
        return cls.of(examples, np.array(ids, np.int64), marking, neighbours)

    @classmethod
    def of(cls, examples: list[tuple[np.ndarray, np.ndarray, int]], ids: np.ndarray, marking: float, neighbours: int) -> ToxicityModel:
        """``examples`` are (sorted distinct terms, counts, 1 if toxic)."""
        terms, idf = _weighted_terms(examples, marking)
        toxic = np.array([e[2] for e in examples], float)
        return cls(BlockMaxIndex.build(terms, idf, [e[:2] for e in examples]), toxic, ids,
                   float((toxic.sum() + 0.5) / (len(toxic) + 10)), neighbours)

    def judge(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[float, list[int]]]:
        """(score, ids of the three nearest examples) for texts, each as sorted distinct terms and their counts."""
        judged = []
        for first in range(0, len(texts), AT_ONCE):
            shared, rest = self.index.split([self.index.vector(*text) for text in texts[first:first + AT_ONCE]])
            for base, (at, weight) in zip(shared, rest):
                nearest, cosines = self.index.nearest(at, weight, self.neighbours, base)
                votes = cosines ** CLOSENESS
                judged.append((float((votes @ self.toxic[nearest] + DOUBT * self.prior) / (votes.sum() + DOUBT)), self.ids[nearest[:3]].tolist()))
        return judged

    def judge_texts(self, texts: pa.Array) -> tuple[list[float], list[list[int]]]:
        """Scores of whole texts and the ids of their nearest examples; the terms of ``AT_ONCE`` texts at most are in memory."""
        judged = []
        for first in range(0, len(texts), AT_ONCE):
            found = zip(*_term_counts(texts.slice(first, AT_ONCE)), strict=True)
            judged += self.judge([(np.frombuffer(terms.as_buffer(), np.uint64), np.frombuffer(counts.as_buffer(), np.float32))
                                  for terms, counts in found])
        return [score for score, _ in judged], [ids for _, ids in judged]

    def score(self, documents: DataFrame, name: str = "score", evidence: str | None = "evidence",
              keep: list[str] | None = None) -> DataFrame:
        """Add the toxicity (0 to 1) of every whole text and the doc_ids of
        its nearest labelled examples. A text without terms of the examples, also an
        empty or null one, gets the prior and no examples."""
        model = documents.sparkSession.sparkContext.broadcast(self)
        fields = [T.StructField(name, T.DoubleType())]
        if evidence:
            fields.append(T.StructField(evidence, T.ArrayType(T.LongType())))

        def work(texts: pa.Array) -> list:
            scores, examples = model.value.judge_texts(texts)
            return [pa.array(scores, pa.float64()), pa.array(examples, pa.list_(pa.int64()))][:len(fields)]

        return map_texts(documents, fields, work, keep=keep)


def toxicity_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.3,
                    keep: list[str] | None = None, **fit) -> DataFrame:
    """Every document with ``score``, ``evidence`` and ``predicted`` (1: toxic, from ``threshold`` up)."""
    scored = ToxicityModel.fit(documents, labels, **fit).score(documents, keep=keep)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def civil_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.3, examples: DataFrame | None = None,
                    **fit) -> DataFrame:
    """The documents whose toxicity stays under ``threshold``, columns unchanged.
    ``examples`` has the texts of the labelled documents (default: ``documents``)."""
    name = "_toxicity_score"
    scored = ToxicityModel.fit(documents if examples is None else examples, labels, **fit).score(documents, name, evidence=None)
    return scored.filter(F.col(name) < threshold).select(*documents.columns)
