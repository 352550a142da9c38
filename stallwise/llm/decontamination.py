"""Find benchmark items that documents contain, also reworded.

Passages are compared in a latent space: a randomised singular value
decomposition of TF-IDF word vectors, fitted on the passages of all documents. Every
run of words of every document that lies close to an item (by cosine) is then checked
in order of words: the longest common subsequence must cover most of the item,
and so must the end of the item, where its answer stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.llm.text import NON_LETTERS, mix, short_batches, slice_words, slices, stored, words

TERM_BITS = 13
RANK = 64
PASSAGE = 64
SKETCH = 256  # random sums of passages that stand for all of them; a power of two
TERMS_AT_ONCE = 16


def _columns(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """(term, SKETCH + 1): every passage of the texts added, with a random sign, to one of SKETCH columns, and in how many
    passages each term is. Passages have length 1: long ones do not bend the space. The draw depends on ``seed`` and
    the passage's place in its text alone."""
    total = np.zeros((1 << TERM_BITS, SKETCH + 1), np.float32)
    for batch in batches:
        seeds = batch.column("seed").to_numpy().view(np.uint64)
        for first, end, data, offsets in slices(batch.column("text")):
            at, hashes = slice_words(data, offsets, NON_LETTERS)
            sizes = np.diff(at)
            runs = -(-sizes // PASSAGE)
            before = np.cumsum(runs) - runs
            passage = np.repeat(before, sizes) + (np.arange(len(hashes)) - np.repeat(at[:-1], sizes)) // PASSAGE
            found = np.sort(passage << TERM_BITS | _columns(hashes))
            found = found[np.diff(found, prepend=-1) != 0]
            passage, term = found >> TERM_BITS, found & ((1 << TERM_BITS) - 1)
            draw = mix(np.repeat(seeds[first:end], runs) + np.arange(runs.sum(), dtype=np.uint64) - np.repeat(before, runs).astype(np.uint64))
            share = (1 - 2 * (draw & np.uint64(1)).astype(np.float32)) / np.sqrt(np.maximum(np.bincount(passage, minlength=len(draw)), 1))
            column = (draw >> np.uint64(32)).astype(np.int64) % SKETCH
            np.add.at(total.reshape(-1), term * (SKETCH + 1) + column[passage], share.astype(np.float32)[passage])
            total[:, SKETCH] += np.bincount(term, minlength=len(total))
    return total


def _partial_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = _sketch(batches).reshape(-1, TERMS_AT_ONCE * (SKETCH + 1))
    yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([x.tobytes() for x in parts], pa.binary())],
                                     names=["part", "total"])


def _add_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, total in zip(batch.column("part").to_pylist(), batch.column("total"), strict=True):
            sums[part] = sums.get(part, 0.0) + np.frombuffer(total.as_buffer(), np.float32).astype(np.float64)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.astype(np.float32).tobytes() for x in sums.values()], pa.binary())],
                                     names=["part", "total"])


@dataclass(frozen=True)
class LatentSpace:
    """``vectors[column]`` is what one occurrence of a word adds to a passage's position."""

    vectors: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame, rank: int = RANK) -> LatentSpace:
        """Fit on all passages of all documents, read once. The driver gets their sum, whose size is fixed."""
        short_batches(documents.sparkSession)
        texts = documents.filter("text is not null").select(F.xxhash64("doc_id").alias("seed"), "text")
        sums = (texts.mapInArrow(_partial_sketches, "part int, total binary").repartition("part")
                .mapInArrow(_add_sketches, "part int, total binary").collect())
        total = np.zeros((1 << TERM_BITS, SKETCH + 1), np.float32)
        for row in sums:
            total[row.part * TERMS_AT_ONCE:(row.part + 1) * TERMS_AT_ONCE] = np.frombuffer(row.total, np.float32).reshape(TERMS_AT_ONCE, -1)
        idf = np.log((total[:, SKETCH].max() + 2) / (total[:, SKETCH] + 1))[:, None]
        basis, values, _ = np.linalg.svd(idf * total[:, :SKETCH], full_matrices=False)
        # dividing by the singular values keeps common words from making all passages alike
        return cls((idf * basis[:, :rank] / np.maximum(values[:rank], values[0] * 1e-3 + 1e-6)).astype(np.float32))


def common_words(one: list[int], other: list[int]) -> int:
    """Length of the longest common subsequence, a whole row of the table at a time as bits of one number."""
    places: dict[int, int] = {}
    for i, word in enumerate(one):
        places[word] = places.get(word, 0) | 1 << i
    row = full = (1 << len(one)) - 1
    for word in other:
        match = row & places.get(word, 0)
        row = (row + match | row - match) & full
    return len(one) - row.bit_count()


def find_items(documents: DataFrame, benchmark: DataFrame, cosine: float = 0.65, common: float = 0.7, answer_words: int = 5,
               answer_common: float = 0.6, block_items: int = 20_000) -> DataFrame:
    """(doc_id, item_id, common): documents that contain a benchmark item, and the
    largest share of the item's words found in order in one passage.

    The benchmark is worked through in blocks of ``block_items`` items, so its
    size is not limited. Items without words are in no document; texts without
    words, null ones and empty tables give no rows."""
    space = LatentSpace.fit(documents)
    items = benchmark.select("item_id", "text").filter("text is not null and item_id is not null")
    blocks = max(1, -(-items.count() // block_items))
    found = [_find_block(documents, items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), space, cosine, common,
                         answer_words, answer_common) for b in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.groupBy("doc_id", "item_id").agg(F.max("common").alias("common"))


def _find_block(documents: DataFrame, items: DataFrame, space: LatentSpace, cosine: float, common: float,
                answer_words: int, answer_common: float) -> DataFrame:
    rows = items.toPandas()
    at, hashes = words(pa.array(rows["text"], pa.string()), NON_LETTERS)
    texts = [hashes[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
    spans: dict[int, list[int]] = {}
    for i, text in enumerate(texts):
        if len(text):
            spans.setdefault(-(-len(text) // 8) * 8, []).append(i)  # runs about as long as the item
    directions = {}
    for size, own in spans.items():
        sums = np.array([space.vectors[_columns(texts[i])].sum(0) for i in own])
        directions[size] = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    has = np.zeros((len(texts), 1 << TERM_BITS >> 3), np.uint8)  # a bit for every column that an item has words in
    for i, text in enumerate(texts):
        np.bitwise_or.at(has[i], _columns(text) >> 3, (1 << (_columns(text) & 7)).astype(np.uint8))
    model = documents.sparkSession.sparkContext.broadcast(
        (space.vectors, spans, directions, [t.tolist() for t in texts], rows["item_id"].tolist(), has))
    short_batches(documents.sparkSession)

    def search(at: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[int, int, float]]:
        vectors, spans, directions, texts, ids, has = model.value
        columns = _columns(hashes)
        sums = np.zeros((len(hashes) + 1, vectors.shape[1]), np.float32)
        np.cumsum(vectors[columns], axis=0, out=sums[1:])
        for size, own in spans.items():
            step, own = max(1, size // 4), np.array(own)
            least_words = common * np.array([len(texts[i]) for i in own])
            starts = [np.arange(a, max(b - size, a) + step, step) for a, b in zip(at[:-1], at[1:], strict=True)]
            text = np.repeat(np.arange(len(starts)), [len(s) for s in starts])
            starts = np.minimum(np.concatenate([*starts, np.zeros(0, np.int64)]), at[1:][text])
            ends = np.minimum(starts + size, at[1:][text])
            lows, highs = np.maximum(starts - step, at[text]), np.minimum(ends + step, at[text + 1])
            for k in range(0, len(starts), 4096):
                places = sums[ends[k:k + 4096]] - sums[starts[k:k + 4096]]
                least = (cosine * np.sqrt(np.einsum("ij,ij->i", places, places)) + 1e-9)[:, None]
                p, i = np.nonzero(places @ directions[size].T >= least)
                # a passage with too few of the item's words cannot have them in order
                word = lows[p + k][:, None] + np.arange(size + 2 * step)
                column = columns[np.minimum(word, len(columns) - 1)]
                shared = (has[own[i][:, None], column >> 3] >> (column & 7) & 1 & (word < highs[p + k][:, None])).sum(1)
                enough = shared >= least_words[i] - 1e-6
                for p, i in zip(p[enough] + k, own[i[enough]], strict=True):
                    item, passage = texts[i], hashes[lows[p]:highs[p]].tolist()
                    share = common_words(item, passage) / len(item)
                    end = item[-answer_words:]
                    if share >= common and common_words(end, passage) >= answer_common * len(end):
                        yield int(text[p]), ids[i], share

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[tuple[int, int], float] = {}
            for first, _, data, offsets in slices(batch.column("text"), 1 << 18):
                for text, item, share in search(*slice_words(data, offsets, NON_LETTERS)):
                    key = (first + text, item)
                    best[key] = max(best.get(key, 0.0), share)
            docs = batch.column("doc_id")
            yield pa.RecordBatch.from_arrays(
                [docs.take(pa.array([k[0] for k in best], pa.int64())), pa.array([k[1] for k in best], pa.int64()),
                 pa.array(list(best.values()), pa.float64())], names=["doc_id", "item_id", "common"])

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "doc_id long, item_id long, common double")


def without_items(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that contain no benchmark item, columns unchanged. Rows without doc_id stay."""
    found = stored(find_items(documents, benchmark, **options).select("doc_id").distinct())
    return documents.join(found, "doc_id", "left_anti").select(*documents.columns)
