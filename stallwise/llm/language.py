"""How usual a text's wording is: a language model over the n-grams of a corpus.

Words, pairs and triples of words are counted over all texts to learn from. They
form a trie that is cut into ranges of its nodes. In a range, the words that follow
a context are kept relative to it: rising pointers lead from each context to its own
words, and a word is looked for among those alone. Contexts, pointers and words are
Elias-Fano sequences in flat buffers that are read in place, never unpacked. A node
holds its frequency on a logarithmic scale in one byte; single words keep exact counts.
A word's probability mixes those of its three, two and one word long endings.

Documents travel in chunks: a chunk asks every range once for its distinct
n-grams, so an n-gram that is in all documents costs a range no more than one
entry per chunk. The number of ranges grows with the corpus, so each stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.llm.text import chunks, column, mix, packed, short_batches, unpacked, words

LEVELS = 3
END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text
RANGE_TOKENS = 1 << 21  # words of the corpus for each range of a level
PRIOR = 3.0  # how many observations the shorter ending counts for
HALF = 28  # bits that name a context, and a word within it
STEPS = 6  # steps of the frequency scale from one power of two to the next

#: Place of the k-th set bit of every byte.
_NTH_BIT = np.argsort(1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"), axis=1, kind="stable")


@dataclass(frozen=True)
class EliasFano:
    """Rising unsigned numbers: the low ``width`` bits of each as they are; for the rest, a one per number and a zero
    per step. Numbers are read and found in place."""

    size: int
    first: int
    width: int
    low: bytes
    high: bytes

    @classmethod
    def of(cls, numbers: np.ndarray) -> EliasFano:
        if not len(numbers):
            return cls(0, 0, 0, b"", b"")
        rest = numbers.astype(np.uint64) - np.uint64(numbers[0])
        width = min(max(0, (int(rest[-1]) // len(rest)).bit_length() - 1), 56)
        high = (rest >> np.uint64(width)).astype(np.int64)
        ones = np.zeros(-(-(int(high[-1]) + len(rest) + 1) // 64) * 64, np.uint8)
        ones[high + np.arange(len(rest))] = 1
        low = np.zeros(len(rest) * width, np.uint8)
        for k in range(width):
            low[k::width] = (rest >> np.uint64(k)).astype(np.uint8) & np.uint8(1)
        return cls(len(rest), int(numbers[0]), width, np.packbits(low, bitorder="little").tobytes() + bytes(8 if width else 0),
                   np.packbits(ones, bitorder="little").tobytes())

    @cached_property
    def _blocks(self) -> tuple[np.ndarray, np.ndarray]:
        """(bytes of every 64 high bits, ones before them)."""
        blocks = np.frombuffer(self.high, np.uint8).reshape(-1, 8)
        ones = np.bitwise_count(blocks).sum(1, dtype=np.int64)
        return blocks, np.cumsum(ones) - ones

    def _place(self, k: np.ndarray, bit: int) -> np.ndarray:
        """Where the k-th one (or zero) of the high bits stands."""
        blocks, before = self._blocks
        if not bit:
            before = np.arange(len(before)) * 64 - before
        block = np.searchsorted(before, k, "right") - 1
        data = blocks[block] if bit else ~blocks[block]
        upto = np.cumsum(np.bitwise_count(data), axis=1, dtype=np.int64)
        k = k - before[block]
        byte = np.minimum((upto <= k[:, None]).sum(1), 7)
        row = np.arange(len(k))
        k = k - np.where(byte > 0, upto[row, byte - 1], 0)
        return block * 64 + byte * 8 + _NTH_BIT[data[row, byte], np.minimum(k, 7)]

    def _low(self, i: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros(len(i), np.uint64)
        data, start = np.frombuffer(self.low, np.uint8), i * self.width
        out = np.zeros(len(i), np.uint64)
        for k in range((self.width + 14) // 8):
            out |= (data[(start >> 3) + k].astype(np.uint64) << np.uint64(8 * k)) if k else data[start >> 3].astype(np.uint64)
        return (out >> (start & 7).astype(np.uint64)) & np.uint64((1 << self.width) - 1)

    def at(self, i: np.ndarray) -> np.ndarray:
        """The numbers at places ``i``."""
        high = (self._place(i, 1) - i).astype(np.uint64)
        return (high << np.uint64(self.width) | self._low(i)) + np.uint64(self.first)

    def keys(self) -> np.ndarray:
        """All numbers."""
        high = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little")) - np.arange(self.size)
        return (high.astype(np.uint64) << np.uint64(self.width) | self._low(np.arange(self.size))) + np.uint64(self.first)

    def find(self, numbers: np.ndarray, begin: np.ndarray | int = 0, end: np.ndarray | int | None = None) -> np.ndarray:
        """Place of each number between its places ``begin`` and ``end``, -1 where it is not there."""
        if not self.size:
            return np.full(len(numbers), -1)
        rest = np.maximum(numbers, np.uint64(self.first)) - np.uint64(self.first)
        steps = len(self.high) * 8 - self.size  # zeros, those that fill the last block included
        high = np.minimum(rest >> np.uint64(self.width), np.uint64(steps - 1)).astype(np.int64)
        low = np.maximum(np.where(high > 0, self._place(np.maximum(high - 1, 0), 0) - high + 1, 0), begin)
        top = last = np.minimum(self._place(high, 0) - high, self.size if end is None else end)
        wanted = rest & np.uint64((1 << self.width) - 1)
        open_ = np.flatnonzero(low < top)
        while len(open_):
            middle = (low[open_] + top[open_]) // 2
            less = self._low(middle) < wanted[open_]
            low[open_[less]] = middle[less] + 1
            top = top.copy() if top is last else top
            top[open_[~less]] = middle[~less]
            open_ = open_[low[open_] < top[open_]]
        found = np.full(len(numbers), -1)
        inside = (numbers >= np.uint64(self.first)) & (rest >> np.uint64(self.width) < np.uint64(steps))
        maybe = np.flatnonzero((low < last) & inside)
        maybe = maybe[self._low(low[maybe]) == wanted[maybe]]  # the high bits are equal here
        found[maybe] = low[maybe]
        return found


@dataclass(frozen=True)
class TrieRange:
    """Some contexts and the words that follow them. The words of context c lie at ``pointers`` c to c + 1."""

    contexts: EliasFano
    pointers: EliasFano
    words: EliasFano
    values: np.ndarray
    bits: int

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray, bits: int) -> TrieRange:
        """``keys`` are rising; their last ``bits`` bits name the word, those before them its context."""
        context = keys >> np.uint64(bits)
        heads, sizes = _runs(context)
        number = np.repeat(np.arange(len(heads), dtype=np.uint64), sizes)
        return cls(EliasFano.of(context[heads]), EliasFano.of(np.append(heads, len(keys))),
                   EliasFano.of(number << np.uint64(bits) | keys & np.uint64((1 << bits) - 1)), values, bits)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Value of every key, 0 where it is no node. ``keys`` are rising, so each context is looked up once."""
        out = np.zeros(len(keys), self.values.dtype)
        context = keys >> np.uint64(self.bits)
        heads, sizes = _runs(context)
        number = self.contexts.find(context[heads])
        known = number >= 0
        asked, number, sizes = np.flatnonzero(np.repeat(known, sizes)), number[known], sizes[known]
        begin, end = (np.repeat(self.pointers.at(n).astype(np.int64), sizes) for n in (number, number + 1))
        wanted = np.repeat(number.astype(np.uint64) << np.uint64(self.bits), sizes) | keys[asked] & np.uint64((1 << self.bits) - 1)
        place = self.words.find(wanted, begin, end)
        out[asked[place >= 0]] = self.values[place[place >= 0]]
        return out


def to_scale(counts: np.ndarray) -> np.ndarray:
    """Frequencies of 1 and more as one byte each."""
    return np.minimum(1 + np.rint(STEPS * np.log2(counts)), 255).astype(np.uint8)


def from_scale(values: np.ndarray) -> np.ndarray:
    return np.where(values > 0, 2.0 ** ((values.astype(float) - 1) / STEPS), 0.0)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(first token of every text and the end, token hashes): a text's words and its end."""
    at, hashes = words(texts)
    return at + np.arange(len(at)), np.insert(hashes, at[1:], END)


def _ngrams(at: np.ndarray, hashes: np.ndarray) -> Iterator[np.ndarray]:
    """Keys of the n-grams that end at each token, level by level; the text's start stands in for words before it.
    The top two bits are the level. Longer n-grams have half of their bits from their context and half from all words."""
    place = np.arange(len(hashes)) - np.repeat(at[:-1], np.diff(at))
    yield mix(hashes) >> np.uint64(2)
    context = np.zeros(len(hashes), np.uint64)
    for n in range(1, LEVELS):
        before = np.ones(len(hashes), np.uint64)
        before[n:] = np.where(place[n:] >= n, hashes[:len(hashes) - n], np.uint64(1))
        context = context + before * np.uint64(pow(0x9E3779B97F4A7C15, n + 1, 1 << 64))
        cut = np.uint64(64 - HALF)
        yield np.uint64(n << 62) | mix(context) >> cut << np.uint64(HALF) | mix(context + hashes) >> cut


def _runs(ranked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first place, length) of every run of equal values."""
    heads = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(ranked) else np.zeros(0, np.int64)
    return heads, np.diff(np.append(heads, len(ranked)))


def _range_starts(parts: int) -> np.ndarray:
    """First key of every range: ``parts`` equal ones per level."""
    return np.array([(level << 62) + (k << (2 * HALF if level else 62)) // parts for level in range(LEVELS) for k in range(parts)], np.uint64)


def _counted(keys: np.ndarray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct keys, how often each occurs where ``learn`` is 1)."""
    order = np.argsort(keys, kind="stable")
    heads, _ = _runs(keys[order])
    return keys[order][heads], np.add.reduceat(learn[order], heads) if len(heads) else heads


SENT = pa.schema([("chunk", pa.int64()), ("part", pa.int32()), ("size", pa.int64()), ("first", pa.decimal128(20, 0)), ("width", pa.int32()),
                  ("low", pa.binary()), ("high", pa.binary()), ("counts", pa.binary()), ("texts", pa.binary())])
SENT_DDL = "chunk long, part int, size long, first decimal(20,0), width int, low binary, high binary, counts binary, texts binary"
ANSWER = pa.schema([("chunk", pa.int64()), ("part", pa.int32()), ("size", pa.int64()), ("found", pa.binary()), ("texts", pa.binary())])


def _corpus_size(source: DataFrame) -> tuple[int, int, int]:
    """(tokens, tokens to learn from, distinct ones of those)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            at, hashes = tokens(column(chunk, "text"))
            learn = np.repeat(column(chunk, "learn").to_numpy(zero_copy_only=False).astype(np.int64), np.diff(at))
            keys, counts = _counted(hashes, learn)
            keys, counts = np.append(keys[counts > 0].view(np.int64), 0), np.append(counts[counts > 0], 0)
            every = np.zeros(len(keys), np.int64)
            every[-1] = len(hashes)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts), pa.array(every)], names=["word", "n", "every"])

    by_word = source.mapInArrow(count, "word long, n long, every long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("every").alias("every"))
    row = by_word.agg(F.sum("every"), F.sum("n"), F.count_if(F.col("n") > 0)).first()
    return row[0] or 0, row[1] or 0, row[2]


def language_scores(documents: DataFrame, learn: str | None = None, parts: int | None = None) -> DataFrame:
    """Every document's doc_id with

    * ``n_tokens``: words (split at white space, A-Z in lower case) and one end;
    * ``n_known``: those that occur in the texts learned from;
    * ``train_tokens``: tokens learned from;
    * ``base_score``: log10 probability of the text by single words;
    * ``score``: log10 probability of the text by words in their context.

    Rows where the boolean column ``learn`` is false or null are scored but not learned from (default: learn
    from all). A null text is an empty one and has its end only. Every level of the trie has ``parts`` ranges
    (default: by the size of the corpus)."""
    short_batches(documents.sparkSession)
    source = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                              (F.coalesce(F.col(f"`{learn}`"), F.lit(False)) if learn else F.lit(True)).alias("learn"))
    size, train_tokens, distinct = _corpus_size(source)
    parts = parts or max(8, -(-size // RANGE_TOKENS))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = _range_starts(parts)
        for number, chunk in enumerate(chunks(batches)):
            task = TaskContext.get().partitionId()
            name = (task << 32) + number
            at, hashes = tokens(column(chunk, "text"))
            learned = np.repeat(column(chunk, "learn").to_numpy(zero_copy_only=False).astype(np.int64), np.diff(at))
            rows = []
            for level, ngrams in enumerate(_ngrams(at, hashes)):
                keys, counts = _counted(ngrams, learned)
                own = starts[level * parts:(level + 1) * parts]
                cuts = np.append(np.searchsorted(keys, own), len(keys))
                for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True), level * parts):
                    if a < b:
                        e = EliasFano.of(keys[a:b])
                        rows.append((name, part, e.size, e.first, e.width, e.low, e.high, packed(counts[a:b]), None))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, chunk.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 9))) as out:
                out.write_table(chunk)
            rows.append((name, (task + number) % len(starts), 0, 0, 0, None, None, None, sink.getvalue().to_pybytes()))
            yield pa.RecordBatch.from_pylist([dict(zip(SENT.names, r, strict=True)) for r in rows], SENT)

    def answer(asked: pa.Table) -> pa.Table:
        rows = asked.to_pylist()
        asking = [r for r in rows if r["texts"] is None]
        out = [{n: r.get(n) for n in ANSWER.names} for r in rows if r["texts"] is not None]
        if asking:
            level = asking[0]["part"] // parts
            sent = [EliasFano(r["size"], int(r["first"]), r["width"], r["low"], r["high"]).keys() for r in asking]
            keys, counts = _counted(np.concatenate(sent), np.concatenate([unpacked(r["counts"], r["size"], np.int64) for r in asking]))
            keys, counts = keys[counts > 0], counts[counts > 0]
            trie = TrieRange.of(keys, to_scale(counts) if level else counts, HALF if level else 62)
            out += [{"chunk": r["chunk"], "part": r["part"], "size": r["size"], "texts": None, "found": packed(trie.find(k))}
                    for r, k in zip(asking, sent, strict=True)]
        return pa.Table.from_pylist(out, ANSWER)

    def score(answers: pa.Table) -> pa.Table:
        rows = answers.to_pylist()
        chunk = pa.ipc.open_stream(next(r["texts"] for r in rows if r["texts"] is not None)).read_all()
        found = sorted((r for r in rows if r["texts"] is None), key=lambda r: r["part"])
        counts = [np.concatenate([unpacked(r["found"], r["size"], np.uint8 if level else np.int64) for r in found if r["part"] // parts == level])
                  for level in range(LEVELS)]
        at, hashes = tokens(column(chunk, "text"))
        known, base, chance = _chances(at, hashes, [counts[0], *map(from_scale, counts[1:])], train_tokens + 0.5 * (distinct + 1))
        return pa.table({"doc_id": column(chunk, "doc_id"), "n_tokens": np.diff(at), "n_known": np.add.reduceat(known.astype(np.int64), at[:-1]),
                         "train_tokens": np.full(len(at) - 1, train_tokens), "base_score": np.add.reduceat(np.log10(base), at[:-1]),
                         "score": np.add.reduceat(np.log10(chance), at[:-1])})

    answers = source.mapInArrow(ask, SENT_DDL).groupBy("part").applyInArrow(answer, "chunk long, part int, size long, found binary, texts binary")
    return answers.groupBy("chunk").applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _chances(at: np.ndarray, hashes: np.ndarray, counts: list[np.ndarray], total: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(whether it is known, probability by itself, probability in its context) of every token. ``counts`` has those of the
    distinct n-grams of every level in key order."""
    first = np.zeros(len(hashes), bool)
    first[at[:-1]] = True
    for level, keys in enumerate(_ngrams(at, hashes)):
        own = counts[level][np.unique(keys, return_inverse=True)[1]]
        if level == 0:
            known, base = own > 0, (own + 0.5) / total
            chance = base
        else:  # the first word of a text has no context
            chance = np.where(first, chance, (own + PRIOR * chance) / (context + PRIOR))
        context = np.append(0.0, own)[:len(own)]
    return known, base, chance
