"""Collocations: phrases whose words occur together more often than apart.

A phrase is a run of words without punctuation between them. Every run gets a
fingerprint from prefix sums of a polynomial over its word hashes, so a run of
any length costs two look-ups.

Tasks count fingerprints and a shuffle adds the counts; longer runs are counted
only where their shorter runs are frequent, which a bit table of bounded size
marks. Each count names a part of the texts (one of 256) in which the run occurs.
A last pass looks for frequent runs in that part alone, so that few tasks send an
occurrence of the same phrase, and these are read back from the texts. A full bit
table lets more runs through and changes no result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.llm.text import byte_table, mix, short_batches, slices, stored
from stallwise.operators.ranking import top_n_per_group

MAX_WORDS = 4
FILTER_BITS = 27
#: A task hands on its counts when it holds so many, in batches of BATCH_ROWS.
PENDING_ROWS = 3_000_000
BATCH_ROWS = 50_000

_PIECE_ENDS = byte_table(b".,;:!?\n\v\f\r")
_BREAKS = _PIECE_ENDS | byte_table(b" \t")
#: ``check`` has bits of the second fingerprint and, in the last three, the number of words.
_COUNTS = "fingerprint long, check int, n long, part int"
_OCCURRENCES = "fingerprint long, check int, text_key long, begin int, size int"


class RunHashes:
    """Hashes of runs of a sequence, modulo 2^64, from prefix sums of a polynomial in an odd base."""

    def __init__(self, base: int):
        self.base = base
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _chain(self, factor: int, size: int) -> np.ndarray:
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    def __call__(self, values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        if len(self.powers) <= len(values):
            self.powers = self._chain(self.base, len(values) + 1)
            self.inverses = self._chain(pow(self.base, -1, 1 << 64), len(values) + 1)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[:len(values)], out=sums[1:])
        return mix((sums[end] - sums[begin]) * self.inverses[begin])


def _letters(seed: int) -> np.ndarray:
    """A random value per byte; A-Z have those of a-z."""
    values = mix(np.arange(seed, seed + 256, dtype=np.uint64))
    values[65:91] = values[97:123]
    return values


#: Two independent fingerprints: phrases that share the first are told apart by the second.
_HASHES = ((RunHashes(0x9E3779B97F4A7C15), _letters(1)), (RunHashes(0xC2B2AE3D27D4EB4F), _letters(1001)))


class Words:
    """The words of one run of texts: where they lie, and which follow one another without punctuation between."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        inside = ~_BREAKS[data]
        heads = offsets[:-1][offsets[:-1] < len(data)]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        starts[heads] = inside[heads]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | starts[1:]
        self.begin, self.end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.text = np.searchsorted(offsets, self.begin, "right") - 1
        pieces = np.cumsum(_PIECE_ENDS[data])
        self.piece = pieces[self.begin] + self.text
        self.seed = languages[self.text]
        self.hashes = [runs(letters[data], self.begin, self.end) for runs, letters in _HASHES]

    def runs(self, words: int) -> np.ndarray:
        """First words of all runs of so many words; every word has a run of none."""
        words = max(words, 1)
        last = len(self.begin) - words + 1
        return np.flatnonzero(self.piece[:max(last, 0)] == self.piece[words - 1:])

    def prints(self, at: np.ndarray, words: int, which: int = 0) -> np.ndarray:
        """Fingerprints of the runs that start at the given words; equal phrases of two languages differ.
        All runs of no words in a language have the same."""
        if not words:
            return self.seed[at]
        return mix(_HASHES[which][0](self.hashes[which], at, at + words) ^ self.seed[at])

    def checks(self, at: np.ndarray, words: int) -> np.ndarray:
        """What tells runs apart that share the fingerprint."""
        return (self.prints(at, words, 1) >> np.uint64(35) << np.uint64(3) | np.uint64(words)).astype(np.uint32).view(np.int32)


def _merged(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Rows of equal fingerprints as one: counts (column 0) added, of the others the values of one row."""
    columns = [np.concatenate(c) for c in zip(*parts)]
    order = np.argsort(columns[1])
    prints, checks = columns[1][order], columns[2][order]
    first = np.flatnonzero(np.concatenate([[True], (prints[1:] != prints[:-1]) | (checks[1:] != checks[:-1])]))
    return [np.add.reduceat(columns[0][order], first), *[c[order[first]] for c in columns[1:]]]


def _batches(schema: str, columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Columns in the order of ``schema`` as batches of bounded size."""
    names, kinds = zip(*(c.split() for c in schema.split(", ")))
    for at in range(0, len(columns[0]), BATCH_ROWS):
        some = [c[at:at + BATCH_ROWS].astype(np.int64 if kind == "long" else np.int32, copy=False) for c, kind in zip(columns, kinds)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in some], names=names)


def _in_part(prints: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Fingerprints of runs in one part of the texts: both ends of the number change with the part."""
    part = part.astype(np.uint64)
    return prints ^ part ^ part << np.uint64(56)


class Seeds:
    """A random number per language, so that equal phrases of two languages differ."""

    def __init__(self):
        self.numbers: dict[str, int] = {}
        self.values = np.zeros(0, np.uint64)

    def codes(self, languages: list[str]) -> np.ndarray:
        for lang in set(languages) - self.numbers.keys():
            self.numbers[lang] = len(self.numbers)
            seed = int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")
            self.values = np.append(self.values, np.uint64(seed))
        return np.array([self.numbers[lang] for lang in languages], np.int64)


class BitTable:
    """Marks of fingerprints, shared with all tasks: for each two bits of a table, at the places that its first and its last bits name."""

    def __init__(self, prints: DataFrame):
        prints = prints.toDF("print")
        self.bits = min(max(math.ceil(math.log2(32 * max(prints.count(), 1))), 12), FILTER_BITS)
        places = F.explode(F.array(F.shiftrightunsigned("print", 64 - self.bits), F.col("print").bitwiseAND((1 << self.bits) - 1)))
        cells = (prints.select(places.alias("place")).groupBy(F.shiftright("place", 6).alias("cell"))
                 .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("marks")).toArrow())
        table = np.zeros(1 << (self.bits - 6), np.uint64)
        table[cells["cell"].to_numpy()] = cells["marks"].to_numpy().astype(np.int64, copy=False).view(np.uint64)
        self.table = prints.sparkSession.sparkContext.broadcast(table)

    def holds(self, prints: np.ndarray) -> np.ndarray:
        table = self.table.value
        first = prints >> np.uint64(64 - self.bits)
        last = prints & np.uint64((1 << self.bits) - 1)
        return (table[first >> np.uint64(6)] >> (first & np.uint64(63)) & table[last >> np.uint64(6)] >> (last & np.uint64(63))
                & np.uint64(1)) == 1


def _frequent_runs(documents: DataFrame, min_count: int, lengths: tuple[int, ...], shorter: BitTable | None = None) -> DataFrame:
    """The runs of the given lengths that occur at least ``min_count`` times, how often, and a part of the texts that has them.
    ``shorter`` holds the frequent runs one word shorter than the shortest asked for; runs with others inside are passed over.
    Runs of no words count all words of a language and always stay."""
    inner = min(lengths) - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, parts, pending = Seeds(), [], 0

        def rows(merged: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            n, prints, checks, part = merged
            return _batches(_COUNTS, [prints.view(np.int64), checks, n, part])

        for batch in batches:
            code = seeds.codes(batch.column("lang").to_pylist())
            own = batch.column("text_key").to_numpy(zero_copy_only=False).astype(np.uint8)
            for first, end, data, offsets in slices(batch.column("text")):
                found = Words(data, offsets, seeds.values[code[first:end]])
                if shorter is not None:
                    at = found.runs(inner)
                    frequent = np.zeros(len(found.begin), bool)
                    frequent[at] = shorter.holds(found.prints(at, inner))
                for words in lengths:
                    at = found.runs(words)
                    for step in range(words - inner + 1 if shorter is not None else 0):
                        at = at[frequent[at + step]]
                    if len(at):
                        parts.append(_merged([[np.ones(len(at), np.int64), found.prints(at, words), found.checks(at, words),
                                               own[first:end][found.text[at]]]]))
                        pending += len(parts[-1][0])
                if pending > PENDING_ROWS:
                    parts = [_merged(parts)]
                    pending = len(parts[0][0])
                    if pending > PENDING_ROWS // 2:
                        yield from rows(parts[0])
                        parts, pending = [], 0
        if parts:
            yield from rows(_merged(parts))

    return stored(documents.mapInArrow(count, _COUNTS).groupBy("fingerprint", "check").agg(F.sum("n").alias("n"), F.min("part").alias("part"))
                  .filter((F.col("n") >= min_count) | (F.col("check").bitwiseAND(7) == 0)))


def _occurrences(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """Where ``runs`` occur in the part of the texts that each names: at least one place of each, at most one from a task,
    and those of some other runs."""
    part = F.col("part").cast("long")
    frequent = BitTable(runs.select("fingerprint"))
    placed = BitTable(runs.select(F.col("fingerprint").bitwiseXOR(part).bitwiseXOR(F.shiftleft(part, 56))))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, parts, pending = Seeds(), [], 0

        def rows(merged: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            return _batches(_OCCURRENCES, [merged[1].view(np.int64), *merged[2:]])

        for batch in batches:
            code = seeds.codes(batch.column("lang").to_pylist())
            keys = batch.column("text_key").to_numpy(zero_copy_only=False)
            for first, end, data, offsets in slices(batch.column("text")):
                found = Words(data, offsets, seeds.values[code[first:end]])
                own = keys[first:end]
                for words in range(MAX_WORDS + 1):
                    at = found.runs(words)
                    prints = found.prints(at, words)
                    hit = placed.holds(_in_part(prints, own.astype(np.uint8)[found.text[at]]))
                    at, prints = at[hit], prints[hit]
                    hit = frequent.holds(prints)
                    at, prints = at[hit], prints[hit]
                    if len(at):
                        text, begin = found.text[at], found.begin[at]
                        parts.append(_merged([[np.ones(len(at), np.int8), prints, found.checks(at, words), own[text], begin - offsets[text],
                                               found.end[at + max(words, 1) - 1] - begin]]))
                        pending += len(parts[-1][0])
                if pending > PENDING_ROWS // 4:
                    yield from rows(_merged(parts))
                    parts, pending = [], 0
        if parts:
            yield from rows(_merged(parts))

    return documents.mapInArrow(find, _OCCURRENCES)


def _read_back(counts: DataFrame, documents: DataFrame) -> DataFrame:
    """(lang, phrase, words, n): the phrases that the pointers of ``counts`` show, words joined by one space."""
    wanted = counts.select("text_key").distinct()
    texts = documents.join(wanted, "text_key", "left_semi").groupBy("text_key").agg(F.first("text").alias("text"), F.first("lang").alias("lang"))
    letters = "abcdefghijklmnopqrstuvwxyz"
    raw = F.expr("cast(substring(cast(text as binary), begin + 1, size) as string)")
    phrase = F.translate(F.regexp_replace(raw, "[ \t]+", " "), letters.upper(), letters)
    return counts.join(texts, "text_key").select("lang", F.when(F.col("words") > 0, phrase).otherwise("").alias("phrase"), "words", "n")


def frequent_phrases(documents: DataFrame, min_count: int = 30, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, phrase, words, n) of every phrase of two to four words that occurs at least ``min_count``
    times in the texts of its language, overlaps included, of the single words that do, and of the empty
    phrase, which counts all words of the language. Letters A-Z count as a-z. Null texts count as empty, null languages as ``und``."""
    short_batches(documents.sparkSession)
    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    source = documents.select(whole.alias("text"), F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"),
                              F.xxhash64(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")), whole).alias("text_key"))
    words = _frequent_runs(source, min_count, (0, 1))
    pairs = _frequent_runs(source, min_count, (2,), BitTable(words.select("fingerprint")))
    longer = _frequent_runs(source, min_count, (3, 4), BitTable(pairs.select("fingerprint")))
    runs = words.union(pairs).union(longer)
    # the columns of an occurrence are those of one row: every "first" takes the same one
    places = _occurrences(source, runs).groupBy("fingerprint", "check").agg(*[F.first(c).alias(c) for c in ("text_key", "begin", "size")])
    counts = stored(runs.join(places, ["fingerprint", "check"]).withColumn("words", F.col("check").bitwiseAND(7)))
    return _read_back(counts, source)


def collocations(documents: DataFrame, min_count: int = 30, top: int = 2000, covered: int = 80,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to four words of every language whose parts are seldom apart.

    A phrase that occurs ``a`` times is cut in two where that hurts least: with ``l`` and ``r``
    occurrences of the parts, the cut scores floor(2000000 * a / (l + r)), and the lowest counts (of equal
    ones the first). A phrase inside a longer frequent one that makes up at least ``covered`` per cent of its
    occurrences is left out. Returns lang, rank, phrase, a, l, r, n (words of the language) and score;
    ties go to the higher ``a``, then to the phrase in byte order. Without texts there are no rows."""
    phrases = stored(frequent_phrases(documents, min_count, text, lang))
    known = phrases.filter("words > 0").select("lang", "phrase", "n")
    candidates = phrases.filter("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))

    inner = (candidates.filter("words > 2")
             .withColumn("size", F.explode(F.expr("sequence(2, words - 1)")))
             .withColumn("start", F.explode(F.expr("sequence(1, words - size + 1)")))
             .groupBy("lang", F.expr("array_join(slice(w, start, size), ' ')").alias("phrase")).agg(F.max("a").alias("longer")))
    kept = (candidates.join(inner, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered)))

    cuts = (kept.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
            .select("lang", "phrase", "a", "k", F.expr("array_join(slice(w, 1, k), ' ')").alias("head"),
                    F.expr("array_join(slice(w, k + 1, words), ' ')").alias("tail")))
    scored = (cuts.join(known.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
              .join(known.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
              # the product can pass 64 bits
              .withColumn("score", F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r)")))
    lowest = (scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    best = top_n_per_group(lowest, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    totals = phrases.filter("words = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
