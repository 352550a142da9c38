"""Exact near-duplicate join of documents by Jaccard similarity of word shingles.

At threshold 0.75 a set of shingles that is similar to another one has at least
three quarters of its own in common with it. So the work goes in three steps:

* The shingle hashes of all texts meet in ranges, which tell every text the ones
  that other texts have as well. Most texts have too few of them and are done.
* Of what a set shares, it may lack only so many in a similar set. Any one more
  than that holds a common one: the pigeonhole principle. Sets that meet on one
  of those, directly or through others, form a family; all take their rarest
  hashes, so a passage that many documents quote does not bring them together.
* Sets are compared inside their family. Hashes toggle bits of a parity sketch;
  the XOR of two sketches has a bit only where the sets differ, so its number of
  bits (the Hamming distance) drops most pairs before their hashes are compared.
  Sets that are already connected are not compared again. A large family is cut
  into blocks, and every two blocks are compared in a task of their own.

Equal sets count as one from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stallwise.llm.components import connected_components
from stallwise.llm.text import broadcast_if_small, chunks, column, mix, packed, shingles, short_batches, stored, unpacked, words

RANGE_BYTES = 1 << 24  # text of the corpus for each range of hashes
BLOCK_HASHES = 1 << 20  # hashes of a family that are compared in one task
HASH_BITS = 48  # of a shingle's hash; the bits above them say how many texts have it

SENT = pa.schema([("chunk", pa.int64()), ("part", pa.int32()), ("size", pa.int64()), ("hashes", pa.binary()), ("owners", pa.binary()),
                  ("texts", pa.binary())])
SENT_DDL = "chunk long, part int, size long, hashes binary, owners binary, texts binary"


def set_id(found: np.ndarray) -> int:
    """A 64-bit name of a set of hashes."""
    both = np.array([found.sum(dtype=np.uint64), np.bitwise_xor.reduce(found)], np.uint64)
    return int((mix(both) * np.array([1, 3], np.uint64)).sum(dtype=np.uint64).astype(np.int64))


def parity_sketches(owners: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` sets the parity of its hashes per position: a row of 64-bit numbers, about two bits a hash."""
    width = 1 << max(6, int(2 * len(hashes) // max(size, 1)).bit_length())
    parity = np.bincount(owners * width + (hashes & (width - 1)), minlength=size * width) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.uint64).reshape(size, -1)


def _shared_by_several(sent: pa.Table) -> pa.Table:
    """Of the hashes of one range those that several texts have, with the logarithm of how many above them."""
    rows = sent.to_pylist()
    out = [r for r in rows if r["texts"] is not None]
    asking = [(r, np.cumsum(unpacked(r["hashes"], r["size"], np.uint64))) for r in rows if r["texts"] is None]
    if asking:
        found = np.sort(np.concatenate([hashes for _, hashes in asking]))
        heads = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
        texts = np.diff(np.append(heads, len(found)))
        shared, texts = found[heads[texts > 1]], texts[texts > 1]
        ranked = np.log2(texts).astype(np.uint64) << np.uint64(HASH_BITS) | shared
        for r, hashes in asking if len(shared) else []:
            place = np.minimum(np.searchsorted(shared, hashes), len(shared) - 1)
            known = shared[place] == hashes
            if known.any():
                owners = unpacked(r["owners"], r["size"], np.uint16)[known]
                out.append(r | {"size": len(owners), "hashes": packed(ranked[place[known]]), "owners": packed(owners)})
    return pa.Table.from_pylist(out, SENT)


def shingle_sets(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, set_id (null for an empty set) and shared: the hashes that other texts have too, rarest first;
    null where they are too few for a similar set, or where an equal text stands for this one."""
    short_batches(documents.sparkSession)
    source = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = max(8, -(-(source.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = np.array([(k << HASH_BITS) // parts for k in range(parts)], np.uint64)
        for number, chunk in enumerate(chunks(batches)):
            task = TaskContext.get().partitionId()
            name = (task << 32) + number
            at, hashes = shingles(*words(column(chunk, "text")), width)
            sets = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            ids = np.array([set_id(s) for s in sets], np.int64)
            first = np.unique(ids, return_index=True)[1]
            kept = np.concatenate([np.zeros(0, np.uint64), *[sets[i] for i in first]])
            owners = np.repeat(first.astype(np.uint64), np.array([len(sets[i]) for i in first], np.int64))
            low = np.uint64(64 - HASH_BITS)
            both = np.sort(kept >> low << low | owners)
            kept, owners = both >> low, both.astype(np.uint16)
            cuts = np.append(np.searchsorted(kept, starts), len(kept))
            rows = [(name, part, b - a, packed(np.diff(kept[a:b], prepend=np.uint64(0))), packed(owners[a:b]), None)
                    for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
            sizes = np.array([len(s) for s in sets], np.int64)
            table = pa.table({"doc_id": chunk.column("doc_id"), "n_shingles": sizes, "set_id": pa.array(ids, mask=sizes == 0)})
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as out:
                out.write_table(table)
            rows.append((name, (task + number) % parts, 0, None, None, sink.getvalue().to_pybytes()))
            yield pa.RecordBatch.from_pylist([dict(zip(SENT.names, r, strict=True)) for r in rows], SENT)

    def gather(answers: pa.Table) -> pa.Table:
        rows = answers.to_pylist()
        table = pa.ipc.open_stream(next(r["texts"] for r in rows if r["texts"] is not None)).read_all()
        found = [r for r in rows if r["texts"] is None]
        hashes = np.concatenate([np.zeros(0, np.uint64), *[unpacked(r["hashes"], r["size"], np.uint64) for r in found]])
        owners = np.concatenate([np.zeros(0, np.uint16), *[unpacked(r["owners"], r["size"], np.uint16) for r in found]])
        sizes = table.column("n_shingles").to_numpy()
        counts = np.bincount(owners, minlength=len(sizes))
        enough = (counts > 0) & (100 * counts >= percent * sizes)
        hashes, owners = hashes[enough[owners]], owners[enough[owners]]
        hashes = hashes[np.lexsort((hashes, owners))].view(np.int64)
        at = np.append(0, np.cumsum(np.where(enough, counts, 0))).astype(np.int32)
        return table.append_column("shared", pa.ListArray.from_arrays(pa.array(at), pa.array(hashes), mask=pa.array(~enough)))

    schema = T.StructType([documents.schema["doc_id"], T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.LongType()),
                           T.StructField("shared", T.ArrayType(T.LongType()))])
    return (source.mapInArrow(send, SENT_DDL).groupBy("part").applyInArrow(_shared_by_several, SENT_DDL)
            .groupBy("chunk").applyInArrow(gather, schema))


def _families(sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the sets that meet on one of their rarest shared hashes, directly or through others."""
    # of the n hashes of a set, a similar one has at least n * percent / 100
    enough = f"size(shared) - ceil(n * {percent} / 100) + 1"
    members = sets.select("set_id", F.explode(F.expr(f"slice(shared, 1, cast({enough} as int))")).alias("hash"))
    first = members.groupBy("hash").agg(F.min("set_id").alias("a"), F.max("set_id").alias("last")).filter("a < last")
    return connected_components(members.join(first, "hash").select("a", F.col("set_id").alias("b")))


def similar_sets(ids: np.ndarray, n: np.ndarray, side: np.ndarray, at: np.ndarray, hashes: np.ndarray,
                 percent: int) -> tuple[list[int], list[int]]:
    """Links (a, b) that connect all sets of which a pair, or a chain of pairs, is similar enough. ``n`` are the sizes of the
    sets, ``hashes`` from ``at[i]`` to ``at[i + 1]`` those that set i shares. With two sides, pairs have one set of each."""
    size, counts = len(ids), np.diff(at)
    owners = np.repeat(np.arange(size), counts)
    sketches = parity_sketches(owners, hashes, size)
    known, places = np.unique(hashes, return_inverse=True)
    rarest = np.arange(len(hashes)) - at[owners] <= (counts - -(-n * percent // 100))[owners]
    order = np.flatnonzero(rarest)[np.argsort(places[rarest], kind="stable")]
    holders, begin = owners[order], np.searchsorted(places[order], np.arange(len(known) + 1))
    group, two_sides = np.arange(size), side.min() < side.max()
    own, links = np.zeros(len(known), bool), ([], [])
    for i in range(size - 1):
        mine = places[at[i]:at[i + 1]]
        met = np.zeros(size, bool)
        for k in mine[rarest[at[i]:at[i + 1]]]:
            met[holders[begin[k]:begin[k + 1]]] = True
        met[:i + 1] = False
        others = np.flatnonzero(met & (group != group[i]) & (side != side[i] if two_sides else True))
        apart = np.bitwise_count(sketches[others] ^ sketches[i]).sum(1, dtype=np.int64) + (n - counts)[others] + n[i] - counts[i]
        # I >= percent * U / 100 leaves (100 - percent) * (n_a + n_b) / (100 + percent) elements to differ at most
        others = others[(100 + percent) * apart <= (100 - percent) * (n[others] + n[i])]
        if not len(others):
            continue
        own[mine] = True
        ends = np.cumsum(counts[others])
        common = own[places[np.arange(ends[-1]) + np.repeat(at[others] - ends + counts[others], counts[others])]]
        common = np.add.reduceat(common.astype(np.int64), ends - counts[others])
        own[mine] = False
        others = others[100 * common >= percent * (n[others] + n[i] - common)]
        others = others[np.unique(group[others], return_index=True)[1]]
        group[np.isin(group, group[others])] = group[i]
        links[0].extend([ids[i]] * len(others))
        links[1].extend(ids[others])
    return links


def _links(sets: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """(a, b): similar sets that connect each group of near duplicates."""
    def compare(sets: pa.Table) -> pa.Table:
        shared = column(sets, "shared")
        ids, n, side = (sets.column(c).to_numpy() for c in ("set_id", "n", "block"))
        at = np.append(0, np.cumsum(shared.value_lengths().to_numpy())).astype(np.int64)
        a, b = similar_sets(ids, n, side, at, shared.flatten().to_numpy(), percent)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    members = stored(sets.join(families, F.col("set_id") == F.col("node")).drop("node"))
    blocks = members.groupBy("component").agg(F.ceil(F.sum(F.size("shared")) / BLOCK_HASHES).alias("blocks"))
    placed = (members.join(blocks, "component").withColumn("block", F.expr("pmod(xxhash64(set_id), blocks)"))
              .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))))
    return (placed.select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                          "block", "set_id", "n", "shared")
            .groupBy("component", "low", "high").applyInArrow(compare, "a long, b long"))


def near_duplicate_groups(documents: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100, directly or through others.

    Returns per row: doc_id, n_shingles, component_id (the smallest doc_id of
    its group; its own when it has no partner). A text of fewer words is one
    shingle; a text without words, or null, has none and no partner. A row
    without doc_id belongs to its group but does not name it."""
    rows = stored(shingle_sets(documents, width, percent))
    sets = stored(rows.filter("set_id is not null").groupBy("set_id")
                  .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("shared", ignorenulls=True).alias("shared"))
                  .filter("doc_id is not null"))
    alike = sets.filter("shared is not null").select("set_id", "n", "shared")
    groups = connected_components(_links(alike, _families(alike, percent), percent))

    names = sets.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    smallest = names.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = names.join(smallest, "component").select("set_id", "component_id")
    return (rows.select("doc_id", "n_shingles", "set_id").join(names, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each_group(documents: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """The documents without those that repeat another one: of every group of
    near duplicates the one with the smallest doc_id stays. Texts without words
    and rows without doc_id stay."""
    groups = near_duplicate_groups(documents, percent, width)
    repeats = stored(groups.filter("doc_id <> component_id").select("doc_id").distinct())
    return documents.join(broadcast_if_small(repeats), "doc_id", "left_anti").select(*documents.columns)
