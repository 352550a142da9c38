"""The trie of conversation beginnings: which turns conversations share, and what sharing them saves.

Every conversation becomes a path of turn digests. Paths are cut into shards of
consecutive ones, so most of the trie lies inside one shard, and a task finishes
it there in one pass over its sorted paths. Only nodes on the paths at which the
shards were cut, the skeleton, can have members in several shards: the tasks
know these paths and hand in partial figures, which are then added up.

Memory: a task holds the open path and the finished children of open nodes, at
most one shard; the skeleton has at most one path per shard.
"""

from __future__ import annotations

import bisect
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stallwise.llm.text import stored

SHARD_TURNS = 200_000
TURN_BYTES = 16
ENDS_PER_ROW = 50_000
_SAMPLED_PER_SHARD = 50

_NODE = T.StructType().add("conv_id", "long").add("depth", "long").add("parent_conv_id", "long")
for _name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
    _NODE.add(_name, "long")
_NODE.add("ends_sha256", "string")
#: What a task reports: finished nodes (``skeleton`` is null, ``above`` the skeleton node over it, if any),
#: and parts of skeleton nodes, with the ids of conversations that end there as text.
_REPORT = (T.StructType(list(_NODE)).add("above", "long").add("skeleton", "long").add("shard", "long")
           .add("part", "long").add("ends", "string"))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, path, words): the digests of a conversation's turns one after another, and the words of each turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType)))
    return (rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select(F.col("conv_id").cast("long"), F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.words").alias("words")))


def _shared(a: bytes, b: bytes) -> int:
    """Turns that two paths have in common at their start."""
    low, high = 0, min(len(a), len(b)) // TURN_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle * TURN_BYTES] == b[:middle * TURN_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


class Skeleton:
    """The trie of the paths at which the shards are cut. ``nodes[i][d]`` numbers the depth-d node on the i-th path."""

    def __init__(self, cuts: list[tuple[bytes, int, list[int]]]):
        self.keys = [(path, conv_id) for path, conv_id, _ in cuts]
        self.nodes: list[list[int]] = []
        self.parent, self.depth, self.words = [-1], [0], [0]
        last: list[int] = [0]
        for i, (path, _, words) in enumerate(cuts):
            line = last[:_shared(self.keys[i - 1][0], path) + 1] if i else [0]
            for depth in range(len(line), len(words) + 1):
                self.parent.append(line[-1])
                self.depth.append(depth)
                self.words.append(words[depth - 1])
                line.append(len(self.parent) - 1)
            self.nodes.append(line)
            last = line

    def shard(self, path: bytes, conv_id: int) -> int:
        return bisect.bisect_right(self.keys, (path, conv_id))

    def line(self, shard: int, path: bytes) -> list[int]:
        """Numbers of the skeleton nodes on a path of this shard, from the root down."""
        best = [0]
        for cut in (shard - 1, shard):
            if 0 <= cut < len(self.keys):
                depth = _shared(self.keys[cut][0], path)
                if depth >= len(best):
                    best = self.nodes[cut][:depth + 1]
        return best


class _Node:
    __slots__ = ("least", "convs", "children", "leaves", "saved", "words", "ends", "any_end", "finished")

    def __init__(self, words: int):
        self.least, self.convs, self.children, self.leaves, self.saved, self.words = None, 0, 0, 0, 0, words
        self.ends, self.any_end, self.finished = hashlib.sha256(), False, []

    def add_member(self, conv_id: int, convs: int = 1) -> None:
        self.least = conv_id if self.least is None else min(self.least, conv_id)
        self.convs += convs


def _shard_trie(rows: Iterator[tuple[int, bytes, int, list[int]]], skeleton: Skeleton) -> Iterator[tuple]:
    """Reports of one or more shards whose paths come in order."""
    shard, previous, open_nodes, line = None, b"", [], [0]
    parts: dict[int, list] = {}

    def close(down_to: int) -> Iterator[tuple]:
        """Finish the open nodes deeper than ``down_to`` below the skeleton."""
        while len(open_nodes) > down_to:
            node = open_nodes.pop()
            depth = len(line) + len(open_nodes)
            leaves = node.leaves if node.children else 1
            saved = node.saved + (node.convs - 1) * node.words
            row = (node.least, depth, node.convs, node.children, leaves, saved, node.ends.hexdigest())
            for child in node.finished:
                yield (*child[:2], node.least, *child[2:], None, None, None, None, None)
            if open_nodes:
                above = open_nodes[-1]
                above.finished.append(row)
            else:
                above = part(line[-1])
                yield (*row[:2], None, *row[2:], line[-1], None, None, None, None)
            above.add_member(node.least, node.convs)
            above.children += 1
            above.leaves += leaves
            above.saved += saved

    def part(number: int) -> _Node:
        if number not in parts:
            parts[number] = _Node(0)
            parts[number].ends = []
        return parts[number]

    def report(number: int, node: _Node, at: int) -> tuple:
        return (node.least, None, None, node.convs, node.children, node.leaves, node.saved, None, None, number, shard, at,
                ",".join(map(str, node.ends)))

    numbered = 0
    for at, path, conv_id, words in rows:
        if at != shard:
            yield from close(0)
            for number, node in parts.items():
                yield report(number, node, numbered)
            parts, numbered = {}, 0
            shard, previous, line = at, b"", skeleton.line(at, path)
        elif path != previous:
            now = skeleton.line(at, path)
            common = _shared(previous, path)
            yield from close(max(common - len(line) + 1, 0) if now == line else 0)
            line = now
        previous = path
        for depth in range(len(line) - 1 + len(open_nodes), len(words)):
            open_nodes.append(_Node(words[depth]))
        if open_nodes:
            node = open_nodes[-1]
            node.ends.update(f"{',' if node.any_end else ''}{conv_id}".encode())
            node.any_end = True
        else:
            node = part(line[-1])
            node.ends.append(conv_id)
        node.add_member(conv_id)
        if not open_nodes and len(node.ends) >= ENDS_PER_ROW:
            yield report(line[-1], node, numbered)
            del parts[line[-1]]
            numbered += 1
    yield from close(0)
    for number, node in parts.items():
        yield report(number, node, numbered)


def _records(rows: Iterator[tuple], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _arrow(schema: T.StructType) -> pa.Schema:
    return pa.schema([(f.name, pa.string() if f.dataType == T.StringType() else pa.int64()) for f in schema])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node of the trie of conversation beginnings.

    ``turns`` has conv_id, turn, role and text; turns are ordered by ``turn``, null first, equal ones by a hash
    of their content. ``conversations`` may add ids of conversations without any turn. A null role or text counts
    as empty, rows without conv_id are left out, and without conversations there is no node.

    Returns conv_id (smallest member), depth, parent_conv_id (null at the root), n_convs, n_children, n_leaves,
    saved_tokens (words that need no second reading, in the whole subtree) and ends_sha256 (digest of the ids of
    the conversations that end at the node, ascending, joined by commas)."""
    spark = turns.sparkSession
    paths = stored(_paths(turns, conversations))
    size = paths.agg(F.count("*").alias("n"), F.sum(F.size("words")).alias("turns")).first()
    if not size["n"]:
        return spark.createDataFrame([], _NODE)
    shards = max(-(-(size["turns"] or 0) // shard_turns), 1)
    skeleton = Skeleton(_cuts(paths, size["n"], shards) if shards > 1 else [])
    shared = spark.sparkContext.broadcast(skeleton)
    reports = _arrow(_REPORT)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = [shared.value.shard(p, c) for p, c in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())]
            yield batch.append_column("shard", pa.array(at, pa.int32()))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("shard", "path", "conv_id", "words"))))
        yield from _records(_shard_trie(rows, shared.value), reports)

    placed = paths.mapInArrow(place, T.StructType(list(paths.schema)).add("shard", "integer"))
    found = stored(placed.repartitionById(len(skeleton.keys) + 1, "shard").sortWithinPartitions("shard", "path", "conv_id")
                   .mapInArrow(build, _REPORT))
    top = _skeleton_nodes(found.filter("skeleton is not null"), skeleton)
    above = top.select(F.col("node").alias("above"), F.col("conv_id").alias("above_id"))
    finished = found.filter("skeleton is null").join(F.broadcast(above), "above", "left")
    return (finished.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_id")).select(*_NODE.names)
            .union(top.select(*_NODE.names)))


def _cuts(paths: DataFrame, rows: int, shards: int) -> list[tuple[bytes, int, list[int]]]:
    """The paths at which to cut: every 50th of a sorted sample of 50 paths per shard."""
    sample = stored(paths.sample(min(1.0, _SAMPLED_PER_SHARD * shards / rows), seed=11))
    every = max(sample.count() // shards, 1)
    ranked = sample.selectExpr("*", "row_number() over (order by path, conv_id) as at")
    chosen = ranked.filter(F.col("at") % every == 0).orderBy("at").collect()
    return [(bytes(r["path"]), r["conv_id"], list(r["words"])) for r in chosen]


def _skeleton_nodes(parts: DataFrame, skeleton: Skeleton) -> DataFrame:
    """Finished skeleton nodes from the shards' parts. Their number is bounded by the cut paths, so their sums are
    added up along the trie here; the ids of conversations that end there are hashed in order by one task a node."""
    spark = parts.sparkSession
    sums = {r["skeleton"]: r for r in parts.groupBy("skeleton").agg(
        F.min("conv_id").alias("least"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]).collect()}

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            node, state, some = None, None, False
            for batch in batches:
                for number, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
                    if number != node:
                        if node is not None:
                            yield node, state.hexdigest()
                        node, state, some = number, hashlib.sha256(), False
                    state.update(f"{',' if some else ''}{ends}".encode())
                    some = True
            if node is not None:
                yield node, state.hexdigest()
        yield from _records(rows(), pa.schema([("node", pa.int64()), ("ends_sha256", pa.string())]))

    hashed = (parts.filter("ends <> ''").select(F.col("skeleton").alias("node"), "shard", "part", "ends").repartition("node")
              .sortWithinPartitions("node", "shard", "part").drop("shard", "part").mapInArrow(digest, "node long, ends_sha256 string"))

    count = len(skeleton.parent)
    least, convs, children, leaves, saved = [None] * count, [0] * count, [0] * count, [0] * count, [0] * count
    for node in range(count - 1, -1, -1):  # parents have smaller numbers than their children
        own = sums.get(node)
        if own:
            least[node] = min(x for x in (least[node], own["least"]) if x is not None)
            convs[node] += own["n_convs"]
            children[node] += own["n_children"]
            leaves[node] += own["n_leaves"]
            saved[node] += own["saved_tokens"]
        leaves[node] = leaves[node] if children[node] else 1
        saved[node] += (convs[node] - 1) * skeleton.words[node]
        above = skeleton.parent[node]
        if above >= 0:
            least[above] = least[node] if least[above] is None else min(least[above], least[node])
            convs[above] += convs[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    rows = [(node, least[node], skeleton.depth[node], least[skeleton.parent[node]] if node else None, convs[node], children[node],
             leaves[node], saved[node]) for node in range(count)]
    fields = T.StructType([T.StructField("node", T.LongType()), *_NODE.fields[:-1]])
    none = hashlib.sha256().hexdigest()
    return (spark.createDataFrame(rows, fields).join(hashed, "node", "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(none))))
