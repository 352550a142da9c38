"""Words, shingles and per-batch plumbing shared by the text operators.

Texts arrive as Arrow batches. Their bytes are hashed with whole-array numpy
steps, a megabyte of text at a time, so memory stays bounded however long a
text or a batch is and no Python object is made per word.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stallwise.session import checkpoint_dir

SLICE_BYTES = 1 << 20
BATCH_ROWS = 2000
CHUNK_BYTES, CHUNK_ROWS = 1 << 23, 1 << 15
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values (one to one)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def byte_table(members: bytes) -> np.ndarray:
    """A 256-entry table that is true at the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: ASCII white space; everything else belongs to a word.
SPACES = byte_table(b" \t\n\v\f\r")
#: Everything in ASCII but letters and digits; bytes of other letters belong to a word.
NON_LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))

_EXACT = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow_powers(size: int) -> None:
    global _powers, _inverses
    if len(_powers) < size:
        def chain(factor: int) -> np.ndarray:
            steps = np.full(size, factor & _MASK, np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)
        _powers, _inverses = chain(_BASE), chain(pow(_BASE, -1, 1 << 64))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of whole texts of about ``limit`` bytes:
    (first text, end, UTF-8 bytes of the run, start of every text in them and the end)."""
    if len(texts) == 0:
        return
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def slice_words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACES, fold: bool = True,
                prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """Word hashes of one run of texts: (first word of every text and the end,
    hashes, then for each length in ``prefixes`` the hashes of the words' first
    bytes, 0 for words not longer than that). ``fold`` lower-cases A-Z."""
    inside = ~breaks[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    starts[heads] = inside[heads]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | starts[1:]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    _grow_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _EXACT)[data] * _powers[:len(data)], out=sums[1:])
    before, scale = sums[begin], _inverses[begin]
    out = [np.searchsorted(begin, offsets), mix((sums[end] - before) * scale)]
    for length in prefixes:
        stop = np.minimum(begin + length, len(data))
        out.append(np.where(end - begin > length, mix((sums[stop] - before) * scale + np.uint64(length)), np.uint64(0)))
    return tuple(out)


def words(texts: pa.Array, breaks: np.ndarray = SPACES, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(first word of every text and the end, word hashes) of a whole batch."""
    counts, parts, total = [np.zeros(1, np.int64)], [], 0
    for _, _, data, offsets in slices(texts):
        at, hashes = slice_words(data, offsets, breaks, fold)
        counts.append(at[1:] + total)
        total += len(hashes)
        parts.append(hashes)
    return np.concatenate(counts), np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def shingles(offsets: np.ndarray, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words inside a text; a text of fewer
    words gives its whole sequence as one, a text without words gives none.
    Returns (first shingle of every text and the end, hashes), repeats kept."""
    sizes = np.diff(offsets)
    counts = np.where(sizes >= width, sizes - width + 1, np.minimum(sizes, 1))
    at = np.concatenate([[0], np.cumsum(counts)])
    start = np.repeat(offsets[:-1] - at[:-1], counts) + np.arange(at[-1])
    stop = np.repeat(offsets[1:], counts)
    total = np.zeros(len(start), np.uint64)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    factor = 1
    for k in range(width):
        factor = factor * _BASE & _MASK
        total += np.where(start + k < stop, padded[start + k], np.uint64(0)) * np.uint64(factor)
    return at, mix(total)


def map_texts(df: DataFrame, fields: list[T.StructField], work: Callable[[pa.Array], list], text: str = "text",
              keep: list[str] | None = None) -> DataFrame:
    """Add columns computed from the text column, a batch at a time. ``work``
    takes the batch's texts (null as empty) and returns one array per field.
    ``keep`` names the columns that stay (default: all); one named like a new
    column is replaced."""
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    hidden = "_text_" + uuid.uuid4().hex[:8]
    # the text travels once: as itself when it is kept, else under a name of its own
    again = text in kept
    source = df.select(*[F.col(f"`{c}`") for c in kept], *([] if again else [F.col(f"`{text}`").alias(hidden)]))
    column = text if again else hidden
    schema = T.StructType([df.schema[c] for c in kept] + fields)

    short_batches(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(column)
            made = work(texts.fill_null("") if texts.null_count else texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [x if isinstance(x, pa.Array) else pa.array(x) for x in made],
                names=[*kept, *[f.name for f in fields]])

    return source.mapInArrow(run, schema)


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined to about ``CHUNK_BYTES``, or ``CHUNK_ROWS`` short rows."""
    held, size, rows = [], 0, 0
    for batch in batches:
        held.append(batch)
        size, rows = size + batch.nbytes, rows + len(batch)
        if size >= CHUNK_BYTES or rows >= CHUNK_ROWS:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size, rows = [], 0, 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def column(table: pa.Table, name: str) -> pa.Array:
    found = table.column(name).combine_chunks()
    return pa.concat_arrays(found.chunks) if isinstance(found, pa.ChunkedArray) else found


def packed(values: np.ndarray) -> bytes:
    """Numbers byte by byte, as most have only few bytes that are not 0."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    raw = np.frombuffer(pa.decompress(data, width * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(width, size).T).view(kind)[:, 0]


def short_batches(spark: SparkSession) -> None:
    """Texts can be long: hand a bounded number of rows at once to Python workers, so a batch fits their memory."""
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) not in range(1, BATCH_ROWS + 1):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def stored(df: DataFrame) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it
    back: later steps neither compute it again nor depend on the executors that
    made it. The files stay there until that folder is cleared."""
    spark = SparkSession.getActiveSession() or df.sparkSession
    path = f"{checkpoint_dir(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled documents, chosen by a hash of
    doc_id, so the choice is even and the same on every run. Labels or ids that
    are null are left out; of several labels of one document the largest counts."""
    known = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    chosen = (known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def sorted_columns(rows: DataFrame, by: list[str], *names: str) -> list[list]:
    """The named columns of a few rows, sorted on the driver. Binary values are views of what arrived, not copies."""
    table = rows.toArrow()
    order = pc.sort_indices(table, sort_keys=[(c, "ascending") for c in by]).to_pylist()
    columns = [[value for chunk in table.column(name).chunks for value in chunk] for name in names]
    return [[c[i].as_buffer() if isinstance(c[i], pa.BinaryScalar) else c[i].as_py() for i in order] for c in columns]


def held_out(column: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold kept back from learning: the CRC-32 of the id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % folds == fold, F.lit(False))


def broadcast_if_small(df: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """Mark a stored table of a few short columns for broadcast when it is
    counted to have at most ``rows`` rows; a larger one joins by a shuffle."""
    return F.broadcast(df) if df.count() <= rows else df
