"""Inverted index of the pairs that documents hold, and sums that travel back along it.

A pair is two numbers, such as neighbouring tokens.  Each task turns its
documents into chunks and keeps for each pair a compressed bitmap of the chunk's
documents that hold it: a sorted list of numbers where few do, plain bits where
many do.  Further bitmaps, the multiplicity planes, hold the binary digits of how
often beyond once a document holds the pair.

Values given to pairs later reach the documents along the same bitmaps.  A pair
has few bitmaps in a chunk, so one that stands in every text makes no task large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: a chunk ends at so many pairs or documents; its document numbers fit 16 bits
CHUNK_PAIRS, CHUNK_DOCS = 4_000_000, 2**15
#: characters that are described at a time, more if one text is longer
BATCH_CHARS = 2_000_000
#: rows of one chunk that are worth summing before they are shuffled
COMBINED_ROWS = 1_000
#: plane of the bitmaps of all documents that hold a pair
PRESENT = -1

_INDEX = "chunk long, a int, b int, plane int, n int, dense boolean, docs binary, doc int"
_NAMES = [c.split()[0] for c in _INDEX.split(", ")]

#: texts to what is known of each (column to values), and every pair: number of its text, first and second number
Describe = Callable[[list[str | None]], tuple[dict[str, list], np.ndarray, np.ndarray, np.ndarray]]


def _bitmaps(chunk: int, plane: int, pairs: np.ndarray, docs: np.ndarray, n_docs: int, n_second: int) -> Iterator[pa.RecordBatch]:
    """One row for each pair with its documents; ``pairs`` is sorted, and so are the documents of each."""
    starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])) if len(pairs) else np.zeros(0, dtype=np.int64)
    sizes = np.diff(np.append(starts, len(pairs)))
    width = -(-n_docs // 8)
    dense = 2 * sizes >= width
    for packed in (False, True):
        chosen = np.flatnonzero(dense == packed)
        if packed:
            data = []
            for part in np.array_split(chosen, len(chosen) * width // 4_000_000 + 1):
                bits = np.zeros((len(part), width * 8), dtype=bool)
                inside = np.repeat(np.arange(len(part)), sizes[part])
                own = np.concatenate([np.arange(starts[p], starts[p] + sizes[p]) for p in part]) if len(part) else []
                bits[inside, docs[np.asarray(own, dtype=np.int64)]] = True
                data.append(np.packbits(bits, axis=1).ravel())
            data, offsets = np.concatenate(data), np.arange(len(chosen) + 1) * width
        else:
            data, offsets = docs[np.repeat(~dense, sizes)].astype("<u2"), np.append(0, np.cumsum(sizes[chosen])) * 2
        maps = pa.Array.from_buffers(pa.binary(), len(chosen), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data.tobytes())])
        n, keys = len(chosen), pairs[starts[chosen]]
        columns = [
            np.full(n, chunk), (keys // n_second).astype(np.int32), (keys % n_second).astype(np.int32), np.full(n, plane, dtype=np.int32),
            sizes[chosen].astype(np.int32), np.full(n, packed), maps, pa.nulls(n, pa.int32()),
        ]
        rows = pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], _NAMES)
        yield from (rows.slice(at, 100_000) for at in range(0, n, 100_000))


def _some(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Rows without their text, and the texts, a bounded number of characters at a time."""
    for batch in batches:
        texts, rows, start, size = batch["text"].to_pylist(), batch.drop_columns("text"), 0, 0
        for at, text in enumerate(texts):
            size += len(text or "")
            if size >= BATCH_CHARS or at - start + 1 >= CHUNK_DOCS or at + 1 == len(texts):
                yield rows.slice(start, at + 1 - start), texts[start : at + 1]
                start, size = at + 1, 0


def index_pairs(docs: DataFrame, describe: Describe, described: dict[str, pa.DataType], n_second: int) -> DataFrame:
    """The index (``about`` is null), and one row about each document.

    ``about`` has the columns of ``docs`` besides ``text``, and those of
    ``described``, which ``describe`` gives.  Second numbers are below ``n_second``.
    Store the result before using it, as other runs may form other chunks.
    """
    carried = docs.drop("text")
    kind = pa.struct([*carried.limit(0).toArrow().schema, *[pa.field(*f) for f in described.items()]])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        keys, n_docs, n_pairs = [], 0, 0

        def flush() -> Iterator[pa.RecordBatch]:
            pairs = np.sort(np.concatenate(keys))
            first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])) if len(pairs) else np.zeros(0, dtype=np.int64)
            more = np.diff(np.append(first, len(pairs))) - 1
            held, holders = np.divmod(pairs[first], CHUNK_DOCS)
            digits = [(plane, (more >> plane & 1).astype(bool)) for plane in range(int(more.max(initial=0)).bit_length())]
            for plane, chosen in [(PRESENT, slice(None)), *digits]:
                for rows in _bitmaps((task << 32) + number, plane, held[chosen], holders[chosen], n_docs, n_second):
                    yield rows.append_column("about", pa.nulls(len(rows), kind))

        for rows, texts in _some(batches):
            if n_docs + len(rows) > CHUNK_DOCS or n_pairs >= CHUNK_PAIRS:
                yield from flush()
                keys, n_docs, n_pairs, number = [], 0, 0, number + 1
            about, text, a, b = describe(texts)
            keys.append((a * n_second + b) * CHUNK_DOCS + text + n_docs)
            values = [pa.array(about[name], of) for name, of in described.items()]
            told = pa.StructArray.from_arrays([*rows.columns, *values], fields=list(kind))
            n = len(texts)
            blank = [pa.nulls(n, t) for t in (pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.binary())]
            numbers = pa.array(np.arange(n_docs, n_docs + n, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(n, (task << 32) + number)), *blank, numbers, told], [*_NAMES, "about"])
            n_docs, n_pairs = n_docs + n, n_pairs + len(text)
        if n_docs:
            yield from flush()

    sql = {pa.int64(): "bigint", pa.float64(): "double", pa.string(): "string"}
    fields = [f"`{f.name}`:{f.dataType.simpleString()}" for f in carried.schema] + [f"{n}:{sql[t]}" for n, t in described.items()]
    return docs.select(*carried.columns, "text").mapInArrow(index, f"{_INDEX}, about struct<{','.join(fields)}>")


def weight() -> Column:
    """How many of a document's occurrences a bitmap stands for: one, and the digits of those beyond it."""
    return F.when(F.col("plane") == PRESENT, 1).otherwise(F.pow(F.lit(2), "plane")).cast("long")


def _added(sums: np.ndarray, rows: pa.RecordBatch, values: list[str]) -> np.ndarray:
    """``sums`` and the values of a chunk's bitmaps, for each of the documents they name."""
    for dense in (False, True):
        some = rows.filter(pc.equal(rows["dense"], dense))
        if not len(some):
            continue
        added = np.stack([some[v].to_numpy(zero_copy_only=False) for v in values])
        data = b"".join(some["docs"].to_pylist())
        if dense:
            width = len(data) // len(some)
            room = max(width * 8, sums.shape[1])
            sums = np.pad(sums, ((0, 0), (0, room - sums.shape[1])))
            for at in range(0, len(some), 500):
                maps = np.frombuffer(data[at * width : (at + 500) * width], dtype=np.uint8).reshape(-1, width)
                sums[:, : width * 8] += added[:, at : at + 500] @ np.unpackbits(maps, axis=1).astype(float)
        else:
            docs, sizes = np.frombuffer(data, dtype="<u2"), some["n"].to_numpy()
            room = max(int(docs.max()) + 1, sums.shape[1])
            sums = np.pad(sums, ((0, 0), (0, room - sums.shape[1])))
            sums += np.stack([np.bincount(docs, np.repeat(value, sizes), minlength=room) for value in added])
    return sums


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
    """Start and end of each run of rows of one chunk."""
    chunks = batch["chunk"].to_numpy()
    borders = np.flatnonzero(np.concatenate(([True], chunks[1:] != chunks[:-1], [True]))) if len(chunks) else []
    return zip(map(int, borders[:-1]), map(int, borders[1:]))


def sum_back(index: DataFrame, valued: DataFrame, values: list[str]) -> DataFrame:
    """What is known of each document, and the sum of each of ``values`` (doubles) over the bitmaps that name it.

    ``valued`` has rows of the index with their values.
    """
    about = index.schema["about"].dataType

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # where a join has left a chunk's bitmaps together, they are summed before they travel
        for batch in batches:
            apart = np.ones(len(batch), dtype=bool)
            for start, end in _runs(batch):
                if end - start < COMBINED_ROWS:
                    continue
                apart[start:end] = False
                sums = _added(np.zeros((len(values), 0)), batch.slice(start, end - start), values).tobytes()
                blank = [pa.nulls(1, t) for t in (pa.int32(), pa.bool_(), pa.binary(), *[pa.float64()] * len(values))]
                yield pa.RecordBatch.from_arrays([batch["chunk"].slice(start, 1), *blank, pa.array([sums], pa.binary())], names)
            rows = batch.filter(pa.array(apart))
            yield pa.RecordBatch.from_arrays([*rows.select(names[:-1]).columns, pa.nulls(len(rows), pa.binary())], names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, told, sums = None, [], np.zeros((len(values), 0))

        def done() -> pa.RecordBatch:
            known = pa.concat_arrays(told)
            whole = np.pad(sums, ((0, 0), (0, max(len(known) - sums.shape[1], 0))))[:, : len(known)]
            return pa.RecordBatch.from_arrays([*known.flatten(), *[pa.array(s) for s in whole]], [*about.names, *values])

        for batch in batches:
            for start, end in _runs(batch):
                chunk, rows = batch["chunk"][start].as_py(), batch.slice(start, end - start)
                if chunk != at:
                    if at is not None:
                        yield done()
                    at, told, sums = chunk, [], np.zeros((len(values), 0))
                known = rows.filter(rows["about"].is_valid())
                if len(known):  # in the order of their numbers
                    told.append(known["about"])
                sums = _added(sums, rows, values)
                for partial in rows["sums"].drop_null().to_pylist():
                    part = np.frombuffer(partial).reshape(len(values), -1)
                    sums = np.pad(sums, ((0, 0), (0, max(part.shape[1] - sums.shape[1], 0))))
                    sums[:, : part.shape[1]] += part
        if at is not None:
            yield done()

    names = ["chunk", "n", "dense", "docs", *values, "sums"]
    doubles = ", ".join(f"{v} double" for v in values)
    rows = index.where("about is not null").select("chunk", "doc", "about")
    met = valued.select("chunk", "n", "dense", "docs", *[F.col(v).cast("double").alias(v) for v in values])
    met = met.mapInArrow(combine, f"chunk long, n int, dense boolean, docs binary, {doubles}, sums binary")
    met = met.unionByName(rows, allowMissingColumns=True)
    met = met.repartition("chunk").sortWithinPartitions("chunk", F.col("doc").isNull(), "doc")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in about)
    return met.mapInArrow(add, f"{fields}, {doubles}")
