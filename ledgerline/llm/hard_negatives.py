"""Hard negatives for contrastive training, found through zone maps.

An anchor's positives are the rows of its label that are most similar to it.  A
positive's hard negatives are rows of other labels that come near it in
similarity, but stay below it by a margin, so that mislabelled copies aren't taken.

Vectors become whole numbers, so scores are exact inner products.  The rows are
sorted along a Hilbert curve through all dimensions and stored as Parquet
blocks of neighbours, each with the least and greatest value of every dimension.
From these, interval arithmetic bounds the score of an anchor with any row of a
block.  An anchor's vector goes only to the parts of the curve whose bounds meet
its score windows, and reads only such blocks there.  Its windows narrow as rows
are found, and the first bound for positives comes from its own block.

An anchor is compared with every block that could matter, so the work grows
with anchors times rows where the vectors form no clusters; no candidate is left out.

Defined results: a row takes no part if its id, label or vector is null, or a
component is null, not finite or 4096 or more in size; shorter vectors end in
zeros; of rows with the same id the one with the least label and vector counts;
equal scores are ordered by id; extra columns are ignored; an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import stage

SCALE = 256
LARGEST = 4096
BLOCK_ROWS = 1024
#: rows of a part of the curve: a 64th of them all, within these limits
PART_ROWS = (1024, 2**18)
#: more parts than this get more rows instead, which bounds the zone maps that every task holds
MAX_PARTS = 20_000
CURVE_BITS = 2
_ANY = 2**62
_WHOLE_PART, _QUERY = -1, 2**31 - 1

_BLOCK = "part int, block int, ids array<long>, labels array<long>, vectors binary, low array<long>, high array<long>"
_ANCHOR = "id:long,label:long,vector:binary,low:array<long>,high:array<long>"


def curve_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of cells (numbers below 2**bits), as bytes.

    Follows Skilling, Programming the Hilbert curve (2004), for many rows at once.
    """
    axes = cells.T.astype(np.uint8).copy()
    for bit in range(bits - 1, 0, -1):
        below = np.uint8((1 << bit) - 1)
        for axis in axes:
            turned = (axis >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (axes[0] ^ axis) & below).astype(np.uint8)
            axis ^= swap
            axes[0] ^= np.where(turned, below, swap)
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flip = np.zeros(axes.shape[1], dtype=np.uint8)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0).astype(np.uint8)
    axes ^= flip
    planes = np.stack([axes >> bit & 1 for bit in range(bits - 1, -1, -1)])
    return np.packbits(planes.reshape(bits * len(axes), -1).T, axis=1)


def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each query with any vector inside each box."""
    up, down = np.maximum(queries, 0).astype(float), np.minimum(queries, 0).astype(float)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def store_blocks(rows: DataFrame, width: int, parts: int, spread: float, positives: int) -> DataFrame:
    """Blocks of neighbours with their zone maps, and one row for each whole part; anchors stand with their block."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.clip(np.floor(_matrix(batch["vector"], width) / spread) + 2, 0, 3)
            keys = curve_keys(cells)
            yield batch.append_column("key", pa.array([k.tobytes() for k in keys], pa.binary()))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, boxes = TaskContext.get().partitionId(), 0, []
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                rows = batch.slice(at, BLOCK_ROWS)
                vectors, ids = _matrix(rows["vector"], width), rows["id"].to_numpy()
                labels, asked = rows["label"].to_numpy(), np.flatnonzero(rows["anchor"].to_numpy(zero_copy_only=False))
                anchors = []
                scores = vectors[asked].astype(float) @ vectors.T.astype(float)
                for i, own in zip(asked, scores):
                    near = np.sort(own[(labels == labels[i]) & (ids != ids[i])])
                    least = int(near[-positives]) if len(near) >= positives else -_ANY
                    vector = vectors[i].astype("<i4").tobytes()
                    anchors.append({"id": int(ids[i]), "label": int(labels[i]), "vector": vector, "low": [least], "high": [_ANY]})
                boxes.append((vectors.min(axis=0), vectors.max(axis=0)))
                yield _block(part, number, ids, labels, vectors, *boxes[-1], anchors)
                number += 1
        if boxes:
            low, high = np.min([b[0] for b in boxes], axis=0), np.max([b[1] for b in boxes], axis=0)
            yield _block(part, _WHOLE_PART, [], [], np.zeros(0), low, high, [])

    anchor_type = pa.list_(pa.struct([("id", pa.int64()), ("label", pa.int64()), ("vector", pa.binary()),
                                      ("low", pa.list_(pa.int64())), ("high", pa.list_(pa.int64()))]))

    def _block(part, number, ids, labels, vectors, low, high, anchors) -> pa.RecordBatch:
        row = _row(part, number, ids, labels, vectors, low, high)
        return row.append_column("anchors", pa.array([anchors], anchor_type))

    along = rows.mapInArrow(keyed, "id long, label long, anchor boolean, vector array<int>, key binary")
    along = along.repartitionByRange(parts, "key", "id").sortWithinPartitions("key", "id")
    return stage(along.mapInArrow(packed, f"{_BLOCK}, anchors array<struct<{_ANCHOR}>>"), "vector-blocks")


def _row(part: int, number: int, ids, labels, vectors: np.ndarray, low, high) -> pa.RecordBatch:
    """One packed row: a block, or anchors that ask for a part with ``low`` and ``high`` as their windows."""
    lists = [pa.array([np.asarray(x, dtype=np.int64)], pa.list_(pa.int64())) for x in (ids, labels, low, high)]
    data = pa.array([np.asarray(vectors, dtype="<i4").tobytes()], pa.binary())
    columns = [pa.array([part], pa.int32()), pa.array([number], pa.int32()), *lists[:2], data, *lists[2:]]
    return pa.RecordBatch.from_arrays(columns, ["part", "block", "ids", "labels", "vectors", "low", "high"])


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` of each (row, window) among (row, window, score, id), by score and then id."""
    found = found[:, np.lexsort((found[3], -found[2], found[1], found[0]))]
    new = np.ones(found.shape[1], dtype=bool)
    new[1:] = (found[0, 1:] != found[0, :-1]) | (found[1, 1:] != found[1, :-1])
    starts = np.flatnonzero(new)
    place = np.arange(len(new)) - np.repeat(starts, np.diff(np.append(starts, len(new))))
    return found[:, place < k]


def search(blocks: DataFrame, anchors: DataFrame, zones: tuple[np.ndarray, np.ndarray, np.ndarray], same: bool, k: int, exact32: bool) -> DataFrame:
    """anchor_id, window, id, score: the ``k`` best rows in each part and window of each anchor.

    With ``same``, rows of the anchor's label count, else those of other labels.
    The caller merges what the parts give.
    """
    numbers, part_low, part_high = zones
    width, number = part_low.shape[1], np.float32 if exact32 else np.float64

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            ids, labels = batch["id"].to_numpy(), batch["label"].to_numpy()
            vectors = np.frombuffer(b"".join(batch["vector"].to_pylist()), dtype="<i4").reshape(len(batch), width)
            low, high = (_matrix(batch[c], len(batch[c][0])) for c in ("low", "high"))
            least, most = bounds(vectors, part_low, part_high)
            meets = np.zeros(least.shape, dtype=bool)
            for w in range(low.shape[1]):
                meets |= (low[:, w, None] <= high[:, w, None]) & (most >= low[:, w, None]) & (least <= high[:, w, None])
            for p in np.flatnonzero(meets.any(axis=0)):
                own = meets[:, p]
                yield _row(numbers[p], _QUERY, ids[own], labels[own], vectors[own], low[own].ravel(), high[own].ravel())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, boxes = None, [], None
        for batch in batches:
            for row in range(len(batch)):
                at, block = batch["part"][row].as_py(), batch["block"][row].as_py()
                ids, labels, low, high = (np.asarray(batch[c][row].values) for c in ("ids", "labels", "low", "high"))
                vectors = np.frombuffer(batch["vectors"][row].as_buffer(), dtype="<i4").reshape(-1, width)
                if at != part:
                    part, held, boxes = at, [], None
                if block != _QUERY:
                    held.append((ids, labels, vectors, low, high))
                    continue
                if boxes is None:
                    boxes = np.array([b[3] for b in held]), np.array([b[4] for b in held])
                yield _answers(ids, *_nearest(held, boxes, labels, ids, vectors, low.reshape(len(ids), -1), high.reshape(len(ids), -1)))

    def _nearest(held, boxes, labels, ids, vectors, low, high) -> np.ndarray:
        low, queries, found = low.astype(float), vectors.astype(number), np.zeros((4, 0), dtype=np.int64)
        least, most = bounds(vectors, *boxes)
        for b in np.argsort(-most.max(axis=0)):
            reads = np.flatnonzero(((most[:, b, None] >= low) & (least[:, b, None] <= high) & (low <= high)).any(axis=1))
            if not len(reads):
                continue
            its_ids, its_labels, its_vectors = held[b][:3]
            scores = queries[reads] @ its_vectors.T.astype(number)
            counts = labels[reads, None] == its_labels
            counts = counts & (ids[reads, None] != its_ids) if same else ~counts
            new = []
            for w in range(low.shape[1]):
                at, which = np.nonzero(counts & (scores >= low[reads, w, None]) & (scores <= high[reads, w, None]))
                new.append(np.stack([reads[at], np.full(len(at), w), scores[at, which].astype(np.int64), its_ids[which]]))
            if any(n.shape[1] for n in new):
                found = _best(np.concatenate([found, *new], axis=1), k)
                # a window that has its k rows only takes better ones
                first, last = found[:, : max(found.shape[1] - k + 1, 0)], found[:, k - 1 :]
                full = last[:, (first[:2] == last[:2]).all(axis=0)]
                low[full[0], full[1]] = full[2]
        return found

    def _answers(ids, row, window, score, found) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[row], window, found, score)], ["anchor_id", "window", "id", "score"])

    columns = [c.split()[0] for c in _BLOCK.split(", ")]
    asked = anchors.select("id", "label", "vector", "low", "high").mapInArrow(ask, _BLOCK)
    met = blocks.where(F.col("block") != _WHOLE_PART).select(*columns).unionByName(asked)
    met = met.repartition(max(len(numbers), 1), "part").sortWithinPartitions("part", "block")
    return met.mapInArrow(compare, "anchor_id long, window long, id long, score long")


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Callable[[Column], Column],
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``is_anchor`` tells from the id which rows are anchors.  A negative's score
    lies between the two percentages of the positive's score in ``window``.
    """
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    valid = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(usable, F.lit(False)))
    row = F.min(F.struct(F.col(label_col).cast("long").alias("label"), whole.alias("vector")))
    once = valid.groupBy(F.col(id_col).cast("long").alias("id")).agg(row.alias("row"))
    squares = F.aggregate("row.vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    facts = once.agg(F.count(F.lit(1)), F.max(F.size("row.vector")), F.max(squares), F.avg(squares)).first()
    count, width, largest, mean = facts[0], max(facts[1] or 0, 1), facts[2] or 0.0, facts[3] or 0.0
    part_rows = min(max(count // 64, PART_ROWS[0]), PART_ROWS[1])
    parts = min(-(-count // part_rows) or 1, MAX_PARTS)

    padded = F.concat("row.vector", F.array_repeat(F.lit(0), F.lit(width) - F.size("row.vector")))
    flat = once.select("id", "row.label", F.coalesce(is_anchor(F.col("id")), F.lit(False)).alias("anchor"), padded.alias("vector"))
    blocks = store_blocks(flat, width, parts, max((mean / width) ** 0.5 * 0.7, 1.0), positives)
    maps = blocks.where(F.col("block") == _WHOLE_PART).select("part", "low", "high").orderBy("part").collect()
    # one zone map for each part, MAX_PARTS at most
    low, high = (np.array([m[side] for m in maps], dtype=np.int64).reshape(-1, width) for side in ("low", "high"))
    zones = np.array([m["part"] for m in maps], dtype=np.int64), low, high
    exact32 = largest < 2**24
    anchors = blocks.select(F.inline("anchors"))

    order = [F.desc("score"), "id"]
    ranked = search(blocks, anchors, zones, True, positives, exact32).withColumn(
        "place", F.row_number().over(Window.partitionBy("anchor_id").orderBy(*order))
    )
    chosen = stage(ranked.where(F.col("place") <= positives).drop("window"), "positives")
    least, most = (F.lit(p).cast("long") for p in window)
    scores = F.transform(F.sort_array(F.collect_list(F.struct("place", "score"))), lambda p: p["score"])
    # an empty window stands for a missing positive
    filled = F.concat("scores", F.array_repeat(F.lit(-1).cast("long"), F.lit(positives) - F.size("scores")))
    windows = chosen.groupBy("anchor_id").agg(scores.alias("scores")).select(
        "anchor_id",
        F.transform(filled, lambda s: F.when(s >= 0, F.ceil(s * least / 100)).otherwise(1)).alias("low"),
        F.transform(filled, lambda s: F.when(s >= 0, F.floor(s * most / 100)).otherwise(0)).alias("high"),
    )
    asking = anchors.drop("low", "high").join(windows, F.col("id") == F.col("anchor_id"))
    found = search(blocks, asking, zones, False, negatives, exact32).withColumn(
        "rank", F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(*order))
    )
    return (
        found.where(F.col("rank") <= negatives)
        .select("anchor_id", (F.col("window") + 1).cast("int").alias("place"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
        .join(chosen.select("anchor_id", "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), ["anchor_id", "place"])
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
