"""Near-duplicate documents by SimHash and anchor-point covering.

Each text gets a 64-bit fingerprint: a bit is set if it is set in more than
half of the hashes of the text's word shingles.  Texts whose fingerprints
differ in few bits are near copies.

To find all such pairs without comparing everything, the code words of a
covering code serve as anchors: nine Hamming (7,4) blocks and one free bit,
where every 7-bit block lies within one bit of exactly one code word.  Two
fingerprints within distance d have a midpoint within half of d of both.  So
each fingerprint is copied to the anchor of every point within half of d (all
its anchors up to the covering radius plus that half), and any two linked ones
meet at the anchor of their midpoint, where distances are compared.  A
fingerprint has about 25 anchors at distance 2.

Copies are grouped first: only distinct fingerprints are replicated.  An
anchor's members are compared in one task up to a fixed number.  Members of
fuller anchors are linked through shared midpoints instead, an exact grouping
that spreads over all tasks.  Groups then grow by star contraction over
tables in the shared folder.

Defined results: a text without words has fingerprint zero and is linked like
any other; a shorter text than a shingle is one shingle; a null id never
becomes a group's id while another id exists; repeated rows fall in one group;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import stage

BITS = 64
HASH_SEED = 42
#: members of one anchor that are compared pair by pair in one task
COMPARED = 2_000


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included, after lower-casing A-Z."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    flat = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(flat[a:b], HASH_SEED) for a, b in zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())],
        dtype="<u8",
    )
    set_in = np.zeros(BITS, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 50_000 + 1):
        set_in += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<u8")[0])


def _block_codes() -> np.ndarray:
    """Nearest Hamming (7,4) code word of each 7-bit value, as its number among the 16 words."""
    syndrome = np.array([int(np.bitwise_xor.reduce([i + 1 for i in range(7) if v >> i & 1] or [0])) for v in range(128)])
    words = np.flatnonzero(syndrome == 0)
    nearest = np.where(syndrome == 0, np.arange(128), np.arange(128) ^ (1 << np.maximum(syndrome - 1, 0)))
    return np.searchsorted(words, nearest).astype(np.uint64)


_CODES = _block_codes()


def _masks(distance: int) -> np.ndarray:
    """All 64-bit patterns with up to half of ``distance`` bits, rounded up."""
    patterns = [sum(1 << b for b in bits) for k in range((distance + 1) // 2 + 1) for bits in combinations(range(BITS), k)]
    return np.array(patterns, dtype=np.uint64)


def anchors(prints: np.ndarray, distance: int) -> np.ndarray:
    """Anchor numbers of each fingerprint's neighbourhood, one row each (repeats included)."""
    points = prints[:, None] ^ _masks(distance)[None, :]
    numbers = points >> np.uint64(63)
    for block in range(9):
        numbers = (numbers << np.uint64(4)) | _CODES[((points >> np.uint64(7 * block)) & np.uint64(127)).astype(np.intp)]
    return numbers


def _links(members: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links among one anchor's members."""
    left = members
    while len(left) > 1:
        reached, wave, left = [left[:1]], left[:1], left[1:]
        while len(wave) and len(left):
            near = np.bitwise_count(left[:, None] ^ wave[None, :]) <= distance
            hit = near.any(axis=1)
            wave, left = left[hit], left[~hit]
            reached.append(wave)
        root = int(reached[0][0])
        yield from ((int(x), root) for part in reached[1:] for x in part)


def _linked(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that join all near ones into their groups."""

    def replicate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fp"].to_numpy().view(np.uint64)
            for part in np.array_split(values, len(values) // 5_000 + 1):
                numbers = np.sort(anchors(part, distance), axis=1)
                new = np.ones(numbers.shape, dtype=bool)
                new[:, 1:] = numbers[:, 1:] != numbers[:, :-1]
                rows, _ = np.nonzero(new)
                yield pd.DataFrame({"anchor": numbers[new].view(np.int64), "fp": part[rows].view(np.int64)})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # rows arrive in the order of their anchor; b is null for members of an anchor that holds too many
        held, anchor, full = [], None, False
        for batch in batches:
            out: list[tuple[int, int | None]] = []
            numbers, values = batch["anchor"].to_numpy(), batch["fp"].to_numpy()
            bounds = np.concatenate(([0], np.flatnonzero(np.diff(numbers)) + 1, [len(numbers)]))
            for a, b in zip(bounds[:-1], bounds[1:]):
                if a == b:
                    continue
                if numbers[a] != anchor:
                    if len(held) > 1:
                        out += _links(np.array(held, dtype=np.int64).view(np.uint64), distance)
                    held, anchor, full = [], numbers[a], False
                held += values[a:b].tolist()
                if full or len(held) > COMPARED:
                    out += [(x, None) for x in held]
                    held, full = [], True
            yield _pairs(out)
        if len(held) > 1:
            yield _pairs(list(_links(np.array(held, dtype=np.int64).view(np.uint64), distance)))

    met = (
        prints.mapInPandas(replicate, "anchor long, fp long")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInPandas(compare, "a long, b long")
    )
    met = stage(met.distinct(), "simhash-links")

    def midpoints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        masks = _masks(distance)
        for batch in batches:
            values = batch["fp"].to_numpy().view(np.uint64)
            for part in np.array_split(values, len(values) // 5_000 + 1):
                points = (part[:, None] ^ masks[None, :]).ravel()
                yield pd.DataFrame({"point": points.view(np.int64), "fp": np.repeat(part, len(masks)).view(np.int64)})

    crowded = met.where("b is null").select(F.col("a").alias("fp")).distinct()
    at_points = crowded.mapInPandas(midpoints, "point long, fp long")
    least = at_points.groupBy("point").agg(F.min("fp").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    through = at_points.join(least.drop("n"), "point").where("fp <> b").select(F.col("fp").alias("a"), "b")
    return met.where("b is not null").unionByName(through).distinct()


def _pairs(rows: list[tuple[int, int | None]]) -> pd.DataFrame:
    """Links as a frame; values at or above 2**63 become negative, as Spark's long has them."""
    a = np.array([x & (2**64 - 1) for x, _ in rows], dtype=np.uint64).view(np.int64)
    b = pd.array([None if y is None else y - 2**64 if y >= 2**63 else y for _, y in rows], dtype="Int64")
    return pd.DataFrame({"a": a, "b": b})


def connected_groups(links: DataFrame) -> DataFrame:
    """node, root: the least node reachable over ``links`` (a, b), for each node that has a link.

    Alternates large and small stars: every node hands its least neighbour to
    its other neighbours until each group is one star.
    """

    def stars(edges: DataFrame, both_ways: bool) -> DataFrame:
        high, low = F.greatest("a", "b"), F.least("a", "b")
        sides = edges.select(high.alias("node"), low.alias("near"))
        if both_ways:
            sides = sides.unionByName(sides.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = sides.groupBy("node").agg(F.min("near").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        moved = sides.join(least, "node")
        if both_ways:
            moved = moved.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
        else:
            own = least.select(F.col("node").alias("a"), F.col("least").alias("b"))
            moved = moved.select(F.col("near").alias("a"), F.col("least").alias("b")).unionByName(own)
        return moved.where("a <> b").distinct()

    edges = stage(stars(links, True), "groups")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        edges = stage(stars(stars(edges, False), True), "groups")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 2
) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``distance`` differing bits (an even number).

    Returns one narrow row per document: the id, ``text_key`` (a hash of id and
    text that finds the row again), ``fp`` (the fingerprint as a signed long),
    ``root`` (the group's fingerprint) and ``component_id`` (the least id of
    the group).
    """
    if distance % 2:
        raise ValueError("distance must be even, so that linked fingerprints have an exact midpoint")

    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle) for t in batch.pop("text")], dtype=np.uint64)
            yield batch.assign(fp=values.view(np.int64))

    id_type = docs.schema[id_col].dataType.simpleString()
    narrow = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("text_key"), F.col(text_col).alias("text"))
    table = stage(narrow.mapInPandas(prints, f"id {id_type}, text_key long, fp long"), "simhash")
    firsts = table.groupBy("fp").agg(F.min("id").alias("first"))
    roots = connected_groups(_linked(firsts.select("fp"), distance))
    rooted = firsts.join(roots, firsts["fp"] == roots["node"], "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = rooted.select("fp", "root").join(groups, "root")
    return table.join(members, "fp").select(F.col("id").alias(id_col), "text_key", "fp", "root", "component_id")


def row_key(id_col: str, text_col: str):
    """Hash of a row's id and text: equal for repeated rows only."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 2
) -> DataFrame:
    """Keep one document of each group: the one with the least id."""
    groups = near_duplicates(docs, id_col, text_col, shingle, distance)
    order = F.struct(F.col(id_col).isNull(), F.col(id_col), F.col("text_key"))
    chosen = groups.groupBy("root").agg(F.min(order)["text_key"].alias("__key")).select("__key")
    keyed = docs.withColumn("__key", row_key(id_col, text_col))
    return keyed.join(chosen, "__key", "left_semi").dropDuplicates(["__key"]).drop("__key")
