"""Balanced shards by vector bin packing.

Training shards should hold equal bytes, equal tokens and equal numbers of
rows at once.  Documents with equal text form a group; each group is a vector
(bytes, tokens, rows) and goes, largest first, to the shard where the dot
product with the residual capacity is highest.

To pack any number of groups with a bounded sequential step, groups that are
tiny next to a shard travel in bundles of texts of like length (by a hash of the
text), and groups larger than a whole shard are cut into pieces (by a hash of
the id).  The packing step then sees a few thousand vectors per shard, whatever
the size of the corpus, and its result is a table small enough to broadcast.
Bundles of short and of long texts differ in rows per byte, so they can make up
for a large group of either kind.  Row numbers within a shard need
no global sort either: the packing step gives each vector its first slot, and
rows are numbered within their vector only.

Defined results: a null text counts as an empty one, and every row has one
byte besides its text, so empty texts spread as well; repeated rows get slots
of their own; null ids are placed like others; an empty table gives an empty
result; an input column that bears the name of a result column is replaced.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import stage
from ledgerline.llm.words import word_count

RESULT_COLUMNS = ["size", "tokens", "shard", "slot"]
#: a group of at least this part of a shard's capacity is packed on its own, a smaller one in a bundle
GRAIN = 1 / 500
#: bundles hold texts of one class of length
LENGTHS = 8
_PARTS = 4096
_DIMENSIONS = ["bytes", "tokens", "rows"]


def place(vectors: np.ndarray, n_shards: int) -> np.ndarray:
    """Shard of each vector: large ones first, to the highest dot product with the residual capacity.

    Each dimension is scaled so that a shard's fair share is 1.  Equal products go
    to the lowest shard.
    """
    total = vectors.sum(axis=0)
    scaled = vectors * n_shards / np.where(total > 0, total, 1)
    residual = np.ones((n_shards, vectors.shape[1]))
    shards = np.zeros(len(vectors), dtype=np.int32)
    # small vectors keep their order, so that every mix of dimensions is at hand until the end
    largest = scaled.max(axis=1)
    for i in np.argsort(np.where(largest < GRAIN, 0, -largest), kind="stable"):
        best = int(np.argmax(residual @ scaled[i]))
        residual[best] -= scaled[i]
        shards[i] = best
    return shards


def pack_shards(docs: DataFrame, n_shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add size (bytes plus 1), tokens (words), shard (0 to n_shards - 1) and slot (0, 1, ... in the shard)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    measured = docs.drop(*RESULT_COLUMNS).withColumns(
        {
            "size": (F.octet_length(text) + 1).cast("long"),
            "tokens": word_count(F.col(text_col)),
            "__group": F.xxhash64(text),
            "__length": F.least(F.floor(F.log2(F.octet_length(text) + 1) / 2), F.lit(LENGTHS - 1)),
            "__part": F.pmod(F.xxhash64(F.col(id_col), F.lit("part")), F.lit(_PARTS)).cast("int"),
        }
    )
    parts = stage(
        measured.groupBy("__group", "__length", "__part").agg(
            F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")
        ),
        "shard-groups",
    )
    total = parts.agg(*[F.sum(c).alias(c) for c in _DIMENSIONS]).first().asDict()
    share = F.greatest(*[F.sum(c) * (n_shards / max(total[c] or 1, 1)) for c in _DIMENSIONS])
    # at most 3 * n_shards / GRAIN groups can be this large
    large = (
        parts.groupBy("__group").agg(share.alias("__share")).where(F.col("__share") >= GRAIN)
        .select("__group", F.least(F.ceil(F.col("__share") / GRAIN), F.lit(_PARTS)).cast("int").alias("__pieces"))
    )

    def with_vector(rows: DataFrame) -> DataFrame:
        alone = F.col("__pieces").isNotNull()
        bundle = F.pmod("__group", F.lit(int(n_shards / GRAIN))) * LENGTHS + F.col("__length")
        return rows.join(F.broadcast(large), "__group", "left").withColumns(
            {
                "__item": F.when(alone, F.col("__group")).otherwise(bundle),
                "__piece": F.when(alone, F.pmod("__part", "__pieces")).otherwise(-1),
            }
        )

    def pack(items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values(["__item", "__piece"], ignore_index=True)
        values = items[_DIMENSIONS].to_numpy(dtype=float)
        fair = np.maximum(values.sum(axis=0), 1) / n_shards
        whole = items.groupby(["__item", items["__piece"] < 0], sort=False)[_DIMENSIONS].transform("sum").to_numpy()
        together = (whole / fair).max(axis=1) <= 1
        unit = pd.DataFrame(
            {"item": items["__item"], "bundle": items["__piece"] < 0, "piece": np.where(together, -1, items["__piece"])}
        )
        number = unit.groupby(["item", "bundle", "piece"], sort=False).ngroup().to_numpy()
        vectors = np.zeros((number.max() + 1, len(_DIMENSIONS)))
        np.add.at(vectors, number, values)
        items["shard"] = place(vectors, n_shards)[number]
        items["__first"] = items.groupby("shard")["rows"].cumsum() - items["rows"]
        return items[["__item", "__piece", "shard", "__first"]]

    items = with_vector(parts).groupBy("__item", "__piece").agg(*[F.sum(c).alias(c) for c in _DIMENSIONS])
    placed = items.groupBy().applyInPandas(pack, "__item long, __piece int, shard int, __first long")
    order = Window.partitionBy("__item", "__piece").orderBy(F.xxhash64(F.col(id_col)), "__group")
    return (
        with_vector(measured)
        .join(F.broadcast(placed), ["__item", "__piece"])
        .withColumn("slot", F.col("__first") + F.row_number().over(order) - 1)
        .drop("__item", "__piece", "__group", "__length", "__part", "__pieces", "__first")
    )
