"""Shards of near-equal bytes by a k-d tree over document metadata.

All nodes of a level split together.  Each splits along its widest dimension
at the weighted median, which is found by counting bytes in bins, then in bins
of the bin that holds it, and so on; no node's documents ever meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasebook.llm.common import numbered, saved, spread

c = F.col
#: Bits of a place along a dimension, of a text's hash and of a document's: ties are cut between texts if possible.
PLACE, TEXT, DOCUMENT = 20, 20, 20
BIN_BITS = 15


def place_of(name: Column) -> Column:
    """Where a name lies along a dimension: names in no order, but each at a place of its own."""
    return F.when(name.isNull(), 0).otherwise(1 + spread(name, 1 << PLACE)).cast("double")


def metadata(docs: DataFrame) -> dict[str, Column]:
    """The dimensions used for ``documents``: source, language and length."""
    return {"source": place_of(c("source")), "language": place_of(c("lang")),
            "length": F.log1p(F.coalesce(F.length("text"), F.lit(0)).cast("double"))}


def _medians(points: DataFrame, goals: DataFrame) -> DataFrame:
    """For each node, the key below which its bytes come nearest to ``goal``."""
    bits = PLACE + TEXT + DOCUMENT
    found = goals.select("node", "goal", F.lit(0).cast("long").alias("prefix"))
    for shift in range(bits - BIN_BITS, -1, -BIN_BITS):
        inside = points.join(found, "node").where(F.shiftright("key", shift + BIN_BITS) == c("prefix"))
        bins = inside.groupBy("node", "goal", F.shiftright("key", shift).alias("bin")).agg(F.sum("size").alias("bytes"))
        up_to = F.sum("bytes").over(Window.partitionBy("node").orderBy("bin"))
        at = bins.withColumn("left", c("goal") - up_to + c("bytes")).where((c("left") >= 0) & (c("left") < c("bytes")))
        found = saved(at.select("node", c("left").alias("goal"), c("bin").alias("prefix"), "bytes"), "medians")
    return found.select("node", (c("prefix") + (2 * c("goal") > c("bytes")).cast("long")).alias("cut"))


def byte_shards(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text, lang, source) into a shard.

    Give the number of shards or the bytes a shard should reach.  Returns
    doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard (0 ...) and
    slot (0 ... in each shard).  Equal texts with equal metadata lie side by side and part
    only where a cut falls among them.  Null texts have size 1; rows with equal ids
    and texts are separate but stay together.
    """
    raw = F.coalesce(F.encode("text", "utf-8"), F.lit(b""))
    dimensions = metadata(docs)
    points = saved(docs.select(
        "doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"),
        spread(raw, 1 << TEXT).cast("long").alias("text_hash"), F.lit(0).alias("node"), *(d.alias(f"at_{name}") for name, d in dimensions.items())), "points")
    total, = points.agg(F.sum("size")).first()
    leaves = shards or max(1, -(-(total or 0) // target_bytes))
    at = [f"at_{name}" for name in dimensions]
    whole = points.agg(*(F.max(x) - F.min(x) for x in at)).first()
    points = points.withColumn("leaves", F.lit(leaves))
    while leaves > 1:
        # Nodes are few: there are no more of them than shards.
        boxes = points.where("leaves > 1").groupBy("node", "leaves").agg(
            F.sum("size").alias("bytes"), *(f(x).alias(f"{name}_{x}") for x in at for name, f in (("low", F.min), ("high", F.max))))
        widths = [((c(f"high_{x}") - c(f"low_{x}")) / (w or 1)) for x, w in zip(at, whole)]
        widest = F.array_position(F.array(*widths), F.greatest(*widths, F.lit(0.0))).cast("int")
        boxes = boxes.withColumn("widest", widest).select(
            "node", "widest", F.floor(c("bytes") * F.floor(c("leaves") / 2) / c("leaves")).alias("goal"),
            *(F.element_at(F.array(*(c(f"{end}_{x}") for x in at)), c("widest")).alias(end) for end in ("low", "high")))
        boxes = saved(boxes, "boxes")
        value = F.element_at(F.array(*map(c, at)), c("widest"))
        place = F.when(c("high") > c("low"), F.floor((value - c("low")) / (c("high") - c("low")) * ((1 << PLACE) - 1))).otherwise(F.lit(0))
        key = (place * (1 << TEXT) + c("text_hash")) * (1 << DOCUMENT) + spread(c("doc_id"), 1 << DOCUMENT)
        keyed = points.join(boxes.drop("goal"), "node", "left").withColumn("key", key).drop("widest", "low", "high")
        cuts = _medians(keyed.where("key is not null").select("node", "key", "size"), boxes)
        right = F.coalesce(c("key") >= c("cut"), F.lit(False))
        half = F.floor(c("leaves") / 2).cast("int")
        points = saved(keyed.join(cuts, "node", "left").withColumns({
            "node": F.when(right, c("node") + half).otherwise(c("node")),
            "leaves": F.when(c("leaves") == 1, F.lit(1)).when(right, c("leaves") - half).otherwise(half)}).drop("key", "cut"), "points")
        leaves -= leaves // 2
    placed = points.select("doc_id", "size", "text_crc32", c("node").alias("shard"), spread(c("doc_id"), 64).alias("section"))
    return numbered(placed, "shard", "section", [c("doc_id"), c("text_crc32")], "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot")
