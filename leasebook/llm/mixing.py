"""Mixing document sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasebook.llm.common import numbered, saved, spread

c = F.col
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: Random offsets are multiples of this, so running positions stay exact in double precision.
OFFSETS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Share the total of ``source_size`` among the rows of ``sizes`` (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn.  A target
    stops at ``most`` times its source's size and the excess goes to the others
    by weight.  Filling sources in the order of size per weight gives the same
    shares as repeated resharing: each row compares its limit with the level
    that would remain were all before it full.
    """
    place = F.row_number().over(Window.orderBy(c("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    by_limit = Window.orderBy("limit", c("source").asc_nulls_last())
    before, all_rows = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    full, held = most * F.coalesce(F.sum("source_size").over(before), F.lit(0)), F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = (sizes.withColumn("weight", weight).withColumn("limit", most * c("source_size") / c("weight"))
              .withColumn("level", (F.sum("source_size").over(all_rows) - full) / (F.sum("weight").over(all_rows) - held))
              .withColumn("open", c("level") <= c("limit")))
    level = F.max(F.when(c("open"), c("level"))).over(all_rows)
    return levels.withColumn("level", level).select(
        "source", "source_size", F.when(c("open"), c("level") * c("weight"))
        .otherwise(most * c("source_size")).cast("double").alias("target"))


def word_count(text: Column) -> Column:
    """Stretches between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixture(docs: DataFrame, seed: int = 42, sections: int = 32, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, size, source_size, target, copies and taken of every row of ``docs`` (doc_id, text, source).

    Each document of a source expects target / source_size copies.  Expected
    copies add up along the source, from short to long documents, starting at
    one random offset; a document comes out once for each whole number crossed
    on its stretch.  So every document has the expected copies rounded down or
    up, and neighbours of like size balance each other: the words taken end
    within about one document of the target.  Equal seeds give equal mixes.
    Rows with equal ids are documents of their own.  Null texts have size 0.
    The columns of ``docs`` named in ``keep`` are returned as well.
    """
    rows = saved(docs.select("doc_id", "source", word_count(c("text")).alias("size"), *keep), "sizes")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    # A length band holds sizes within one percent; hashed parts keep a common size from meeting in one task.
    section = F.floor(100 * F.log1p(c("size").cast("double"))) * sections + spread(c("doc_id"), sections)
    key = F.coalesce(F.concat(F.lit("="), c("source")), F.lit(""))
    placed = numbered(rows.withColumn("key", key).withColumn("section", section), "key", "section",
                      [c("size"), c("doc_id"), *map(c, keep)], "place").drop("source")
    shares = targets.withColumn("key", key).withColumn("offset", spread(F.concat(F.lit(f"{seed}"), c("key")), OFFSETS) / OFFSETS)
    rate = F.when(c("source_size") > 0, c("target") / c("source_size")).otherwise(F.lit(0.0))
    copies = F.floor(c("offset") + rate * (c("place") + 1)) - F.floor(c("offset") + rate * c("place"))
    return (placed.join(shares, "key").withColumn("copies", copies)
            .select("doc_id", "size", "source_size", "target", "copies", (c("copies") * c("size")).alias("taken"), *keep))
