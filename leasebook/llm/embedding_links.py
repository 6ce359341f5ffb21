"""Near-duplicate embeddings by products of int8 tiles with exact error bounds.

Unit vectors are rounded to 8-bit codes.  A product of codes is off by no more
than the two vectors' rounding errors allow, so only pairs that could reach
the threshold are computed again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebook.llm.common import saved, spread
from leasebook.llm.components import components

c = F.col
#: Covers rounding in the single and double precision steps themselves.
SLACK = 1e-6
#: Sums of this many products of codes are exact in single precision.
EXACT_TERMS = (1 << 24) // 127 ** 2
ROWS_AT_ONCE = 256


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes, scales, lengths of the coded vectors and lengths of what rounding took away."""
    scales = np.abs(unit).max(1) / 127
    codes = np.rint(unit / scales[:, None]).astype(np.int8)
    coded = codes * scales[:, None]
    return codes, scales, np.linalg.norm(coded, axis=1), np.linalg.norm(unit - coded, axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whole-number products of two tiles of codes."""
    return sum((a[:, i:i + EXACT_TERMS].astype(np.float32) @ b[:, i:i + EXACT_TERMS].astype(np.float32).T).astype(np.float64)
               for i in range(0, a.shape[1], EXACT_TERMS))


def linked_pairs(a: np.ndarray, b: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``a`` and ``b`` (unit vectors in double precision) whose cosine is ``least`` or more."""
    right, right_scales, right_lengths, right_errors = quantised(b)
    for start in range(0, len(a), ROWS_AT_ONCE):
        part = a[start:start + ROWS_AT_ONCE]
        codes, scales, lengths, errors = quantised(part)
        near = _products(codes, right) * scales[:, None] * right_scales
        bound = lengths[:, None] * right_errors + errors[:, None] * right_lengths + errors[:, None] * right_errors
        i, j = np.nonzero(near + bound >= least - SLACK)
        for k in range(0, len(i), 1 << 16):
            x, y = i[k:k + (1 << 16)], j[k:k + (1 << 16)]
            real = np.einsum("ij,ij->i", part[x], b[y]) >= least
            yield x[real] + start, y[real]


def _tile_links(table: pa.Table, least: float) -> pa.Table:
    """Links between two tiles, or inside one: per linked vector, the copies it
    links with and the smallest vector it reaches here."""
    ids, copies, tiles = (table[x].to_numpy() for x in ("vec_id", "copies", "tile"))
    apart = bool((table["low"].to_numpy() != table["high"].to_numpy()).any())
    vectors = np.stack(table["embedding"].to_pylist()).astype(np.float64)
    # Scaled by a power of two, which rounds nothing, very large and very small components square safely.
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    first = np.flatnonzero(tiles == table["low"][0].as_py())
    second = np.flatnonzero(tiles == table["high"][0].as_py())
    links, pairs = np.zeros(len(ids), np.int64), []
    if len(first) and len(second):
        for i, j in linked_pairs(vectors[first], vectors[second], least):
            i, j = first[i], second[j]
            i, j = (i[i != j], j[i != j])
            np.add.at(links, i, copies[j])
            if apart:
                np.add.at(links, j, copies[i])
            pairs.append((i.astype(np.int32), j.astype(np.int32)))
    by_rank = np.argsort(ids, kind="stable")
    reach = np.argsort(by_rank, kind="stable")
    while True:  # hand the smallest rank along the links until nothing changes
        was = reach.copy()
        for i, j in pairs:
            np.minimum.at(reach, i, reach[j])
            np.minimum.at(reach, j, reach[i])
        if (was == reach).all():
            break
    linked = np.flatnonzero(links)
    return pa.table({"vec_id": ids[linked], "links": links[linked], "reach": ids[by_rank[reach[linked]]]})


def embedding_links(vectors: DataFrame, least: float = 0.98, tile_rows: int = 2048) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``vectors`` (vec_id, embedding, label).

    Vectors of one label link at a cosine of ``least`` or more.  A null label
    and a vector that is null, empty, zero, or has a null or non-finite
    component link with nothing, as do vectors of different lengths.  Equal vectors are compared
    once and count as often as they occur.  component_id is the smallest
    vec_id that links reach, the vector's own included; ``kept`` marks that one.
    A label's vectors are dealt into tiles of about ``tile_rows``; each pair of
    tiles is one group, which returns counts and a spanning set, not all pairs.
    """
    usable = (c("label").isNotNull() & (F.size("embedding") > 0)
              & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select("vec_id", "embedding", "label")
    good = rows.where(usable & c("vec_id").isNotNull())
    same = ["label", "embedding"]
    classes = saved(good.groupBy(*same).agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
                    .withColumn("width", F.size("embedding")), "vectors")
    tiles = classes.groupBy("label", "width").agg(F.ceil(F.count(F.lit(1)) / tile_rows).cast("int").alias("tiles"))
    dealt = (classes.join(tiles, ["label", "width"]).withColumn("tile", F.pmod(F.xxhash64("vec_id"), c("tiles")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), c("tiles") - 1)))
             .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}))

    def compare(table: pa.Table) -> pa.Table:
        return _tile_links(table, least)

    found = saved(dealt.groupBy("label", "width", "low", "high")
                  .applyInArrow(compare, "vec_id long, links long, reach long"), "tile-links")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = components(found.select("vec_id", "reach")).select(c("node").alias("vec_id"), "component")
    known = saved(classes.join(links, "vec_id", "left").join(groups, "vec_id", "left").select(
        *same, (c("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id")), "classes")
    result = good.join(known, same).select("vec_id", "n_links", "component_id").union(
        rows.where(~F.coalesce(usable & c("vec_id").isNotNull(), F.lit(False)))
        .select("vec_id", F.lit(0).cast("long"), "vec_id"))
    return result.withColumn("kept", c("vec_id").eqNullSafe(c("component_id")))
