"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Candidates come from an embedding of fingerprints: each of sixteen 4-bit
segments becomes its number of set bits.  Two fingerprints that differ in
``d`` bits lie at most ``d`` apart there in Manhattan distance, so a range join
on the grid of these counts misses no pair, and comparing the fingerprints
themselves settles the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasebook.llm.common import saved
from leasebook.llm.components import components

c = F.col
HASHES_AT_ONCE = 1 << 18
SEGMENTS = 16


def simhash(text: bytes, shingle: int, seed: int = 42) -> int:
    """The fingerprint of a text as an unsigned number: a bit is set if it is
    set in more than half of the hashes of the text's word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends[:-1]]
    spans = zip(starts, ends[shingle - 1:]) if len(words) >= shingle else [(0, len(joined) + 1)]
    hashes = np.fromiter((digest(joined[a:b - 1], seed) for a, b in spans), np.uint64)
    ones = sum(np.unpackbits(hashes[i:i + HASHES_AT_ONCE].astype(">u8").view(np.uint8)).reshape(-1, 64).sum(0, np.int64)
               for i in range(0, len(hashes), HASHES_AT_ONCE))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every row of ``docs``."""
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(text.as_py() or b"", shingle) for text in batch.column(1).cast(pa.binary())]
            yield pa.record_batch({"doc_id": batch.column(0),
                                   "fingerprint": pa.array(np.array(prints, np.uint64).view(np.int64))})

    return docs.select("doc_id", "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def _counts(half: Column) -> Column:
    """Set bits of each of the eight 4-bit segments of a 32-bit number, each in its segment's place."""
    pairs = half.bitwiseAND(F.lit(0x55555555)) + F.shiftright(half, 1).bitwiseAND(F.lit(0x55555555))
    return pairs.bitwiseAND(F.lit(0x33333333)) + F.shiftright(pairs, 2).bitwiseAND(F.lit(0x33333333))


def segment_counts(fingerprint: Column) -> Column:
    """The grid point of a fingerprint: sixteen counts from 0 to 4, four bits each."""
    low, high = fingerprint.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(fingerprint, 32)
    return F.shiftleft(_counts(high), 32).bitwiseOR(_counts(low))


def near_pairs(prints: DataFrame, bits: int = 2) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most ``bits`` (1 or 2) bits.

    Two grid points up to two steps apart have a point within one step of
    both.  So each fingerprint goes to its own point and to those one step
    away, 33 at most, and meets there all that it can link with.  A pair may
    come out more than once.  These rows are many times the fingerprints that
    their size is guessed from, so they are never broadcast.
    """
    if bits not in (1, 2):
        raise ValueError("the grid join reaches one or two bits")
    point = c("point")
    steps = [point]
    for i in range(SEGMENTS):
        count = F.shiftright(point, 4 * i).bitwiseAND(F.lit(15))
        steps += [F.when(count < 4, point + F.lit(1 << 4 * i)), F.when(count > 0, point - F.lit(1 << 4 * i))]
    cells = (prints.select("fingerprint").distinct().withColumn("point", segment_counts(c("fingerprint")))
             .select("fingerprint", F.explode(F.array(*steps)).alias("cell")).where(c("cell").isNotNull()))
    a, b = (cells.select("cell", c("fingerprint").alias(x)) for x in "ab")
    return (a.join(b.hint("merge"), "cell").where((c("a") < c("b")) & (F.bit_count(c("a").bitwiseXOR(c("b"))) <= bits))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of ``docs`` (doc_id, text).

    Documents link when their fingerprints differ in at most ``bits`` bits;
    component_id is the smallest doc_id that links reach, the document's own
    included.  Null texts and texts without words share fingerprint zero.
    Null ids take part and never name a component unless it has no other id.
    Documents with one fingerprint are joined as one, however many they are.
    Tables with a row per fingerprint grow with the documents, so they are
    never broadcast.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = classes.join(components(near_pairs(classes, bits)).hint("merge"), c("fingerprint") == c("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    groups = saved(groups, "groups")
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest.hint("merge"), "component").select("fingerprint", "component_id")
    return prints.join(named.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
