"""Ranked lexical search: the best documents for every item of a query set.

Items and documents both form hierarchies whose nodes hold, for each term, the
largest value below them.  The product of two nodes bounds the score of every
item and document they hold.  A pair of nodes is left out whole when its bound is
below the weakest score that one of its items still needs, so the result is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebook.functions.grouping import top_k_per_group
from leasebook.llm.common import plain_words, saved, spans, spread

BLOCK_BYTES = 4 << 20
FANOUT = 8

RANKED_SEARCH_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents),
wanted AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark),
sizes AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
total AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS terms FROM sizes),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words SEMI JOIN wanted USING (term) GROUP BY doc_id, term),
weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
    FROM counts, total GROUP BY term, docs),
scores AS (
    SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // terms)))) AS BIGINT) AS score
    FROM wanted JOIN weights USING (term) JOIN counts USING (term) JOIN sizes USING (doc_id), total
    GROUP BY item_id, doc_id)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc_id, n_terms (all terms of the text, with repeats) and, for the terms in
    ``numbers``, their numbers in ascending order and how often each occurs."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                words = plain_words(text.as_py() or b"")
                found = Counter(map(numbers.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms.append(sorted(found))
                times.append([found[term] for term in terms[-1]])
            yield pa.record_batch({"doc_id": batch.column(0), "n_terms": pa.array(sizes, pa.int64()),
                                   "terms": pa.array(terms, pa.list_(pa.int32())),
                                   "counts": pa.array(times, pa.list_(pa.int64()))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_terms long, terms array<int>, counts array<long>")


class ItemNode:
    """Items ``first`` to ``last`` with the weight of every term that one of them has."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, first: int, last: int):
        self.first, self.last = first, last
        self.terms = np.unique(np.concatenate(items[first:last]))
        self.weights = weights[self.terms]
        middle = (first + last) // 2
        self.parts = [ItemNode(items, weights, *span) for span in ((first, middle), (middle, last))
                      ] if last - first > 1 else []


class DocumentTree:
    """Documents in groups of ``FANOUT``, these in groups again, up to one node.
    Every level lists, term by term, the nodes that hold the term and its largest impact in each."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        order, nodes = np.lexsort((rows, terms)), int(rows.max()) + 1
        rows, terms, impacts = rows[order], terms[order], impacts[order]
        self.levels = [(np.searchsorted(terms, np.arange(n_terms + 1)), rows, impacts, nodes)]
        while nodes > 1:
            rows, nodes = rows // FANOUT, -(-nodes // FANOUT)
            starts = np.flatnonzero((np.diff(terms, prepend=-1) != 0) | (np.diff(rows, prepend=-1) != 0))
            rows, terms, impacts = rows[starts], terms[starts], np.maximum.reduceat(impacts, starts)
            self.levels.append((np.searchsorted(terms, np.arange(n_terms + 1)), rows, impacts, nodes))

    def below(self, level: int, nodes: np.ndarray) -> np.ndarray:
        inside = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        return inside[inside < self.levels[level - 1][3]]

    def bounds(self, level: int, items: ItemNode) -> np.ndarray:
        """For each node of the level, a score that no item exceeds with a document of the
        node.  For one item and one document it is their score, exact below 2 ** 53."""
        starts, nodes, impacts, size = self.levels[level]
        first = starts[items.terms]
        many = starts[items.terms + 1] - first
        at = spans(first, many)
        return np.bincount(nodes[at], impacts[at] * np.repeat(items.weights, many), size).astype(np.int64)


class Search:
    """The ``k`` best documents of every item among those seen so far."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, k: int):
        self.root, self.k, self.weights = ItemNode(items, weights, 0, len(items)), k, weights
        self.rarity = np.argsort(np.argsort(-weights, kind="stable"))
        self.best, self.needed = [[] for _ in items], np.ones(len(items), np.int64)

    def add(self, ids: list[int | None], norms: np.ndarray, lengths: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        """Search more documents: ids, length norms, how many terms each has, and all these terms with their counts."""
        filled = np.flatnonzero(lengths)
        if not len(filled):
            return
        # Documents with the same rarest term lie together, so few nodes hold it.
        rarest = np.minimum.reduceat(self.rarity[terms], (np.cumsum(lengths) - lengths)[filled])
        filled = filled[np.argsort(rarest, kind="stable")]
        row = np.empty(len(ids), np.int64)
        row[filled] = np.arange(len(filled))
        rows = np.repeat(row, lengths)
        impacts = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(norms, lengths))
        self.ids = [ids[i] for i in filled]
        self.tree = DocumentTree(rows, terms, impacts, len(self.weights))
        self._visit(self.root, len(self.tree.levels) - 1, np.zeros(1, np.int64))

    def _visit(self, items: ItemNode, level: int, nodes: np.ndarray) -> None:
        bounds = self.tree.bounds(level, items)[nodes]
        open_ = bounds >= self.needed[items.first:items.last].min()
        nodes = nodes[open_]
        if not len(nodes):
            return
        if not level and not items.parts:
            self._offer(items.first, nodes, bounds[open_])
            return
        # Single documents are compared with single items only.
        if level > 1 or level and not items.parts:
            level, nodes = level - 1, self.tree.below(level, nodes)
        for part in items.parts or [items]:
            self._visit(part, level, nodes)

    def _offer(self, item: int, rows: np.ndarray, scores: np.ndarray) -> None:
        if len(scores) > self.k:
            good = scores >= np.partition(scores, -self.k)[-self.k]
            rows, scores = rows[good], scores[good]
        new = [(-score, self.ids[row] is None, self.ids[row] or 0) for row, score in zip(rows.tolist(), scores.tolist())]
        self.best[item] = best = sorted(self.best[item] + new)[:self.k]
        if len(best) == self.k:
            self.needed[item] = -best[-1][0]


def _search_block(docs: DataFrame, items: dict[int | None, set[bytes]], k: int) -> DataFrame:
    """The best documents of some items: up to ``k`` of each task's documents for each item."""
    numbers = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    vectors = saved(term_counts(docs, numbers), "term_counts")
    n_docs, n_all = vectors.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    for term, holding in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
    rarity = np.argsort(np.argsort(-weights, kind="stable"))
    # Items that share their rarest terms lie together.
    named = sorted(((item_id, np.array(sorted(numbers[term] for term in terms))) for item_id, terms in items.items()),
                   key=lambda item: sorted(rarity[item[1]].tolist()))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search([terms for _, terms in named], weights, k)
        for batch in batches:
            norms = np.array([10 + 90 * n * n_docs // max(n_all, 1) for n in batch.column(1).to_pylist()], np.int64)
            terms, counts = (batch.column(i) for i in (2, 3))
            found.add(batch.column(0).to_pylist(), norms, terms.value_lengths().to_numpy(),
                      terms.flatten().to_numpy(), counts.flatten().to_numpy())
        rows = [(item_id, None if no_id else doc_id, -score)
                for (item_id, _), best in zip(named, found.best) for score, no_id, doc_id in best]
        yield pa.record_batch([pa.array(column, pa.int64()) for column in (zip(*rows) if rows else [[]] * 3)],
                              ["item_id", "doc_id", "score"])

    return vectors.mapInArrow(search, "item_id long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring rows of ``docs`` (doc_id, text) for every item of
    ``items`` (item_id, text): item_id, rank, doc_id and score.

    Terms are runs of ASCII letters, digits and non-ASCII characters, A-Z
    lower-cased.  Scores are whole numbers of the BM25 kind: rare terms weigh
    more, repeats add less and less, long texts count for less.  Equal scores
    rank by doc_id, null ids last; a repeated row takes a rank each time.  Rows
    with one item_id are one item.  Null texts have no terms, and an item
    without a match has no row.  Items go to the tasks in blocks of about 4 MB
    of text, with one pass over the documents for each.
    """
    texts = saved(items.select(F.col("item_id").cast("long"), "text").dropna(subset=["text"]).distinct(), "items")
    blocks = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        terms: dict[int | None, set[bytes]] = {}
        for item_id, text in texts.where(spread(F.col("item_id"), blocks) == block).collect():
            terms.setdefault(item_id, set()).update(plain_words(text.encode()))
        if terms := {item_id: some for item_id, some in terms.items() if some}:
            found = found.union(_search_block(docs, terms, k))
    ranked = top_k_per_group(found, ["item_id"], [F.desc("score"), F.asc_nulls_last("doc_id")], k, salt_col="doc_id")
    return ranked.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
