"""Benchmark passages inside documents, found by greedy string tiling.

A document and a benchmark item are candidates when they share runs of five
words.  Tiling then takes the longest common run of words not yet taken, again
and again, so a passage counts as found even if its sentences were reordered.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebook.llm.common import saved, spans, spread

BASE, MODULUS = 1_000_003, (1 << 61) - 1
MIX = np.uint64(0x9E3779B97F4A7C15)
BLOCK_BYTES = 16 << 20
#: Items of fewer words are found only where they are the whole text.
SHORTEST = 3
#: How the Unicode names of characters begin whose scripts put no spaces between words.
UNSPACED = ("CJK ", "IDEOGRAPHIC ", "HIRAGANA ", "KATAKANA", "HALFWIDTH KATAKANA", "BOPOMOFO ", "THAI ", "LAO ", "KHMER ",
            "MYANMAR ", "TAI ", "NEW TAI ", "BALINESE ", "JAVANESE ", "YI ", "HENTAIGANA ", "TANGUT ", "NUSHU ")


class _Letters(dict):
    """What each character becomes before a text is split at spaces; filled as characters come up."""

    def __missing__(self, point: int) -> str:
        char = chr(point)
        kind = unicodedata.category(char)
        if point < 128:
            out = char.lower() if char.isalnum() else " "
        elif kind[0] in "PZ" or kind in ("Cc", "Cf"):
            out = " "
        elif kind[0] in "LMN" and not unicodedata.name(char, "").startswith(UNSPACED):
            out = char
        else:
            out = f" {char} "
        self[point] = out
        return out


_LETTERS = _Letters()


def split_words(text: str) -> list[str]:
    """Runs of letters, marks and digits, A-Z lower-cased.  Each character of a script
    without spaces is a word, and so is each symbol outside ASCII."""
    return text.translate(_LETTERS).split()


def _windows(tokens: list[int], taken: list[bool], length: int) -> Iterator[tuple[int, int]]:
    """Start and Karp-Rabin hash of every run of ``length`` free tokens."""
    top, value, free = pow(BASE, length, MODULUS), 0, 0
    for i, token in enumerate(tokens):
        if taken[i]:
            value = free = 0
            continue
        value, free = (value * BASE + token + 1) % MODULUS, free + 1
        if free > length:
            value = (value - top * (tokens[i - length] + 1)) % MODULUS
        if free >= length:
            yield i - length + 1, value


def greedy_tiles(item: list[int], text: list[int], shortest: int) -> list[tuple[int, int, int]]:
    """Longest common runs that do not overlap, as (start in item, start in text,
    length), each of ``shortest`` tokens or more.  Negative tokens match nothing."""
    item_taken, text_taken = ([x < 0 for x in tokens] for tokens in (item, text))

    def meet(length: int) -> bool:
        hashes = {value for _, value in _windows(item, item_taken, length)}
        return any(value in hashes for _, value in _windows(text, text_taken, length))

    tiles, longest = [], min(len(item), len(text))
    while longest >= shortest and meet(shortest):
        low, high = shortest, longest
        while low < high:  # a common run of some length holds one of every smaller length
            middle = (low + high + 1) // 2
            low, high = (middle, high) if meet(middle) else (low, middle - 1)
        places = defaultdict(list)
        for a, value in _windows(item, item_taken, low):
            places[value].append(a)
        for free in places.values():
            free.reverse()
        for b, value in list(_windows(text, text_taken, low)):
            free = places.get(value, [])
            while free and any(item_taken[free[-1]:free[-1] + low]):
                free.pop()
            if free and not any(text_taken[b:b + low]) and item[free[-1]:free[-1] + low] == text[b:b + low]:
                a = free.pop()
                item_taken[a:a + low] = text_taken[b:b + low] = [True] * low
                tiles.append((a, b, low))
        longest = low - 1
    return tiles


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words.  Unequal runs may share one: tiling compares the words."""
    hashes = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        hashes = (hashes ^ words[i:i + len(hashes)].astype(np.uint64)) * MIX
        hashes ^= hashes >> np.uint64(29)
    return hashes


class Benchmark:
    """Items of a benchmark with the places of their runs of ``seed`` words, in the
    order of the runs' hashes.  A shorter item is one run."""

    def __init__(self, items: list[tuple[int, str]], seed: int):
        self.numbers, self.items, runs = {}, [], defaultdict(list)
        for item_id, text in items:
            words = np.array([self.numbers.setdefault(word, len(self.numbers)) for word in split_words(text)], np.int32)
            if len(words):
                size = min(seed, len(words))
                hashes = _run_hashes(words, size)
                runs[size].append((hashes, np.full(len(hashes), len(self.items), np.int32), np.arange(len(hashes), dtype=np.int32)))
                self.items.append((item_id, words))
        self.runs = {}
        for size, parts in runs.items():
            hashes, item, at = (np.concatenate(part) for part in zip(*parts))
            order = np.argsort(hashes, kind="stable")
            self.runs[size] = hashes[order], item[order], at[order]

    def covered(self, text: str, least: float) -> Iterator[tuple[int, int, float]]:
        """(item_id, covered words, share) of the items that tiles of ``text`` cover to ``least`` or more."""
        number = self.numbers.get
        words = np.array([number(word, -1) for word in split_words(text)], np.int32)
        for size, (hashes, item, at) in self.runs.items():
            if size > len(words) or size < SHORTEST and size != len(words):
                continue
            wanted = _run_hashes(words, size)
            low = np.searchsorted(hashes, wanted)
            hit = np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == wanted)
            many = np.searchsorted(hashes, wanted[hit], "right") - low[hit]
            run, place = spans(low[hit], many), np.repeat(hit, many)
            order = np.argsort(item[run], kind="stable")
            run, place = run[order], place[order]
            for some in np.split(np.arange(len(run)), np.flatnonzero(np.diff(item[run])) + 1) if len(run) else ():
                yield from self._tiled(int(item[run[some[0]]]), at[run[some]], words, place[some], size, least)

    def _tiled(self, item: int, in_item: np.ndarray, words: np.ndarray, in_text: np.ndarray, size: int,
               least: float) -> Iterator[tuple[int, int, float]]:
        """The item, if tiles cover enough of it; runs of ``size`` words are shared at the given places."""
        (item_id, wanted), run = self.items[item], np.arange(size)
        if len(np.unique(in_item[:, None] + run)) < least * len(wanted):
            return  # tiles cover no more than the shared runs do
        shared = np.unique(in_text[:, None] + run)
        # The rest of the text is in no tile; a gap keeps runs apart.
        kept = np.insert(words[shared], np.flatnonzero(np.diff(shared) > 1) + 1, -1)
        found = sum(length for _, _, length in greedy_tiles(wanted.tolist(), kept.tolist(), size))
        if found >= least * len(wanted):
            yield item_id, found, found / len(wanted)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, seed: int = 5, least: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: doc_id, item_id,
    covered_words and coverage, the share of the item's words inside tiles.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Words are
    compared without case (A-Z) and punctuation; in scripts without spaces each character
    is one.  Null texts match nothing.  An item shorter than ``seed`` words must occur as a
    whole, and one of a word or two must be the whole text, as it says little inside others.  The items
    go to the tasks in blocks of about 16 MB, one pass over the documents for each, so a
    benchmark may have any size; repeated rows count once.
    """
    items = saved(benchmark.select("item_id", "text").dropna(subset=["text"]).distinct(), "items")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = None
    for block in range(blocks):
        part = items.where(spread(F.struct("item_id", "text"), blocks) == block).collect()

        def search(batches: Iterable[pa.RecordBatch], part=part) -> Iterator[pa.RecordBatch]:
            index = Benchmark([tuple(row) for row in part], seed)
            for batch in batches:
                rows = [(doc_id.as_py(), *hit) for doc_id, text in zip(batch.column(0), batch.column(1).cast(pa.binary()))
                        for hit in index.covered((text.as_py() or b"").decode("utf-8", "replace"), least)]
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
                    zip(*rows) if rows else [[]] * 4, (pa.int64(), pa.int64(), pa.int64(), pa.float64()))],
                    ["doc_id", "item_id", "covered_words", "coverage"])

        hits = docs.select("doc_id", "text").mapInArrow(
            search, "doc_id long, item_id long, covered_words long, coverage double")
        found = hits if found is None else found.union(hits)
    return found
