"""Spelling variants: words of a corpus that differ from a more frequent word by one letter.

One error leaves either the first or the last half of a word as it was.  Words
that share a half meet in one block, where an index over the delimited words
extends matches to the right and to the left: it matches one half exactly and
then goes on across the other with one error.  Intervals of suffix ranks stand
for all words that match so far, so no two words are compared with each other.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebook.llm.common import saved, spans

WORD = "[A-Za-zÀ-ÿ]"
BLOCK_WORDS = 30_000
WORDS_AT_ONCE = 1 << 18

c = F.col


def word_counts(docs: DataFrame, shortest: int) -> DataFrame:
    """word and n, its occurrences in all texts, of every word of ``shortest`` letters or more."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, found = re.compile(f"{WORD}{{{shortest},}}").findall, Counter()

        def counted() -> pa.RecordBatch:
            return pa.record_batch({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                found.update(find((text.as_py() or b"").lower().decode("utf-8", "replace")))
                if len(found) > WORDS_AT_ONCE:
                    yield counted()
                    found.clear()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class SuffixRanks:
    """An FM-index of a text: the suffixes that begin with a pattern are an interval
    of ranks, and every step puts one more letter before the pattern."""

    def __init__(self, text: np.ndarray):
        self.size, step, rank = len(text), 1, text
        while True:  # sort by ever longer beginnings, twice as long each time
            pairs = rank * (self.size + 1) + np.roll(rank, -step)
            self.starts = np.argsort(pairs, kind="stable")
            fresh = np.diff(pairs[self.starts], prepend=-1) != 0
            rank = np.empty_like(text)
            rank[self.starts] = np.cumsum(fresh) - 1
            if fresh.all():
                break
            step *= 2
        self.before, self.n_letters = text[self.starts - 1], int(text.max()) + 1
        order = np.argsort(self.before, kind="stable")
        self.places = self.before[order] * self.size + order

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more letter each.  Empty where no suffix is left."""
        return tuple(np.searchsorted(self.places, letter * self.size + end) for end in (low, high))

    def letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of intervals with letters that may extend them, each pair once."""
        wide, many = high - low > self.n_letters, high - low
        few = np.flatnonzero(~wide)
        listed = np.repeat(few, many[few]) * self.n_letters + self.before[spans(low[few], many[few])]
        every = (np.flatnonzero(wide)[:, None] * self.n_letters + np.arange(self.n_letters)).ravel()
        return np.divmod(np.concatenate([np.unique(listed), every]), self.n_letters)


def _one_error(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, asked: np.ndarray, exact: np.ndarray,
               first: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of an asked word and a word one error away, both as places in ``starts``.

    The words lie in ``text`` from ``starts`` to ``ends``, with a zero before and after each, and are read from
    their end.  The ``exact`` letters read first must match.  After them one letter may be replaced by a larger
    one or be dropped, so a pair comes only from one of its words.  Of equal letters in a row one is dropped, that
    without an equal neighbour at distance ``first`` (1 or -1).
    """
    index, found, read = SuffixRanks(text), [], 0
    word, at, wrong = asked, ends[asked] - 1, np.zeros(len(asked), bool)
    low, high = index.extend(0 * asked, 0 * asked, 0 * asked + index.size)
    while len(word):
        letter = text[at]
        free = np.flatnonzero(~wrong & (read >= exact[word]) & (letter > 0))
        dropped = free[text[at[free] + first] != letter[free]]
        which, other = index.letters(low[free], high[free])
        larger = other > letter[free[which]]
        replaced, other = free[which[larger]], other[larger]
        ways = [(np.arange(len(word)), *index.extend(letter, low, high), letter == 0, wrong),
                (replaced, *index.extend(other, low[replaced], high[replaced]), other == 0, other > 0),
                (dropped, low[dropped], high[dropped], 0 * dropped > 0, 0 * dropped == 0)]
        way, low, high, whole, wrong = (np.concatenate(part) for part in zip(*ways))
        hit = (low < high) & whole & wrong
        found.append((word[way[hit]], np.searchsorted(starts, index.starts[low[hit]] + 1)))
        on = (low < high) & ~whole
        word, at, low, high, wrong, read = word[way[on]], at[way[on]] - 1, low[on], high[on], wrong[on], read + 1
    return tuple(np.concatenate(part) for part in zip(*found))


def near_pairs(words: list[str], ask_first: np.ndarray, ask_last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words that differ by one letter inserted, deleted or replaced, each pair once.

    ``ask_first`` and ``ask_last`` tell which words to search by their first and by their last half.
    """
    lengths = np.array([len(word) for word in words])
    ends = np.cumsum(lengths + 1)
    starts, pairs = ends - lengths, []
    for asked, exact, first, way in ((ask_last, lengths - lengths // 2, -1, 1), (ask_first, lengths // 2, 1, -1)):
        text = "\0".join(["", *(word[::way] for word in words), ""]).encode("latin-1")
        letters = np.unique(np.frombuffer(text, np.uint8), return_inverse=True)[1].astype(np.int64)
        pairs.append(_one_error(letters, starts, ends, np.flatnonzero(asked), exact, first))
    return tuple(np.concatenate(part) for part in zip(*pairs))


def _forms_in_block(rows: pa.Table) -> pa.Table:
    """For each word of a block how many near words it has there, and the most frequent of them."""
    rows = rows.sort_by("word")
    n = rows["n"].to_numpy()
    a, b = near_pairs(rows["word"].to_pylist(), rows["first"].to_numpy(), rows["last"].to_numpy())
    word, near = np.concatenate([a, b]), np.concatenate([b, a])
    order = np.lexsort((near, -n[near], word))
    word, best, many = np.unique(word[order], return_index=True, return_counts=True)
    form = near[order][best]
    return pa.table({"word": rows["word"].take(word), "n_near": many, "form": rows["word"].take(form), "form_n": n[form]})


def near_forms(words: DataFrame) -> DataFrame:
    """word, n_near and best (less_n: the negative n, and form) of all ``words`` (word, n) that have a near word.

    A word goes to the blocks of its own halves and of the halves that a word one letter longer would share with
    it.  Only words with one half in common must share a block, so blocks stay small however many words there are.
    """
    blocks = 1 + 3 * words.count() // BLOCK_WORDS
    size, halves = F.length("word"), []
    for longer in (0, 1):
        half = F.floor((size + longer) / 2).cast("int")
        rest = size + longer - half
        halves += [F.struct(F.substring("word", F.lit(1), half).alias("half"), F.lit(not longer).alias("first"), F.lit(False).alias("last")),
                   F.struct(F.substring("word", size - rest + 1, rest).alias("half"), F.lit(False).alias("first"), F.lit(not longer).alias("last"))]
    placed = (words.select("word", "n", F.explode(F.array(*halves)).alias("at"))
              .groupBy(F.pmod(F.xxhash64("at.half"), F.lit(blocks)).alias("block"), "word")
              .agg(F.max("n").alias("n"), F.max("at.first").alias("first"), F.max("at.last").alias("last")))
    found = placed.repartition(blocks, "block").groupBy("block").applyInArrow(
        lambda rows: _forms_in_block(rows), "word string, n_near long, form string, form_n long")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                     F.min(F.struct((-c("form_n")).alias("less_n"), "form")).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """word and root, the end of its chain, for all of ``forms`` (word, form).  Each
    round doubles the steps taken, and each step multiplies n, so few are needed."""
    now, moved = forms.select("word", c("form").alias("root")), True
    while moved:
        further = now.select(c("word").alias("root"), c("root").alias("next"))
        now = saved(now.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), c("next").isNotNull().alias("moved")), "roots")
        moved = bool(now.where("moved").head(1))
    return now.select("word", "root")


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """Group the words of ``docs`` (text) by the spelling they are variants of.

    Words are whole runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF), only A-Z lower-cased, with ``shortest``
    letters or more and at least ``least`` occurrences.  Returns word, its number of occurrences n, how many such
    words are one inserted, deleted or replaced letter away (n_near), the most frequent of these if it occurs
    ``ratio`` (2 or more) times as often (form and form_n; else null; equal counts: the first by code points), and
    root, where following the forms ends.  Null texts have no words.
    """
    words = saved(word_counts(docs, shortest).where(c("n") >= least), "words")
    has_form = -c("best.less_n") >= ratio * c("n")
    found = saved(words.join(near_forms(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, c("best.form")).alias("form"),
        F.when(has_form, -c("best.less_n")).alias("form_n")), "forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
