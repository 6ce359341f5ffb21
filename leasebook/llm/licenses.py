"""Licence detection with templates compiled to word automata."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

from leasebook.llm.common import plain_words
from leasebook.llm.license_templates import OPENINGS, TEMPLATES

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
MARKUP = re.compile(r"<<(beginOptional|endOptional|var;match=\.\{(\d+),(\d+)\})>>")


class Automaton:
    """Accepts word sequences that start with a template's wording.

    State ``i`` reads ``words[i]``, or any word where that is None, and goes on
    to ``i + 1``; ``skips[i]`` lists states it may enter without reading.
    """

    def __init__(self, template: str):
        self.words: list[bytes | None] = []
        self.skips: dict[int, list[int]] = {}
        opened, at = [], 0
        self.anchor: list[bytes] = []
        for mark in [*MARKUP.finditer(template), None]:
            words = plain_words(template[at:mark.start() if mark else None].encode())
            if words and not opened and not self.anchor:
                self.anchor, self.start = words, len(self.words)
            self.words += words
            if mark is None:
                break
            at = mark.end()
            if mark[1] == "beginOptional":
                opened.append(len(self.words))
            elif mark[1] == "endOptional":
                self.skips.setdefault(opened.pop(), []).append(len(self.words))
            else:
                least, most = int(mark[2]), int(mark[3])
                end = len(self.words) + most
                for i in range(len(self.words) + least, end):
                    self.skips.setdefault(i, []).append(end)
                self.words += [None] * most
        if not self.anchor:
            raise ValueError("a template needs wording that is not optional")

    def _enter(self, state: int, states: set[int]) -> None:
        if state not in states:
            states.add(state)
            for other in self.skips.get(state, ()):
                self._enter(other, states)

    def accepts(self, words: Iterable[bytes]) -> bool:
        """Whether ``words`` begin with the template from its first mandatory wording on."""
        states: set[int] = set()
        self._enter(self.start, states)
        for word in words:
            if len(self.words) in states:
                return True
            after: set[int] = set()
            for state in states:
                if self.words[state] in (None, word):
                    self._enter(state + 1, after)
            if not after:
                return False
            states = after
        return len(self.words) in states


def _places(text: bytes, phrase: bytes) -> Iterator[int]:
    """Where ``phrase`` starts in ``text``; both have a space around every word."""
    at = text.find(phrase)
    while at >= 0:
        yield at
        at = text.find(phrase, at + 1)


class Scanner:
    """Finds phrases and template texts in a document."""

    def __init__(self, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES,
                 openings: Mapping[str, str] = OPENINGS):
        self.phrases = [(b" " + phrase.encode() + b" ", label) for phrase, label in phrases.items()]
        self.automata = [(label, Automaton(template)) for label, template in {**templates, **openings}.items()]
        self.full = set(templates)
        self.anchors = [b" " + b" ".join(automaton.anchor) + b" " for _, automaton in self.automata]

    def scan(self, text: bytes) -> dict:
        words = plain_words(text)
        joined = b" " + b" ".join(words) + b" "
        found = sorted((at, label) for phrase, label in self.phrases for at in _places(joined, phrase))
        base, matched = {label for _, label in found}, set()
        for (label, automaton), anchor in zip(self.automata, self.anchors):
            for at in _places(joined, anchor):
                if automaton.accepts(_following(joined, at)):
                    matched.add(label)
                    break
        return {"n_words": len(words), "n_base": len(found),
                "first_word": joined.count(b" ", 0, found[0][0]) if found else None,
                "last_word": joined.count(b" ", 0, found[-1][0]) if found else None,
                "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | matched)),
                "score": 1.0 if matched & self.full else 0.5 if base or matched else 0.0}


def _following(text: bytes, at: int) -> Iterator[bytes]:
    """The words from a place on, cut off only as they are asked for."""
    at += 1
    while (end := text.find(b" ", at)) >= 0:
        yield text[at:end]
        at = end + 1


def license_scan(docs: DataFrame) -> DataFrame:
    """Licence mentions and notices in every row of ``docs`` (doc_id, text).

    n_words counts the text's words; n_base, first_word and last_word describe
    the places where a phrase of ``PHRASES`` stands, base_labels their licences.
    ``labels`` adds the templates whose mandatory wording stands in the text
    word by word, and the openings of licence texts (``-text``).  ``score`` is 1 with a
    template's full wording, 0.5 with a phrase or an opening only, else 0.  A null text is an empty one.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                        ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [{"doc_id": doc_id.as_py(), **scanner.scan(text.as_py() or b"")}
                 for doc_id, text in zip(batch.column(0), batch.column(1).cast(pa.binary()))], schema)

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long,"
              " base_labels string, labels string, score double")
