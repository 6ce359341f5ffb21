"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A three-letter sequence is the
product of its letters' vectors, each rotated by its place, so order counts.
A text is the sum of its sequences, a language the sum of its texts, and a
text's language is the one whose sum points most nearly the same way.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leasebook.llm.common import spread

c = F.col
DIMENSIONS = 1024
#: How many vectors there are: one for gaps between words, and one for all letters whose code points are a
#: multiple of ``ALPHABET - 1`` apart.
ALPHABET = 4096
GAP = 0
#: Sequences whose vectors are in memory at once.
SEQUENCES = 1 << 14
UNKNOWN = "und"
TEXT_CHUNK = 1 << 20


@lru_cache(1)
def _letters() -> np.ndarray:
    """For each Unicode code point, whether it is a letter."""
    return np.fromiter((unicodedata.category(chr(i))[0] == "L" for i in range(0x110000)), bool, 0x110000)


@lru_cache(1)
def _letter_vectors() -> list[np.ndarray]:
    """The letters' vectors, rotated for the first, second and third place."""
    vectors = np.random.default_rng(7).integers(0, 2, (ALPHABET, DIMENSIONS), np.int8) * 2 - 1
    return [np.roll(vectors, place, 1) for place in (2, 1, 0)]


def _sequences(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct three-letter sequences of a text and their counts.  All that is
    not a letter counts as one gap between words."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    real = _letters()[points]
    if not real.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    points = np.concatenate([[GAP], np.where(real, 1 + points % (ALPHABET - 1), GAP), [GAP]]).astype(np.int64)
    points = points[np.concatenate([[True], (points[1:] != GAP) | (points[:-1] != GAP)])]
    return np.unique((points[:-2] * ALPHABET + points[1:-1]) * ALPHABET + points[2:], return_counts=True)


def profiles(texts: list[str]) -> np.ndarray:
    """One unit vector per text; zeros for a text without letters."""
    counted = [_sequences(text) for text in texts]
    known = np.unique(np.concatenate([codes for codes, _ in counted])) if counted else np.empty(0, np.int64)
    first, second, third = _letter_vectors()
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(known), SEQUENCES):
        some = known[start:start + SEQUENCES]
        bound = first[some // ALPHABET ** 2] * second[some // ALPHABET % ALPHABET] * third[some % ALPHABET]
        for row, (codes, counts) in zip(out, counted):
            low, high = np.searchsorted(codes, [some[0], some[-1] + 1])
            if low < high:
                row += counts[low:high].astype(np.float32) @ bound[np.searchsorted(some, codes[low:high])].astype(np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1)


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """A batch in pieces of bounded text length, with the texts of its first column."""
    start, length, texts = 0, 0, []
    for i, text in enumerate(batch.column(0)):
        texts.append(text.as_py() or "")
        length += len(texts[-1])
        if length >= TEXT_CHUNK or i + 1 == len(batch):
            yield batch.slice(start, len(texts)), texts
            start, length, texts = i + 1, 0, []


def learn_languages(labelled: DataFrame, texts_per_language: int = 20_000) -> dict[str, np.ndarray]:
    """A unit vector for each value of ``lang`` in ``labelled`` (text, lang).

    Fits on about ``texts_per_language`` texts of each language at most,
    chosen by a hash of the text; rows without a text or language are ignored.
    """
    labelled = labelled.select("text", "lang").dropna()
    rates = [F.lit(x) for row in labelled.groupBy("lang").count().collect()
             for x in (row["lang"], min(1.0, texts_per_language / row["count"]))]
    if not rates:
        return {}
    chosen = labelled.where(spread(c("text"), 1 << 20) < F.create_map(*rates)[c("lang")] * (1 << 20))

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part, texts in _parts(batch):
                vectors, languages = profiles(texts), np.array(part.column(1).to_pylist(), object)
                for language in set(languages):
                    sums[language] = sums.get(language, 0) + vectors[languages == language].sum(0, np.float64)
        yield pa.record_batch({"lang": pa.array(list(sums), pa.string()),
                               "total": pa.array([x.tolist() for x in sums.values()], pa.list_(pa.float64()))})

    totals = (chosen.mapInArrow(add_up, "lang string, total array<double>")
              .select("lang", F.posexplode("total")).groupBy("lang", "pos").agg(F.sum("col").alias("total")))
    learned: dict[str, np.ndarray] = {}
    for row in totals.collect():
        learned.setdefault(row["lang"], np.zeros(DIMENSIONS))[row["pos"]] = row["total"]
    return {language: total / (np.linalg.norm(total) or 1) for language, total in sorted(learned.items())}


def detect_languages(docs: DataFrame, languages: dict[str, np.ndarray], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, lang_pred and score of every row of ``docs`` (text).

    ``score`` is the cosine with the language's vector, 0 where it is
    negative.  A null text, one without letters, and every text when no
    language was learned get ``und`` with score 0; ties go to the first name.
    Columns of ``keep`` must not be called lang_pred or score.
    """
    names = np.array([*languages, UNKNOWN], object)
    known = np.stack([*languages.values(), np.zeros(DIMENSIONS)]).astype(np.float32)

    def detect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in _parts(batch):
                vectors = profiles(texts)
                cosines = vectors @ known.T
                best = np.where(vectors.any(1), cosines[:, :-1].argmax(1) if len(names) > 1 else 0, len(names) - 1)
                score = np.clip(cosines[np.arange(len(best)), best].astype(float), 0, 1)
                found = [pa.array(names[best], pa.string()), pa.array(score)]
                yield pa.record_batch([*(part.column(i) for i in places), *found], [*keep, "lang_pred", "score"])

    columns = ["text", *(name for name in keep if name != "text")]
    places, texts = [columns.index(name) for name in keep], docs.select(*(c(f"`{name}`") for name in columns))
    schema = T.StructType([*(texts.schema[i] for i in places), T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return texts.mapInArrow(detect, schema)
