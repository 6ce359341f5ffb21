"""Token counts of texts by byte-pair merging with a heap over a linked list.

A word starts as a list of symbols.  The adjacent pair with the lowest rank is
merged again and again; what remains is the count, initial symbols minus
merges.  No token ids are looked up or kept.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

KNOWN_PIECES = 1 << 19
#: Longer keys are rare and would fill the memory, so their results are not kept.
LONGEST_KEY = 64


class Counts(dict):
    """Remembers the result of ``count`` for each key of ordinary length."""

    def __init__(self, count):
        super().__init__()
        self.count = count

    def __missing__(self, key) -> int:
        n = self.count(key)
        if len(key) <= LONGEST_KEY:
            self[key] = n
        return n


class PairMerger:
    """Counts tokens as the byte-pair model of a ``tokenizers`` JSON file does.

    The file's normaliser and word splitter prepare each distinct stretch
    between ASCII white space; a special token's string counts as one token.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else lambda s: s
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        special = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or "(?!)")
        self.suffix = model["end_of_word_suffix"] or ""
        self.symbols = symbols = model["vocab"]
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self.ranks = {(symbols[a], symbols[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [symbols[a + b] for a, b in merges]
        self.words, self.stretches = Counts(self._word), Counts(self._stretch)

    def _word(self, word: str) -> int:
        symbols = [self.symbols[x] for x in (*word[:-1], word[-1] + self.suffix)]
        ranks, end = self.ranks, len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapify(heap)
        left = end
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if j == end or ranks.get((symbols[i], symbols[j])) != rank:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = self.merged[rank], None
            left -= 1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (rank := ranks.get((symbols[i], symbols[k]))) is not None:
                    heappush(heap, (rank, i))
            if (h := before[i]) >= 0 and (rank := ranks.get((symbols[h], symbols[i]))) is not None:
                heappush(heap, (rank, h))
        return left

    def _stretch(self, stretch: bytes) -> int:
        text = stretch.decode()
        parts = self.special.split(text)
        return len(parts) - 1 + sum(self.words[word] for part in parts if part
                                    for word, _ in self.split(self.normalize(part)))

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Tokens per text."""
        for known in (self.words, self.stretches):
            if len(known) > KNOWN_PIECES:
                known.clear()
        cut = [text.split() for text in texts]
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        tokens = np.fromiter(map(self.stretches.__getitem__, chain.from_iterable(cut)), np.int64, int(sizes.sum()))
        return np.diff(np.concatenate([[0], np.cumsum(tokens)])[np.concatenate([[0], np.cumsum(sizes)])])


@lru_cache(1)
def merger_of(tokenizer_file: str) -> PairMerger:
    """One merger per Python worker, so its counts stay known from task to task."""
    return PairMerger(tokenizer_file)


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of
    every row of ``docs`` (doc_id, text).  A null text has no bytes and no tokens."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = merger_of(tokenizer_file)
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
                texts = [text or b"" for text in part.column(1).cast(pa.binary()).to_pylist()]
                tokens = merger.count(texts)
                yield pa.record_batch({"doc_id": part.column(0), "n_bytes": pa.array(map(len, texts), pa.int64()),
                                       "n_tokens": pa.array(tokens), "over_limit": pa.array(tokens > limit)})

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
