"""Documents as token ids in Arrow files of fixed-length sequences.

A shard is one Arrow IPC file.  Each of its rows is a sequence of
``sequence_length`` token ids with two masks of the same length, all as
fixed-size lists, so sequence ``i`` is a slice at a known place of a
memory-mapped file.  Documents follow one another across sequences; only the
last sequence of a shard is padded.  A second file per shard lists its
documents with their first token and length.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasebook.llm.common import saved, spans
from leasebook.sources.storage import fresh_dir

#: Unicode white space.  A byte-level vocabulary never joins a character to white space on its right.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: A space inside or at the end of a longer gap, where the tokenizer does not cut.  Before any other space it does.
INNER_SPACE = f"[{SPACE}] ([{SPACE}]|$)"
KNOWN_PIECES, KNOWN_IDS = 1 << 19, 1 << 22
TEXT_CHUNK = 1 << 22
ROWS_PER_BATCH = 512


class Numbers(dict):
    """Numbers keys in the order they are first asked for and lists the new ones."""

    def __init__(self):
        super().__init__()
        self.new = []

    def __missing__(self, key) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number


class Encoder:
    """Encodes texts with a byte-level tokenizer file, each distinct piece once.

    Texts are cut only at white space where the tokenizer cuts as well, so the
    ids are those of the whole text.  Texts that contain a special token's
    string are encoded whole.  When there are more than ``KNOWN_PIECES`` pieces
    or they hold more than ``KNOWN_IDS`` ids, only those used most stay known,
    up to half of either.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # Words of plain letters are never cut, so they go to the model at once, their space written as it is there.
        self.uncut = Tokenizer(self.tokenizer.model)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        # Marks that no token joins to a letter before them: "word..." is the ids of "word" and those of "...".
        joined = {token[at + 1] for token in self.tokenizer.get_vocab() for at in range(len(token) - 1) if token[at] in ascii_letters}
        marks = "".join(mark for mark in punctuation if mark not in joined)
        self.marked = re.compile(f"( ?[A-Za-z]+)([{re.escape(marks)}]+)" if marks else "(?!)")
        self.known, self.used = Numbers(), np.empty(0, np.int64)
        self.ids, self.starts, self.lengths = np.empty(0, self.dtype), np.empty(0, np.int64), np.empty(0, np.int64)

    def _forget(self) -> None:
        kept = np.argsort(-self.used, kind="stable")[:min(KNOWN_PIECES // 2, np.count_nonzero(self.used > 1))]
        kept = np.sort(kept[np.cumsum(self.lengths[kept]) <= KNOWN_IDS // 2])
        pieces, self.known = list(self.known), Numbers()
        self.known.update((pieces[i], number) for number, i in enumerate(kept.tolist()))
        self.ids, self.lengths = self.ids[spans(self.starts[kept], self.lengths[kept])], self.lengths[kept]
        self.starts, self.used = np.cumsum(self.lengths) - self.lengths, 0 * self.lengths

    def _add(self, numbers: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        self.starts[numbers], self.lengths[numbers] = len(self.ids) + np.cumsum(lengths) - lengths, lengths
        self.ids = np.concatenate([self.ids, ids])

    def _learn(self) -> None:
        new, first = self.known.new, len(self.lengths)
        # Words and marks that were not known either join the new pieces.
        marked = {i: (self.known[m[1]], self.known[m[2]]) for i, m in enumerate(map(self.marked.fullmatch, new[:])) if m}
        self.starts, self.lengths = np.pad(self.starts, (0, len(new))), np.pad(self.lengths, (0, len(new)))
        words, others = [], []
        for i, piece in enumerate(new):
            if i not in marked:
                (words if piece.isascii() and piece[piece[0] == " ":].isalpha() else others).append(i)
        for tokenizer, numbers, pieces in ((self.uncut, words, [new[i].replace(" ", "Ġ") for i in words]),
                                           (self.tokenizer, others, [new[i] for i in others])):
            found = [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            self._add(np.array(numbers, np.int64) + first, lengths,
                      np.fromiter(chain.from_iterable(found), self.dtype, lengths.sum()))
        parts = np.array(list(marked.values()), np.int64).reshape(-1, 2)
        self._add(np.array(list(marked), np.int64) + first, self.lengths[parts].sum(axis=1),
                  self.ids[spans(self.starts[parts].ravel(), self.lengths[parts].ravel())])
        self.used = np.pad(self.used, (0, len(new)))
        self.known.new = []

    def _cut(self, texts: list[str]) -> tuple[list[list[str]], pa.Array]:
        """The first pieces of each text, and the words that follow them, each after one space."""
        inner = pc.match_substring_regex(pa.array(texts, pa.large_string()), INNER_SPACE).to_pylist()
        first, rest = [], []
        for text, uneven in zip(texts, inner):
            whole = any(s in text for s in self.special)
            head, space, tail = (text, "", "") if whole or uneven else text.partition(" ")
            first.append(PIECES.findall(text) if uneven and not whole else [head] if head else [])
            rest.append(tail if space else None)
        return first, pc.split_pattern(pa.array(rest, pa.large_string()), " ")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if len(self.known) > KNOWN_PIECES or len(self.ids) > KNOWN_IDS:
            self._forget()
        first, rest = self._cut(texts)
        n_first = np.fromiter(map(len, first), np.int64, len(first))
        n_rest = pc.fill_null(pc.list_value_length(rest), 0).to_numpy().astype(np.int64)
        # Each distinct word is looked up once.
        words = rest.flatten().dictionary_encode()
        numbers = np.fromiter((self.known[f" {word}"] for word in words.dictionary.to_numpy(zero_copy_only=False)),
                              np.int64, len(words.dictionary))
        pieces = n_first + n_rest
        starts = np.cumsum(pieces) - pieces
        which = np.empty(pieces.sum(), np.int64)
        which[spans(starts, n_first)] = np.fromiter(map(self.known.__getitem__, chain.from_iterable(first)), np.int64, n_first.sum())
        which[spans(starts + n_first, n_rest)] = numbers[words.indices.to_numpy()]
        if self.known.new:
            self._learn()
        self.used += np.bincount(which, minlength=len(self.used))
        lengths = self.lengths[which]
        ends = np.cumsum(lengths)
        at = spans(self.starts[which], lengths)
        ends = np.concatenate([[0], ends])
        return self.ids[at], np.diff(ends[np.concatenate([[0], np.cumsum(pieces)])])


@lru_cache(1)
def encoder_of(tokenizer_file: str) -> Encoder:
    """One encoder per Python worker, so its pieces stay known from task to task."""
    return Encoder(tokenizer_file)


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts in groups of bounded total length; one text is never cut."""
    ids, texts, length = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc_id)
            texts.append(text.as_py() or "")
            length += len(texts[-1])
            if length >= TEXT_CHUNK:
                yield ids, texts
                ids, texts, length = [], [], 0
    if ids:
        yield ids, texts


def _sequence_schema(dtype, length: int) -> pa.Schema:
    return pa.schema([("input_ids", pa.list_(pa.from_numpy_dtype(dtype), length)),
                      ("is_token", pa.list_(pa.bool_(), length)), ("is_document_end", pa.list_(pa.bool_(), length))])


class ShardWriter:
    """Packs documents into sequences and writes them batch by batch."""

    def __init__(self, sink, dtype, length: int):
        self.schema, self.length = _sequence_schema(dtype, length), length
        self.file = pa.ipc.new_file(sink, self.schema)
        self.ids, self.ends = [], []
        self.waiting = self.total = 0

    def add(self, ids: np.ndarray, ends: np.ndarray) -> None:
        self.ids.append(ids)
        self.ends.append(ends)
        self.waiting += len(ids)
        self.total += len(ids)
        if self.waiting >= self.length * ROWS_PER_BATCH:
            self._write()

    def _write(self, all_: bool = False) -> None:
        """Write full batches, and with ``all_`` also what is left, padded to whole sequences."""
        ids, ends, step = np.concatenate(self.ids), np.concatenate(self.ends), self.length * ROWS_PER_BATCH
        stop = len(ids) if all_ else len(ids) // step * step
        for at in range(0, stop, step):
            some = ids[at:at + step]
            pad = -len(some) % self.length
            columns = [np.pad(some, (0, pad)), np.arange(len(some) + pad) < len(some), np.pad(ends[at:at + step], (0, pad))]
            self.file.write_batch(pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(x), self.length)
                                                   for x in columns], schema=self.schema))
        self.ids, self.ends, self.waiting = [ids[stop:]], [ends[stop:]], len(ids) - stop

    def close(self) -> None:
        if self.waiting:
            self._write(all_=True)
        self.file.close()


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str,
                      sequence_length: int = 2048) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into shards under ``folder``, in ascending
    doc_id order, and return one row per shard: path, first_doc_id, n_documents, n_tokens.

    A null text is an empty one: it has only the end id.  Null ids come first;
    rows with equal ids follow each other by text.  ``folder`` must be open to
    all executors through pyarrow (file, s3, gs, hdfs ...).  Every attempt of a
    task writes files of its own and the returned table names those of the
    attempts that succeeded, so lost executors and repeated tasks do no harm.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        writer = None
        for doc_ids, texts in _chunks(batches):
            if writer is None:
                encoder, name = encoder_of(tokenizer_file), uuid.uuid4().hex
                store.create_dir(root, recursive=True)
                sink = store.open_output_stream(f"{root}/{name}.sequences.arrow")
                writer, listed = ShardWriter(sink, encoder.dtype, sequence_length), []
            ids, lengths = encoder.encode(texts)
            after = np.cumsum(lengths)
            listed.append(pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64()),
                                           "first_token": pa.array(writer.total + after - lengths + np.arange(len(after))),
                                           "n_tokens": pa.array(lengths + 1)}))
            ends = np.zeros(len(ids) + len(after), bool)
            ends[after + np.arange(len(after))] = True
            writer.add(np.insert(ids, after, end_id), ends)
        if writer is not None:
            writer.close()
            sink.close()
            with store.open_output_stream(f"{root}/{name}.documents.arrow") as out:
                with pa.ipc.new_file(out, listed[0].schema) as file:
                    for batch in listed:
                        file.write_batch(batch)
            yield pa.record_batch({"path": [f"{folder}/{name}"], "first_doc_id": listed[0].column(0)[:1],
                                   "n_documents": [sum(map(len, listed))], "n_tokens": [writer.total]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return saved(ordered.mapInArrow(write, "path string, first_doc_id long, n_documents long, n_tokens long"), "shards")


def open_shard(path: str) -> tuple[pa.ipc.RecordBatchFileReader, pa.Table]:
    """A shard's sequences and its document list.  Local files are mapped, not read."""
    store, at = pafs.FileSystem.from_uri(path)
    if isinstance(store, pafs.LocalFileSystem):
        return tuple(f(pa.ipc.open_file(pa.memory_map(f"{at}.{kind}.arrow")))
                     for kind, f in (("sequences", lambda x: x), ("documents", lambda x: x.read_all())))
    return (pa.ipc.open_file(store.open_input_file(f"{at}.sequences.arrow")),
            pa.ipc.open_file(store.open_input_file(f"{at}.documents.arrow")).read_all())


def read_sequence(sequences: pa.ipc.RecordBatchFileReader, number: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Ids, token mask and end-of-document mask of one sequence of a shard, as slices
    of the file.  All batches but the last have equally many sequences."""
    batch, row = divmod(number, sequences.get_batch(0).num_rows)
    return tuple(column[row].values for column in sequences.get_batch(batch).columns)


def _runs(sequences: pa.ipc.RecordBatchFileReader) -> Iterator[np.ndarray]:
    """The ids of a shard without padding, batch by batch."""
    for i in range(sequences.num_record_batches):
        batch = sequences.get_batch(i)
        ids, real = (batch.column(k).flatten() for k in (0, 1))
        yield ids.to_numpy()[:real.true_count]


def _crc32s(sequences: pa.ipc.RecordBatchFileReader, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of each document's ids as little-endian 32-bit integers."""
    sums, runs, run, at = np.zeros(len(lengths), np.int64), _runs(sequences), np.empty(0, "<u4"), 0
    for k, left in enumerate(lengths.tolist()):
        crc = 0
        while left:
            if at == len(run):
                run, at = next(runs).astype("<u4"), 0
            take = min(left, len(run) - at)
            crc = zlib.crc32(run[at:at + take], crc)
            at, left = at + take, left - take
        sums[k] = crc
    return sums


def read_token_files(shards: DataFrame) -> DataFrame:
    """Read shards back: doc_id, start (tokens of all documents before it),
    n_tokens (its end id included) and ids_crc32 of every document."""
    spark = shards.sparkSession
    before = Window.orderBy(F.asc_nulls_first("first_doc_id"), "path").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file: a task for each.
    files = shards.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before")).collect()
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if not files:
        return spark.createDataFrame([], schema)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sequences, listed = open_shard(row["path"])
                lengths = listed["n_tokens"].to_numpy()
                yield pa.record_batch({
                    "doc_id": listed["doc_id"].combine_chunks(),
                    "start": pa.array(listed["first_token"].to_numpy() + row["before"]),
                    "n_tokens": pa.array(lengths), "ids_crc32": pa.array(_crc32s(sequences, lengths))})

    tasks = spark.createDataFrame(files, "path string, before long").coalesce(1).repartition(len(files))
    return tasks.mapInArrow(read, schema)


def token_files(docs: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Write ``docs`` to a new folder of the shared location and describe each
    document from the files (see ``write_token_files`` and ``read_token_files``)."""
    folder = fresh_dir(docs.sparkSession, "corpus", "tokens")
    return read_token_files(write_token_files(docs, tokenizer_file, end_id, folder))
