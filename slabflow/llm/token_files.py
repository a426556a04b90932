"""Token-id files: encode whole documents and store each shard's ids as a wavelet matrix.

Documents are cut into shards of consecutive ids. A file holds the documents' ids and token
counts and one wavelet matrix of all their tokens, so tokens can be read, counted and looked
up in the compressed file. Files appear under their names only when complete, and the
manifest, written last, lists them.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slabflow.llm.files import gather_shards, read_whole, shard_of, shard_starts, write_whole
from slabflow.llm.wavelet import WaveletMatrix
from slabflow.llm.words import text_slices, word_hashes
from slabflow.session import checkpoint, ship_package, work_dir

END_ID = 1
SHARD_BYTES = 64 << 20
FILE_TOKENS = 1 << 22
CACHED_WORDS = 1_000_000
_MAGIC = b"TOKWAVE1"


class _Growing:
    """An array that is appended to without copying all of it each time."""

    def __init__(self, dtype: type):
        self.room, self.size = np.empty(1024, dtype), 0

    def append(self, values: np.ndarray) -> None:
        if self.size + len(values) > len(self.room):
            room = np.empty(2 * (self.size + len(values)), self.room.dtype)
            room[:self.size] = self.room[:self.size]
            self.room = room
        self.room[self.size:self.size + len(values)] = values
        self.size += len(values)


class WordEncoder:
    """Encodes texts with a tokenizer that never joins text across white space.

    Each distinct word is encoded once and its ids are reused for later texts of the same
    worker. A text that may hold a special token's name (``<|``) is encoded as a whole.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        special = self.tokenizer.get_added_tokens_decoder().items()
        self.border = next(((t.content, k) for k, t in special if t.special and t.content.startswith("<|")
                            and not (t.lstrip or t.rstrip or t.single_word or t.normalized)), None)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.lengths, self.starts, self.pool = _Growing(np.uint64), _Growing(np.int64), _Growing(np.int64), _Growing(np.uint32)
        self._make_table(16)

    def _make_table(self, bits: int) -> None:
        """A hash table of 2**bits places for all words; a word lies at its hash's place or in the next free one."""
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.known, self.entries = np.zeros(1 << bits, np.uint64), np.full(1 << bits, -1, np.int32)
        self._place(self.hashes.room[:self.hashes.size], np.arange(self.hashes.size))

    def _place(self, words: np.ndarray, entries: np.ndarray) -> None:
        at = (words >> self.shift).astype(np.int64)
        while len(words):
            free = self.known[at] == 0
            self.known[at[free]] = words[free]  # of several words for one place, one gets it
            put = self.known[at] == words
            self.entries[at[put]] = entries[put]
            words, entries, at = words[~put], entries[~put], at[~put] + 1 & self.last

    def _learn(self, words: np.ndarray, places: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The entry of each word, after encoding those not seen before. ``places`` are their first bytes in ``data``."""
        entry = self._find(words)
        found = entry < 0
        if not found.any():
            return entry
        new, first, back = np.unique(words[found], return_index=True, return_inverse=True)
        order = np.flatnonzero(found)[first]
        body = data.tobytes()
        # A word ends at white space, or where the next text begins.
        limits = np.append(places[1:], len(body))
        texts = [body[p:q].rstrip() for p, q in zip(places[order].tolist(), limits[order].tolist())]
        lengths, ids = self._encode_words(texts)
        entries = self.lengths.size + np.arange(len(lengths))
        self.starts.append(self.pool.size + np.cumsum(lengths) - lengths)
        self.lengths.append(lengths)
        self.pool.append(ids)
        self.hashes.append(new)
        entry[found] = entries[back]
        if 2 * self.hashes.size > len(self.known):
            self._make_table((2 * self.hashes.size).bit_length())
        else:
            self._place(new, entries)
        return entry

    def _encode_words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each word, and all ids."""
        parts = []
        for k in range(0, len(texts), 5000):  # the library's results are large, so few are held at once
            several = [t.decode("utf-8", "replace") for t in texts[k:k + 5000]]
            if self.border is None:
                ids = [e.ids for e in self.tokenizer.encode_batch_fast(several, add_special_tokens=False)]
                parts.append((np.fromiter(map(len, ids), np.int64, len(ids)), np.fromiter(chain.from_iterable(ids), np.uint32)))
                continue
            # One text with a special token after each word takes less time than as many texts. Ids of
            # words that may hold such a token's name are never used.
            name, border = self.border
            joined = ["".join([("" if "<|" in t else t) + name for t in several[i:i + 100]]) for i in range(0, len(several), 100)]
            ids = np.array(list(chain.from_iterable(e.ids for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False))), np.uint32)
            inside = ids != border
            parts.append((np.diff(np.flatnonzero(~inside), prepend=-1) - 1, ids[inside]))
        lengths, ids = zip(*parts)
        return np.concatenate(lengths), np.concatenate(ids)

    def _find(self, words: np.ndarray) -> np.ndarray:
        """The entry of each word, or -1."""
        at = (words >> self.shift).astype(np.int64)
        there = self.known[at]
        entry = np.where(there == words, self.entries[at], -1)
        rest = np.flatnonzero((there != words) & (there != 0))
        while len(rest):
            at[rest] = at[rest] + 1 & self.last
            there = self.known[at[rest]]
            same = there == words[rest]
            entry[rest[same]] = self.entries[at[rest[same]]]
            rest = rest[~same & (there != 0)]
        return entry

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null text has none."""
        for first, data, offsets in text_slices(texts):
            if self.lengths.size > CACHED_WORDS:
                self._forget()
            words, places, bounds = word_hashes(data, offsets, fold=False)
            entry = self._learn(words, places, data)
            lengths = self.lengths.room[entry]
            ends = np.concatenate([[0], np.cumsum(lengths)])
            take = np.repeat(self.starts.room[entry] - ends[:-1], lengths) + np.arange(ends[-1])
            ids, cuts = self.pool.room[take], ends[bounds]
            for row in range(len(offsets) - 1):
                text = data[offsets[row]:offsets[row + 1]].tobytes()
                yield (np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, np.uint32)
                       if b"<|" in text else ids[cuts[row]:cuts[row + 1]])


_ENCODERS: dict[str, WordEncoder] = {}  # kept for the worker's next tasks


def _encoded(batches: Iterator[pa.RecordBatch], definition, starts: list[int]) -> Iterator[pa.RecordBatch]:
    if definition.value not in _ENCODERS:
        _ENCODERS[definition.value] = WordEncoder(definition.value)
    encoder = _ENCODERS[definition.value]
    for batch in batches:
        ids = [np.append(i, np.uint32(END_ID)).astype("<u4") for i in encoder.encode(batch.column(1))]
        small = all(i.max() < 1 << 16 for i in ids)
        body = [i.astype("<u2").tobytes() if small else b"" for i in ids]
        wide = [b"" if small else i.tobytes() for i in ids]
        yield pa.RecordBatch.from_arrays([shard_of(batch.column(0), starts), batch.column(0), pa.array(body, pa.binary()), pa.array(wide, pa.binary())],
                                         ["shard", "id", "short", "wide"])


def pack_file(ids: list[int | None], documents: list[np.ndarray]) -> bytes:
    """The bytes of one file: document ids, token counts and the wavelet matrix of all tokens."""
    tokens = np.concatenate([*documents, np.empty(0, np.uint32)]).astype(np.uint32)
    bits = max(1, int(tokens.max(initial=1)).bit_length())
    known = np.array([i is not None for i in ids], np.uint8).tobytes()
    head = zlib.compress(np.array([i or 0 for i in ids], "<i8").tobytes() + np.array([len(d) for d in documents], "<u8").tobytes() + known)
    return _MAGIC + struct.pack("<QQ", len(ids), len(head)) + head + WaveletMatrix.pack(tokens, bits)


def unpack_file(raw: bytes) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """(document ids, token counts, tokens) of a file."""
    if raw[:8] != _MAGIC:
        raise ValueError("not a token file")
    count, size = struct.unpack_from("<QQ", raw, 8)
    head = zlib.decompress(raw[24:24 + size])
    ids = np.frombuffer(head, "<i8", count).tolist()
    counts = np.frombuffer(head, "<u8", count, 8 * count).astype(np.int64)
    known = head[16 * count:]
    return [i if k else None for i, k in zip(ids, known)], counts, WaveletMatrix(memoryview(raw)[24 + size:])


def _written(batches: Iterator[pa.RecordBatch], folder: str, file_tokens: int) -> Iterator[pa.RecordBatch]:
    """Write the files of one shard; one row for each."""
    ids: list[int | None] = []
    documents: list[np.ndarray] = []
    held = number = shard = 0

    def flush() -> pa.RecordBatch:
        name = f"tokens-{shard:06d}-{number:05d}.bin"
        write_whole(folder, name, pack_file(ids, documents))
        return pa.RecordBatch.from_arrays(
            [pa.array([name]), pa.array([shard], pa.int32()), pa.array([number], pa.int32()),
             pa.array([len(ids)], pa.int64()), pa.array([held], pa.int64())], ["file", "shard", "number", "documents", "tokens"])

    for batch in batches:
        for shard, own, short, wide in zip(*(batch.column(k).to_pylist() for k in range(4))):
            tokens = np.frombuffer(short, "<u2").astype(np.uint32) if short else np.frombuffer(wide, "<u4")
            if ids and held + len(tokens) > file_tokens:
                yield flush()
                ids, documents, held, number = [], [], 0, number + 1
            ids.append(own)
            documents.append(tokens)
            held += len(tokens)
    if ids:
        yield flush()


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, id_col: str = "doc_id", text_col: str = "text",
                      shard_bytes: int = SHARD_BYTES, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode and store ``docs`` in ascending id order; returns the manifest.

    The manifest has a row for each file with ``start``, the tokens of all files before it,
    and is also stored in ``folder``/manifest. Every document ends with id 1; null and empty
    texts hold only that. Rows without an id come first; equal ids follow each other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    starts = shard_starts(rows.select("id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).alias("size")).where("id IS NOT NULL"), shard_bytes)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())  # one vocabulary file
    encoded = rows.mapInArrow(lambda it: _encoded(it, definition, starts), "shard INT, id BIGINT, short BINARY, wide BINARY")
    files = checkpoint(gather_shards(encoded, len(starts), "id", "short", "wide").mapInArrow(
        lambda it: _written(it, folder, file_tokens), "file STRING, shard INT, number INT, documents BIGINT, tokens BIGINT"))
    before = Window.orderBy("shard", "number").rowsBetween(Window.unboundedPreceding, 0)  # one row for each file
    files.withColumn("start", F.sum("tokens").over(before) - F.col("tokens")).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids, counts, matrix = unpack_file(read_whole(folder, name))
            tokens = matrix.values().astype("<u4")
            ends = np.cumsum(counts)
            checks = [zlib.crc32(tokens[a:b].tobytes()) for a, b in zip((ends - counts).tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(start + ends - counts), pa.array(counts), pa.array(checks, pa.int64())],
                                             ["id", "start", "n_tokens", "ids_crc32"])


def read_token_files(manifest: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of every document in the files of a manifest."""
    files = manifest.select("file", "start")
    return (files.repartition(max(1, files.count())).mapInArrow(
        lambda it: _read(it, folder), "id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT").withColumnRenamed("id", id_col))


def encode_documents(docs: DataFrame, tokenizer_path: str, folder: str | None = None) -> DataFrame:
    """Write ``docs`` as token files and return what the files hold for each document."""
    folder = folder or work_dir(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, tokenizer_path, folder), folder)
