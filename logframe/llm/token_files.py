"""Token files: documents as token ids in Parquet, readable in part.

A token file is a Parquet folder in ascending document order. Each row holds
``doc_id``, ``part`` (number of its file), ``part_start`` (tokens before it in
that file), ``n_tokens`` and ``tokens``, a list of 32-bit ids. Ids are
dictionary-encoded while a chunk's dictionary pays, else delta-encoded. Row
groups and pages are small, and every page is indexed, so a reader of a few
documents, or of the counts alone, fetches only those pages and columns.
"""

from __future__ import annotations

import json
import os
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from logframe.llm import texts

_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, tokens array<int>"
_LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}
#: Words whose ids a Python worker remembers before it starts afresh.
_REMEMBERED_WORDS = 1_000_000
#: Words of letters that are encoded as one string.
_JOINED_WORDS = 200


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words seen.

    The vocabulary's normaliser and split pattern never join characters across
    white space, so a text's ids are those of its words one after another."""

    def __init__(self, tokenizer: bytes):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer.decode())
        self._tokenizer.encode_special_tokens = True
        self._ids: dict[str, bytes] = {}
        suffix = json.loads(tokenizer)["model"].get("end_of_word_suffix")
        #: Ids that can only be the last of a word of letters.
        self._last = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool)
        self._last[[i for piece, i in self._tokenizer.get_vocab().items() if suffix and piece.endswith(suffix)]] = True

    def encode(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's ids end."""
        words = pc.ascii_split_whitespace(batch)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = list(map(self._ids.get, distinct))
        new = [w for w, ids in zip(distinct, known) if ids is None]
        if len(self._ids) + len(new) > _REMEMBERED_WORDS:
            self._ids = {w: ids for w, ids in zip(distinct, known) if ids is not None}
        self._learn(new)
        known = [self._ids[w] if ids is None else ids for w, ids in zip(distinct, known)]
        ids = pa.array(known, type=pa.large_binary()).take(coded.indices)
        # the bytes of all words lie side by side
        ends = np.frombuffer(ids.buffers()[1], dtype=np.int64)[:len(ids) + 1] // 4
        found = np.frombuffer(ids.buffers()[2] or b"", dtype="<u4")[:ends[-1]]
        return found, ends[np.cumsum(words.value_lengths().to_numpy())]

    def _learn(self, new: list[str]) -> None:
        # "Word," has the ids of "word" and of ",": most new words need no encoding
        parts, letters, others = {}, set(), set()
        for word in new:
            stem = word.rstrip(string.punctuation)
            if stem.isalpha():
                lower = stem.lower() if stem.isascii() else stem
                letters.add(lower)
                if lower != word:
                    parts[word] = lower, word[len(stem):]
                    others.add(word[len(stem):])
            else:
                others.add(word)
        joined, others = ([w for w in some if w not in self._ids] for some in (letters, others))
        for at in range(0, len(joined), 50 * _JOINED_WORDS):
            groups = [joined[k:k + _JOINED_WORDS] for k in range(at, min(at + 50 * _JOINED_WORDS, len(joined)), _JOINED_WORDS)]
            for some, found in zip(groups, self._encoded([" ".join(g) for g in groups])):
                ends = np.flatnonzero(self._last[found]) + 1
                if len(ends) == len(some) and ends[-1] == len(found):
                    raw, ends = found.tobytes(), (4 * ends).tolist()
                    self._ids.update(zip(some, map(raw.__getitem__, map(slice, [0, *ends], ends))))
                else:  # a word that normalising takes apart, or a vocabulary that marks no ends
                    others += some
        for at in range(0, len(others), 10_000):
            some = others[at:at + 10_000]
            self._ids.update(zip(some, (x.tobytes() for x in self._encoded(some))))
        for word, (stem, stops) in parts.items():
            self._ids[word] = self._ids[stem] + self._ids[stops]

    def _encoded(self, some: list[str]) -> Iterator[np.ndarray]:
        return (np.array(x.ids, dtype="<u4") for x in self._tokenizer.encode_batch_fast(some, add_special_tokens=False))


_encoders: dict[int, WordEncoder] = {}


def _encoder(tokenizer: bytes) -> WordEncoder:
    key = zlib.crc32(tokenizer)
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer)
    return _encoders[key]


def write(docs: DataFrame, path: str, tokenizer: bytes, end_id: int = 1) -> None:
    """Encode ``text`` (null: empty) of every row, append ``end_id`` and write
    the token file. Rows are ordered by ``doc_id``, null first, rows with equal
    ids by text. Repeated rows are kept; other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        part, start, encoder = TaskContext.get().partitionId(), 0, _encoder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                ids, ends = encoder.encode(rows["text"])
                ids, ends = np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)
                sizes = np.diff(ends, prepend=0)
                tokens = pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(np.full(len(ends), part, dtype=np.int32)),
                     pa.array(start + ends - sizes), pa.array(sizes), tokens],
                    names=["doc_id", "part", "part_start", "n_tokens", "tokens"])
                start += int(ends[-1])

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, _SCHEMA).write.options(**_LAYOUT).parquet(path))


def read(spark: SparkSession, path: str) -> DataFrame:
    """The token file's rows with ``start``, the tokens of all documents before
    each one. The offsets come from the count columns alone."""
    schema = T.StructType.fromDDL(_SCHEMA)
    rows = spark.read.schema(schema).parquet(path)
    sizes = rows.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("size"))
    before = sizes.select("part", F.coalesce(F.sum("size").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    # one row per file
    return (rows.join(F.broadcast(before), "part")
            .select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "tokens"))


def checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` replaced by ``ids_crc32``, the crc32 of the ids as
    little-endian unsigned 32-bit integers."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["tokens"]
            flat, at = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(flat[a:b].tobytes()) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "start", "n_tokens")),
                                              pa.array(sums, type=pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (tokens.select("doc_id", "start", "n_tokens", "tokens")
            .mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long"))
