"""Byte-level BPE encoding and decoding from a local rank file."""

from __future__ import annotations

import base64
import functools
import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

#: How a text is split before merging: contractions, letters, digits, other
#: symbols, each with one leading space at most, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No match of the split pattern goes on from a visible character to white space.
_SAFE_CUT = re.compile(r"(?<=[!-~])(?=[ \n])")
_PIECE_CHARS = 50_000
#: White space as the split pattern sees it, in runs too long for its engine.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

_codecs: dict[int, "Codec"] = {}


class Codec:
    """Encodes texts to ids and ids back to bytes with a tiktoken rank file."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._encoding = tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={}, mergeable_ranks=merges)
        self._unsplit = functools.cache(
            lambda: tiktoken.Encoding("unsplit", pat_str="(?s:.+)", special_tokens={}, mergeable_ranks=merges))

    @classmethod
    def cached(cls, ranks: bytes) -> "Codec":
        """One codec per worker process and rank file."""
        key = zlib.crc32(ranks)
        if key not in _codecs:
            _codecs[key] = cls(ranks)
        return _codecs[key]

    def encode(self, text: str) -> list[int]:
        if len(text) <= _PIECE_CHARS:
            return self._encoding.encode_ordinary(text)
        ids: list[int] = []
        start = 0
        for run in _LONG_SPACE.finditer(text):
            # the pattern leaves the last one to what follows
            end = run.end() - (run.end() < len(text))
            for piece in pieces(text[start:run.start()]):
                ids += self._encoding.encode_ordinary(piece)
            ids += self._unsplit().encode_ordinary(text[run.start():end])
            start = end
        for piece in pieces(text[start:]):
            ids += self._encoding.encode_ordinary(piece)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """Raw bytes: ids cut inside a character decode without loss."""
        return self._encoding.decode_bytes(ids)


def pieces(text: str, size: int = _PIECE_CHARS) -> Iterator[str]:
    """Cut a long text only where the split pattern always ends a match: after a
    visible ASCII character that a space or line break follows. A text without
    such a place stays whole."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Every row with ``tokens``, the ids of its ``text`` (null: no ids), in
    place of any column of that name."""
    kept = docs.drop("tokens")
    schema = T.StructType([*kept.schema.fields, T.StructField("tokens", T.ArrayType(T.IntegerType()))])
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.cached(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                ids = pa.array([codec.encode(t or "") for t in rows["text"].to_pylist()], type=pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*rows.columns, ids], names=[*rows.schema.names, "tokens"])

    return kept.mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Every row with ``decoded``, the bytes its ``tokens`` stand for (null: none)."""
    kept = encoded.drop("decoded")
    schema = T.StructType([*kept.schema.fields, T.StructField("decoded", T.BinaryType())])
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.cached(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                raw = pa.array([codec.decode(ids or []) for ids in rows["tokens"].to_pylist()], type=pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns, raw], names=[*rows.schema.names, "decoded"])

    return kept.mapInArrow(run, schema)


def digests(decoded: DataFrame) -> DataFrame:
    """Per document: number of ids, and SHA-256 digests of the ids (as
    little-endian unsigned 32-bit integers) and of the decoded bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["tokens"]
            flat, at = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(at).astype(np.int64)),
                 pa.array([hashlib.sha256(flat[a:b].tobytes()).hexdigest() for a, b in zip(at[:-1], at[1:])]),
                 pa.array([hashlib.sha256(raw).hexdigest() for raw in batch["decoded"].to_pylist()])],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (decoded.select(F.col("doc_id").cast("long").alias("doc_id"), "tokens", "decoded")
            .mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))
