"""Helpers shared by the text operators: word splitting, session settings for
rows that hold whole texts, and access to tokenizer files."""

from __future__ import annotations

import gc
import itertools
import os
import re
import string

from pyspark.sql import DataFrame, SparkSession, functions as F

from logframe import session

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: White space to ``str.split`` that is not ASCII white space.
_OTHER_SPACE = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prepare(spark: SparkSession) -> SparkSession:
    """Keep Arrow batches small: one row can hold a very long text."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{tables}/documents.parquet")


def ascii_words(text: str) -> list[str]:
    """Maximal runs of characters other than ASCII white space."""
    return _WORD.findall(text) if _OTHER_SPACE.search(text) else text.split()


def first_words(text: str, count: int) -> str:
    """The text up to the end of its word number ``count``."""
    last = next(itertools.islice(_WORD.finditer(text), count - 1, None), None) if count > 0 else None
    return text[:last.end()] if last else ""


def lower_ascii(text: str) -> str:
    """Lower-case A-Z only, whatever the other letters are."""
    return text.lower() if text.isascii() else text.translate(_LOWER)


def fold(doc_id, remainder_of: int):
    """crc32 of the id as text, modulo ``remainder_of``; a null id counts as ''."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % remainder_of


def save(df: DataFrame, name: str) -> DataFrame:
    """Write a result to a new folder on shared storage and read it back: later
    steps neither repeat the work nor depend on any executor staying alive."""
    path = session.work_path(df.sparkSession, name)
    df.write.parquet(path)
    # Spark deletes a finished step's shuffle files once its driver has let go of them
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pack(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns in one, ``others``: an
    operator can then add columns of any name and :func:`unpack` the rest."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others or [F.lit(0).alias("none")]).alias("others"))


def unpack(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The named columns again, in their order."""
    return rows.select(*(F.col(c) if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in columns))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's content; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
