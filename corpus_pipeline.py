"""Documents prepared for training, stage by stage.

Toxic documents, near copies and documents that leak a benchmark text go,
strings that many documents share are cut out, and what is left is encoded.
Every stage works on all that the one before kept; its result is written to
shared storage, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logframe.llm import byte_bpe, decontaminate, repeats, simhash, texts, toxicity


#: Shortest string that counts as shared: some 50 words of English take 300
#: bytes, and hardly ever less than this.
SHARED_BYTES = 240


def toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    texts.prepare(spark)
    return toxicity.remove_toxic(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    texts.prepare(spark)
    return simhash.keep_first(docs)


def shared_strings(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Texts without the strings they share; ``n_chars`` follows, if there is one."""
    texts.prepare(spark)
    return repeats.without_repeats(docs, SHARED_BYTES)


def benchmark_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    texts.prepare(spark)
    return decontaminate.remove_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    texts.prepare(spark)
    return byte_bpe.encode(docs, texts.tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("toxicity", toxic),
    ("SimHash near-dedup", near_copies),
    ("suffix-array dedup", shared_strings),
    ("benchmark decontamination", benchmark_texts),
    ("byte-level BPE", encoded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = texts.read_documents(spark, tables)
    for name, stage in STAGES:
        docs = texts.save(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
