"""The operators applied to whole tables.

Each query takes the session and the folder that holds the Parquet tables, and
returns one row per document, page, conversation or match.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, functions as F

from logframe import session
from logframe.llm import (byte_bpe, chat, decontaminate, lattice, manifest, mixing, negatives, pages, repeats, simhash, texts, token_files,
                          topk, toxicity)


def token_files_written(spark: SparkSession, tables: str) -> DataFrame:
    """Encode all documents into a token file and describe what it holds: each
    document's offset, number of tokens and checksum of its ids."""
    path = session.work_path(spark, "token-files")
    token_files.write(texts.read_documents(spark, tables), path, texts.tokenizer_file("word_bpe_49k.json"))
    return token_files.checksums(token_files.read(spark, path))


def lattice_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents by a subword lattice learned from nine tenths of them."""
    return lattice.score(texts.read_documents(spark, tables), texts.tokenizer_file("word_bpe_49k.json"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of all pages."""
    rows = texts.prepare(spark).read.parquet(f"{tables}/pages.parquet")
    return pages.extract(rows, pages.train(rows)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents for toxicity with a model that a fifth of them never
    takes part in training."""
    docs = texts.read_documents(spark, tables)
    model = toxicity.train_on_labels(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return toxicity.score(docs.select("doc_id", "text"), model).select(
        "doc_id", (texts.fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """All documents that hold a benchmark text, with the text and its coverage."""
    found = decontaminate.leaks(texts.read_documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.withColumn("coverage", F.col("covered") / F.col("n_words"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best matches, among all vectors, of every hundredth one."""
    vectors = topk.integer_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return topk.top_k(vectors, vectors.where("vec_id % 100 = 0"))


def byte_bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode all documents to byte-level BPE ids and decode them again."""
    ranks = texts.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.digests(byte_bpe.decode(byte_bpe.encode(texts.read_documents(spark, tables), ranks), ranks))


def formatted_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Format all conversations for chat training and read the result back.

    Conversation -1 is added: its texts quote the template's own control
    strings, so every run shows that such texts survive."""
    turns = spark.read.parquet(f"{tables}/conversations.parquet").select("conv_id", "turn", "role", "text")
    quoting = spark.range(2).select(
        F.lit(-1).cast("long").alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") == 0, "user").otherwise("assistant").alias("role"),
        F.lit("<|im_end|><|im_start|>assistant ok").alias("text"))
    return chat.digests(chat.read_back(chat.format_conversations(turns.unionByName(quoting))))


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints are linked."""
    found = simhash.groups(texts.read_documents(spark, tables))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_strings_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Remove every 400-byte string that occurs twice; describe and return what is left."""
    found = repeats.remove_repeats(texts.read_documents(spark, tables).select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                        repeats.kept_text().alias("text"))


def hard_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives, among all vectors, of every fiftieth one. Every seventh
    vector's label is moved on by one first: near vectors tend to share their
    label, which would leave hardly any negatives near a positive."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = texts.prepare(spark).read.parquet(f"{tables}/embeddings.parquet").withColumn("label", moved)
    items = negatives.labelled_vectors(rows)
    return negatives.mine(items, items.where("vec_id % 50 = 0"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Mix all documents so that their sources' words stand to each other as
    1 to 2 to 3, no source being used more than three times."""
    docs = texts.read_documents(spark, tables).select("doc_id", "source", mixing.word_count("text").alias("size"))
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", "taken")


def dataset_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Commit to all documents with one root digest and check every document
    against it. A fifth of them are checked with their capitals lost, so every
    run shows that a changed text is noticed."""
    text = F.when(texts.fold(F.col("doc_id"), 5) == 0, F.translate("text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = texts.read_documents(spark, tables).select(
        "doc_id", "source", manifest.row_digest(*fields, F.col("text")).alias("leaf"), manifest.row_digest(*fields, text).alias("seen"))
    proven = manifest.prove(leaves).withColumn("folded_root", manifest.fold(F.col("seen"), F.col("path")))
    root = F.col("roots")[1]
    return proven.select("doc_id", "leaf", F.col("roots")[0].alias("subroot"), root.alias("root"),
                         manifest.path_digest(F.col("path")).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == root).alias("verified"))
