"""Chat formatting with Spark expressions only.

Turns become one training text per conversation::

    <|im_start|>user
    first text<|im_next|>second text<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

Adjacent turns of one role form one message; ``<|im_next|>`` keeps their
border. Control strings inside a text are escaped by doubling the bar after
``<`` (``<|`` becomes ``<||``), which no template mark contains, so every
format can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _escape_role(role: Column) -> Column:
    """A role ends at its line's end, so its own line breaks become a mark."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<|n|>"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<|n|>"), F.lit("\n")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``messages`` (role and escaped texts, adjacent
    turns of one role merged) and ``formatted``, the training text.

    Turns go by ``turn`` (null first), equal numbers by role and text. A null
    role or text counts as empty, repeated rows are repeated turns, and rows of
    a null ``conv_id`` form one conversation. Other columns are ignored."""
    turn = F.struct(F.col("turn").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("t")).alias("turns"))
    # a message starts where the role differs from the turn before
    firsts = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (i == 1) | (
        F.get("turns", i - 1)["role"] != F.get("turns", i - 2)["role"]))
    message = lambda first, k: F.struct(
        _escape_role(F.get("turns", first - 1)["role"]).alias("role"),
        F.transform(F.slice("turns", first, F.coalesce(F.get("firsts", k + 1), F.size("turns") + 1) - first),
                    lambda t: escape(t["text"])).alias("texts"))
    return (ordered.withColumn("firsts", firsts)
            .withColumn("messages", F.transform("firsts", message))
            .select("conv_id", "messages", F.concat_ws("", F.transform("messages", lambda m: F.concat(
                F.lit(START), m["role"], F.lit("\n"), F.array_join(m["texts"], NEXT), F.lit(f"{END}\n")))
            ).alias("formatted")))


def read_back(formatted: DataFrame) -> DataFrame:
    """``formatted`` parsed again: ``turns`` (role and text, unescaped) and
    ``loss_texts``, the texts a model is trained to produce."""
    body = F.split("formatted", r"<\|im_start\|>", -1)
    parts = F.transform(F.slice(body, 2, F.greatest(F.size(body) - 1, F.lit(0))), lambda m: F.struct(
        _unescape_role(F.substring_index(m, "\n", 1)).alias("role"),
        F.split(F.substr(m, F.instr(m, F.lit("\n")) + 1, F.length(m) - F.instr(m, F.lit("\n")) - len(END) - 1),
                F.lit(r"<\|im_next\|>"), -1).alias("texts")))
    turns = F.flatten(F.transform(parts, lambda m: F.transform(
        m["texts"], lambda t: F.struct(m["role"].alias("role"), unescape(t).alias("text")))))
    return (formatted.withColumn("turns", turns)
            .withColumn("loss_texts", F.transform(F.filter("turns", lambda t: t["role"] == "assistant"),
                                                  lambda t: t["text"])))


def digests(parsed: DataFrame) -> DataFrame:
    """Sizes and digests of what :func:`read_back` found."""
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    loss = F.concat_ws("", "loss_texts")
    return parsed.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
