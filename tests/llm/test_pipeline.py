"""The whole pipeline on made-up documents, one for each thing it should catch."""

from __future__ import annotations

import os

import corpus_pipeline
from logframe.llm import byte_bpe, texts
from tests.llm.conftest import prose


def test_each_stage_takes_its_own_cases(spark, scratch):
    rude = "grommit zarfle"  # made-up words that only toxic texts hold
    docs = {i: prose(i, 150) for i in range(120)}
    docs |= {i: f"{prose(i, 80)} {rude} {prose(i + 1000, 20)}" for i in range(200, 260)}
    shared, item = prose(5000, 60), prose(6000, 60)
    docs[300] = docs[3]
    docs[301], docs[302] = f"{prose(301, 70)} {shared} {prose(401, 70)}", f"{prose(302, 90)} {shared} {prose(402, 50)}"
    docs[303] = f"{prose(303, 40)} {item} {prose(403, 40)}"
    docs[304], docs[305] = None, prose(305, 12_000)
    rows = [(i, text, "en", "s", len(text or ""), "clash") for i, text in docs.items()]
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    write("documents", rows, "doc_id long, text string, lang string, source string, n_chars long, tokens string")
    write("labels", [(i, 1, int(200 <= i < 260)) for i in docs], "doc_id long, quality int, toxic int")
    write("benchmark", [(1, item), (2, None)], "item_id long, text string")
    ranks = texts.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    left = {r.doc_id: bytes(r.decoded).decode() for r in byte_bpe.decode(corpus_pipeline.run(spark, scratch), ranks).collect()}
    assert set(left) == set(range(120)) | {301, 302, 304, 305}
    assert all(left[i] == (docs[i] or "") for i in left if i not in (301, 302))
    for i in (301, 302):
        assert shared[10:-10] not in left[i] and left[i].startswith(prose(i, 60)) and len(left[i]) < len(docs[i]) - 300


def test_no_documents_go_through(spark, scratch):
    for name, schema in (("documents", "doc_id long, text string, lang string, source string, n_chars long"),
                         ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0
