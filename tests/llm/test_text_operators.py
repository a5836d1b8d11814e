"""The operators on documents against brute force, round trips or held-out rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logframe import session
from logframe.llm import (byte_bpe, decontaminate, graph, lattice, queries, repeats, simhash, suffixes, texts, token_files,
                          toxicity)
from tests.llm.conftest import prose

WORD_BPE, RANKS = "word_bpe_49k.json", "byte_bpe_multi_50k.tiktoken"


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_token_files_hold_what_the_tokenizer_says(spark, odd_docs):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(texts.tokenizer_file(WORD_BPE).decode())
    plain.encode_special_tokens = True
    path = session.work_path(spark, "tokens")
    token_files.write(odd_docs, path, texts.tokenizer_file(WORD_BPE))
    got = token_files.read(spark, path)
    sums = {(r.start, r.n_tokens): r.ids_crc32 for r in token_files.checksums(got).collect()}
    docs = sorted((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in odd_docs.collect())
    rows, start = sorted(got.collect(), key=lambda r: r.start), 0
    assert len(rows) == len(docs)
    for row, (has_id, doc_id, text) in zip(rows, docs):
        ids = plain.encode(text, add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, row.n_tokens, row.tokens) == (doc_id if has_id else None, start, len(ids), ids)
        assert sums[start, len(ids)] == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)


def test_new_words_are_encoded_many_at_a_time():
    encoder, strings = token_files.WordEncoder(texts.tokenizer_file(WORD_BPE)), []
    plain = encoder._tokenizer

    class Counting:
        def encode_batch_fast(self, some, **options):
            strings.extend(some)
            return plain.encode_batch_fast(some, **options)

    encoder._tokenizer = Counting()
    letters = ["".join(x) for x in itertools.product("abcdefghijkl", repeat=3)]
    batch = ["", " ".join(letters), "Abc, ABC! abc's", "\u0130stanbul \u00e9t\u00e9 e\u0301t\u00e9 x9y"]
    ids, ends = encoder.encode(pa.array(batch))
    assert [x.tolist() for x in np.split(ids, ends)[:-1]] == [plain.encode(t, add_special_tokens=False).ids for t in batch]
    assert len(strings) < len(letters) / 4


def test_an_empty_token_file_reads_as_empty(spark, no_docs):
    path = session.work_path(spark, "tokens")
    token_files.write(no_docs, path, texts.tokenizer_file(WORD_BPE))
    assert token_files.checksums(token_files.read(spark, path)).count() == 0


def test_byte_bpe_gives_the_texts_back(odd_docs, odd_texts):
    ranks = texts.tokenizer_file(RANKS)
    encoded = byte_bpe.encode(odd_docs, ranks)
    assert encoded.columns == [c for c in odd_docs.columns if c != "tokens"] + ["tokens"]
    for row in byte_bpe.decode(encoded, ranks).where("doc_id is not null").collect():
        assert bytes(row.decoded).decode() == (odd_texts[row.doc_id] or "")


def test_long_texts_are_cut_where_it_changes_nothing():
    codec = byte_bpe.Codec(texts.tokenizer_file(RANKS))
    text = "It's  12 o'clock,\n\n  said   we'll see... " * 40 + "é è　x " * 20
    parts = list(byte_bpe.pieces(text, 50))
    assert len(parts) > 10 and "".join(parts) == text
    assert [i for p in parts for i in codec.encode(p)] == codec.encode(text)


def test_long_white_space_is_encoded_as_the_pattern_splits_it():
    codec = byte_bpe.Codec(texts.tokenizer_file(RANKS))
    for text in ("a" + " " * 60_000, " \n" * 30_000 + "b" + "x " * 40_000, "\u3000" * 70_000 + " z", "one  two " * 9000):
        assert codec.encode(text) == codec._encoding.encode_ordinary(text)
    huge = "x" + " " * 1_200_000 + "y"  # more than the pattern's engine can take
    assert codec.decode(codec.encode(huge)) == huge.encode()


def test_simhash_groups_match_all_pairs(odd_docs, odd_texts):
    got = {r.doc_id: (r.fp % 2**64, r.component_id) for r in simhash.groups(odd_docs).where("doc_id is not null").collect()}
    prints = {i: simhash.fingerprint(t or "") for i, t in odd_texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert got == {i: (prints[i], group[i]) for i in prints}


@pytest.mark.parametrize("thresholds", [[0, 0, 0, 0], [2, 0, -1, -1], [3, -1, -1, -1], [1, 1, -1, -1]])
def test_every_dealing_of_thresholds_finds_all_links(spark, thresholds):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(120):  # enough alike for a large bucket
        value = rng.choice(values[:3])
        for bit in rng.sample(range(64), rng.randint(1, 5)):
            value ^= 1 << bit
        values.append(value)
    fps = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v,) for v in set(values)], "fp long")
    parts = [list(range(i, i + 16)) for i in range(0, 64, 16)]
    found = graph.components(simhash.links(fps, parts, thresholds, 3))
    got = defaultdict(set)
    for r in found.collect():
        got[r.root].add(r.node % 2**64)
    left, want = set(values), []
    while left:
        queue, members = [left.pop()], set()
        while queue:
            one = queue.pop()
            members.add(one)
            near = {v for v in left if (v ^ one).bit_count() <= 3}
            left -= near
            queue += near
        if len(members) > 1:
            want.append(members)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100), (60, 50)], "a long, b long")
    roots = {r.node: r.root for r in graph.components(links).collect()}
    assert roots == {i: 0 for i in range(41)} | {50: 50, 60: 50}


def repeated(strings: dict, length: int) -> dict:
    """(kept bytes, number of runs removed) by looking at every window."""
    seen = Counter(s[i:i + length] for s in strings.values() for i in range(len(s) - length + 1))
    out = {}
    for key, s in strings.items():
        gone = np.zeros(len(s) + 2, dtype=bool)
        for i in range(len(s) - length + 1):
            if seen[s[i:i + length]] > 1:
                gone[i + 1:i + 1 + length] = True
        out[key] = bytes(np.frombuffer(s, np.uint8)[~gone[1:-1]]), int((np.diff(gone.astype(int)) > 0).sum())
    return out


def test_repeated_strings_match_all_windows(odd_docs):
    rows = [r for r in repeats.remove_repeats(odd_docs).collect()]
    source = dict(enumerate((r.text or "").encode() for r in rows))
    want = repeated(source, 400)
    assert sum(r.n_removed > 0 for r in rows) > 5
    for i, row in enumerate(rows):
        assert (bytes(row.kept), row.n_spans) == want[i]
        assert (row.n_bytes, row.n_removed) == (len(source[i]), len(source[i]) - len(want[i][0]))


def test_strings_in_many_surroundings_are_searched_in_small_groups(spark, monkeypatch):
    shared, search, most = prose(300, 200).encode()[:400].decode("utf-8", "ignore"), repeats._search, []

    def watched(rows, length):
        most.append(rows.groupBy("core").count().agg({"count": "max"}).first()[0] or 0)
        return search(rows, length)

    monkeypatch.setattr(repeats, "_search", watched)
    monkeypatch.setattr(repeats, "_BLOCK_BYTES", 4000)
    docs = [(i, prose(i, 60) + shared + "ab"[i % 2] * (i % 5) + prose(i + 100, 60)) for i in range(60)]
    docs += [(60, shared + shared + prose(60, 9)), (61, "x" * 900), (62, docs[7][1])]
    rows = repeats.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"), 390).collect()
    want = repeated({r.doc_id: r.text.encode() for r in rows}, 390)
    assert {r.doc_id: (bytes(r.kept), r.n_spans) for r in rows} == want
    assert max(most) <= 4000 // 390


def test_remaining_texts_are_returned_and_short_strings_searched(spark, tmp_path, monkeypatch):
    search, longest = repeats._search, []

    def watched(rows, length):
        longest.append(rows.agg(F.max(F.length("string"))).first()[0] or 0)
        return search(rows, length)

    monkeypatch.setattr(repeats, "_search", watched)
    shared = prose(300, 200)[:700]
    docs = [(i, f"{prose(i, 60)}{i}{shared}{i}{prose(i + 100, 60)}") for i in range(5)] + [(5, None), (6, "short")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.text for r in queries.repeated_strings_removed(spark, str(tmp_path)).collect()}
    assert got == {i: text and text.replace(shared, "") for i, text in docs}
    assert 0 < max(longest) < 200


def test_long_unique_texts_stay_whole(spark):
    parts = [random.Random(i).randbytes(n // 2).hex() for i, n in enumerate([2**21 - 250, 500, 2**21 + 5000])]
    text = f"{parts[0]}<{parts[1]}>{parts[2]}"
    rows = spark.createDataFrame([(1, text), (2, f"[{parts[1]}]")], "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept).decode() for r in repeats.remove_repeats(rows).collect()}
    assert got == {1: f"{parts[0]}<>{parts[2]}", 2: "[]"}


def test_suffix_search_matches_brute_force():
    rng = random.Random(1)
    for _ in range(100):
        length, letters = rng.choice([1, 2, 5, 9]), rng.choice([b"a", b"ab", b"abc\0"])
        strings = [bytes(rng.choice(letters) for _ in range(rng.choice([0, 3, 30]))) for _ in range(4)]
        copies, origins = np.array([1, 1, 2, 1]), np.array([0, 1000, 2000, 0], dtype=np.uint64)
        places = defaultdict(set)
        for s, n, o in zip(strings, copies, origins.tolist()):
            for i in range(len(s) - length + 1):
                places[s[i:i + length]] |= {(o + i, k) for k in range(n)}
        for s, mask in zip(strings, suffixes.repeated_starts(strings, copies, origins, length)):
            assert mask.tolist() == [i + length <= len(s) and len(places[s[i:i + length]]) > 1 for i in range(len(s))]


def test_lattice_adds_up_all_segmentations():
    pieces = [(97,), (98,), (97, 98), (98, 97), (97, 256), (98, 256), (97, 98, 256)]
    model = lattice.Lattice(pieces)
    p = dict(zip(pieces, np.exp(model.log_p)))

    def paths(symbols):
        return 1.0 if not symbols else sum(p.get(symbols[:n], 0) * paths(symbols[n:]) for n in range(1, len(symbols) + 1))

    words = ["a", "b", "ab", "ba", "abab", "bbbaab"]
    want = [paths((*w.encode(), 256)) for w in words]
    assert np.allclose(np.exp(model.log_likelihood(words)), want)


def test_base_scores_follow_the_counts(odd_docs):
    rows = [r for r in odd_docs.select("doc_id", "text").collect()]
    learnt = lambda i: zlib.crc32(b"" if i is None else str(i).encode()) % 10 != 0
    tokens = [(r.doc_id, (r.text or "").split() + [""]) for r in rows]
    counts = Counter(w for i, ws in tokens if learnt(i) for w in ws)
    total = sum(counts.values())
    want = sorted(((i, not learnt(i), len(ws), sum(counts[w] > 0 for w in ws), total,
                    sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)) for i, ws in tokens), key=repr)
    got = sorted((tuple(r) for r in lattice.score(odd_docs, texts.tokenizer_file(WORD_BPE)).collect()), key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:5] == w[:5] and np.isclose(g[5], w[5]) and np.isfinite(g[6]) and g[6] < 0


def test_toxicity_is_learnt_from_positive_and_unlabelled_texts(spark):
    # the insult is an invented word with many endings
    docs = [(i, prose(i, 40) + (f" zzurk{prose(i, 1)}" if i % 6 == 0 else "")) for i in range(600)]
    table = spark.createDataFrame([*docs, (600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(300)], "doc_id long, toxic int")
    scored = toxicity.score(table, toxicity.train_on_labels(table, labels)).collect()
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == 602
    wrong = [r.doc_id for r in scored if (r.score >= 0.5) != (r.doc_id < 600 and r.doc_id % 6 == 0)]
    assert len(wrong) <= 6
    assert {r.doc_id for r in scored if r.doc_id >= 600}.isdisjoint(wrong)


def test_copies_of_a_toxic_text_hide_no_other_toxic_words(spark):
    # made-up words: one long text in many copies, and an insult in texts of its own
    copied = prose(5000, 4000)
    docs = [(i, prose(i, 40) + " zzurk" if i % 16 == 8 else copied if i % 4 == 0 else prose(i, 40)) for i in range(1600)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1600)], "doc_id long, toxic int")
    assert "zzurk" in toxicity.train_on_labels(table, labels).weights


def test_toxicity_without_labels_or_documents(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.remove_toxic(odd_docs, none).count() == odd_docs.count()
    assert toxicity.remove_toxic(no_docs, none).columns == no_docs.columns


def test_reordered_benchmark_texts_are_found(spark, odd_docs, no_docs):
    item = prose(900, 40).split()
    leak = " ".join(prose(1, 10).split() + item[20:] + ["between"] + item[:20]).replace(" ", ",  ")
    part = " ".join(item[:20]) + " " + prose(2, 40)
    docs = odd_docs.select("doc_id", "text").union(
        spark.createDataFrame([(50, leak), (51, part), (52, " ".join(item[::-1]))], "doc_id long, text string"))
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "three words only"), (None, prose(901, 9))],
                                      "item_id long, text string")
    assert sorted_rows(decontaminate.leaks(docs, benchmark)) == [(50, 1, 40, 40)]
    assert decontaminate.remove_leaks(docs, benchmark).count() == docs.count() - 1
    assert decontaminate.leaks(no_docs, benchmark).count() == 0


def numbered(*texts) -> list[np.ndarray]:
    numbers = {w: i for i, w in enumerate(sorted(set("".join(texts))), 1)}
    return [np.array([numbers[w] for w in t]) for t in texts]


def test_tiles_take_the_longest_match_first():
    assert decontaminate.tiles(*numbered("abcdefgh", "xcdefghabcdy"), 2) == [(2, 1, 6), (0, 7, 2)]


def test_tiles_match_a_search_of_all_runs():
    rng = random.Random(8)
    for _ in range(300):
        item, doc = numbered("".join(rng.choices("ab", k=rng.randint(0, 14))), "".join(rng.choices("abc", k=rng.randint(0, 20))))
        doc[doc == 3] = 0  # a word the item doesn't have
        want, free = [], (np.ones(len(item), bool), np.ones(len(doc), bool))
        while True:
            runs = [(-n, i, j) for i in range(len(item)) for j in range(len(doc)) for n in range(2, len(item) - i + 1)
                    if free[0][i:i + n].all() and free[1][j:j + n].all() and item[i:i + n].tolist() == doc[j:j + n].tolist()]
            if not runs:
                break
            n, i, j = min(runs)
            want.append((i, j, -n))
            free[0][i:i - n] = free[1][j:j - n] = False
        assert decontaminate.tiles(item, doc, 2) == want


def test_texts_that_repeat_one_word_are_tiled_in_little_memory():
    block = decontaminate.Block([(1, "no " * 2000), (2, "yes no " * 3000), (3, prose(3, 50))], 5)
    start = time.monotonic()
    assert block.leaks("no " * 20_000, 0.8) == [(1, 2000, 2000)]
    assert block.leaks("no yes " * 20_000 + prose(3, 50), 0.8) == [(2, 6000, 6000), (3, 50, 50)]
    assert time.monotonic() - start < 20


def test_operators_take_empty_tables(no_docs):
    ranks = texts.tokenizer_file(RANKS)
    assert byte_bpe.digests(byte_bpe.decode(byte_bpe.encode(no_docs, ranks), ranks)).count() == 0
    assert simhash.groups(no_docs).count() == 0
    assert simhash.keep_first(no_docs).columns == no_docs.columns
    assert repeats.without_repeats(no_docs).count() == 0
    assert lattice.score(no_docs, texts.tokenizer_file(WORD_BPE)).count() == 0


def test_kept_texts_of_digests(odd_docs, odd_texts):
    ranks = texts.tokenizer_file(RANKS)
    for r in byte_bpe.digests(byte_bpe.decode(byte_bpe.encode(odd_docs, ranks), ranks)).where("doc_id is not null").collect():
        assert r.decoded_sha256 == hashlib.sha256((odd_texts[r.doc_id] or "").encode()).hexdigest()
