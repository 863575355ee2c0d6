"""Packing, mixing, archives, token files, vector search and address verdicts on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventkeep.llm import archives, common, mixing, packing, token_files, top_vectors, url_trust
from eventkeep.llm.common import new_folder

DOCS = "doc_id long, text string"
TEXTS = ["", None, "one  two\nthree", "Ünï 漢字 \t x", "word " * 5000, " lead and trail ", "one  two\nthree", "a  b  \x1f c"]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_hold_the_ids_of_whole_texts(spark):
    path = vocabulary("word_bpe_49k.json")
    pieces = packing.token_pieces(spark.createDataFrame(list(enumerate(TEXTS)), DOCS), path).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(TEXTS):
        mine = [p for p in pieces if p["doc_id"] == i]
        ids = [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(p["ids"] for p in mine), "<u4").tolist() == ids
        assert [p["start"] for p in mine] == list(range(0, len(ids), 2048))


@pytest.mark.parametrize("name, drops_space", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_new_pieces_of_text_are_encoded_many_at_a_time(name, drops_space):
    encoder = common.Encoder(vocabulary(name), drops_space)
    whole = encoder.tokenizer
    encoder.tokenizer = Mock(wraps=whole)
    # made up: some words look like the special token that stands between pieces
    texts = [*TEXTS, "<|endoftext|> x<|endoftext|>y <|endo", "ftext|> <|startoftext|>", " ".join(f"w{i}e" for i in range(900))]
    ids, sizes = encoder.encode(pa.array(texts))
    expected = [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == expected
    assert sum(len(call.args[0]) for call in encoder.tokenizer.encode_batch_fast.call_args_list) < 200


def test_packing_fills_sequences_without_gaps_as_best_fit_does(spark):
    draw = random.Random(2)
    lengths = [draw.choice((3, 50, 51, 60, 97, 100, draw.randint(1, 100))) for _ in range(3000)]
    placed = packing.pack(spark.createDataFrame(list(enumerate(lengths)), "id long, length long"), ["id"], 100).collect()
    assert sorted((r["id"], r["length"]) for r in placed) == list(enumerate(lengths))
    ends: dict[int, int] = {}
    for r in sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 100
    room: list[int] = []  # the same, piece by piece
    for n in sorted(lengths, reverse=True):
        fits = [i for i, free in enumerate(room) if free >= n]
        if fits:
            room[min(fits, key=lambda i: room[i])] -= n
        else:
            room.append(100 - n)
    assert len(ends) <= len(room) * 1.01


def test_each_source_meets_its_target(spark):
    rows = [(i, " ".join(f"w{i}_{j}" for j in range(i % 90)), ("big", "b", "", None)[0 if i % 3 else i // 3 % 4]) for i in range(900)]
    docs = spark.createDataFrame(rows, f"{DOCS}, source string")
    spans, streams, sources = mixing.mix(docs)
    sizes = {i: len(t.split()) for i, t, _ in rows}
    taken = {r["doc_id"]: r["n"] for r in spans.groupBy("doc_id").agg(F.sum("words").alias("n")).collect()}
    assert [s.key for s in sources] == ["=", "=b", "=big", ""]
    for source in sources:
        mine = [i for i, _, s in rows if ("" if s is None else f"={s}") == source.key]
        assert source.size == sum(sizes[i] for i in mine)
        assert sum(taken.get(i, 0) for i in mine) == pytest.approx(source.target, abs=1)
    assert all(n <= 2 * sizes[i] for i, n in taken.items())
    again = mixing.mix(docs.repartition(5))[0]
    assert not spans.exceptAll(again).count()
    texts: dict[int, int] = {}
    for r in mixing.mixed_documents(docs).collect():
        texts[r["doc_id"]] = texts.get(r["doc_id"], 0) + len(r["text"].split())
    assert texts == taken


def test_mixed_texts_are_unbroken_parts_of_their_documents(spark):
    rows = [(i, " \n".join(f"w{i}_{j}" for j in range(1000)) + "\n", "ab"[i % 3 > 0]) for i in range(20)]
    docs = spark.createDataFrame(rows, f"{DOCS}, source string")
    mixed = [(r["doc_id"], r["text"]) for r in mixing.mixed_documents(docs).collect()]
    assert all(text in rows[i][1] and text.strip() for i, text in mixed)
    assert any(text != rows[i][1] for i, text in mixed)
    taken = mixing.mix(docs)[0].agg(F.sum("words")).first()[0]
    assert sum(len(text.split()) for _, text in mixed) == taken


def test_archives_return_every_payload(spark):
    pages = [(1, "http://a/ b", "same"), (2, None, "same"), (3, "http://c", None), (4, "http://d", "\r\n\r\nWARC/1.1\r\n\r\n"), (5, "x", "é" * 1_300_000), (6, "x", "")]
    folder = new_folder(spark)
    archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    chunks = archives.read_archives(spark, folder).orderBy("page_id", "chunk").collect()
    refers = {1: 2, 3: 6}
    for page, _, html in pages:
        payload, mine = (html or "").encode(), [c for c in chunks if c["page_id"] == page]
        last = mine[-1]
        assert [c["last"] for c in mine] == [False] * (len(mine) - 1) + [True]
        assert (last["payload_bytes"], last["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert last["refers_to"] == refers.get(page)
        assert b"".join(c["data"] for c in mine) == (b"" if page in refers else payload)
    assert len([c for c in chunks if c["page_id"] == 5]) == 3


def test_memory_is_given_back_after_each_slice_of_text(monkeypatch):
    pool = Mock()
    monkeypatch.setattr(common.pa, "default_memory_pool", lambda: pool)
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(12)), "text": ["x" * 100] * 12})
    slices = common.sliced([batch], 300)
    for n, part in enumerate(slices):
        assert part.num_rows <= 3 and pool.release_unused.call_count == n
    assert n >= 3


def test_token_files_give_each_document_by_key(spark):
    path, folder = vocabulary("byte_bpe_50k.json"), new_folder(spark)
    rows = [(7 * i - 20, t) for i, t in enumerate(TEXTS)]
    token_files.write_token_files(spark.createDataFrame([*rows, rows[2], (None, "no key")], DOCS), folder, path, files=3)
    want = {i: [*Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows}
    got = token_files.read_token_files(spark, folder).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in got} == want
    found = token_files.read_token_files(spark, folder, [rows[3][0], 5_000]).collect()
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in found] == [want[rows[3][0]]]


def test_key_index_gives_each_key_its_own_slot():
    keys = np.random.default_rng(0).choice(10**9, 20_000, replace=False)
    index = token_files.KeyIndex.of(keys)
    assert sorted(index.find(keys)) == list(range(len(keys)))
    assert (index.find(keys + 10**9) >= 0).sum() <= 1


def test_top_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = draw.integers(-9, 9, (1500, 6))
    vectors[100:400] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, rows[5], (9000, None), (None, [1] * 6), (9001, [1, 2])], "vec_id long, vector array<long>")
    got = top_vectors.top_vectors(table.where("vec_id % 20 = 0"), table, 8)
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in got.collect()}
    want = {}
    for q in range(0, 1500, 20):
        score = vectors @ vectors[q]
        best = sorted((i for i in range(1500) if i != q), key=lambda i: (-score[i], i))[:8]
        want |= {(q, n + 1): (i, score[i]) for n, i in enumerate(best)}
    assert found == want


def test_rules_decide_before_links_do(spark):
    link = '<a href="http://{}/">'
    pages = [
        (1, "http://www.Example.com/en/x?q", ""), (2, "https://a.example.com/en/", link.format("shady.org")), (3, "http://example.com/fr/", link.format("good.org")),
        (4, "http://notexample.com/en/", ""), (5, "ftp://net/es/", ""), (6, "http://good.org/", ""), (7, "http://farm.org/#x", link.format("bad.net") * 3),
        (8, "http://bad.net/es/1", ""), (9, None, None), (10, "no scheme", ""), (11, "http://bad.net", ""),
    ]
    got = {r["page_id"]: r for r in url_trust.judge(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    rules = ["www.example.com/en/", "example.com/en/", "com/", "com/", "net/es/", None, None, "net/es/", None, None, None]
    assert [got[i]["rule"] for i in range(1, 12)] == rules
    assert [got[i]["verdict"] for i in range(1, 12)] == ["allow", "block", "allow", "allow", "block", "allow", "block", "block", "allow", "allow", "block"]
    assert (got[1]["host"], got[1]["path"], got[10]["host"], got[11]["path"]) == ("www.example.com", "/en/x", "", "")


def test_ranks_equal_those_of_a_plain_model_and_reach_far_hosts(spark):
    # made-up hosts: a chain whose last one is blocked, and two owners below one public suffix
    chain = [f"h{i}.org" for i in range(20)] + ["end.net"]
    pages = [(i, f"http://{host}/es/", f'<a href="http://{chain[i + 1]}/">' if i < 20 else "") for i, host in enumerate(chain)]
    pages += [(30, "http://spam.co.uk/", '<a href="http://end.net/">'), (31, "http://honest.co.uk/", ""), (32, "http://shop.honest.co.uk/", "")]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["page_id"]: r for r in url_trust.judge(pages).collect()}
    assert all(got[i]["verdict"] == "block" for i in [*range(21), 30])
    assert got[31]["verdict"] == got[32]["verdict"] == "allow"

    links = [(a, b, w) for i, a in enumerate("abcdef") for j, (b, w) in enumerate(zip("bcdefa", (1, 2, 3, 1, 2, 3))) if a != b and (i + j) % 2 == 0]
    seeds = [("a", 3.0, 0.0), ("b", 1.0, 1.0), ("e", 0.0, 2.0)]
    ranks = url_trust.ranked_hosts(spark.createDataFrame(links, "source string, target string, weight long"), spark.createDataFrame(seeds, "host string, trust double, distrust double"))
    ranks = {r["host"]: r for r in ranks.collect()}
    for kind, place, edges in (("trust", 1, links), ("distrust", 2, [(b, a, w) for a, b, w in links])):
        start = {s[0]: s[place] / sum(x[place] for x in seeds) for s in seeds}
        want = dict(start)
        for _ in range(300):
            out = {h: sum(w for a, _, w in edges if a == h) for h in "abcdef"}
            want = {h: 0.15 * start.get(h, 0) + 0.85 * sum(want.get(a, 0) * w / out[a] for a, b, w in edges if b == h) for h in "abcdef"}
        assert all(abs(want[h] - (ranks[h][kind] if h in ranks else 0)) < 1e-3 for h in "abcdef")
