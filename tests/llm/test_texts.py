"""Near copies, toxicity, text scores and fingerprints against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from eventkeep.llm import byte_model, fingerprints, near_copies, toxicity

DOCS = "doc_id long, text string"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=4)) for _ in range(n)]


def changed(text: list[str], *places: int) -> list[str]:
    return [f"new{i}" if i in places else w for i, w in enumerate(text)]


def overlap(a: str, b: str) -> float:
    bag = lambda t: Counter(tuple(t[i : i + 5]) for i in range(max(1, len(t) - 4)))
    x, y = bag(a.lower().split()), bag(b.lower().split())
    return (x & y).total() / (x | y).total()


def brute_groups(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    group = {i: i for i, _ in rows}
    for (i, a), (j, b) in itertools.combinations(rows, 2):
        a, b = a or "", b or ""
        if not a.split() and not b.split() or a.split() and b.split() and overlap(a, b) >= 0.8:
            low, high = sorted((group[i], group[j]))
            group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_near_copy_groups_equal_brute_force(spark):
    texts: list[str | None] = [None, "", " \n", "one two", "One  two", "three"]
    for seed in range(12):
        base = words(seed, 70)
        texts += [" ".join(t) for t in (base, base, changed(base, 30), changed(base, 30, 69), changed(base, 10, 30, 50), base + base)]
    loop = ["again"] * 40  # equal as a set of shingles, not as a bag
    texts += [" ".join(loop), " ".join(loop * 3), " ".join(loop + ["again"])]
    rows = list(enumerate(texts))
    got = {r["doc_id"]: r["group_id"] for r in near_copies.copy_groups(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == brute_groups(rows)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    base = words(1, 70)
    rows = [(3, " ".join(base), "a"), (2, " ".join(changed(base, 5)), None), (2, " ".join(changed(base, 5)), None), (9, "other words", "b")]
    rows += [(None, "no id", "c"), (None, "none either", "c")]
    docs = spark.createDataFrame(rows, f"{DOCS}, bucket string")
    kept = near_copies.without_copies(docs)
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter(set(rows[1:]))


def test_marginals_equal_the_sum_over_all_taggings():
    draw = np.random.default_rng(3)
    counts, moves, start = np.array([3, 0, 5, 1]), np.array([[0.8, 0.2], [0.4, 0.6]]), 0.3
    emission = draw.normal(size=counts.sum())
    want = []
    for part in np.split(emission, np.cumsum(counts)[:-1]):
        mass, toxic = 0.0, np.zeros(len(part))
        for tags in itertools.product((0, 1), repeat=len(part)):
            p = math.prod([(1 - start, start)[tags[0]]] + [moves[a, b] for a, b in itertools.pairwise(tags)]) if tags else 1
            p *= math.exp(sum(e for e, t in zip(part, tags) if t))
            mass, toxic = mass + p, toxic + p * np.array(tags)
        want += list(toxic / mass)
    assert toxicity.marginals(emission, counts, moves, start) == pytest.approx(want)


def test_toxic_words_are_found_in_unseen_texts(spark):
    draw = random.Random(5)
    common = words(7, 300)
    bad = ["vileword", "nastyterm", "foulname"]  # made up for this test

    def text(toxic: bool) -> str:
        out = draw.choices(common, k=40)
        for i in draw.sample(range(40), 4) if toxic else ():
            out[i] = draw.choice(bad)
        return " ".join(out)

    truth = np.arange(600) % 3 == 0
    texts = [text(t) for t in truth]
    field = toxicity.fit(pa.array(texts[:400]), truth[:400])
    rows = [*enumerate(texts[400:], 400), (600, None), (601, ""), (602, " ".join(common * 500) + " vileword")]
    found = {r["doc_id"]: r for r in toxicity.toxic_spans(spark.createDataFrame(rows, DOCS), field).collect()}
    assert len(found) == len(rows)
    for i in range(400, 600):
        assert (found[i]["score"] >= toxicity.THRESHOLD) == truth[i]
        assert [texts[i][s["first"] : s["end"]] for s in found[i]["spans"]] == [w for w in texts[i].split() if w in bad]
    assert found[600]["score"] == found[601]["score"] < 0.5 and not found[600]["spans"]
    kept = toxicity.without_toxic(spark.createDataFrame([(t, i) for i, t in rows], "text string, row long"), field)
    assert {r["row"] for r in kept.collect()} == {i for i, r in found.items() if r["score"] < toxicity.THRESHOLD}


def test_documents_that_stay_are_handed_on_in_small_parts(monkeypatch):
    monkeypatch.setattr(toxicity, "SLICE_BYTES", 400)
    batch = pa.RecordBatch.from_pydict({"row": list(range(40)), "text": [" ".join(words(i, 20)) for i in range(40)]})
    parts = list(toxicity.clean_parts(batch, toxicity.fit(pa.array(["a b", "c d"]), np.array([False, False]))))
    assert [i for p in parts for i in p.column("row").to_pylist()] == list(range(40))
    assert max(p.num_rows for p in parts) <= 5


def tree_chance(counts: Counter, context: bytes, byte: int) -> float:
    """The probability of ``byte`` after ``context``, from (context, byte) counts, by the definition of context tree weighting."""

    def followed(end: bytes, decided: str) -> tuple[int, int]:
        bits = [(format(b, "08b"), n) for (c, b), n in counts.items() if c.endswith(end)]
        return tuple(sum(n for b, n in bits if b.startswith(decided + bit)) for bit in "01")

    def own(zeros: int, ones: int) -> float:
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)

    def weighted(end: bytes, decided: str) -> float:
        mine = own(*followed(end, decided))
        if len(end) == byte_model.DEPTH:
            return mine
        longer = {c[len(c) - len(end) - 1 :] for c, _ in counts if c.endswith(end)}
        return np.logaddexp(mine, sum(weighted(c, decided) for c in longer)) - math.log(2)

    def one(end: bytes, decided: str) -> float:
        zeros, ones = followed(end, decided)
        estimate = (ones + 0.5) / (zeros + ones + 1)
        longer = context[len(context) - len(end) - 1 :]
        if len(end) == byte_model.DEPTH or not sum(followed(longer, decided)):
            return estimate
        weight = math.exp(own(zeros, ones) - math.log(2) - weighted(end, decided))
        return weight * estimate + (1 - weight) * one(longer, decided)

    bits = format(byte, "08b")
    return math.prod(one(b"", bits[:i]) if bit == "1" else 1 - one(b"", bits[:i]) for i, bit in enumerate(bits))


def test_byte_chances_are_those_of_the_whole_context_tree(spark):
    draw = random.Random(3)
    text = bytes(draw.choices(b"aab\xc3", k=250))
    counts = Counter((text[i - 5 : i], text[i]) for i in range(5, len(text)))
    # contexts of which all, some and no ending occurred
    asked = [*draw.sample(list(counts), 25), *((c, b) for c in (text[:5], b"zzaab", b"zzzza", b"zzzzz") for b in b"ab\xc3z")]
    key = lambda context, byte: int.from_bytes(context + bytes([byte]), "big")
    rows = {key(*k): n for k, n in counts.items()} | {key(*k): 0 for k in asked if k not in counts}
    got = dict(byte_model.byte_chances(spark.createDataFrame(list(rows.items()), "key long, trained long")).collect())
    assert len(got) == len(rows)
    for context, byte in asked:
        assert 10 ** got[key(context, byte)] == pytest.approx(tree_chance(counts, context, byte), rel=1e-6)


def test_bytes_are_coded_with_those_before_them():
    texts = ["Ab  c", None, "é x\ty"]
    tokens, words, keys, sizes = byte_model.coded(pa.array(texts))
    told = [" ".join([*(t or "").replace("A", "a").split(), "\n"]).encode() for t in texts]
    assert (words.tolist(), sizes.tolist()) == ([3, 1, 4], [len(t) for t in told])
    assert tokens.indices.to_pylist()[2] == tokens.indices.to_pylist()[3]
    all_told = bytes(5) + b"".join(t + bytes(5) for t in told)
    places = np.flatnonzero(np.frombuffer(all_told, "u1"))
    assert keys.tolist() == [int.from_bytes(all_told[i - 5 : i + 1], "big") for i in places]


def test_chances_of_all_bytes_after_a_context_sum_to_one(spark):
    draw = np.random.default_rng(1)
    keys = [context << 8 | byte for context in (0x6162636465, 0x7162636465, 0x6162637465) for byte in range(256)]
    counts = spark.createDataFrame(list(zip(keys, draw.poisson(0.3, len(keys)).tolist())), "key long, trained long")
    chances = dict(byte_model.byte_chances(counts).collect())
    assert np.reshape([10 ** chances[k] for k in keys], (3, 256)).sum(1) == pytest.approx([1, 1, 1])


def test_text_scores_learn_from_texts_that_are_not_held_out(spark):
    rows = [(i, " ".join(random.Random(i).choices(words(2, 50), k=60)), i % 7 == 2) for i in range(140)]
    rows += [(140, None, False), (141, "Unseen WORDS", True), (141, "Unseen WORDS", True), (None, "", False)]
    docs = spark.createDataFrame(rows, f"{DOCS}, held_out boolean")
    got = byte_model.scored_texts(docs).collect()
    assert len(got) == len(rows)
    tokens = lambda text: [*(text or "").lower().split(), "\n"]
    known = Counter(w for _, t, out in rows if not out for w in tokens(t))
    by_id = {i: t for i, t, _ in rows}
    for r in got:
        mine = tokens(by_id[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(mine), sum(w in known for w in mine), known.total())
        assert r["base_score"] == pytest.approx(sum(math.log10((known[w] + 1) / (known.total() + len(known) + 1)) for w in mine))
        assert -math.inf < r["score"] < 0
    unseen = [r for r in got if r["held_out"] and r["doc_id"] < 140]
    assert sum(r["score"] for r in unseen) > 1.3 * sum(r["base_score"] for r in unseen)


def cut_passages(text: str) -> set[bytes]:
    """The distinct passages of a text, cut byte by byte."""
    data, found, start = text.encode(), set(), 0
    for end in range(1, len(data) + 1):
        marked = data[end - 2] % 16 in (0, 3, 6, 9, 12, 15) and data[end - 1] % 16 in (1, 4, 7, 10, 13)
        if end == len(data) or end - start == 96 or end - start >= 24 and marked:
            found.add(data[start:end])
            start = end
    return found


def test_likeness_read_from_the_tables_is_that_of_the_passages(spark):
    line = lambda i: " ".join(words(i, 12))
    texts = ["\n".join(line(i) for i in range(a, b)) for a, b in ((0, 90), (5, 95), (0, 1), (1, 2), (0, 200))] + ["", "", "漢字" * 99 + line(3)]
    pairs = list(itertools.combinations(range(len(texts)), 2))
    rows = spark.createDataFrame([(i, j, texts[i], texts[j]) for i, j in pairs], "i int, j int, a string, b string")
    digests = rows.select("i", "j", fingerprints.passages(rows.a).alias("a"), fingerprints.passages(rows.b).alias("b"))
    near = fingerprints.likeness(digests, ["i", "j"], "a", "b")
    for i, j, value in near.collect():
        a, b = cut_passages(texts[i]), cut_passages(texts[j])
        assert value == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
        pairs.remove((i, j))
    assert not pairs


def test_short_texts_and_long_lines_are_like_their_edited_texts(spark, tmp_path):
    texts = [" ".join(words(i, n)) for i, n in enumerate((40, 60, 60, 2000, 2000))]
    spark.createDataFrame(list(enumerate(texts)), DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    rows = fingerprints.fingerprinted_documents(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    assert all(r["near_edited"] > 0.25 and r["near_next"] < 0.05 for r in rows)


def test_edited_texts_end_with_the_start_of_the_next_document(spark):
    draw = random.Random(5)
    texts = {i: "".join(draw.choices("ab é漢\n", k=draw.randrange(40))) for i in draw.sample(range(-500, 500), 150)}
    # rows without an id, and repeated ids of which the smallest text counts
    rows = [*texts.items(), (None, "x"), *((i, texts[i] + "z") for i in list(texts)[:40]), *list(texts.items())[:40]]
    ids = sorted(texts, reverse=True)
    want = {}
    for i, after in zip(ids, [*ids[1:], ids[0]]):
        third = len(texts[i]) // 3
        edited = texts[i][: len(texts[i]) - third] + texts[after][:third]
        want[i] = (len(texts[i]), hashlib.sha256(edited.encode()).hexdigest(), len(cut_passages(texts[after])) if texts[after] else 0)
    got = fingerprints.with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(want) and {r["doc_id"]: (r["n_chars"], r["edited_sha256"], len(r["next"])) for r in got} == want


def test_each_list_of_passages_is_kept_once_and_not_moved_again(spark):
    docs = spark.createDataFrame([(i, " ".join(words(i, 60))) for i in range(40)], DOCS)
    kept = fingerprints.own_and_edited(docs).persist()
    try:
        assert [n for n, kind in kept.dtypes if kind == "array<bigint>"] == ["own", "edited"] and kept.count() > 40
        after = fingerprints.beside_next(kept)
        plan = after._jdf.queryExecution().executedPlan().toString()
        assert "Window" in plan and "Exchange" not in plan.split("InMemoryRelation")[0]
        own = {r["doc_id"]: r["own"] for r in after.collect()}
        assert all(r["next"] == own[(r["doc_id"] - 1) % 40] for r in after.collect())
    finally:
        kept.unpersist()


def test_texts_whose_tables_do_not_tell_are_compared_with_larger_ones(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROOM", 4)
    monkeypatch.setattr(fingerprints, "LEAST", 8)
    texts = [" ".join(words(i // 2, 300 + 40 * i)) for i in range(24)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert not fingerprints.compared(docs).where("near_edited is null or near_next is null").isEmpty()
    spark.createDataFrame(list(enumerate(texts)), DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    rows = fingerprints.fingerprinted_documents(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(24))
    for r in rows:
        text, after = texts[r["doc_id"]], texts[r["doc_id"] - 1]
        third = len(text) // 3
        own = cut_passages(text)
        for name, other in (("near_edited", text[: len(text) - third] + after[:third]), ("near_next", after)):
            assert r[name] == pytest.approx(len(own & cut_passages(other)) / len(own | cut_passages(other)))
