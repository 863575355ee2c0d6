"""Periodic runs, shingle links and whitening against brute force on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventkeep.llm import links, periodic_runs, shingle_links, whitening

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_runs(words: list, least: int, times: int) -> list[tuple[int, int, int]]:
    """Every stretch that keeps a period, by trying all periods; of equal stretches the smallest period."""
    found: dict = {}
    for p in range(1, len(words) // times + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j - i + p >= max(least, times * p):
                found.setdefault((i, j - i + p), p)
            i = j + 1
    return sorted((*at, p) for at, p in found.items())


def looping_words(draw: random.Random) -> list[int]:
    words: list[int] = []
    for _ in range(draw.randint(0, 5)):
        part = [draw.randint(0, draw.choice([1, 2, 50])) for _ in range(draw.randint(1, 9))]
        words += (part * 12)[: draw.randint(1, 70)]
    return words


@pytest.mark.parametrize("least, times", [(24, 3), (25, 4), (6, 2), (7, 3)])
def test_runs_match_brute_force(least, times):
    draw = random.Random(least)
    for _ in range(300):
        docs = [looping_words(draw) for _ in range(draw.randint(1, 4))]
        codes = np.array([w for d in docs for w in d], "i4")
        got = periodic_runs.runs_of(codes, np.array([len(d) for d in docs]), least, times)
        assert got == [(i, *run) for i, d in enumerate(docs) for run in brute_runs(d, least, times)]


def test_collapsed_text_keeps_one_period(spark):
    loop = "x y z " * 9
    texts = [(1, f"start  {loop}\tend"), (1, loop), (2, "plain   words\n"), (3, None), (None, loop)]
    rows = periodic_runs.text_runs(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert [r.collapsed for r in rows] == ["start x y z end", "x y z", "plain   words", "", "x y z"]
    assert [[tuple(x) for x in r.runs] for r in rows] == [[(1, 27, 3)], [(0, 27, 3)], [], [], [(0, 27, 3)]]


def test_strongest_run_is_picked_exactly(spark):
    runs = [(5, 30, 10), (0, 27, 9), (40, 31, 10), (90, 31, 10)]  # made up: 3, 3, 3.1 and 3.1 times
    row = spark.createDataFrame([(runs,)], "runs array<struct<start long, length long, period long>>")
    assert tuple(row.select(periodic_runs.strongest(row.runs)).first()[0]) == (40, 31, 10)


def brute_links(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in texts}
    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


@pytest.mark.parametrize("frequent", [0, 3, 100])
def test_links_match_brute_force(spark, monkeypatch, frequent):
    """With few texts no shingle is frequent by itself, so the bound is lowered to try all kinds of keys."""
    monkeypatch.setattr(links, "FREQUENT", frequent)
    monkeypatch.setattr(links, "CELLS", 1 << 12)
    draw = random.Random(frequent)
    bases = [[f"w{draw.randint(0, 400)}" for _ in range(n)] for n in (3, 5, 9, 40, 80, 150, 150)]
    passage = [f"p{i}" for i in range(60)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n ", 3: "One", 4: "one"}
    for i in range(5, 160):
        words = list(draw.choice(bases))
        if draw.random() < 0.3:
            words += passage
        for _ in range(draw.choice([0, 1, 1, 2, 3, 6])):
            at = draw.randrange(len(words))
            words[at : at + draw.choice([0, 1, 1, 2])] = [f"n{i}"]
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in shingle_links.link_groups(docs.repartition(5)).collect()}
    assert got == brute_links(texts)
    assert 10 < len(set(got.values())) < 150


def test_counts_of_many_small_partitions_take_little_room(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(links, "stored", lambda df, keep=links.stored: tables.append(keep(df)) or tables[-1])
    rows = [(i, f"one two three four w{i}") for i in range(130)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(70, "doc_id")
    counts = links.element_counts(docs, shingle_links.shingles)
    elements = shingle_links.shingles(pa.array([t for _, t in rows]))[1]
    assert np.array_equal(counts, np.bincount((elements % np.uint64(links.CELLS)).astype("i8"), minlength=links.CELLS))
    assert tables[0].agg(F.sum(F.octet_length("cells"))).first()[0] < 8 * links.CELLS


def test_rows_are_worked_on_in_parts_of_bounded_size():
    batch = pa.RecordBatch.from_pydict({"row": list(range(7)), "size": [3, 3, 3, 50, 0, 4, 4]})
    parts = list(links.parts_of(iter([batch, batch.slice(0, 0)]), 1, 10))
    assert [x for part in parts for x in part.column(0).to_pylist()] == list(range(7))
    assert [part.num_rows for part in parts] == [3, 2, 2]
    assert all(sum(part.column(1).to_pylist()[1:]) < 10 for part in parts)


@pytest.mark.parametrize("size", [1, 2, 3, 40])
def test_eigenvectors_match_numpy(size):
    draw = np.random.default_rng(size)
    close = np.diag([3.0] * (size // 2) + [1.0] * (size - size // 2))
    for matrix in (np.cov(draw.standard_normal((size, 200))).reshape(size, size), close, np.zeros((size, size))):
        values, vectors = whitening.leading_eigenvectors(matrix, 7)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:7], atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-11)


def test_whitened_rows_match_numpy(spark):
    draw = np.random.default_rng(5)
    x = np.floor(draw.standard_normal((300, 6)) * [90, 50, 20, 10, 5, 0] + 1e6).astype(int)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(-1, None), (-2, [None] * 6), (-3, [1, 2])]
    got = sorted(whitening.whitened(spark.createDataFrame(rows, "vec_id long, x array<long>").repartition(4)).collect())
    assert [r.vec_id for r in got] == list(range(300))
    assert [r.deviation for r in got] == [int(d) for d in ((300 * x - x.sum(0)) ** 2).sum(1)]
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = ((x - x.mean(0)) @ axes[:, :0:-1]) / np.sqrt(values[:0:-1])  # the sixth entry never varies
    assert np.allclose(np.abs([r.whitened for r in got]), np.abs(want), atol=1e-8)
    assert got[0].identity_error < 1e-9
    assert np.allclose(got[0].explained, values[:0:-1] / values.sum())
