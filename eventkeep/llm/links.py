"""Pairs of texts that can have most of their elements in common, found by the rare ones, and their groups.

Each text is a set of elements, such as shingles, in one order for all texts:
those of rare classes first. Two linked texts share so much that their first
common element stands near the front of both. Where it is rare, it serves as a
key by itself. Frequent elements would gather texts that have only a passage in
common, so they are keys in combination: linked texts have two common elements
that stand side by side in both orders, within a longer front part.

How frequent an element is comes from counts over all texts in a table of fixed
size. They only set the order, so that any mix-up costs time and no link.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeep.llm.common import SLICE_BYTES, gather_runs, partitions, sliced, stored

#: Counts of elements are kept in so many cells, summed in blocks, so many at a time.
CELLS, BLOCKS, FAN_IN = 1 << 21, 64, 64
#: So many changes of texts are put in order at once, besides those of one text.
CHANGES = 1 << 19
#: An element is frequent if its cell has over so many more than cells have on average, times two.
FREQUENT = 100

#: Gives the text number and hash of every element of every text.
Elements = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def mixed(x: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit hash of 64-bit hashes."""
    x = (x + np.uint64(salt * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def packed(cells: np.ndarray) -> bytes:
    """Counts as compressed bytes: a small partition fills few cells, so its table is mostly zeros."""
    return zlib.compress(cells.tobytes(), 1)


def unpacked(row: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(row), "i8")


def element_counts(docs: DataFrame, elements: Elements) -> np.ndarray:
    """How many elements of all texts fall into each cell: a table of fixed size.

    The tables of the input's partitions are added up in rounds, a few at a time.
    They travel compressed and in blocks, so that many partitions take little memory.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, "i8")
        for batch in batches:
            for part in sliced([batch.select(["doc_id", "text"])], SLICE_BYTES):
                cells += np.bincount((elements(part.column(1))[1] % np.uint64(CELLS)).astype("i8"), minlength=CELLS)
        if cells.any():
            rows = [packed(c) for c in np.split(cells, BLOCKS)]
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()] * BLOCKS), pa.array(range(BLOCKS)), pa.array(rows, pa.binary())], names=["part", "block", "cells"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(CELLS // BLOCKS, "i8")
        for row in group["cells"]:
            total += unpacked(row)
        return pd.DataFrame({"part": [group["part"].iloc[0] // FAN_IN], "block": [group["block"].iloc[0]], "cells": [packed(total)]})

    shape = "part long, block long, cells binary"
    tables = stored(docs.select("doc_id", "text").mapInArrow(count, shape))
    while (tables.agg(F.max("part")).first()[0] or 0) > 0:
        tables = stored(tables.groupBy("block", F.floor(F.col("part") / FAN_IN)).applyInPandas(add, shape))
    found = {r["block"]: unpacked(r["cells"]) for r in tables.collect()}
    return np.concatenate([found.get(i, np.zeros(CELLS // BLOCKS, "i8")) for i in range(BLOCKS)])


def keyed(docs: DataFrame, elements: Elements, percent: int) -> DataFrame:
    """Every row's doc_id, the size n of its set, a digest of it, and its keys, each with its place in the order.

    Texts are linked if the common elements are at least ``percent`` hundredths
    of all in either. A key of two elements has place -1: others can stand
    before it in common.
    """
    counts = element_counts(docs, elements)
    shared = docs.sparkSession.sparkContext.broadcast(np.minimum(counts, 2**31 - 1).astype("i4"))  # of a fixed size
    frequent = FREQUENT + 2 * int(counts.mean())

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, SLICE_BYTES):
            doc, element = elements(batch.column(1))
            count = shared.value[(element % np.uint64(CELLS)).astype("i8")]
            order = np.lexsort((element, count, doc))
            doc, element, count = doc[order], element[order], count[order]
            new = np.ones(len(doc), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (element[1:] != element[:-1])
            doc, element, count = doc[new], element[new], count[new]
            sizes = np.bincount(doc, minlength=batch.num_rows)
            firsts = np.cumsum(sizes) - sizes
            digests = [hashlib.md5(element[a : a + n].tobytes()).digest() for a, n in zip(firsts, sizes)]
            # the first common element has at most this many before it
            apart = sizes - -(-percent * sizes // 100)
            common = count > frequent
            single = gather_runs(firsts, np.minimum(apart + 1, sizes))
            single = single[~common[single]]
            # elements that only one of two linked texts has, in both together
            either = (100 - percent) * sizes // percent
            combined = np.bincount(doc[~common], minlength=batch.num_rows) <= apart
            pair = gather_runs(firsts, np.where(combined, np.minimum(2 * either + 2, sizes) - 1, 0).clip(0))
            pair = pair[common[pair]]
            keys = np.concatenate([element[single], mixed(element[pair] + mixed(element[pair + 1] if len(pair) else element[pair], 8), 9)])
            places = np.concatenate([single - firsts[doc[single]], np.full(len(pair), -1)])
            owner = np.concatenate([doc[single], doc[pair]])
            order = np.argsort(owner, kind="stable")
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=batch.num_rows))]).astype("i4")
            pairs = pa.StructArray.from_arrays([pa.array(keys[order].view("i8")), pa.array(places[order].astype("i4"))], ["key", "place"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes.astype("i4")), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pairs)],
                names=["doc_id", "n", "digest", "keys"],
            )

    return docs.select("doc_id", "text").mapInArrow(key, "doc_id long, n int, digest binary, keys array<struct<key long, place int>>")


def element_sets(docs: DataFrame, elements: Elements) -> DataFrame:
    """doc_id and its set of elements, as hashes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, SLICE_BYTES):
            doc, element = elements(batch.column(1))
            order = np.lexsort((element, doc))
            doc, element = doc[order], element[order]
            new = np.ones(len(doc), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (element[1:] != element[:-1])
            ends = np.concatenate([[0], np.cumsum(np.bincount(doc[new], minlength=batch.num_rows))]).astype("i4")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(element[new].view("i8")))], names=["doc_id", "bag"])

    return docs.select("doc_id", "text").mapInArrow(collect, "doc_id long, bag array<long>")


def parts_of(batches: Iterator[pa.RecordBatch], sizes: int, most: int) -> Iterator[pa.RecordBatch]:
    """The same rows in parts whose column number ``sizes`` adds up to less than ``most``, the first row aside."""
    for batch in batches:
        part = np.cumsum(batch.column(sizes).to_numpy(zero_copy_only=False).astype("i8")) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for first, end in zip(cuts, cuts[1:]):
            if end > first:
                yield batch.slice(first, end - first)


def may_link(percent: int, n: Column, place: Column, m: Column, other: Column) -> Column:
    """If sets of n and m elements can be linked that have their first common one at these places."""
    least = percent * (n + m)  # of 100 + percent times the common ones
    common = F.when(place < 0, F.least(n, m)).otherwise(F.least(n - place, m - other))
    return (100 + percent) * common >= least


def linked(docs: DataFrame, pairs: DataFrame, elements: Elements, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b: ids of ``docs``) whose sets have enough in common, each once.

    Sets are made only of texts that some pair names. The pairs are stored
    first: Spark then knows their size, and moves the texts only if there are
    too many pairs to send to all executors.
    """
    pairs = stored(pairs.distinct())
    named = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    sets = stored(element_sets(docs.join(named, "doc_id", "left_semi").dropDuplicates(["doc_id"]), elements))
    spread = pairs.repartition(partitions(docs.sparkSession), "a", "b")  # comparing takes longer than its few bytes tell
    both = spread.join(sets.select(F.col("doc_id").alias("a"), F.col("bag").alias("_a")), "a")
    both = both.join(sets.select(F.col("doc_id").alias("b"), F.col("bag").alias("_b")), "b")
    common = F.size(F.array_intersect("_a", "_b"))
    return both.where(100 * common >= percent * (F.size("_a") + F.size("_b") - common)).select("a", "b")


def edited_alike(docs: DataFrame, spokes: DataFrame, groups: DataFrame, elements: Elements, percent: int) -> DataFrame:
    """Pairs (a, b) of texts with a common centre that can be linked though they are in different ``groups``.

    ``spokes`` (doc_id, centre) have all been compared. If two texts differ from
    their centre in nothing alike, their difference is the sum of the two; then
    they can't be linked without each being linked to the centre, and are in one
    group. So the others share some of what they added to the centre or left
    out, and enough of it to show among the rarest of these elements.
    """
    spark = docs.sparkSession
    named = spokes.distinct().join(groups, "doc_id", "left").select("doc_id", "centre", F.coalesce("least", "doc_id").alias("group"))
    named = stored(named)
    open_ = named.groupBy("centre").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    named = stored(named.join(open_, "centre", "left_semi"))
    wanted = stored(named.select(F.explode(F.array("doc_id", "centre")).alias("doc_id")).distinct())
    texts = docs.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    counts = spark.sparkContext.broadcast(element_counts(texts, elements))  # of a fixed size
    sets = stored(element_sets(texts, elements))
    both = named.join(sets, "doc_id").join(sets.select(F.col("doc_id").alias("centre"), F.col("bag").alias("_bag")), "centre")
    both = both.select("centre", "doc_id", "group", F.size("bag").alias("n"), F.array_except("bag", "_bag").alias("added"), F.array_except("_bag", "bag").alias("left"))
    changed = both.select("centre", "doc_id", "group", "n", (F.size("added") + F.size("left")).alias("d"), F.size("added").alias("added"), F.concat("added", "left").alias("changes"))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts_of(batches, 4, CHANGES):
            n, d, added = [batch.column(i).to_numpy(zero_copy_only=False).astype("i8") for i in (3, 4, 5)]
            change = batch.column(6).flatten().to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(d)), d)
            count = counts.value[(change.view("u8") % np.uint64(len(counts.value))).astype("i8")]
            # few texts add what few have, and few leave out what many have
            left = gather_runs(np.zeros(len(d), "i8"), d) >= np.repeat(added, d)
            change = change[np.lexsort((change, np.where(left, -count, count), left, row))]
            # linked texts differ in at most so many elements, so one of the first that a text changed is common
            most = np.minimum(d, (100 - percent) * n // percent + 1)
            at = gather_runs(np.cumsum(d) - d, most)
            row, place = np.repeat(np.arange(len(d)), most), gather_runs(np.zeros(len(d), "i8"), most)
            columns = [batch.column(i).take(pa.array(row)) for i in range(5)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(place.astype("i4")), pa.array(change[at])], names=[*batch.schema.names[:5], "place", "change"])

    rows = stored(changed.mapInArrow(rarest, "centre long, doc_id long, group long, n int, d int, place int, change long"))
    other = rows.select("centre", "change", *[F.col(c).alias(f"_{c}") for c in ("doc_id", "group", "n", "d", "place")])
    alike = F.least(F.col("d") - F.col("place"), F.col("_d") - F.col("_place"))
    near = (100 + percent) * (F.col("d") + F.col("_d") - 2 * alike) <= (100 - percent) * (F.col("n") + F.col("_n"))
    same = (rows["centre"] == other["centre"]) & (rows["change"] == other["change"])
    pairs = rows.join(other, same & (F.col("doc_id") > F.col("_doc_id")) & (F.col("group") != F.col("_group")) & near)
    return pairs.select(F.col("doc_id").alias("a"), F.col("_doc_id").alias("b"))


def pairs_apart(members: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that share a key, can be linked and are in different ``groups``.

    ``members`` has key, doc_id, n, place and met: whether the text was compared
    with the centre of its key. Pairs of which both were are left out.
    """
    rest = stored(members.join(groups, "doc_id", "left").select("key", "doc_id", "n", "place", "met", F.coalesce("least", "doc_id").alias("group")))
    open_ = rest.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("key")
    rest = stored(rest.join(open_, "key"))
    other = rest.select("key", *[F.col(c).alias(f"_{c}") for c in ("doc_id", "n", "place", "met", "group")])
    meet = (F.col("doc_id") > F.col("_doc_id")) & ~(F.col("met") & F.col("_met")) & (F.col("group") != F.col("_group"))
    meet &= may_link(percent, F.col("n"), F.col("place"), F.col("_n"), F.col("_place"))
    return rest.join(other, (rest["key"] == other["key"]) & meet).select(F.col("doc_id").alias("a"), F.col("_doc_id").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``least``, the smallest id connected to it, for every id in ``links`` (a, b).

    Each round ties the neighbours of an id to the smallest of them, in turn
    for larger and for smaller neighbours, until every id hangs on its least.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stored(large)
        lower = stored(large.groupBy("a").agg(F.min("b").alias("m")))
        small = large.join(lower, "a")
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(lower.select("a", F.col("m").alias("b")))
        small = stored(small.where("a > b").distinct())
        if not edges.exceptAll(small).union(small.exceptAll(edges)).limit(1).count():
            least = small.select(F.col("b").alias("doc_id"), F.col("b").alias("least")).distinct()
            return stored(small.select(F.col("a").alias("doc_id"), F.col("b").alias("least")).union(least))
        edges = small
