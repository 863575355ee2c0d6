"""Groups of near copies by BagMinHash signatures and exact overlap.

A text is a bag of shingles: runs of five words, each with the number of times
it occurs. Two texts are linked if the overlap of their bags (the sum of the
smaller counts over that of the larger) is at least 0.8; groups are the
connected texts. Signatures find the pairs to compare, exact overlap decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.llm.common import SLICE_BYTES, originals, sliced, split_words, stored
from eventkeep.llm.links import components, edited_alike, linked

SHINGLE = 5
#: The least overlap of linked texts, in hundredths.
SIMILARITY = 80
#: A pair at the threshold meets in one of the bands with a probability over 0.999.
BANDS, ROWS = 20, 5


def mixed(x: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit hash of 64-bit hashes."""
    x = (x ^ np.uint64(salt * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def uniform(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers above 0, up to 1."""
    return ((x >> np.uint64(11)).astype("f8") + 1) * 2.0**-53


def bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: text number, shingle hash and count, by text.

    Words are in lower case. A text of one to four words is one shingle.
    """
    codes, counts, words = split_words(pc.utf8_lower(pc.fill_null(texts, "")))
    hashed = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)[codes] if len(codes) else np.empty(0, "u8")
    ends = np.cumsum(counts)
    doc = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(ends, counts) - np.arange(len(codes))  # words from here to the text's end
    shingle = np.zeros(len(codes), "u8")
    for i in range(min(SHINGLE, len(codes))):
        part = np.zeros(len(codes), "u8")
        part[: len(codes) - i] = hashed[i:]
        shingle = np.where(left > i, mixed(shingle + part, i + 1), shingle)
    first = np.arange(len(codes)) == np.repeat(ends - counts, counts)
    whole = (left >= SHINGLE) | first
    doc, shingle = doc[whole], shingle[whole]
    order = np.lexsort((shingle, doc))
    doc, shingle = doc[order], shingle[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (shingle[1:] != shingle[:-1])
    at = np.flatnonzero(new)
    return doc[at], shingle[at], np.diff(np.append(at, len(doc)))


def signatures(doc: np.ndarray, shingle: np.ndarray, count: np.ndarray, docs: int, size: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash: ``size`` registers for each text, equal in a share that estimates the bags' overlap.

    Counts are cut into the levels 1, 2, 3 to 4, 5 to 8 and so on. Each shingle
    and level has a Poisson process whose rate is the level's width; its points
    carry a register and a height within the level, and count for bags that
    reach that height. A register keeps its earliest point. Processes run until
    a time by which all registers are almost surely filled, and longer for the
    texts where one is not.
    """
    registers = np.full((docs, size), np.inf)
    weight = np.bincount(doc, count, docs)
    until = np.where(weight > 0, size * (np.log(size) + 5) / np.maximum(weight, 1), 0)
    open_ = weight > 0
    while open_.any():
        low, high, level = 0, 1, 1
        while (at := np.flatnonzero((count > low) & open_[doc])).size:
            seed, time, turn = mixed(shingle[at], level), np.zeros(len(at)), 0
            while at.size:
                turn += 1
                draw = mixed(seed, 2 * turn + 100)
                time = time - np.log(uniform(draw)) / (high - low)
                soon = time < until[doc[at]]
                at, seed, time = at[soon], seed[soon], time[soon]
                where = mixed(seed, 2 * turn + 101)
                reached = low + 1 + np.floor((where >> np.uint64(32)).astype("f8") * 2.0**-32 * (high - low)) <= count[at]
                place = doc[at] * size + ((where & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype("i8")
                np.minimum.at(registers.ravel(), place[reached], time[reached])
            low, high, level = high, 2 * high, level + 1
        open_ = open_ & np.isinf(registers).any(1)
        until = until * 2
    return registers


def signed(docs: DataFrame) -> DataFrame:
    """doc_id, content (a digest of the words) and bands (one hash each; none for a text without words)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, SLICE_BYTES):
            doc, shingle, count = bags(batch.column(1))
            registers = signatures(doc, shingle, count, batch.num_rows).view("u8").reshape(batch.num_rows, BANDS, ROWS)
            band = np.broadcast_to(np.arange(BANDS, dtype="u8"), registers.shape[:2])
            for i in range(ROWS):
                band = mixed(band + registers[:, :, i], i + 1)
            filled = np.bincount(doc, minlength=batch.num_rows) > 0
            ends = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype("i4")
            bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(band[filled].ravel().view("i8")))
            content = [hashlib.md5(b" ".join((x.as_py() or "").lower().encode().split())).digest() for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(content, pa.binary()), bands], names=["doc_id", "content", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, content binary, bands array<long>")


def bag_elements(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and a hash for each shingle and time it occurs, so that bags compare as sets."""
    doc, shingle, count = bags(texts)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(doc, count), np.repeat(shingle, count) + nth.astype("u8") * np.uint64(0x9E3779B97F4A7C15)


def copy_groups(docs: DataFrame) -> DataFrame:
    """doc_id and group_id, the smallest doc_id of its group, for every doc_id of ``docs`` (doc_id, text).

    Equal texts are represented by one of them. In each bucket of a band the
    others are compared with the text that has most neighbours. Where a bucket
    still has several groups after that, only texts that differ from this one in
    the same way can still be linked, and are compared too. So a large group of
    copies costs few comparisons for each, and no two groups with a link stay apart.
    Texts without words, null ones included, are one group.
    """
    known = stored(signed(docs))
    copies = stored(originals(known.select("doc_id", "content"), "content", "doc_id"))
    distinct = known.where(F.size("bands") > 0).join(copies, "doc_id", "left_anti")
    bucketed = distinct.select("doc_id", F.explode("bands").alias("bucket")).distinct()
    sizes = bucketed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(bucketed.join(sizes, "bucket"))
    central = members.groupBy("doc_id").agg(F.sum("size").alias("near"))
    centred = stored(members.join(central, "doc_id").select("bucket", "doc_id", "near"))
    centres = stored(centred.groupBy("bucket").agg(F.max(F.struct("near", "doc_id"))["doc_id"].alias("centre")))
    spokes = stored(centred.join(centres, "bucket").select("bucket", "doc_id", "centre"))
    pairs = spokes.where("doc_id != centre").select(F.col("doc_id").alias("a"), F.col("centre").alias("b"))
    links = linked(docs, pairs, bag_elements, SIMILARITY)
    groups = components(stored(links.union(copies.select("doc_id", "original"))))
    more = stored(linked(docs, edited_alike(docs, spokes.select("doc_id", "centre"), groups, bag_elements, SIMILARITY), bag_elements, SIMILARITY))
    if not more.isEmpty():
        groups = components(groups.toDF("a", "b").union(more))
    return known.select("doc_id").distinct().join(groups, "doc_id", "left").select("doc_id", F.coalesce("least", "doc_id").alias("group_id"))


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return copy_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group: that with the smallest doc_id, once.

    Rows without a doc_id are in no group; of those with equal texts one stays.
    """
    extra = copy_groups(docs).where("doc_id != group_id").select("doc_id")
    kept = docs.where("doc_id is not null").join(extra, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return kept.select(*docs.columns).union(docs.where("doc_id is null").dropDuplicates(["text"]))
