"""Exact links between texts that share most of their shingles, and the groups they form.

Texts that can be linked meet under keys made of their rarest shingles, or of
combinations of frequent ones (see ``eventkeep.llm.links``), and are then
compared in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.llm.common import originals, split_words, stored
from eventkeep.llm.links import components, edited_alike, keyed, linked, may_link, mixed, pairs_apart

SHINGLE = 4
#: Texts are linked if the common shingles are at least so many hundredths of all in either.
PERCENT = 85


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every shingle of every text; A to Z count as a to z.

    A text of fewer words than a shingle has one, the whole; one without words has none.
    """
    codes, counts, words = split_words(texts)
    if not len(codes):
        return np.empty(0, "i8"), np.empty(0, "u8")
    lower = pc.ascii_lower(words)
    hashed = pd.util.hash_array(lower.to_numpy(zero_copy_only=False), categorize=False)[codes]
    ends = np.cumsum(counts)
    left = np.repeat(ends, counts) - np.arange(len(codes))  # words from here to the text's end
    out = np.zeros(len(codes), "u8")
    for i in range(min(SHINGLE, len(codes))):
        part = np.zeros(len(codes), "u8")
        part[: len(codes) - i] = hashed[i:]
        out = np.where(left > i, mixed(out + part, i + 1), out)
    first = np.arange(len(codes)) == np.repeat(ends - counts, counts)
    whole = (left >= SHINGLE) | first
    return np.repeat(np.arange(len(counts)), counts)[whole], out[whole]


def link_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable by links, for every row of ``docs``.

    Of equal sets one stands for all. Under each key, the text whose common
    shingle stands first in its order, so that it has least of its own, is
    compared with all others that it can be linked with. Only texts that are in
    different groups after that, and differ from it in the same way or were not
    compared with it, are compared among themselves. A text without words or with null in its place is linked with
    nothing. A row without a doc_id has no component. Rows with equal ids must
    have equal texts.
    """
    known = stored(keyed(docs, shingles, PERCENT))
    filled = known.where("n > 0 and doc_id is not null")
    copies = stored(originals(filled.select("doc_id", "digest"), "digest", "doc_id"))
    distinct = filled.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "digest"])
    rows = distinct.select("doc_id", "n", F.inline("keys"))
    shared = rows.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1").select("key")
    members = stored(rows.join(shared, "key"))
    centres = members.groupBy("key").agg(F.min(F.struct("place", "n", "doc_id")).alias("centre"))
    members = stored(members.join(centres, "key"))
    centre = F.col("centre.doc_id")
    met = may_link(PERCENT, F.col("n"), F.col("place"), F.col("centre.n"), F.col("centre.place"))
    others = members.where(F.col("doc_id") != centre).select("key", "doc_id", "n", "place", centre.alias("centre"), met.alias("met"))
    spokes = others.where("met").select("doc_id", "centre")
    links = linked(docs, spokes.select(F.greatest("doc_id", "centre").alias("a"), F.least("doc_id", "centre").alias("b")), shingles, PERCENT)
    groups = components(stored(links.union(copies.select("doc_id", "original"))))
    # what is still apart can be linked by changes alike, or where the centre's size kept it from comparison
    rest = edited_alike(docs, spokes, groups, shingles, PERCENT).union(pairs_apart(others.drop("centre"), groups, PERCENT))
    more = stored(linked(docs, rest, shingles, PERCENT))
    if not more.isEmpty():
        groups = components(groups.toDF("a", "b").union(more))
    return known.select("doc_id", F.col("n").cast("long").alias("n_shingles")).join(groups, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the group that its links lead to."""
    return link_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
