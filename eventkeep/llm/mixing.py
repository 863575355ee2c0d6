"""Mixing sources of text to target weights.

The words of each source form one stream, cut into blocks of a fixed length.
Every output shard gets a multinomial draw of how many blocks each source
gives it, drawn so that the shards together meet each source's target. A
source's slots are mapped to its blocks by a pseudorandom permutation, and the
blocks are fetched by a join on their index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkeep.llm.common import partitions, stored

BLOCK_WORDS = 128
SHARD_SLOTS = 1024
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
WORD = r"[^\x20\x09-\x0D]+"


@dataclass
class Source:
    """A source's words, the words that the mix takes from it, and its blocks."""

    key: str
    size: int
    target: float
    block: int

    @property
    def full(self) -> int:
        return self.size // self.block

    @property
    def short(self) -> int:
        return self.size % self.block

    @property
    def per_pass(self) -> int:
        return self.full + (self.short > 0)

    def slots(self) -> tuple[int, int]:
        """How many blocks the target needs, and how many words of the last of them."""
        passes, rest = divmod(min(round(self.target), MOST_REPEATS * self.size), max(self.size, 1))
        if not rest:
            return passes * self.per_pass, self.block
        first = self.short or min(self.block, rest)
        more = -(-max(0, rest - first) // self.block)
        last = rest - first - (more - 1) * self.block if more else min(rest, first)
        return passes * self.per_pass + 1 + more, last


def targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> list[float]:
    """Words to take from each source: ``share`` of all words by repeating ``weights``.

    No target exceeds ``most`` times its source; the excess is shared again by weight.
    """
    weight = np.array([weights[i % len(weights)] for i in range(len(sizes))], float)
    cap, left = most * np.array(sizes, float), share * float(sum(sizes))
    got, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        got[open_] = left * weight[open_] / weight[open_].sum()
        over = open_ & (got > cap)
        if not over.any():
            break
        got[over] = cap[over]
        left -= cap[over].sum()
        open_ &= ~over
    return got.tolist()


def permuted(index: np.ndarray, size: int, seed: int) -> np.ndarray:
    """A pseudorandom permutation of 0 .. size - 1 at ``index``: a Feistel network, walked until inside."""
    half = np.uint64(max(1, -(-int(size - 1).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)
    out, todo = index.astype("u8"), np.ones(len(index), bool)
    while todo.any():
        left, right = out[todo] >> half, out[todo] & mask
        for turn in range(4):
            mixed = (right + np.uint64(seed * 4 + turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32)) & mask
        out[todo] = left << half | right
        todo = out >= size
    return out.astype("i8")


#: The generator draws from fewer than 10^9 slots at once.
DRAW_SLOTS = 900_000_000


def shard_draws(totals: np.ndarray, shard: int, shards: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many slots of each source lie in ``shard``, and how many in the shards before it.

    The draws are multinomial given the totals. They are made by halving the
    shards again and again, so any shard can be drawn alone.
    """
    low, high, here, before = 0, shards, totals.astype("i8"), np.zeros(len(totals), "i8")
    while high - low > 1:
        middle = (low + high) // 2
        share = int(here.sum()) * (middle - low) // (high - low)
        draw = np.random.default_rng([seed, low, high])
        # in equal parts, each within the generator's range
        parts = 1 + int(here.sum()) // DRAW_SLOTS
        left = np.zeros_like(here)
        for i in range(parts):
            part = here * (i + 1) // parts - here * i // parts
            wanted = share * (i + 1) // parts - share * i // parts
            left += draw.multivariate_hypergeometric(part, wanted, method="marginals")
        if shard < middle:
            high, here = middle, left
        else:
            low, here, before = middle, here - left, before + left
    return here, before


def source_key(column: str = "source") -> Column:
    """A source's name, marked so that no source and an empty name differ."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def word_streams(docs: DataFrame, seed: int) -> DataFrame:
    """doc_id, key, size and start: where the document's words begin in its source's stream.

    The order within a source is pseudorandom. A source is summed in slices,
    so that a large one is spread over many tasks.
    """
    sized = stored(
        docs.select("doc_id", source_key().alias("key"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    ).withColumn("slice", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(partitions(docs.sparkSession))))
    before = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sized.groupBy("key", "slice").agg(F.sum("size").alias("words"))
    firsts = sums.select("key", "slice", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("key", "slice").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        sized.withColumn("upto", F.sum("size").over(within))
        .join(firsts, ["key", "slice"])
        .select("doc_id", "key", "size", (F.col("first") + F.col("upto") - F.col("size")).alias("start"))
    )


def source_targets(streams: DataFrame, block: int = BLOCK_WORDS) -> list[Source]:
    """Each source with its target; only one row per source reaches the driver."""
    rows = {r["key"]: r["size"] for r in streams.groupBy("key").agg(F.sum("size").alias("size")).collect()}
    keys = sorted(rows, key=lambda k: (k == "", k))
    return [Source(k, rows[k], t, block) for k, t in zip(keys, targets([rows[k] for k in keys]))]


def drawn_blocks(spark: SparkSession, sources: list[Source], seed: int) -> DataFrame:
    """The mix as slots: shard, position, key, pass, block, take (words taken from the block's start)."""
    slots = [s.slots() for s in sources]
    totals = np.array([n for n, _ in slots], "i8")
    shards = max(1, -(-int(totals.sum()) // SHARD_SLOTS))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                counts, before = shard_draws(totals, shard, shards, seed)
                parts = []
                for i in np.flatnonzero(counts):
                    s, slot = sources[i], before[i] + np.arange(counts[i])
                    turn, nth = np.divmod(slot, s.per_pass)
                    if s.short:
                        block = np.where(nth == 0, s.full, permuted(np.maximum(nth - 1, 0), max(s.full, 1), seed + i))
                    else:
                        block = permuted(nth, s.full, seed + i)
                    take = np.where(slot == totals[i] - 1, slots[i][1], s.block)
                    parts.append(pd.DataFrame({"key": s.key, "turn": turn, "block": block, "take": take}))
                if parts:
                    out = pd.concat(parts)
                    out["position"] = np.random.default_rng([seed, shard]).permutation(len(out))
                    yield out.assign(shard=shard)[["shard", "position", "key", "turn", "block", "take"]]

    ids = spark.range(0, shards, 1, min(shards, partitions(spark)))
    return ids.mapInPandas(draw, "shard long, position long, key string, turn long, block long, take long")


def mix(docs: DataFrame, seed: int = 1) -> tuple[DataFrame, DataFrame, list[Source]]:
    """Mix ``docs`` (doc_id, source, text): the spans taken, the documents' sizes, the sources.

    A span (shard, position, turn, doc_id, first, words) is a run of a
    document's words at a place of the mix; ``turn`` counts the passes over
    the source. Documents without words are in no span. Equal seeds and rows
    give equal mixes.
    """
    streams = stored(word_streams(docs, seed))
    sources = source_targets(streams)
    block = F.lit(BLOCK_WORDS)
    end = F.col("start") + F.col("size")
    parts = (
        streams.where("size > 0")
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((end - 1) / block))))
        .withColumn("low", F.greatest("start", F.col("block") * block))
        .withColumn("high", F.least(end, (F.col("block") + 1) * block))
    )
    high = F.least(F.col("high"), F.col("block") * block + F.col("take"))
    spans = (
        drawn_blocks(docs.sparkSession, sources, seed)
        .join(parts.hint("merge"), ["key", "block"])  # both grow with the documents
        .select("shard", "position", "turn", "doc_id", (F.col("low") - F.col("start")).alias("first"), (high - F.col("low")).alias("words"))
        .where("words > 0")
    )
    return spans, streams, sources


def mixed_documents(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The mix as documents: the columns of ``docs``, a row for each run of words that a pass takes.

    A document taken whole keeps its text. Of others, each run of adjacent
    blocks is a row of its own, cut from the text as it stands there, so that
    no row joins words that were apart. ``n_chars``, if there, is the new
    text's length.
    """
    spans, streams, _ = mix(docs, seed)
    taken = spans.groupBy("doc_id", "turn").agg(
        F.sum("words").alias("_words"), F.sort_array(F.collect_list(F.struct("first", (F.col("first") + F.col("words")).alias("end")))).alias("_spans")
    ).join(streams.select("doc_id", "size"), "doc_id")
    # Where one span ends and the next begins, the run goes on.
    firsts, ends = F.col("_spans.first"), F.col("_spans.end")
    runs = F.arrays_zip(F.array_except(firsts, ends).alias("first"), F.array_except(ends, firsts).alias("end"))
    taken = taken.select("doc_id", F.when(F.col("_words") < F.col("size"), runs).alias("_runs"))
    # Each word with the white space before it.
    words = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    cut = lambda all_, run: F.array_join(F.slice(all_, (run["first"] + 1).cast("int"), (run["end"] - run["first"]).cast("int")), "")
    texts = F.flatten(F.transform(F.array(words), lambda all_: F.transform("_runs", lambda run: F.regexp_replace(cut(all_, run), r"^[\x20\x09-\x0D]+", ""))))
    kept = F.explode(F.when(F.col("_runs").isNull(), F.array("text")).otherwise(texts))
    out = docs.join(taken, "doc_id").withColumn("_kept", kept).withColumn("text", F.col("_kept"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes, beside its source's target."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    spans, streams, sources = mix(docs)
    taken = spans.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    # One row for each source, as many as the driver has planned with.
    facts = spark.createDataFrame([(s.key, s.size, s.target) for s in sources], "key string, source_size long, target double")
    return (
        streams.join(taken, "doc_id", "left")
        .join(F.broadcast(facts), "key")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )
