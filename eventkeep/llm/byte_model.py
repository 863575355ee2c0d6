"""Scoring texts by a context-tree-weighted model of their bytes.

A text is its words in lower case and an end sign. Every byte is eight binary
decisions. For each decision there is a Krichevsky-Trofimov estimate without
context, after the last byte, the last two and so on up to DEPTH; context tree
weighting mixes them by how well each depth has explained the training texts.
The counts come from the whole corpus. The tree is summed up level by level and
then read from its root down. Texts are dealt to slices, and each slice fetches
what it needs of the model by joins, so no task holds all of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.llm.common import gather_runs, partitions, sliced, split_words, stored
from eventkeep.llm.toxicity import fold

WORD, BYTE = 0, 1
#: The most context bytes of a decision. Contexts of ROOT bytes and more are worked on in tasks that each get all that
#: ends in the same ROOT bytes: at most 256 ** (DEPTH - ROOT + 1) counts. Shorter ones are Spark aggregates of these.
ROOT, DEPTH = 3, 5
#: Text in a slice. The larger the slices, the fewer of them need the same part of the model.
SLICE_TEXT = 24 << 20
#: Text that is worked on at once; each of its bytes needs several numbers.
PART_BYTES = 1 << 20
#: Stands for the end of a text; words have no white space.
END = "\n"


def log_gamma(x: np.ndarray | Column, log: Callable) -> np.ndarray | Column:
    """The logarithm of the gamma function for numbers above 0, by Stirling's series."""
    y = x + 6
    series = (y - 0.5) * log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def log_estimate(zeros: np.ndarray | Column, ones: np.ndarray | Column, log: Callable = np.log) -> np.ndarray | Column:
    """The Krichevsky-Trofimov probability of a sequence with so many zeros and ones, as a logarithm."""
    return log_gamma(zeros + 0.5, log) + log_gamma(ones + 0.5, log) - float(np.log(np.pi)) - log_gamma(zeros + ones + 1, log)


def coded(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of ``texts`` as hashes and their bytes as numbers, each with how many a text has.

    A byte's number holds the byte itself, lowest, then the one before it and so
    on for DEPTH bytes. Words are closed by a space and texts by END; what comes
    before a text is 0.
    """
    codes, counts, words = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    codes = np.insert(codes.astype("i4"), np.cumsum(counts), len(words))
    counts = counts.astype("i8") + 1
    hashes = np.append(pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False), np.uint64(0)).astype("u8")
    spelt = pa.concat_arrays([pc.binary_join_element_wise(words, " ", ""), pa.array([END + "\0" * DEPTH], words.type)])
    lengths = pc.binary_length(spelt).to_numpy()
    letters = np.frombuffer(spelt.buffers()[2], "u1")
    flat = letters[gather_runs((np.cumsum(lengths) - lengths)[codes], lengths[codes])]
    ends = np.cumsum(lengths[codes])[np.cumsum(counts) - 1]
    told = np.ones(len(flat), bool)
    told[(ends[:, None] - np.arange(1, DEPTH + 1)).ravel()] = False
    keys = np.concatenate([np.zeros(DEPTH, "i8"), flat])
    for known in (1, 2):
        keys[known:] |= keys[:-known] << 8 * known
    # Four bytes are in place; the two before them follow.
    keys[4:] |= (keys[:-4] & (1 << 8 * (DEPTH - 3)) - 1) << 32
    tokens = pa.DictionaryArray.from_arrays(pa.array(codes), pa.array(hashes.view("i8")))
    return tokens, counts, keys[DEPTH:][told], np.diff(ends, prepend=0) - DEPTH


def merged(parts: list[pa.Table]) -> pa.Table:
    """The counts of each key (key, trained) summed over ``parts``."""
    return pa.concat_tables(parts).group_by("key").aggregate([("trained", "sum")]).rename_columns(["key", "trained"])


def counted(batches: Iterator[pa.RecordBatch]) -> dict[int, pa.Table]:
    """The distinct words and bytes in context of all texts, and how often the texts that aren't held out have them."""
    found = {WORD: [], BYTE: []}
    for batch in sliced(batches, PART_BYTES):
        tokens, words, keys, sizes = coded(batch.column(1))
        used = ~batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
        times = np.bincount(tokens.indices.to_numpy(), np.repeat(used, words), len(tokens.dictionary))
        found[WORD].append(pa.table({"key": tokens.dictionary, "trained": times.astype("i8")}))
        # Sorting finds the distinct keys sooner than hashing; the lowest bit tells whether a key counts.
        keys <<= 1
        keys |= np.repeat(used, sizes)
        keys.sort()
        first = np.flatnonzero(np.diff(keys >> 1, prepend=-1))
        found[BYTE].append(pa.table({"key": keys[first] >> 1, "trained": np.add.reduceat(keys & 1, first)}))
        for kind, parts in found.items():
            if len(parts) > 4:
                found[kind] = [merged(parts)]
    return {kind: merged(parts) for kind, parts in found.items()}


class Level(NamedTuple):
    """The nodes of one depth for one of the eight decisions.

    A node's name holds its context and, in the lowest byte, a one followed by
    the bits decided so far. ``at`` is the node of each key, ``mixed`` the log
    probability of what followed by this and all deeper levels, and ``weight``
    the share that the node's own estimate has in it.
    """

    at: np.ndarray
    name: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    mixed: np.ndarray
    weight: np.ndarray


def levels(keys: np.ndarray, counts: np.ndarray, bit: int) -> list[Level]:
    """The levels from ROOT to DEPTH, from the times that each distinct key occurs."""
    found: list[Level] = []
    ones = counts * (keys >> 7 - bit & 1)
    decided = 1 << bit | (keys & 255) >> 8 - bit
    for depth in range(DEPTH, ROOT - 1, -1):
        name, at = np.unique((keys >> 8 & (1 << 8 * depth) - 1) << 8 | decided, return_inverse=True)
        one = np.bincount(at, ones, len(name))
        zero = np.bincount(at, counts, len(name)) - one
        mixed, weight = log_estimate(zero, one), np.ones(len(name))
        if found:
            own, parent = mixed, np.zeros(len(found[0].name), "i8")
            parent[found[0].at] = at
            mixed = np.logaddexp(own, np.bincount(parent, found[0].mixed, len(name))) - np.log(2)
            weight = np.exp(own - np.log(2) - mixed)
        found.insert(0, Level(at, name, zero, one, mixed, weight))
    return found


def summed_level(deeper: DataFrame, depth: int) -> DataFrame:
    """The nodes of ``depth`` from those one byte deeper: node, zeros, ones, mixed and weight."""
    node = F.col("node").bitwiseAND(F.lit((1 << 8 * (depth + 1)) - 1)).alias("node")
    sums = deeper.groupBy(node).agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("mixed").alias("below"))
    own = sums.withColumn("own", log_estimate(F.col("zeros"), F.col("ones"), F.log))
    larger = F.greatest("own", "below") + F.log1p(F.exp(-F.abs(F.col("own") - F.col("below"))))
    mixed = own.withColumn("mixed", larger - float(np.log(2)))
    return mixed.select("node", "zeros", "ones", "mixed", F.exp(F.col("own") - float(np.log(2)) - F.col("mixed")).alias("weight"))


def read_down(level: DataFrame, above: DataFrame | None, depth: int) -> DataFrame:
    """What the levels down to ``depth`` say of a one at each node, given the same of those ``above``.

    With the chance c by all deeper levels, that of a one is ``settled`` +
    ``open`` * c. Where nothing deeper is known it is ``alone``.
    """
    if above is None:
        rows = level.withColumns({"settled": F.lit(0.0), "open": F.lit(1.0), "alone": F.lit(0.5)})
    else:
        parent = F.col("node").bitwiseAND(F.lit((1 << 8 * depth) - 1))
        rows = level.withColumn("parent", parent).join(above.withColumnRenamed("node", "parent"), "parent")
    total, share = F.col("zeros") + F.col("ones"), F.col("open") * (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)
    seen = lambda value, other: F.when(total > 0, value).otherwise(other)
    return rows.select(
        "node",
        seen(F.col("settled") + F.col("weight") * share, F.col("alone")).alias("settled"),
        seen(F.col("open") * (1 - F.col("weight")), F.lit(0.0)).alias("open"),
        seen(F.col("settled") + share, F.col("alone")).alias("alone"),
    )


def log_chances(keys: np.ndarray, counts: np.ndarray, above: pd.DataFrame) -> np.ndarray:
    """log10 of each key's byte given its context.

    ``above`` tells for each node of depth ROOT what the shorter contexts say. A
    context that never occurred takes the estimate of the longest one that did.
    """
    above = above.sort_values("node")
    total = np.zeros(len(keys))
    for bit in range(8):
        found = levels(keys, counts, bit)
        chance = np.full(len(keys), 0.5)
        below = np.zeros(len(keys), bool)
        for level in reversed(found):
            times, weight = (level.zeros + level.ones)[level.at], level.weight[level.at]
            estimate = (level.ones[level.at] + 0.5) / (times + 1)
            chance = np.where(below, weight * estimate + (1 - weight) * chance, estimate)
            below = times > 0
        place = np.searchsorted(above["node"].to_numpy(), found[0].name)[found[0].at]
        settled, free, alone = (above[c].to_numpy()[place] for c in ("settled", "open", "alone"))
        chance = np.where(below, settled + free * chance, alone)
        total += np.log10(np.where(keys >> 7 - bit & 1, chance, 1 - chance))
    return total


def byte_chances(counts: DataFrame) -> DataFrame:
    """key and value, log10 of the key's byte given its context, from ``counts``: each distinct key and how often it was trained.

    Keys hold a byte and its context as ``coded`` writes them.
    """
    tasks = F.lit(partitions(counts.sparkSession))
    task = lambda context: F.pmod(F.xxhash64(F.shiftright(context, 8).bitwiseAND(F.lit((1 << 8 * ROOT) - 1))), tasks).alias("task")

    def summed(rows: pd.DataFrame) -> pd.DataFrame:
        found = [levels(rows["key"].to_numpy(), rows["trained"].to_numpy("f8"), bit)[0] for bit in range(8)]
        return pd.DataFrame({
            "node": np.concatenate([f.name for f in found]), "zeros": np.concatenate([f.zeros for f in found]),
            "ones": np.concatenate([f.ones for f in found]), "mixed": np.concatenate([f.mixed for f in found]),
        })

    def read(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"key": rows["key"], "value": log_chances(rows["key"].to_numpy(), rows["trained"].to_numpy("f8"), above)})

    dealt = counts.groupBy(task(F.col("key")))
    roots = stored(dealt.applyInPandas(summed, "node long, zeros double, ones double, mixed double"))
    shorter = [roots]
    for depth in range(ROOT - 1, -1, -1):
        shorter.append(stored(summed_level(shorter[-1], depth)))
    above = None
    for depth, level in enumerate(reversed(shorter[1:])):
        above = read_down(level, above, depth)
    parent = F.col("node").bitwiseAND(F.lit((1 << 8 * ROOT) - 1)).alias("parent")
    known = roots.select("node", parent).join(above.withColumnRenamed("node", "parent"), "parent").drop("parent")
    return dealt.cogroup(known.groupBy(task(F.col("node")))).applyInPandas(read, "key long, value double")


def scored_texts(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every row's whole text.

    ``docs`` has doc_id, text and held_out; the model learns from the rows that
    aren't held out. ``score`` is the log10 probability of the text's words
    and end; ``base_score`` that by the words' frequencies alone, with one added
    to each count. A null or empty text has only its end. Repeated rows stay.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()["bytes"]
    slices = max(docs.sparkSession.sparkContext.defaultParallelism, size // SLICE_TEXT)
    dealt = docs.select("doc_id", "text", "held_out", F.pmod(F.xxhash64("doc_id", "text"), F.lit(slices)).cast("int").alias("slice"))

    def count(rows: pa.Table) -> pa.Table:
        found = counted(rows.to_batches())
        out = pa.concat_tables(found.values())
        kind = np.repeat(np.array(list(found), "i4"), [len(f) for f in found.values()])
        part = np.full(len(out), rows.column("slice")[0].as_py(), "i4")
        pa.default_memory_pool().release_unused()
        return pa.table({"slice": part, "kind": kind, "key": out["key"], "trained": out["trained"]})

    needed = stored(dealt.groupBy("slice").applyInArrow(count, "slice int, kind int, key long, trained long"))
    totals = stored(needed.groupBy("kind", "key").agg(F.sum("trained").alias("trained")))
    words = totals.where(F.col("kind") == WORD)
    known = words.agg(F.coalesce(F.sum("trained"), F.lit(0)).alias("tokens"), F.count_if(F.col("trained") > 0).alias("distinct")).first()
    chances = byte_chances(totals.where(F.col("kind") == BYTE).select("key", "trained")).withColumn("kind", F.lit(BYTE))
    model = chances.select("kind", "key", "value").union(words.select("kind", "key", F.col("trained").cast("double")))
    answers = needed.select("slice", "kind", "key").join(model, ["kind", "key"]).select("slice", "kind", "key", "value")

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        values = {}
        for kind in (WORD, BYTE):
            part = answers.select(["key", "value"]).filter(pc.equal(answers["kind"], kind)).sort_by("key")
            values[kind] = part["key"].to_numpy(), part["value"].to_numpy()
        del answers, part
        out = []
        for batch in sliced(rows.to_batches(), PART_BYTES):
            tokens, words, keys, sizes = coded(batch.column(1))
            letters = pa.array(keys).dictionary_encode()
            of = lambda kind, items: values[kind][1][np.searchsorted(values[kind][0], items.dictionary.to_numpy())][items.indices.to_numpy()]
            total = lambda values, each: np.add.reduceat(values, np.cumsum(each) - each)
            times = of(WORD, tokens)
            base = np.log10((times + 1) / (known["tokens"] + known["distinct"] + 1))
            columns = (words, total((times > 0).astype("i8"), words), np.full(len(words), known["tokens"], "i8"), total(base, words), total(of(BYTE, letters), sizes))
            names = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
            out.append(pa.table({"doc_id": batch.column(0), "held_out": batch.column(2)} | dict(zip(names, columns))))
        # Workers wait for their next task beside others; they shouldn't keep memory meanwhile.
        pa.default_memory_pool().release_unused()
        return pa.concat_tables(out)

    kinds = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(score, kinds)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document, learning from six of seven folds."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return scored_texts(docs.select("doc_id", "text", F.coalesce(fold(7) == 2, F.lit(False)).alias("held_out")))
