"""Stretches of a text that repeat with a period, such as looping output or boilerplate lists.

A run is a stretch of words with period q that no neighbouring word extends. A
run of length L shows as a maximal pair: two equal stretches of L - q words,
q apart, with different words to their left and to their right. The pairs come
from the tree of longest common prefixes of the text's suffixes, from the
leaves up. Each node gathers the places of one repeated stretch; places that
meet there have different words to their right, and are paired if they belong
to different classes by the word to their left.

Only the closest places need pairing: with a third one in between, the stretch
would have a smaller period, which is found at its own node.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeep.llm.common import sliced, split_words

#: A run has so many words, and so many times its period, at least.
LEAST_WORDS, LEAST_TIMES = 24, 3


def scrambled(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def repeated_places(codes: np.ndarray, doc: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """The places whose next ``width`` words occur at another place of the same text too."""
    hashed, span = scrambled(codes.astype("u8") + np.uint64(1)), 1
    while 2 * span <= width:
        hashed = scrambled(hashed[:-span] * np.uint64(3) + hashed[span:]) if len(hashed) > span else hashed[:0]
        span *= 2
    if len(hashed) <= width - span:
        return np.empty(0, "i8")
    rest = width - span
    hashed = hashed[: len(hashed) - rest] * np.uint64(5) + hashed[rest:]
    at = np.flatnonzero(np.arange(len(hashed)) + width <= ends[: len(hashed)])
    keys = scrambled(hashed[at] + scrambled(doc[at].astype("u8") + np.uint64(7)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return at[twice]


def common_prefixes(codes: np.ndarray, doc: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share ``width`` words with another of their text, in order, and what each shares with the next.

    Places are ranked by their next ``width`` words, then by twice as many, and
    so on until all ranks differ.
    """
    repeated = repeated_places(codes, doc, ends, width)
    if not len(repeated):
        return repeated, repeated
    places = np.union1d(repeated, (repeated + width)[repeated + width < ends[repeated]])
    columns = []
    for i in range(0, width, 2):  # two words in one number
        both = np.zeros(len(places), "i8")
        for k in range(i, min(i + 2, width)):
            inside = places + k < ends[places]
            both = (both << 31) + np.where(inside, codes[np.minimum(places + k, len(codes) - 1)] + 1, 0)
        columns.append(both)
    columns = [doc[places], *columns]
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(places), bool)
    for column in columns:
        new[1:] |= np.diff(column[order]) != 0
    rank = np.empty(len(places), "i8")
    rank[order] = np.cumsum(new)
    spans, ranks = [width], [rank]

    def index(wanted: np.ndarray) -> np.ndarray:
        found = np.minimum(np.searchsorted(places, wanted), len(places) - 1)
        return np.where(places[found] == wanted, found, -1)

    while rank.max() + 1 < len(places):
        after = index(places + spans[-1])
        after = np.where((after >= 0) & (places + spans[-1] < ends[places]), rank[after] + 1, 0)
        rank = np.unique(rank * (len(places) + 1) + after, return_inverse=True)[1]
        spans.append(2 * spans[-1])
        ranks.append(rank)
    order = index(repeated)[np.argsort(rank[index(repeated)])]
    left, right = places[order[:-1]], places[order[1:]]
    shared = np.zeros(len(left), "i8")
    for span, rank in zip(spans[::-1], ranks[::-1]):
        a, b = index(left + shared), index(right + shared)
        shared += np.where((a >= 0) & (b >= 0) & (rank[a] == rank[b]), span, 0)
    going = np.ones(len(left), bool)
    for _ in range(width - 1):
        a, b = left + shared, right + shared
        going &= (a < ends[left]) & (b < ends[right]) & (doc[left] == doc[right])
        going[going] = codes[a[going]] == codes[b[going]]
        shared += going
    return places[order], shared


def runs_of(codes: np.ndarray, counts: np.ndarray, least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> list[tuple[int, int, int, int]]:
    """All runs of texts given as word codes: text number, start, length and period, in this order."""
    last = np.cumsum(counts)
    doc, ends = np.repeat(np.arange(len(counts)), counts), np.repeat(last, counts)
    width = -(-least * (times - 1) // times)
    places, shared = common_prefixes(codes, doc, ends, width)
    if not len(places):
        return []
    firsts = set((last - counts).tolist())
    before = np.where(places > 0, codes[places - 1], -1)
    left_class = {p: -1 if p in firsts else c for p, c in zip(places.tolist(), before.tolist())}
    periods: dict[tuple[int, int], int] = {}

    def joined(a: list[int], b: list[int], length: int) -> list[int]:
        """One list of the places of two children; its maximal pairs are noted."""
        if len(a) < len(b):
            a, b = b, a
        for place in b:
            at = bisect(a, place)
            for other in a[max(at - 1, 0) : at + 1]:
                start, period = min(place, other), abs(place - other)
                total = length + period
                if total >= times * period and total >= least and (left_class[place] != left_class[other] or left_class[place] == -1):
                    periods[start, total] = min(period, periods.get((start, total), period))
        for place in b:
            insort(a, place)
        return a

    open_: list[tuple[int, list[int]]] = []
    current: list[int] = []
    for place, length in zip(places.tolist(), [*shared.tolist(), 0]):
        current = [place]
        while open_ and open_[-1][0] > length:
            above, gathered = open_.pop()
            current = joined(gathered, current, above)
        if open_ and open_[-1][0] == length:
            current = joined(open_.pop()[1], current, length)
        if length >= width:
            open_.append((length, current))
    found = [(int(doc[start]), start, total, period) for (start, total), period in periods.items()]
    return sorted((d, start - int(last[d] - counts[d]), total, period) for d, start, total, period in found)


def text_runs(docs: DataFrame, least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> DataFrame:
    """The runs of every row's whole text, and the text with each run cut to its first period.

    Takes doc_id and text; returns doc_id, runs (start, length and period in
    words, by start and period) and collapsed, the words left over, joined by
    single spaces. A null or empty text has no runs and an empty rest. Rows with
    equal or null ids are treated each by itself.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            codes, counts, _ = split_words(batch.column(1))
            runs: list[list[dict[str, int]]] = [[] for _ in counts]
            for d, start, length, period in runs_of(codes, counts, least, times):
                runs[d].append({"start": start, "length": length, "period": period})
            rest = []
            for text, found in zip(batch.column(1), runs):
                words = (text.as_py() or "").encode().split()
                for run in found:
                    first, end = run["start"] + run["period"], run["start"] + run["length"]
                    words[first:end] = [None] * (end - first)
                rest.append(b" ".join(w for w in words if w is not None) if found else b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, kind), pa.array(rest, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, runs array<struct<start long, length long, period long>>, collapsed string")


def strongest(runs: Column) -> Column:
    """The run that repeats most often; of equals the first, then that with the smallest period."""
    order = F.array_sort(
        runs,
        lambda a, b: F.when(a["length"] * b["period"] != b["length"] * a["period"], F.signum(b["length"] * a["period"] - a["length"] * b["period"]))
        .when(a["start"] != b["start"], F.signum(a["start"] - b["start"]))
        .otherwise(F.signum(a["period"] - b["period"]))
        .cast("int"),
    )
    return F.get(order, F.lit(0))


def run_digests(docs: DataFrame) -> DataFrame:
    """One row for each document: its strongest run, and digests of all its runs and of the collapsed text."""
    found = text_runs(docs).select("*", strongest(F.col("runs")).alias("best"))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    written = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"best.{c}").alias(c) for c in ("start", "length", "period")],
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(written.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
