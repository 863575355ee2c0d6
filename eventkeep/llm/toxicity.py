"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say which documents are toxic, not where. Words that occur in toxic
documents far more often than chance allows are taken as the labelled tokens;
the field learns from them what toxic words look like and how they follow one
another. Forward-backward marginals then say for every token of a text how
likely it is toxic, and their sum gives the document's score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.llm.common import SLICE_BYTES, gather_runs, sliced, split_words

#: Bounds of the labelled sample that the field is fitted on.
SAMPLE_DOCS = 6000
SAMPLE_CHARS = 10_000_000
FEATURES = 1 << 18
STRETCH = 256
PREFIXES = (3, 4, 5, 6)
THRESHOLD = 0.7
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def word_features(words: pa.Array) -> np.ndarray:
    """Hashed features of each word: the word in lower case without punctuation, and its beginnings."""
    plain = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pN]+", "")
    columns = []
    for n in (None, *PREFIXES):
        part = plain if n is None else pc.utf8_slice_codeunits(plain, 0, n)
        hashed = pd.util.hash_array(part.to_numpy(zero_copy_only=False), hash_key=f"{n or 0:016d}", categorize=False)
        short = pc.less(pc.utf8_length(plain), n or 1).to_numpy(zero_copy_only=False)
        columns.append(np.where(short, 0, 1 + hashed % np.uint64(FEATURES - 1)).astype("i8"))
    return np.stack(columns, 1)


def marginals(emission: np.ndarray, counts: np.ndarray, moves: np.ndarray, start: float) -> np.ndarray:
    """Each token's probability of the toxic state, by the forward-backward algorithm.

    ``emission`` has the log odds that each token alone gives, text after text;
    ``counts`` the tokens of each text; ``moves[i, j]`` the probability of
    state j after i; ``start`` that of a toxic first token. All texts advance
    together, the longest first.
    """
    order = np.argsort(-counts, kind="stable")
    longest = int(counts.max(initial=0))
    if not longest:
        return np.empty(0)
    active = len(counts) - np.cumsum(np.bincount(counts, minlength=longest + 1))[:longest]
    base = np.concatenate([[0], np.cumsum(active)])
    rank = np.empty(len(counts), "i8")
    rank[order] = np.arange(len(counts))
    place = base[gather_runs(np.zeros(len(counts), "i8"), counts)]
    place += np.repeat(rank, counts)
    odds = np.empty(len(emission))
    odds[place] = np.exp(np.clip(emission, -30, 30))
    forward = np.empty(len(emission))
    state = np.full(len(counts), start)
    for t in range(longest):
        n, ahead = active[t], state[: active[t]]
        if t:
            ahead = moves[0, 1] + ahead * (moves[1, 1] - moves[0, 1])
        toxic = ahead * odds[base[t] : base[t] + n]
        state[:n] = forward[base[t] : base[t] + n] = toxic / (toxic + 1 - ahead)
    out = np.empty(len(emission))
    later = np.full(len(counts), 0.5)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        now = slice(base[t], base[t] + n)
        toxic = forward[now] * later[:n]
        out[now] = toxic / (toxic + (1 - forward[now]) * (1 - later[:n]))
        toxic, clean = later[:n] * odds[now], 1 - later[:n]
        after = (moves[1, 0] * clean + moves[1, 1] * toxic, moves[0, 0] * clean + moves[0, 1] * toxic)
        later[:n] = after[0] / (after[0] + after[1])
    return out[place]


def expit(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Field:
    """A fitted field, and the logistic model that turns a document's toxic mass into a score."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray
    start: float
    scale: np.ndarray

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each token's toxic marginal, and the tokens of each text."""
        codes, counts, words = split_words(texts)
        emission = self.weights[word_features(words)].sum(1) + self.bias
        return marginals(emission[codes], counts, self.moves, self.start), counts

    def score(self, marginal: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """From 0 to 1 for each text, by how many toxic words it has and how dense they are."""
        return expit(evidence(marginal, counts) @ self.scale)


def evidence(marginal: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Of each text: 1, the size of its toxic mass and its density.

    Only tokens that are toxic rather than not have mass, so that doubts about
    the many words of a long text don't add up.
    """
    sure = np.where(marginal > 0.5, marginal, 0)
    mass = np.diff(np.concatenate([[0], np.cumsum(sure)])[np.concatenate([[0], np.cumsum(counts)])])
    return np.stack([np.ones(len(mass)), np.log1p(mass), np.log1p(1000 * mass / (counts + 10))], 1)


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = 30) -> Field:
    """Fit the field on whole documents and their labels; of equal texts the first counts."""
    coded = texts.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    first = np.sort(np.unique(coded, return_index=True)[1])
    toxic = np.asarray(toxic, bool)[first]
    codes, counts, words = split_words(texts.take(pa.array(first)))
    start, moves = 0.01, np.array([[0.99, 0.01], [0.9, 0.1]])
    if not toxic.any() or toxic.all() or not len(codes):
        share = (toxic.sum() + 1) / (len(toxic) + 2)
        return Field(np.zeros(FEATURES), -5.0, moves, start, np.array([np.log(share / (1 - share)), 0, 0]))
    features = word_features(words)
    doc = np.repeat(np.arange(len(counts), dtype="i4"), counts)
    # In how many toxic and clean documents each feature occurs: one kind at a
    # time, from the distinct words of each document.
    used = np.unique(doc * np.int64(len(words)) + codes)
    owner, used = used // len(words), used % len(words)
    found, clean = np.zeros(FEATURES), np.zeros(FEATURES)
    for kind in features.T:
        pairs = np.unique(owner * FEATURES + kind[used])
        hits = np.bincount(pairs % FEATURES, toxic[pairs // FEATURES], FEATURES)
        found += hits
        clean += np.bincount(pairs % FEATURES, minlength=FEATURES) - hits
    del owner, used, pairs
    # A feature marks toxic words if chance would hardly place it in so many toxic documents alone.
    rate = toxic.mean()
    share = np.clip(found / np.maximum(found + clean, 1), 1e-9, 1 - 1e-9)
    gain = found * np.log(share / rate) + clean * np.log((1 - share) / (1 - rate))
    marks = (share > 0.9) & (gain > np.log(FEATURES))
    marks[0] = False
    labelled = toxic[doc] & marks[features].any(1)[codes]
    # Transitions are counted from the labelled tokens.
    first = np.zeros(len(codes), bool)
    first[(np.cumsum(counts) - counts)[counts > 0]] = True
    follows, before = ~first[1:], labelled[:-1]
    for i in (0, 1):
        at = follows & (before == bool(i))
        hits = (labelled[1:][at].sum() + 0.5) / (at.sum() + 1)
        moves[i] = 1 - hits, hits
    start = float((labelled[first].sum() + 0.5) / (first.sum() + 1))
    # Gradient ascent of the conditional likelihood: labels less marginals, summed over words.
    total = np.bincount(codes, minlength=len(words)).astype(float)
    hits = np.bincount(codes, labelled, len(words))
    # Long documents are read in stretches here, to keep the steps few.
    stretches = -(-counts // STRETCH)
    nth = gather_runs(np.zeros(len(counts), "i8"), stretches)
    lengths = np.minimum(STRETCH, np.repeat(counts, stretches) - nth * STRETCH)
    weights, bias, rate = np.zeros(FEATURES), 0.0, 1.0
    slopes = np.full(FEATURES, 1e-6)
    for _ in range(rounds):
        expected = np.bincount(codes, marginals((weights[features].sum(1) + bias)[codes], lengths, moves, start), len(words))
        slope = np.bincount(features.ravel(), np.repeat((hits - expected), features.shape[1]), FEATURES) - 0.01 * weights
        slope[0] = 0
        slopes += slope**2
        weights += rate * slope / np.sqrt(slopes)
        bias += rate * float((hits - expected).sum() / total.sum())
    x = evidence(marginals((weights[features].sum(1) + bias)[codes], lengths, moves, start), counts)
    scale, pull = np.zeros(3), np.diag([1e-3, 0.05, 0.05])
    for _ in range(50):  # Newton's method for the logistic model, held back by a weak pull to 0
        p = expit(x @ scale)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (toxic - p) - pull @ scale)
        scale = scale + np.clip(step, -2, 2)
    return Field(weights, bias, moves, start, scale)


def fitted(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> Field:
    """Fit on a pseudorandom sample of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) covers.

    At most SAMPLE_DOCS documents, a third of them toxic where there are that
    many, and SAMPLE_CHARS characters. ``usable``: a condition on doc_id.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    if usable is not None:
        known = known.where(usable)
    sized = docs.where("text is not null").select("doc_id", F.length("text").alias("size"))
    rows = []
    for kind, most in ((1, SAMPLE_DOCS // 3), (0, SAMPLE_DOCS - SAMPLE_DOCS // 3)):
        rows += known.where(F.col("toxic") == kind).join(sized, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).collect()
    used, toxic = 0, {}
    for r in sorted(rows, key=lambda r: r["doc_id"] * 2654435761 % 2**32):
        if used + r["size"] <= SAMPLE_CHARS:
            used, toxic[r["doc_id"]] = used + r["size"], bool(r["toxic"])
    sample = docs.where(F.col("doc_id").isin(list(toxic))).select("doc_id", "text").where("text is not null").orderBy("doc_id", "text").toArrow()
    return fit(sample["text"].combine_chunks().cast(pa.string()), np.array([toxic[i] for i in sample["doc_id"].to_pylist()], bool))


def toxic_spans(docs: DataFrame, field: Field) -> DataFrame:
    """doc_id, score and spans (first, end: character offsets of toxic words) of every row's whole text.

    A null or empty text has the score of a text without toxic words.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(field)  # of a fixed size

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        for batch in sliced(batches, SLICE_BYTES):
            marginal, counts = field.tokens(batch.column(1))
            ends = np.cumsum(counts)
            spans: list[list[dict[str, int]]] = [[] for _ in counts]
            bad = np.flatnonzero(marginal > 0.5)
            owner = np.searchsorted(ends, bad, "right")
            for i in np.unique(owner):
                wanted = set((bad[owner == i] - (ends[i] - counts[i])).tolist())
                words = enumerate(WORD.finditer(batch.column(1)[i].as_py()))
                spans[i] = [{"first": m.start(), "end": m.end()} for k, m in words if k in wanted]
            kind = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(field.score(marginal, counts)), pa.array(spans, kind)], names=["doc_id", "score", "spans"]
            )

    return docs.select("doc_id", "text").mapInArrow(tag, "doc_id long, score double, spans array<struct<first int, end int>>")


def fold(folds: int) -> Column:
    """A fixed pseudorandom fold of each doc_id, from 0."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document, learning from two of three folds of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = toxic_spans(docs, fitted(docs, labels, fold(3) != 1))
    return scored.select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans"
    )


def clean_parts(batch: pa.RecordBatch, field: Field) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` whose text isn't judged toxic, slice by slice, so that no second copy of the batch is held."""
    texts = pa.RecordBatch.from_arrays([pa.array(range(batch.num_rows)), batch.column("text")], names=["row", "text"])
    for part in sliced([texts], SLICE_BYTES):
        scores = field.score(*field.tokens(part.column(1)))
        yield batch.slice(part.column(0)[0].as_py(), part.num_rows).filter(pa.array(scores < THRESHOLD))


def without_toxic(docs: DataFrame, field: Field) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text isn't judged toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(field)  # of a fixed size

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from clean_parts(batch, shared.value)

    return docs.mapInArrow(keep, docs.schema)
