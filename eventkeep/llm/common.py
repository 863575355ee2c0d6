"""What the corpus operators share: stored steps, words as codes, and token encoding."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A key is hot if it has more than one part in so many of all rows.
HOT_PARTS = 1000
#: Text that is worked on at once where each word needs many numbers.
SLICE_BYTES = 2 << 20
#: So many pieces of text are encoded as one, and so many of those in one call.
JOINED, CALLED = 50, 100


def new_folder(spark: SparkSession) -> str:
    """An unused path in the folder that the driver and all executors share.

    That folder is the session's checkpoint folder. A local session that has
    none gets a temporary one; on a cluster the setting is required.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root is None:
            if not context.master.startswith("local") or context.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="corpus-")
        context.setCheckpointDir(root)
    return f"{context.getCheckpointDir()}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, lost with no executor."""
    path = new_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which is set in proportion to the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def originals(rows: DataFrame, key: str, row_id: str, largest: bool = False) -> DataFrame:
    """The rows that share their ``key`` with a smaller (or larger) id: ``row_id`` and ``original``, that id.

    Fewer than HOT_PARTS keys can be hot, so their originals are broadcast;
    the others have few rows each and are joined by key.
    """
    first = (F.max if largest else F.min)(row_id).alias("original")
    groups = stored(rows.groupBy(key).agg(first, F.count("*").alias("copies")).where("copies > 1"))
    hot = groups.where(F.col("copies") * HOT_PARTS > rows.count()).select(key, F.col("original").alias("hot"))
    known = rows.select(key, row_id).join(F.broadcast(hot), key, "left")
    cold = known.where("hot is null").select(key, row_id).join(groups.select(key, "original"), key)
    found = known.where("hot is not null").select(row_id, F.col("hot").alias("original")).unionByName(cold.select(row_id, "original"))
    return found.where(F.col(row_id) != F.col("original")).distinct()


def sliced(batches: Iterator[pa.RecordBatch], most: int = 6 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts (the second column) have about ``most`` bytes, or one row.

    What the work on a slice no longer needs is given back before the next one.
    """
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype("i8"))
        cuts = np.flatnonzero(np.diff(size // most, prepend=0)) if len(size) else []
        for first, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if end > first:
                yield batch.slice(first, end - first)
                pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each text's runs of characters other than ASCII white space.

    Returns the words of all texts as codes, the number of words of each text,
    and the distinct words that the codes point to. A null text has no words.
    """
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    lists = pc.ascii_split_whitespace(trimmed)
    counts = np.diff(lists.offsets.to_numpy())
    filled = pc.binary_length(trimmed).to_numpy(zero_copy_only=False) > 0
    words = lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy(zero_copy_only=False)
    return codes[np.repeat(filled, counts)], counts * filled, words.dictionary


def gather_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of each run, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


# White space of any script, as the byte-level split pattern sees it.
SPACE = r"[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


class Encoder:
    """Token ids of whole texts, each distinct piece of text being encoded once.

    Texts are cut only where no token can cross: at white space for a
    vocabulary that drops it, else before a single space that starts a word.
    Texts in which such a cut could move a token boundary are encoded whole.
    Pieces are remembered from one batch to the next; when there are ``kept`` of
    them, those used most stay. New ones are encoded many at a time, with a
    special token of the vocabulary between them, which no other token can cross.
    """

    def __init__(self, path: str, drops_space: bool, kept: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.drops_space, self.kept = drops_space, kept
        exact = [(i, x.content) for i, x in self.tokenizer.get_added_tokens_decoder().items() if not (x.lstrip or x.rstrip or x.single_word or x.normalized)]
        self.mark, self.mark_text = min(exact, default=(None, ""))
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = np.empty(0, "u4")
        self.starts, self.lengths, self.uses = np.empty(0, "i8"), np.empty(0, "i8"), np.empty(0, "i8")

    def forget(self) -> None:
        """Keep the half of the pieces that were used most."""
        stay = np.sort(np.argsort(-self.uses, kind="stable")[: self.kept // 2])
        pieces = list(self.places)
        self.places = {pieces[i]: n for n, i in enumerate(stay)}
        self.ids = self.ids[gather_runs(self.starts[stay], self.lengths[stay])]
        self.lengths, self.uses = self.lengths[stay], self.uses[stay]
        self.starts = np.cumsum(self.lengths) - self.lengths

    def encode_each(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each has."""
        found = [np.array(x.ids, "u4") for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        return np.concatenate(found), np.array([len(x) for x in found], "i8")

    def encode_joined(self, pieces: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """What ``encode_each`` gives, in parts and with less work for each piece."""
        groups = [pieces[i : i + JOINED] for i in range(0, len(pieces), JOINED)]
        for i in range(0, len(groups), CALLED):
            called = groups[i : i + CALLED]
            texts = [self.mark_text.join([*group, ""]) for group in called]
            for group, found in zip(called, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                ids = np.array(found.ids, "u4")
                ends = np.flatnonzero(ids == self.mark) if self.mark is not None else []
                if len(ends) == len(group):
                    yield np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
                else:  # a piece holds the mark itself, or there is none
                    yield self.encode_each(group)

    def learn(self, pieces: list[str]) -> None:
        ids, lengths = zip(*self.encode_joined(pieces))
        size = np.concatenate(lengths)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(size) - size])
        self.lengths = np.concatenate([self.lengths, size])
        self.uses = np.concatenate([self.uses, np.zeros(len(size), "i8")])
        self.ids = np.concatenate([self.ids, *ids])
        self.places.update(zip(pieces, range(len(self.places), len(self.places) + len(pieces))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        texts = pc.fill_null(texts, "")
        whole = np.zeros(len(texts), bool)
        if self.drops_space:
            codes, counts, pieces = split_words(texts)
        else:
            unsafe = pc.match_substring_regex(texts, f"{SPACE} ({SPACE}|$)|\x1f")
            whole = unsafe.to_numpy(zero_copy_only=False)
            marked = pc.if_else(unsafe, "", pc.replace_substring(texts, " ", "\x1f "))
            lists = pc.split_pattern(marked, "\x1f")
            counts = np.diff(lists.offsets.to_numpy())
            coded = lists.flatten().dictionary_encode()
            codes, pieces = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
        if len(self.places) > self.kept:
            self.forget()
        pieces = pieces.to_numpy(zero_copy_only=False).tolist()
        place = np.fromiter(map(self.places.get, pieces, repeat(-1)), "i8", len(pieces))
        if len(new := np.flatnonzero(place < 0)):
            place[new] = np.arange(len(new)) + len(self.places)
            self.learn([pieces[i] for i in new])
        self.uses[place] += np.bincount(codes, minlength=len(pieces))
        at = place[codes]
        lengths = self.lengths[at]
        ids = self.ids[gather_runs(self.starts[at], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(counts)]
        sizes = np.diff(ends, prepend=0)
        if whole.any():
            parts = np.split(ids, ends[:-1])
            for i in np.flatnonzero(whole):
                parts[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, "u4")
                sizes[i] = len(parts[i])
            ids = np.concatenate(parts)
        return ids, sizes


@lru_cache(maxsize=2)
def encoder(path: str, drops_space: bool) -> Encoder:
    """The encoder of this Python worker, which outlives a single task."""
    return Encoder(path, drops_space)
