"""Token ids in raw binary files with constant-time access by document key.

A file holds the ids of its documents in ascending key order, each document
closed by the end id, and after them an index: a minimal perfect hash function
of the keys, with each key's fingerprint and place. The files are in ascending
key order too. Spark's text source writes them, with the end id as the row
separator, and its binary source reads them.
"""

from __future__ import annotations

import io
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.llm.common import SLICE_BYTES, encoder, new_folder, partitions, sliced, stored

END_ID = 2
ID_TYPE = "<u2"


def mixed_bits(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of integer keys."""
    x = keys.astype("u8") + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class KeyIndex:
    """A minimal perfect hash function: each of n distinct keys has its own slot below n.

    Keys that land alone in a level's bit field keep that bit; the others go on
    to the next level. A key's slot is the number of bits set before its own.
    Stored fingerprints tell absent keys from present ones.
    """

    def __init__(self, levels: list[np.ndarray], prints: np.ndarray):
        self.levels, self.prints = levels, prints
        self.ranks = np.concatenate([[0], np.cumsum(np.concatenate([*levels, [False]]))])
        self.firsts = np.cumsum([0, *map(len, levels)])

    @classmethod
    def of(cls, keys: np.ndarray) -> KeyIndex:
        levels, left = [], keys
        while len(left):
            place = mixed_bits(left, len(levels)) % np.uint64(2 * len(left))
            count = np.bincount(place.astype("i8"), minlength=2 * len(left))
            levels.append(count == 1)
            left = left[count[place.astype("i8")] > 1]
        index = cls(levels, np.zeros(len(keys), "u4"))
        index.prints[index.slots(keys)] = mixed_bits(keys, -2).astype("u4")
        return index

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 where no level has its bit."""
        out, todo = np.full(len(keys), -1), np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            place = (mixed_bits(keys[todo], level) % np.uint64(len(bits))).astype("i8")
            hit = bits[place]
            out[todo[hit]] = self.ranks[self.firsts[level] + place[hit]]
            todo = todo[~hit]
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for a key whose fingerprint isn't there."""
        slots = self.slots(keys)
        if len(self.prints):
            slots[self.prints[slots] != mixed_bits(keys, -2).astype("u4")] = -1
        return slots


class TokenFile:
    """A file's content: look documents up by key, or list its keys."""

    def __init__(self, content: bytes):
        unit = np.dtype(ID_TYPE).itemsize
        at = int.from_bytes(content[-8 - unit : -unit], "little")
        with np.load(io.BytesIO(content[at : -8 - unit])) as parts:
            self.keys, self.starts, self.lengths = parts["keys"], parts["starts"], parts["lengths"]
            levels = np.split(np.unpackbits(parts["bits"]).astype(bool)[: parts["sizes"].sum()], np.cumsum(parts["sizes"])[:-1])
            self.index = KeyIndex(levels, parts["prints"])
        self.ids = np.frombuffer(content, ID_TYPE, at // unit)

    @staticmethod
    def index_bytes(keys: np.ndarray, lengths: np.ndarray, at: int) -> bytes:
        """What follows the ids in a file; ``at``: where it begins."""
        index = KeyIndex.of(keys)
        slots = index.slots(keys)
        starts, sized = np.zeros(len(keys), "i8"), np.zeros(len(keys), "i8")
        starts[slots], sized[slots] = np.cumsum(lengths) - lengths, lengths
        bits, sizes = np.packbits(np.concatenate(index.levels)), np.array([len(x) for x in index.levels])
        np.savez(out := io.BytesIO(), keys=keys, starts=starts, lengths=sized, prints=index.prints, bits=bits, sizes=sizes)
        return out.getvalue() + at.to_bytes(8, "little")

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each key is here, where its ids begin and how many there are, the end id included."""
        slots = self.index.find(keys)
        return slots >= 0, self.starts[slots], self.lengths[slots]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, files: int | None = None, end_id: int = END_ID) -> None:
    """Write the ids of ``docs`` (doc_id, text) to ``files`` files of about as many documents.

    A null text is empty. Rows without a doc_id have no key and are left out;
    of rows with the same one, that with the smallest text is written. The
    bytes of ``end_id`` must be ASCII, as Spark takes row separators as text.
    """
    end = np.array([end_id], ID_TYPE).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, keys, lengths, last = encoder(tokenizer, False).encode, [], [], None
        for batch in sliced(batches, SLICE_BYTES):
            key = batch.column(0).to_numpy(zero_copy_only=False)
            new = np.concatenate([[last is None or key[0] != last], key[1:] != key[:-1]]) if len(key) else np.empty(0, bool)
            batch, last = batch.filter(pa.array(new)), key[-1] if len(key) else last
            ids, sizes = encode(batch.column(1))
            ends = np.concatenate([[0], np.cumsum(sizes) * len(end)]).astype("i4")
            payload = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype(ID_TYPE))])
            keys.append(batch.column(0).to_numpy(zero_copy_only=False))
            lengths.append(sizes + 1)
            yield pa.RecordBatch.from_arrays([payload], names=["value"])
        if sum(map(len, keys)):
            length = np.concatenate(lengths)
            index = TokenFile.index_bytes(np.concatenate(keys), length, int(length.sum()) * len(end))
            yield pa.RecordBatch.from_arrays([pa.array([index], pa.binary())], names=["value"])

    ranged = docs.where("doc_id is not null").select("doc_id", "text").repartitionByRange(files or partitions(docs.sparkSession), "doc_id")
    rows = ranged.sortWithinPartitions("doc_id", "text").mapInArrow(write, "value binary")
    rows.select(F.col("value").cast("string")).write.text(folder, lineSep=end.decode("ascii"))


def read_token_files(spark: SparkSession, folder: str, keys: list[int] | None = None) -> DataFrame:
    """doc_id, file (its first key), start (in the file) and ids, little-endian and 32 bits wide.

    All documents, or those of ``keys`` that the files hold; either way each is
    found through its file's index.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(content.as_buffer().to_pybytes())
                wanted = file.keys if keys is None else np.array(keys, "i8")
                here, starts, lengths = file.places(wanted)
                for i in range(0, len(wanted), 10_000):
                    at = np.flatnonzero(here[i : i + 10_000]) + i
                    ids = [file.ids[s : s + n].astype("<u4").tobytes() for s, n in zip(starts[at], lengths[at])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(wanted[at]), pa.array(np.full(len(at), file.keys[0])), pa.array(starts[at]), pa.array(ids, pa.binary())],
                        names=["doc_id", "file", "start", "ids"],
                    )

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(read, "doc_id long, file long, start long, ids binary")


def token_file_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's ids, read the files back and give each document's place and checksum."""
    folder = new_folder(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder, tokenizer)
    size = (F.octet_length("ids") / 4).cast("long")
    found = stored(read_token_files(spark, folder).select("doc_id", "file", "start", size.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")))
    sums = sorted((r["file"], r["n"]) for r in found.groupBy("file").agg(F.sum("n_tokens").alias("n")).collect())
    firsts = np.cumsum([0, *(n for _, n in sums)]).tolist()
    # One row for each file.
    before = spark.createDataFrame([(f, n) for (f, _), n in zip(sums, firsts)], "file long, first long")
    return found.join(F.broadcast(before), "file").select("doc_id", (F.col("first") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
