"""Best-fit packing of token pieces into fixed-size training sequences.

The plan is made over the histogram of lengths, not over the pieces: it has at
most a few rows per length, whatever the size of the corpus. Each piece then
takes the planned place of its rank among the pieces of its length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkeep.llm.common import SLICE_BYTES, encoder, partitions, sliced, stored

CAPACITY = 2048
END_ID = 0


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, id_type: str = "<u4"
) -> DataFrame:
    """One row per piece of a document: doc_id, piece, start, length, ids.

    ``ids`` are the token ids as bytes, each of ``id_type``. Every document ends
    with ``end_id``, so an empty or null text is one piece of one token. Only
    a document longer than ``capacity`` is cut, into full pieces and a rest.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, True).encode
        for batch in sliced(batches, SLICE_BYTES):
            ids, sizes = encode(batch.column(1))
            ids = np.insert(ids, np.cumsum(sizes), end_id).astype(id_type)
            sizes = sizes + 1
            pieces = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, sizes[doc] - start)
            ends = np.concatenate([[0], np.cumsum(length) * ids.itemsize]).astype("i4")
            payload = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), payload],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def plan_places(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts of equal lengths.

    Each row (length, first_rank, end_rank, sequence, per_sequence, offset)
    places the pieces of one length with ranks from first_rank up to end_rank:
    per_sequence of them side by side from offset on, in sequence and those after it.
    """
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    plan, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        free = length
        while left:
            while free < capacity and not room[free]:
                free += 1
            if room[free]:
                first, bins = room[free].pop()
            else:
                first, bins = sequences, -(-left // (capacity // length))
                sequences += bins
            fit = free // length
            full = min(bins, left // fit)
            for used, each in ((full, fit), (int(full < bins and left > full * fit), left - full * fit)):
                if used:
                    plan.append((length, rank, rank + used * each, first, each, capacity - free))
                    room[free - each * length].append((first, used))
                    rank, left = rank + used * each, left - used * each
                    first, bins = first + used, bins - used
            if bins:
                room[free].append((first, bins))
    return plan


def pack(pieces: DataFrame, keys: list[str], capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the columns sequence_id and offset of their place.

    ``pieces`` must hold a ``length`` from 1 to ``capacity`` in every row, and
    give the same rows when read again; ``keys`` name a row. No sequence
    exceeds ``capacity`` and its pieces lie side by side from 0. The pieces of a length are
    ranked in slices, so that a length shared by many pieces is no single
    task's work. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    sliced = pieces.withColumn("_slice", F.pmod(F.xxhash64(*keys), F.lit(partitions(spark))).cast("int"))
    counts = sliced.groupBy("length", "_slice").agg(F.count("*").alias("_n"))
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    plan = spark.createDataFrame(
        plan_places(lengths, capacity),
        "length long, _first long, _end long, _sequence long, _each long, _offset long",
    )
    within = Window.partitionBy("length", "_slice").orderBy(*keys)
    ranked = (
        sliced.withColumn("_row", F.row_number().over(within) - 1)
        .join(firsts, ["length", "_slice"])
        .withColumn("_rank", F.col("_row") + F.col("_before"))
    )
    # The plan has a few rows for each of the at most `capacity` lengths.
    placed = ranked.join(
        F.broadcast(plan.withColumnRenamed("length", "_length")),
        (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end")),
    )
    nth = F.col("_rank") - F.col("_first")
    return placed.select(
        *pieces.columns,
        (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_each") * F.col("length")).alias("offset"),
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces with their place in the training sequences and a checksum of their ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    slim = stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return pack(slim, ["doc_id", "piece"])
