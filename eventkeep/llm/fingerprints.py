"""Document fingerprints that tell how much two texts share, and in which passages they differ.

A fingerprint is an invertible Bloom lookup table: each passage of the text adds
its digest to three of the table's cells by exclusive or. Where two tables of
one size are subtracted, the passages that both texts have vanish. Cells that
then hold a single digest give it away. If some digest has no cell of its own,
larger tables are tried.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkeep.llm.common import partitions, stored

#: A passage has 24 to 96 bytes, written as two hexadecimal digits each. It ends at the first place where the last digits
#: of two bytes in a row fall into these sets, so that a change moves only the ends near it, in any script.
PASSAGE = r"(?:..){24,96}?(?:(?<=[0369CF].[147AD])|$)|(?:..){1,96}"
#: The low bits of a digest check the others, which tells a single digest from a mix.
CHECK = (1 << 20) - 1
PLACES = 3
#: Cells of each third of a table: so many for each digest of two texts, and the least number. With as many, hardly any
#: digest shares all its cells with others.
ROOM, LEAST = 1 << 10, 1 << 16
#: The cell of all digests.
ALL = -1
#: Cells a side of the table that is shown as a text's fingerprint.
SIDE = 4


def check_bits(digest: Column) -> Column:
    return F.xxhash64(digest.bitwiseAND(F.lit(~CHECK))).bitwiseAND(F.lit(CHECK))


def passages(text: Column) -> Column:
    """The distinct digests of a text's passages; none for an empty text."""
    parts = F.array_distinct(F.regexp_extract_all(F.hex(F.encode(text, "UTF-8")), F.lit(PASSAGE), F.lit(0)))
    return F.array_distinct(F.transform(F.transform(parts, lambda x: F.xxhash64(x)), lambda h: h.bitwiseAND(F.lit(~CHECK)).bitwiseOR(check_bits(h))))


def places(digest: Column, salt: int) -> list[Column]:
    """The cells of a digest, one in each third of a table. Its size follows from ``total``, the digests of both texts."""
    size = (ROOM * F.col("total") + LEAST) * (1 << salt)
    return [F.pmod(F.xxhash64(digest, F.lit(i), F.lit(salt)), size) * PLACES + i for i in range(PLACES)]


def common_shares(pairs: DataFrame, keys: list[str], left: str, right: str, salt: int = 0, name: str = "near") -> DataFrame:
    """``keys`` and ``name``, the share of passages that two texts have in common; null if their tables don't tell.

    It is 1 for two texts without any, and follows from how many digests differ.
    The filled cells of both tables are rows, so that adding them up subtracts
    one table from the other, and empty cells cost nothing. One more cell has the
    sum of all digests, which tells whether those that stand alone are all.
    """
    pair, digest, cell = [*keys, "total"], F.col("digest"), F.col("cell")
    # The digest 0 changes no cell and gives texts that don't differ a row.
    digests = F.explode(F.concat(left, right, F.array(F.lit(0).cast("long")))).alias("digest")
    entries = pairs.select(*keys, (F.size(left) + F.size(right)).cast("long").alias("total"), digests)
    filled = entries.select(*pair, "digest", F.explode(F.array(F.lit(ALL).cast("long"), *places(digest, salt))).alias("cell"))
    cells = filled.groupBy(*pair, "cell").agg(F.bit_xor("digest").alias("digest")).where((digest != 0) | (cell == ALL))
    at_home = F.array_contains(F.array(*places(digest, salt)), cell)
    single = at_home & (check_bits(digest) == digest.bitwiseAND(F.lit(CHECK)))
    alone = cells.where((cell == ALL) | single).select(*pair, "digest", (cell == ALL).alias("all")).distinct()
    ends = alone.groupBy(*pair).agg(F.bit_xor("digest").alias("left"), F.count_if(~F.col("all")).alias("n"))
    total, n = F.col("total"), F.col("n")
    near = F.when(total == 0, 1.0).otherwise((total - n) / (total + n))
    return ends.select(*keys, F.when(F.col("left") == 0, near).alias(name))


def likeness(pairs: DataFrame, keys: list[str], left: str, right: str) -> DataFrame:
    """``keys`` and ``near``, the common share. Pairs whose tables don't tell are tried again with larger ones."""
    done, salt = None, 0
    while True:
        tried = stored(common_shares(pairs, keys, left, right, salt))
        found = tried.where("near is not null")
        done = found if done is None else done.unionByName(found)
        failed = tried.where("near is null").select(*keys)
        if failed.isEmpty():
            return done
        pairs, salt = pairs.join(failed, keys, "left_semi"), salt + 1


def tables(texts: DataFrame, keys: list[str], digests: str, name: str) -> DataFrame:
    """``keys`` and ``name``: each text's fingerprint as bytes, a small lookup table of its passages."""
    digest, side = F.col("digest"), F.lit(SIDE)
    place = lambda i: F.pmod(F.xxhash64(digest, F.lit(i), F.lit(0)), side)
    cell = F.explode(F.array(*(place(2 * i) * side + place(2 * i + 1) for i in range(PLACES)))).alias("cell")
    # The digest 0 changes no cell and gives empty texts a row.
    rows = texts.select(*keys, F.explode(F.concat(digests, F.array(F.lit(0).cast("long")))).alias("digest"))
    cells = [F.bit_xor(F.when(F.col("cell") == n, digest).otherwise(0)) for n in range(SIDE * SIDE)]
    return rows.select(*keys, "digest", cell).groupBy(*keys).agg(F.unhex(F.concat(*(F.lpad(F.hex(c), 16, "0") for c in cells))).alias(name))


def following(column: str | Column) -> Column:
    """``column`` of the document after each, among those dealt to one part."""
    return F.lead(column).over(Window.partitionBy("part").orderBy("guest", F.desc("doc_id")))


def with_next(docs: DataFrame) -> DataFrame:
    """doc_id and text of each document, and next, both of the one with the next smaller id.

    The smallest id is followed by the largest. Documents are dealt by ranges of
    ids, and the first of each range also goes to the range before it, as a
    ``guest``, so that each finds its follower where it is and texts are shuffled
    only once, by ``part``.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = 4 * partitions(docs.sparkSession)
    cuts = F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 100 * ranges)
    # One id for each range reaches the driver.
    found = texts.agg(F.max("doc_id").alias("largest"), cuts.alias("cuts")).first()
    firsts = sorted({found["largest"] or 0, *(found["cuts"] or [])}, reverse=True)
    first, document = F.lit(firsts).cast("array<long>"), F.col("doc_id")
    part = F.size(F.filter(first, lambda f: f >= document)) - 1
    place = lambda part, guest: F.struct(F.pmod(part, F.lit(len(firsts))).alias("part"), F.lit(guest).alias("guest"))
    places = F.when(F.array_contains(first, document), F.array(place(part, False), place(part - 1, True))).otherwise(F.array(place(part, False)))
    dealt = texts.select("doc_id", "text", F.inline(places)).repartition(len(firsts), "part")
    row = F.struct("guest", "doc_id")
    repeated = row.eqNullSafe(F.lag(row).over(Window.partitionBy("part").orderBy("guest", F.desc("doc_id"), "text")))
    once = dealt.withColumn("repeated", repeated).where("not repeated")
    return once.select("part", "guest", "doc_id", "text", following(F.struct("doc_id", "text")).alias("next"))


def own_and_edited(docs: DataFrame) -> DataFrame:
    """Each text of ``docs`` (doc_id, text) and an edited version of it, as passages; guests have only their own.

    The edited text has its last third replaced by the beginning of the next
    document. A null text is empty; rows without a doc_id are left out, and of
    rows with the same one, that with the smallest text counts.
    """
    third = F.floor(F.col("n_chars") / 3).cast("int")
    texts = with_next(docs).withColumn("n_chars", F.length("text"))
    edited = texts.withColumn("edited_text", F.concat(F.left("text", F.col("n_chars") - third), F.left("next.text", third)))
    return edited.select(
        "part", "guest", "doc_id", F.col("next.doc_id").alias("next_id"), F.col("n_chars").cast("long").alias("n_chars"), F.sha2("edited_text", 256).alias("edited_sha256"),
        passages(F.col("text")).alias("own"), F.when(~F.col("guest"), passages(F.col("edited_text"))).alias("edited"),
    )


def beside_next(texts: DataFrame) -> DataFrame:
    """``texts`` without the guests, and the next document's passages, taken from its own row."""
    return texts.withColumn("next", following("own")).where("not guest").drop("guest")


def with_edits(docs: DataFrame) -> DataFrame:
    """Each text of ``docs`` (doc_id, text), an edited version of it and the next document's, as passages."""
    return beside_next(own_and_edited(docs))


def compared(docs: DataFrame, salt: int = 0) -> DataFrame:
    """Fingerprints and likeness of ``docs`` (doc_id, text), which is null where the tables don't tell, and next_id.

    Passages are kept on the executors' disks, dealt as the texts were, so that
    they are cut once and added up where they are. Each list is kept once.
    """
    keys = ["part", "doc_id"]
    kept = own_and_edited(docs).persist(StorageLevel.DISK_ONLY)
    try:
        kept.count()  # before several steps at once ask for them
        texts = beside_next(kept)
        found = texts.select(*keys, "next_id", "n_chars", "edited_sha256")
        for more in (
            tables(texts, keys, "own", "fingerprint"),
            tables(texts, keys, "edited", "edited_fingerprint"),
            common_shares(texts, keys, "own", "edited", salt, "near_edited"),
            common_shares(texts, keys, "own", "next", salt, "near_next"),
        ):
            found = found.join(more.hint("merge"), keys)
        return stored(found.drop("part"))
    finally:
        kept.unpersist()


def fingerprinted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited text, and how alike they and the next document are."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    tried, done, salt = compared(docs), None, 0
    while True:
        unclear = F.col("near_edited").isNull() | F.col("near_next").isNull()
        clear = tried.where(~unclear).drop("next_id")
        done = clear if done is None else done.unionByName(clear)
        again = tried.where(unclear).select("doc_id", "next_id")
        if again.isEmpty():
            return done.withColumns({name: F.hex(name) for name in ("fingerprint", "edited_fingerprint")})
        # These documents and those next to them are compared once more, with larger tables.
        salt += 1
        needed = again.select(F.explode(F.array("doc_id", "next_id")).alias("doc_id")).distinct()
        tried = compared(docs.join(needed, "doc_id", "left_semi"), salt).join(again.select("doc_id"), "doc_id", "left_semi")
