"""Exact Jaccard join of documents on word shingles, by relations between sets.

* Documents with the same shingle set are one set from the start.
* Each set enters its rarest shingles, as many as any partner must share three of,
  into an index. A posting knows its position and its set's size; two postings whose
  positions leave too few shingles for the needed overlap are skipped.
* In each list the set with the foremost posting leads. Every set is compared with
  the leader it meets most, and its answer is kept as a number of differing shingles.
* These answers settle most other pairs: two sets linked to one leader are connected
  already, and the differences of two sets from a common leader bound, from both
  sides, how much they differ from each other. Only pairs left open are compared.
* For these, lists are stored in blocks of like set sizes. A posting's position tells how
  large a partner can be, so it visits some blocks of a list and skips the others. In
  each list only the sets outside its largest group go looking for partners.

Shingles that a notable share of all documents hold have their lists dealt into parts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldchain.llm.components import connected_components
from coldchain.llm.texts import hashed_words, likely_among, read_documents, shingles, utf8_texts
from coldchain.operators.skew import salted_join
from coldchain.session import ensure_checkpoint_dir

SLOTS = 1 << 18  # counters that tell frequent from rare shingles
SHARED = 3  # index entries that two linked sets have in common, if they are large enough
PART_BITS = 8  # of an index entry: one less than the parts of its list, in place of a hash's last bits


def _slots(found: np.ndarray) -> np.ndarray:
    return (found & np.uint64(SLOTS - 1)).astype(np.int64)


def _shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text, its letters A-Z lower-cased."""
    return np.unique(shingles(hashed_words(text.lower())[0], words))


def shingle_tally(docs: DataFrame, words: int) -> np.ndarray:
    """How many documents' shingles fall on each of ``SLOTS`` counters."""
    def run(batches):
        tally = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in utf8_texts(batch, "text"):
                tally += np.bincount(_slots(_shingle_set(text, words)), minlength=SLOTS)
        used = np.flatnonzero(tally)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(tally[used])], names=["slot", "n"])

    total, rows = np.zeros(SLOTS, np.int64), docs.select("text").mapInArrow(run, "slot int, n long")
    for slot, n in rows.groupBy("slot").agg(F.sum("n")).collect():
        total[slot] = n
    return total


def list_parts(tally: np.ndarray, documents: int, shares: int) -> np.ndarray:
    """Into how many parts the lists of each counter's shingles are dealt: one, unless the
    counter is far above the mean by one of ``shares`` of all documents or more."""
    usual = 2 * int(tally.mean()) + documents // shares + 1
    return np.minimum(1 + tally // usual, 1 << PART_BITS)


def _shingle_sets(docs: DataFrame, words: int, percent: int, tally: np.ndarray, parts: np.ndarray) -> DataFrame:
    """``doc_id``, set ``size``, ``digest`` of the set and its ``rarest`` shingles, each with
    the parts of its list in the last bits."""
    shared = docs.sparkSession.sparkContext.broadcast((tally, (parts - 1).astype(np.uint64)))

    def run(batches):
        tally, more_parts = shared.value
        for batch in batches:
            sizes, digests, rarest = [], [], []
            for text in utf8_texts(batch, "text"):
                found = _shingle_set(text, words)
                n = len(found)
                sizes.append(n)
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                # A partner shares at least percent % of this set, so SHARED of these.
                needed = -(-percent * n // 100)
                order = np.argsort(tally[_slots(found)], kind="stable")[:n - needed + min(SHARED, needed)]
                chosen = found[order]
                entries = chosen >> np.uint64(PART_BITS) << np.uint64(PART_BITS) | more_parts[_slots(chosen)]
                rarest.append(entries.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(rarest, pa.list_(pa.int64()))], names=["doc_id", "size", "digest", "rarest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, size long, digest binary, rarest array<long>")


def _compare(pairs: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """``pairs`` (a, b) with ``differing``, the shingles that only one of both has, and ``joint``, their union.

    Texts travel to the pairs, not their sets: these take more room, and hashes do not compress.
    """
    pairs = pairs.checkpoint()

    def texts(side: str, name: str) -> DataFrame:
        return likely_among(docs, pairs.select(F.col(side).alias("doc_id"))).toDF(side, name)

    def run(batches):
        for batch in batches:
            differing, joint = [], []
            for one, other in zip(utf8_texts(batch, "one"), utf8_texts(batch, "other")):
                one, other = _shingle_set(one, words), _shingle_set(other, words)
                both = np.sort(np.concatenate([one, other]))
                common = int((both[1:] == both[:-1]).sum())
                joint.append(len(both) - common)
                differing.append(len(both) - 2 * common)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(differing, pa.int64()), pa.array(joint, pa.int64())],
                names=["a", "b", "differing", "joint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (pairs.join(texts("a", "one"), "a").join(texts("b", "other"), "b")
            .select("a", "b", "one", "other").mapInArrow(run, f"a {kind}, b {kind}, differing long, joint long"))


def _index(kept: DataFrame) -> DataFrame:
    """Postings of shingles that at least two sets have in the index: ``id``, ``size``, ``place``,
    ``shingle``, the ``part`` of ``parts`` that holds it, and the foremost posting there (``lead``)."""
    entries = kept.select(F.col("doc_id").alias("id"), F.col("size").cast("int").alias("size"),
                          F.posexplode("rarest").alias("place", "entry"))
    entries = entries.select("id", "size", "place", F.shiftright("entry", PART_BITS).alias("shingle"),
                             F.expr(f"cast(entry & {(1 << PART_BITS) - 1} as int) + 1").alias("parts"))
    lists = Window.partitionBy("shingle", "part")
    return (entries.withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
            .withColumn("lead", F.min(F.struct("place", "size", "id")).over(lists))
            .withColumn("n", F.count("*").over(lists)).where("n > 1 or parts > 1").drop("n"))


def _open_pairs(placed: DataFrame, percent: int, may_link, enough) -> DataFrame:
    """Pairs (a, b) of sets in different components that may link, as far as the index and
    the answers of their leaders tell. ``placed`` holds postings with ``component`` and ``near``."""
    groups = placed.groupBy("shingle", "component").agg(F.count("*").alias("n"), F.max("parts").alias("parts"))
    mixed = (groups.groupBy("shingle").agg(F.max(F.struct("n", "component")).alias("largest"), F.count("*").alias("n"),
                                           F.max("parts").alias("parts"))
             .where("n > 1").select("shingle", F.col("largest.component").alias("main"),
                                    F.expr("explode(sequence(0, parts - 1))").alias("part")))
    open_lists = placed.join(mixed, ["shingle", "part"])

    # Blocks of a list hold sets of like size; linked sets are at most four blocks apart.
    width = max(math.log(100 / percent) / 2, 0.01)

    def block(size):
        return F.floor(F.log(size) / width).cast("int")

    least = block(F.col("size") * percent / 100)
    reach = (F.col("size") - F.col("place") + SHARED - 1) * (100 + percent) / percent - F.col("size")
    most = F.greatest(least, block(F.least(reach, F.col("size") * 100 / percent)))
    one = (open_lists.where("component <> main")
           .withColumn("part", F.expr("explode(sequence(0, parts - 1))"))
           .withColumn("block", F.explode(F.sequence(least, most)))).alias("one")
    other = open_lists.withColumn("block", block(F.col("size"))).alias("other")
    side = {s: {c: F.col(f"{s}.{c}") for c in ("size", "place")} for s in ("one", "other")}
    gap = F.abs(F.col("one.near.differing") - F.col("other.near.differing"))
    near_enough = gap * (100 + percent) <= (F.col("one.size") + F.col("other.size")) * (100 - percent)
    same_block = [F.col(f"one.{c}") == F.col(f"other.{c}") for c in ("shingle", "part", "block")]
    # Two sets that both look for partners meet twice, and count once.
    once = (F.col("other.component") == F.col("one.main")) | (F.col("one.id") < F.col("other.id"))
    return (one.join(other, same_block[0] & same_block[1] & same_block[2] & once
                     & (F.col("one.component") != F.col("other.component")) & may_link(side["one"], side["other"])
                     & ((F.col("one.near.a") != F.col("other.near.a")) | near_enough))
            .groupBy(F.least("one.id", "other.id").alias("a"), F.greatest("one.id", "other.id").alias("b"))
            .agg(F.count("*").alias("count"), F.min(F.least("one.size", "other.size")).alias("size"))
            .where(enough(F.col("size"))).select("a", "b"))


def join_similar(docs: DataFrame, words: int = 5, percent: int = 80, shares: int = 100) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` % of their union or more.

    Returns ``doc_id``, ``n_shingles`` (set size) and ``component_id``, the smallest doc_id
    reachable by links, itself included. A text with fewer than ``words`` words is one
    shingle; null and blank texts have none and link with nothing. Rows that repeat an
    id count as linked; a null id links with nothing. Columns other than doc_id and
    text are ignored. Shingles in over one of ``shares`` documents are dealt to several tasks.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    tally = shingle_tally(docs, words)
    sets = _shingle_sets(docs, words, percent, tally, list_parts(tally, docs.count(), shares)).checkpoint()
    filled = sets.where("size > 0 and doc_id is not null")
    copies = filled.groupBy("digest").agg(F.min("doc_id").alias("first"))
    kept = filled.join(copies.select("digest", F.col("first").alias("doc_id")), ["digest", "doc_id"], "left_semi")
    index = _index(kept).checkpoint()

    # Overlap needed by two sets, and what their positions in a list leave of it.
    def may_link(one, other):
        left = F.least(one["size"] - one["place"], other["size"] - other["place"]) + SHARED - 1
        return left * (100 + percent) >= (one["size"] + other["size"]) * percent

    def enough(size):
        return F.col("count") >= F.least(F.lit(SHARED), F.ceil(size * percent / 100))

    # All parts of a list follow the foremost of their leaders.
    dealt = index.where("parts > 1")
    foremost = (dealt.groupBy("shingle").agg(F.min("lead").alias("lead"), F.max("parts").alias("parts"))
                .select("shingle", "lead", F.expr("explode(sequence(0, parts - 1))").alias("part")))
    followers = index.where("parts = 1").unionByName(dealt.drop("lead").join(foremost, ["shingle", "part"]))
    own = {c: F.col(c) for c in ("size", "place")}
    led = (followers.where((F.col("id") != F.col("lead.id")) & may_link(own, F.col("lead")))
           .groupBy("id", F.col("lead.id").alias("leader"))
           .agg(F.count("*").alias("count"), F.min(F.least("size", "lead.size")).alias("size"))
           .where(enough(F.col("size"))).groupBy("id")
           .agg(F.max_by("leader", F.struct("count", -F.col("leader"))).alias("leader")))
    linked = F.expr(f"100 * (joint - differing) >= {percent} * joint")
    answers = _compare(led.select(F.col("leader").alias("a"), F.col("id").alias("b")), docs, words).checkpoint()
    first_links = answers.where(linked).select("a", "b")
    groups = connected_components(first_links).checkpoint()

    # Pairs in one list that are not connected yet, with what their leaders tell.
    members = index.groupBy(F.col("id"), "size").count().where(enough(F.col("size"))).select("id")
    known = answers.groupBy("b").agg(F.min_by(F.struct("a", "differing"), "differing").alias("near"))
    placed = (index.drop("lead").join(members, "id", "left_semi").join(groups.withColumnRenamed("node", "id"), "id", "left")
              .join(known.withColumnRenamed("b", "id"), "id", "left")
              .withColumn("component", F.coalesce("component", "id"))
              .withColumn("near", F.coalesce("near", F.struct(F.col("id").alias("a"), F.lit(0).cast("long").alias("differing")))))
    more_links = _compare(_open_pairs(placed, percent, may_link, enough), docs, words).where(linked).select("a", "b")

    found = connected_components(first_links.unionAll(more_links))
    by_set = copies.join(found.withColumnRenamed("node", "first"), "first", "left").select(
        "digest", F.coalesce("component", "first").alias("component_id"))
    # Rows without a set are spread by their id; large groups of copies are dealt to several tasks.
    key = F.when((F.col("size") > 0) & F.col("doc_id").isNotNull(), F.col("digest")).otherwise(
        F.col("doc_id").cast("string").cast("binary"))
    return (salted_join(sets.select("doc_id", "size", key.alias("digest")), by_set, "digest", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return join_similar(read_documents(spark, source_dir), words=3, percent=90)
