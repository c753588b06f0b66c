"""Document fingerprints by order min-hashing, sensitive to edit distance.

A text's k-mers are numbered by occurrence, so repeats count separately. For each
of many orders the few smallest k-mers are selected, put back into text order and
hashed together: two texts agree there if they share those k-mers in the same
order. The share of agreeing entries falls as edits or moved passages pile up.

The orders are rotations of one hash order: order ``j`` starts at the ``j``-th of
equally spaced points on the circle of hashes. So one sort serves all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldchain.llm.texts import mix, read_documents

ORDERS, CHOSEN, LETTERS = 64, 2, 10
ODD = np.uint64(0x9E3779B97F4A7C15)


def fingerprint(text: str, orders: int = ORDERS, chosen: int = CHOSEN, letters: int = LETTERS) -> np.ndarray:
    """``orders`` 16-bit entries; none for an empty text. A text shorter than a
    k-mer is one k-mer of its own."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if not len(points):
        return np.zeros(0, np.uint16)
    size = min(letters, len(points))
    count = len(points) - size + 1
    grams = np.zeros(count, np.uint64)
    for i in range(size):
        grams = grams * ODD + points[i:i + count] + np.uint64(1)
    grams = mix(grams)
    # A stable sort puts equal k-mers together in text order, which numbers their
    # occurrences. Whole hashes rank a k-mer alike in texts of any length.
    order = np.argsort(grams, kind="stable")
    kinds = grams[order]
    fresh = np.append(True, kinds[1:] != kinds[:-1])
    starts = np.flatnonzero(fresh)
    occurrence = np.arange(count) - np.repeat(starts, np.diff(np.append(starts, count)))
    numbered = mix(kinds + occurrence.astype(np.uint64) * ODD)
    ranks = np.argsort(numbered)
    begins = np.arange(orders, dtype=np.uint64) * np.uint64(2 ** 64 // orders)
    first = np.searchsorted(numbered, begins, sorter=ranks)
    picked = ranks[(first[:, None] + np.arange(min(chosen, count))) % count]
    places = np.sort(order[picked], axis=1)
    entries = np.zeros(orders, np.uint64)
    for column in grams[places].T:
        entries = mix(entries * ODD + column)
    return (entries >> np.uint64(48)).astype(np.uint16)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of equal entries; two empty texts are alike, an empty and another not."""
    if len(one) != len(other):
        return 0.0
    return float((one == other).mean()) if len(one) else 1.0


def _with_next(docs: DataFrame, rows_per_part: int, max_parts: int) -> DataFrame:
    """Deal documents into parts by ranges of doc_id, each in order and followed by
    a copy of the next part's first document (``tail``).

    Only range bounds and the first id of each part, at most ``max_parts`` of them,
    pass through the driver. Larger parts are streamed through, not held.
    """
    spark = docs.sparkSession
    parts = int(min(max_parts, docs.count() // rows_per_part + 1))
    cuts = docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    bounds = [float("-inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]
    # Null ids come last, in a part of their own.
    dealer = Bucketizer(splits=bounds, inputCol="place", outputCol="part", handleInvalid="keep")
    dealt = dealer.transform(docs.select("doc_id", "text", F.col("doc_id").cast("double").alias("place")))
    dealt = dealt.select("doc_id", "text", F.coalesce(F.col("part").cast("int"), F.lit(len(bounds) - 1)).alias("part"))
    heads = dealt.groupBy("part").agg(F.min("doc_id").alias("head")).orderBy("part").collect()
    before = [(r["head"], heads[i - 1]["part"]) for i, r in enumerate(heads)]
    ahead = F.broadcast(spark.createDataFrame(before, f"head {docs.schema['doc_id'].dataType.simpleString()}, earlier int"))
    joined = dealt.join(ahead, dealt["doc_id"].eqNullSafe(ahead["head"]), "left")
    places = F.array_compact(F.array(
        F.struct(F.lit(False).alias("tail"), F.col("part").alias("to")),
        F.when(F.col("earlier").isNotNull(), F.struct(F.lit(True).alias("tail"), F.col("earlier").alias("to")))))
    copies = joined.select("doc_id", "text", F.explode(places).alias("p")).select("doc_id", "text", "p.tail", "p.to")
    return (copies.repartitionById(len(bounds), F.col("to"))
            .sortWithinPartitions("tail", F.col("doc_id").asc_nulls_last(), "text"))


def fingerprint_with_edits(docs: DataFrame, rows_per_part: int = 4000, max_parts: int = 20_000) -> DataFrame:
    """Fingerprint every whole text, its edited text and the next document's text.

    The edited text has its last quarter (rounded down, in code points) replaced by
    as much from the start of the next document by ascending doc_id; after the last
    comes the first, and a lone document follows itself. A null text counts as empty;
    null ids come last; rows with the same id follow each other by text. Returns
    ``doc_id``, ``edited`` (text), ``n_chars``, ``fingerprint`` and ``edited_fingerprint``
    (hex), ``near_edited`` and ``near_next``. Needs a numeric doc_id; columns other than
    doc_id and text are ignored.
    """
    ordered = _with_next(docs, rows_per_part, max_parts)
    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(doc_id, text, own, following, theirs):
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + following[:quarter]
        changed = fingerprint(edited)
        return (doc_id, len(text), edited, own.astype(">u2").tobytes().hex(), changed.astype(">u2").tobytes().hex(),
                likeness(own, changed), likeness(own, theirs))

    def run(batches):
        earlier, ended = None, False
        for batch in batches:
            found = []
            for doc_id, text, tail in zip(*(batch.column(c) for c in ("doc_id", "text", "tail"))):
                if ended:
                    break  # only the first of the next part's documents follows the last one here
                text = text.as_py() or ""
                own = fingerprint(text)
                if earlier:
                    found.append(compare(*earlier, text, own))
                earlier, ended = (doc_id.as_py(), text, own), tail.as_py()
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), [
                        batch.schema.field("doc_id").type, pa.int64(), pa.string(), pa.string(), pa.string(),
                        pa.float64(), pa.float64()])], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return ordered.mapInArrow(run, f"doc_id {kind}, n_chars long, edited string, fingerprint string, "
                                   "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited text, with a checksum of the latter."""
    found = fingerprint_with_edits(read_documents(spark, source_dir))
    return found.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                        "fingerprint", "edited_fingerprint", "near_edited", "near_next")
