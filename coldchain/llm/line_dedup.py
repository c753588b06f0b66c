"""Removal of passages that an earlier document holds already.

Overlapping documents are found by what they share. Each window of ``min_words`` words
is first known by its anchor, the shorter run of words in it whose hash is smallest:
equal windows have equal anchors, wherever they stand, and neighbouring windows mostly
share one. Windows whose anchor occurs in several documents are then looked up
themselves, each for the first document that holds it and its place there. A later
document is aligned with each of these partners by patience sorting, and loses the
blocks they have in common, those in another order too.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldchain.llm.texts import ODD, hashed_words, likely_among, mix, parted_by_ids, read_documents, utf8_texts
from coldchain.session import ensure_checkpoint_dir

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))
ROWS = 1 << 20  # windows that are handed to Spark at once, or those of one text


def hashed_runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, from differences of one running sum; none
    for a shorter text."""
    count = len(words) - size + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    powers = np.cumprod(np.full(len(words), ODD))
    sums = np.append(np.uint64(0), np.cumsum(words * powers))
    return mix((sums[size:] - sums[:-size]) * np.cumprod(np.full(count, INVERSE)))


def window_anchors(words: np.ndarray, min_words: int) -> np.ndarray:
    """The anchor of each window of ``min_words`` words."""
    size = max(1, min_words // 3)
    least, width, span = hashed_runs(words, size), min_words - size + 1, 1
    if len(least) < width:
        return np.zeros(0, np.uint64)
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[step:], least[:-step])
        span += step
    return least


def common_blocks(own: np.ndarray, theirs: np.ndarray) -> list[tuple[int, int, int]]:
    """Blocks ``(own start, their start, windows)`` of equal windows that follow each other
    in both documents, from the places of each pair of equal windows in text order."""
    breaks = np.flatnonzero((np.diff(own) != 1) | (np.diff(theirs) != 1)) + 1
    starts = np.append(0, breaks)
    sizes = np.diff(np.append(starts, len(own)))
    return list(zip(own[starts].tolist(), theirs[starts].tolist(), sizes.tolist()))


def patience_chains(blocks: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Deal blocks into the fewest chains whose blocks stand in the same order in both documents.

    As in the card game, a block goes on the pile whose last block is the nearest one
    before it in the other document, or starts a pile. Documents that agree on the order
    give a single chain; each passage moved forward adds another.
    """
    ends, chains = [], []  # where each chain ends in the other document, negated and rising
    for block in blocks:
        chain = bisect_right(ends, -block[1])
        if chain == len(ends):
            ends.append(0)
            chains.append([])
        ends[chain] = -block[1]
        chains[chain].append(block)
    return chains


def looked_up(values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``values`` that are among distinct ``keys``, and which key each one is."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.argsort(keys)
    key = order[np.minimum(np.searchsorted(keys, values, sorter=order), len(keys) - 1)]
    places = np.flatnonzero(keys[key] == values)
    return places, key[places]


def aligned_ranges(words: np.ndarray, windows: np.ndarray, partners: np.ndarray, places: np.ndarray,
                   min_words: int) -> list[tuple[int, int]]:
    """Word ranges that a text has in common with its partners.

    ``windows`` are hashes of windows that each begin at word ``places`` of the document
    numbered ``partners``. The text is aligned with one partner after another.
    """
    own, found = looked_up(hashed_runs(words, min_words), windows)
    ranges = []
    for partner in np.unique(partners[found]):
        with_it = partners[found] == partner
        for chain in patience_chains(common_blocks(own[with_it], places[found[with_it]])):
            ranges += [(start, start + size - 1 + min_words) for start, _, size in chain]
    return ranges


def cut_words(text: bytes, blocks: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without these word ranges and the white space after them, and how many words went."""
    begins = [m.start() for m in WORD.finditer(text)] + [len(text)]
    kept, at, gone = [], 0, 0
    for start, end in sorted(blocks):
        start = max(start, at)
        if end > start:
            kept.append(text[begins[at] if at else 0:begins[start]])
            gone += end - start
            at = end
    return b"".join([*kept, text[begins[at] if at else 0:]]), gone


def _digest(words: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(words.tobytes()) if len(words) else None


def _anchors(docs: DataFrame, min_words: int) -> DataFrame:
    """Per document its ``whole`` digest and the distinct ``anchors`` of its windows."""
    def run(batches):
        for batch in batches:
            digests, found = [], [np.zeros(0, np.uint64)]
            for text in utf8_texts(batch, "text"):
                words = hashed_words(text)[0]
                digests.append(_digest(words))
                found.append(np.unique(window_anchors(words, min_words)))
            offsets = np.cumsum([len(anchors) for anchors in found], dtype=np.int32)
            anchors = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(digests, pa.binary()), anchors],
                                             names=["doc_id", "whole", "anchors"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, whole binary, anchors array<long>")


def _windows(texts: DataFrame, min_words: int) -> DataFrame:
    """``doc_id``, hash and first ``place`` of each distinct ``window`` whose anchor is in
    ``anchors``, and the ``parts`` given with that anchor."""
    def run(batches):
        for batch in batches:
            ids, found, held = batch.column("doc_id"), [], 0
            for row, (text, anchors) in enumerate(zip(utf8_texts(batch, "text"), batch.column("anchors"))):
                words = hashed_words(text)[0]
                keys, parts = (column.to_numpy() for column in anchors.values.flatten())
                shared, key = looked_up(window_anchors(words, min_words), keys.view(np.uint64))
                windows, firsts = np.unique(hashed_runs(words, min_words)[shared], return_index=True)
                found.append((np.full(len(windows), row), windows.view(np.int64), shared[firsts].astype(np.int32),
                              parts[key[firsts]]))
                held += len(windows)
                if held >= ROWS or row == len(ids) - 1:
                    rows, *columns = map(np.concatenate, zip(*found))
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), *map(pa.array, columns)],
                                                     names=["doc_id", "window", "place", "parts"])
                    found, held = [], 0

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text", "anchors").mapInArrow(
        run, f"doc_id {kind}, window long, place int, parts long")


def _held_by_several(rows: DataFrame, key: str, share: int) -> DataFrame:
    """The rows whose ``key`` several documents hold, with the ``first`` of these.

    Keys are counted before any row moves. One held by over ``share`` documents has its
    rows dealt into ``parts`` of about that size, so no task gets them all. With a thousandth
    of all documents as ``share``, there are at most a thousand such keys for each key of a
    mean document, which is what the broadcast holds.
    """
    keys = (rows.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
            .where("first <> last").select(key, "first", F.expr(f"n div {share + 1} + 1").alias("parts")).checkpoint())
    common = F.broadcast(keys.where("parts > 1").select(key, F.col("parts").alias("dealt")))
    dealt = rows.join(common, key, "left").withColumn("part", F.expr("pmod(xxhash64(doc_id), coalesce(dealt, 1L))"))
    return dealt.drop("dealt").join(keys.withColumn("part", F.expr("explode(sequence(0L, parts - 1))")), [key, "part"])


def _earlier_holders(windows: DataFrame) -> DataFrame:
    """``doc_id`` and ``window`` of each window that an earlier document holds, with that
    ``partner`` and the ``place`` there.

    Holders of a common window are dealt into its parts. In each part the first one is the
    partner of all others; only these first ones are then compared with each other.
    """
    own = F.struct("doc_id", "place")
    part = F.expr("if(parts > 1, pmod(xxhash64(doc_id), parts), null)")
    in_part = (windows.select("doc_id", "window", "place", part.alias("part"))
               .withColumn("first", F.min(own).over(Window.partitionBy("window", "part")))
               .where("doc_id <> first.doc_id or part is not null"))
    settled = F.expr("if(doc_id <> first.doc_id, doc_id, null)")
    return (in_part.withColumn("first", F.min("first").over(Window.partitionBy("window", settled)))
            .where("doc_id <> first.doc_id")
            .select("doc_id", "window", F.col("first.doc_id").alias("partner"), F.col("first.place").alias("place")))


def remove_repeated_passages(docs: DataFrame, min_words: int = 50, shares: int = 1000) -> DataFrame:
    """Delete from each document what an earlier one (smaller doc_id) has said already.

    Every run of ``min_words`` words or more that any earlier document holds goes; the
    first document to hold a passage keeps it. Returns all columns of ``docs``, ``text``
    without those runs, ``n_removed``, the words deleted, and ``n_compared``, the words of
    a document that had any deleted (else 0); columns of ``docs`` with these two names are
    replaced. One that equals an earlier one keeps an empty text. Null texts stay null;
    rows with a null id are left as they are, and rows that share an id are not compared
    with each other. Passages in over one of ``shares`` documents are dealt to several tasks.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = docs.where("doc_id is not null")
    anchors = _anchors(known, min_words).checkpoint()
    share = anchors.count() // shares
    copies = (_held_by_several(anchors.where("whole is not null").select("doc_id", "whole"), "whole", share)
              .where("doc_id <> first").select("doc_id", "whole"))
    own = anchors.join(copies, ["doc_id", "whole"], "left_anti").select("doc_id", F.explode("anchors").alias("anchor"))
    shared = (_held_by_several(own, "anchor", share)
              .groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "parts")).alias("anchors")).checkpoint())
    windows = _windows(likely_among(known, shared.select("doc_id")).join(shared, "doc_id"), min_words)
    repeated = (_earlier_holders(windows).groupBy("doc_id")
                .agg(F.collect_list(F.struct("window", "partner", "place")).alias("windows")))
    copied = copies.groupBy("doc_id").agg(F.collect_set("whole").alias("copied"))
    # Names of their own keep these apart from any columns of the table.
    found = repeated.join(copied, "doc_id", "full").select(
        F.col("doc_id").alias("_later"), F.col("windows").alias("_windows"), F.col("copied").alias("_copied"))
    given = [c for c in docs.columns if c not in ("n_compared", "n_removed")]
    # Texts that share nothing stay where they are.
    sharing, others = parted_by_ids(docs, shared.select("doc_id").unionAll(copies.select("doc_id")), tuple(given))
    joined = sharing.join(found, sharing["doc_id"] == found["_later"], "left").drop("_later")

    def without_common_blocks(text, words, windows):
        hashes, partners, places = windows.flatten()
        ranges = aligned_ranges(words, hashes.to_numpy().view(np.uint64), partners.dictionary_encode().indices.to_numpy(),
                                places.to_numpy(), min_words)
        return cut_words(text, ranges) if ranges else (text, 0)

    def run(batches):
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, windows, copied in zip(utf8_texts(batch, "text"), batch.column("_windows"), batch.column("_copied")):
                n = gone = 0
                if windows.is_valid or copied.is_valid:
                    words = hashed_words(text)[0]
                    if copied.is_valid and _digest(words) in copied.as_py():
                        text, gone = b"", len(words)
                    elif windows.is_valid:
                        text, gone = without_common_blocks(text, words, windows.values)
                    n = len(words) if gone else 0
                texts.append(text.decode())
                counts.append(n)
                removed.append(gone)
            column = pa.array(texts, pa.string(), mask=np.array(batch.column("text").is_null()))
            yield pa.RecordBatch.from_arrays(
                [column if c == "text" else batch.column(c) for c in given]
                + [pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], names=[*given, "n_compared", "n_removed"])

    whole = others.withColumns({"n_compared": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")})
    return joined.select(*given, "_windows", "_copied").mapInArrow(run, whole.schema).unionAll(whole)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one holds."""
    return remove_repeated_passages(read_documents(spark, source_dir)).select("doc_id", "text", "n_compared", "n_removed")
