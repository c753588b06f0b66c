"""Packing tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut into full pieces and a rest. Pieces are
dealt at random into groups, and each group packs its own by first-fit decreasing:
the longest first, each into the first open sequence with room for it, which a
tournament tree over the remaining room of all sequences finds in logarithmic time.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coldchain.llm.byte_bpe import PRE_TOKENS, Vocabulary, load_vocabulary
from coldchain.llm.texts import read_documents, utf8_texts

SEQUENCES_PER_GROUP = 1 << 32  # sequence ids set apart for each group


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, for ``lengths`` of 1 to ``capacity`` in falling order."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    full = int(np.searchsorted(-lengths, -capacity, side="right"))
    bins[:full] = np.arange(full)  # whole sequences need no search
    leaves = 1 << max(len(lengths) - full - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)  # a node holds the most room below it; leaf i is bin i
    for item, length in enumerate(lengths[full:].tolist(), full):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins[item], offsets[item] = full + node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


class Encoder:
    """Token ids of whole texts. The fast library's pattern engine gives up on very long
    white space; such texts go to the vocabulary's own library."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.own = vocabulary, None
        self.fast = tiktoken.Encoding("documents", pat_str=PRE_TOKENS, mergeable_ranks=vocabulary.ranks,
                                      special_tokens=vocabulary.special)

    def encode(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            self.own = self.own or Tokenizer.from_str(self.vocabulary.stored)
            return self.own.encode(text, add_special_tokens=False).ids


def tokenized_pieces(docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int,
                     keep_ids: bool) -> DataFrame:
    """Each document's ids and ``end_id`` after them, cut into pieces of at most
    ``capacity``: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens`` and, if
    wanted, ``ids`` (little-endian unsigned 32-bit integers)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        encoder = Encoder(shared.value)
        for batch in batches:
            rows, starts, lengths, sums, totals, kept = [], [], [], [], [], []
            for row, text in enumerate(utf8_texts(batch, "text")):
                ids = np.array([*encoder.encode(text.decode()), end_id], "<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity].tobytes()
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(piece) // 4)
                    sums.append(zlib.crc32(piece))
                    totals.append(len(ids))
                    if keep_ids:
                        kept.append(piece)
            columns = {"doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64()))}
            columns |= {name: pa.array(values, pa.int64()) for name, values in (
                ("start", starts), ("length", lengths), ("ids_crc32", sums), ("doc_tokens", totals))}
            if keep_ids:
                columns["ids"] = pa.array(kept, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * keep_ids)


def pack_documents(docs: DataFrame, vocabulary: Vocabulary | None = None, capacity: int = 2048,
                   end_id: int = 1, docs_per_group: int = 4_000, keep_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    One row per piece: its document's ``doc_id`` and ``doc_tokens``, its ``start`` and
    ``length`` there, ``ids_crc32``, and its ``sequence_id`` and ``offset`` in that sequence;
    with ``keep_ids`` also the ids themselves. Null and empty texts hold the end id
    alone. Repeated rows are packed once for each row. Columns other than doc_id and
    text are ignored. A group's pieces are held in one task's memory, with their ids if
    these are kept; ``docs_per_group`` bounds them.
    """
    groups = docs.count() // docs_per_group + 1
    pieces = tokenized_pieces(docs, vocabulary or load_vocabulary(), capacity, end_id, keep_ids)
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    schema = pieces.schema.simpleString()[len("struct<"):-1]

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "doc_id", "start", "ids_crc32"], ascending=[False, True, True, True])
        bins, offsets = first_fit_decreasing(frame["length"].to_numpy(), capacity)
        frame["sequence_id"] = frame["group"].to_numpy() * SEQUENCES_PER_GROUP + bins
        frame["offset"] = offsets
        return frame.drop(columns="group")

    return dealt.groupBy("group").applyInPandas(pack, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    return pack_documents(read_documents(spark, source_dir))
