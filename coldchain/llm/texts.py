"""Reading documents and turning their texts into hashed words, batch by batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Entries a worker keeps of any word -> value memory before it starts afresh.
MEMORY_LIMIT = 400_000
ODD = np.uint64(0x9E3779B97F4A7C15)  # its multiples spread over the 64-bit range
WHITE = np.isin(np.arange(256), [*range(0x09, 0x0E), 0x20])  # ASCII white space


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def utf8_texts(batch: pa.RecordBatch, column: str) -> Iterator[bytes]:
    """The UTF-8 bytes of each text, one after another; a null text is empty."""
    for value in batch.column(column).cast(pa.large_binary()):
        yield value.as_py() or b""


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole 64-bit range (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of the words between ASCII white space, and where each word
    starts and ends in ``text``. A word's hash sums up its scattered (letter, place) pairs."""
    letters = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(letters) + 2, bool)  # with white space around the text
    inside[1:-1] = ~WHITE[letters]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    sizes = ends - starts
    begins = np.cumsum(sizes) - sizes
    places = np.arange(begins[-1] + sizes[-1]) - np.repeat(begins, sizes)
    scattered = mix(letters[inside[1:-1]] + places.astype(np.uint64) * ODD)
    return np.add.reduceat(scattered, begins), starts, ends


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in text order. A shorter text is one
    run of its own; no words give no runs."""
    size = min(size, len(words))
    if size == 0:
        return words
    count = len(words) - size + 1
    runs = np.full(count, size, np.uint64)
    for i in range(size):
        runs = mix(runs * ODD + words[i:i + count])
    return runs


def parted_by_ids(docs: DataFrame, ids: DataFrame, keep: tuple = ("doc_id", "text"),
                  bits: int = 1 << 24) -> tuple[DataFrame, DataFrame]:
    """The columns ``keep`` of the documents whose id may be in ``ids`` (``doc_id``), and of the others.

    Ids are hashed into a bitmap of ``bits`` bits, which is all that travels, so the
    texts of the others need no shuffle before a join with ``ids``. All documents in
    ``ids`` are in the first part; a few more may be.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    size = 1 << 15  # bits that one bitmap of Spark holds
    found = (ids.select(place.alias("place")).groupBy((F.col("place") / size).cast("int").alias("part"))
             .agg(F.bitmap_construct_agg(F.col("place") % size).alias("bitmap")).collect())
    bitmap = np.zeros(bits // 8, np.uint8)
    for part, held in found:
        bitmap[part * size // 8:(part + 1) * size // 8] = np.frombuffer(held, np.uint8)[:bits // 8]
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def part(among: bool) -> DataFrame:
        def run(batches):
            for batch in batches:
                places = batch.column(len(keep)).to_numpy()
                held = shared.value[places >> 3] >> (places & 7).astype(np.uint8) & 1
                yield batch.filter(pa.array(held == among)).select(list(range(len(keep))))

        return docs.select(*keep, place.alias("_place")).mapInArrow(run, docs.select(*keep).schema)

    return part(True), part(False)


def likely_among(docs: DataFrame, ids: DataFrame, keep: tuple = ("doc_id", "text")) -> DataFrame:
    """The first part of ``parted_by_ids``."""
    return parted_by_ids(docs, ids, keep)[0]
