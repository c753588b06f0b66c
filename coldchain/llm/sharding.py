"""Sharding of a corpus into files of nearly equal size, copies kept together.

Documents are ordered by the hash of their text and tallied in a bounded number of
atomic groups; equal texts always share one. A binary search finds the smallest
shard capacity for which these ordered groups fit into the wanted number of
contiguous shards, and the order is cut there.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldchain.llm.texts import read_documents
from coldchain.session import ensure_checkpoint_dir


def fits(ends: list[int], first: int, shards: int, capacity: int) -> bool:
    """Whether the groups from ``first`` on fit greedily into ``shards`` shards.
    ``ends[i]`` is the total size of the first ``i`` groups."""
    for _ in range(shards):
        if first == len(ends) - 1:
            return True
        first = bisect_right(ends, ends[first] + capacity) - 1
    return first == len(ends) - 1


def contiguous_shards(sizes: list[int], shards: int) -> list[int]:
    """Number of the first group of each shard after the first.

    No partition into contiguous shards has a smaller largest shard. Among those as
    good, each cut is as near to an equal share of what is left as the rest allows.
    """
    ends = [0, *accumulate(sizes)]
    low, high = max([0, *sizes]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(ends, 0, shards, middle) else (middle + 1, high)
    cuts, first = [], 0
    for left in range(shards - 1, 0, -1):
        share = ends[first] + (ends[-1] - ends[first]) / (left + 1)
        last = bisect_right(ends, ends[first] + low) - 1
        cut = min(max(bisect_right(ends, share) - 1, first), last)
        if cut < last and ends[cut + 1] - share < share - ends[cut]:
            cut += 1
        while not fits(ends, cut, left, low):
            cut += 1
        cuts.append(cut)
        first = cut
    return cuts


def shard_documents(docs: DataFrame, shards: int = 16, groups: int = 1 << 16, rows_per_part: int = 2048) -> DataFrame:
    """Deal all documents into ``shards`` shards of nearly equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and one for its end),
    ``text_crc32``, ``shard`` from 0 and ``slot``, the place in the shard, from 0 without
    gaps. Equal texts share a shard; null and empty texts count as equal, of size 1.
    Repeated rows take a slot each. Columns other than doc_id and text are ignored.

    The driver sees at most ``groups`` totals. Slots are numbered in parts of about
    ``rows_per_part`` rows, so a shard full of copies is not one task.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"),
                        F.pmod(F.xxhash64(text), F.lit(groups)).cast("int").alias("place")).checkpoint()
    totals = sized.groupBy("place").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).orderBy("place").collect()
    cuts = [totals[c]["place"] if c < len(totals) else groups for c in contiguous_shards([t["size"] for t in totals], shards)]
    shard = sum((F.when(F.col("place") >= c, 1).otherwise(0) for c in cuts), F.lit(0))
    parts = sum(t["rows"] for t in totals) // (shards * rows_per_part) + 1
    dealt = sized.select("doc_id", "size", "text_crc32", shard.alias("shard"),
                         F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)).alias("part"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    numbered = dealt.withColumn("inside", inside - 1).join(offsets, ["shard", "part"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("inside")).alias("slot"))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    dealt = shard_documents(read_documents(spark, source_dir))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
