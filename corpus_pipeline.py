"""Preparation of a training corpus: filter, deduplicate, mask secrets and pack.

Each stage takes ``(spark, docs, source_dir)`` and returns a table that is written
before the next one reads it. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldchain.llm.jaccard_join import join_similar
from coldchain.llm.line_dedup import remove_repeated_passages
from coldchain.llm.packing import pack_documents
from coldchain.llm.quality import bucket_weights, judge_quality, trusted_documents
from coldchain.llm.secrets import mask_secrets
from coldchain.llm.texts import read_documents
from coldchain.session import checkpoint_root


def _with_lengths(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` as long as the text is now."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(*columns)


def _set_aside(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The table with all columns but doc_id and text under names that no operator gives
    its results, and what each was called."""
    given = {f"_given_{i}": c for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    return docs.withColumnsRenamed({c: aside for aside, c in given.items()}), given


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Null and empty texts fail them; repeated
    rows are judged alike."""
    trusted = trusted_documents(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    apart, given = _set_aside(docs)
    judged = judge_quality(apart, bucket_weights(docs, trusted), keep=apart.columns).where("kept")
    return judged.select(*apart.columns).withColumnsRenamed(given)


def line_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those with nothing else go.
    Null and empty texts stay, and so do rows that share an id."""
    apart, given = _set_aside(docs)
    cleaned = remove_repeated_passages(apart).where("n_removed = 0 or n_removed < n_compared")
    return _with_lengths(cleaned.select(*apart.columns).withColumnsRenamed(given), docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The first document of each group whose five-word shingles overlap by 80 %.
    Texts without words are in no group and stay."""
    groups = join_similar(docs, words=5, percent=80).where("doc_id <> component_id").select("doc_id")
    return docs.join(groups.distinct(), "doc_id", "left_anti").select(*docs.columns)


def secret_scans(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts; null texts stay null."""
    return _with_lengths(mask_secrets(docs), docs.columns)


def packing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences of 2048. A null
    or empty text is its end id alone."""
    return pack_documents(docs, keep_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("secret scans", secret_scans),
    ("packing", packing),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's table stays in a folder of this
    run below the session's checkpoint folder."""
    root = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_documents(spark, source_dir)
    for number, (name, stage) in enumerate(STAGES):
        path = f"{root}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
