"""Quality rules: does a document read like trusted text?

Words and word pairs are hashed into buckets. Counts over trusted documents and
over the whole corpus give each bucket a log-likelihood ratio; a document's score is
the mean over its words and pairs, so length does not matter. Plain rules on length
and repetition come first. All of it is built-in SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldchain.llm.texts import read_documents

WORDS = r"array_remove(split(coalesce(text, ''), '[\\x20\\x09-\\x0D]+'), '')"
SYMBOLS = "[#*$%&|<>]"


def _bind(value: str, name: str, body: str) -> str:
    """SQL that evaluates ``value`` once for all its uses in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _grams(buckets: int) -> str:
    """Buckets of the words ``w`` (even) and of its word pairs (odd)."""
    half = buckets // 2
    return (f"concat(transform(w, x -> cast(2 * pmod(xxhash64(x), {half}) as int)), "
            f"transform(w, (x, i) -> cast(1 + 2 * pmod(xxhash64(x, if(i > 0, w[i - 1], '')), {half}) as int)))")


# Words in five-word windows that occur twice or more. Only texts with such windows
# are sorted: equal windows then stand side by side, and the places of all of them,
# in order, show how many words each adds.
WINDOWS = "transform(sequence(0, size(w) - 5), i -> xxhash64(w[i], w[i + 1], w[i + 2], w[i + 3], w[i + 4]))"
REPEATED_PLACES = _bind(
    "array_sort(transform(h, (x, i) -> named_struct('x', x, 'i', i)))", "s",
    "array_sort(transform(filter(s, (a, k) -> (k > 0 and s[greatest(k - 1, 0)].x = a.x) "
    "or (k < size(s) - 1 and s[least(k + 1, size(s) - 1)].x = a.x)), a -> a.i))")
COVERED = _bind(REPEATED_PLACES, "p",
                "aggregate(transform(p, (x, k) -> if(k < size(p) - 1, least(5, p[least(k + 1, size(p) - 1)] - x), 5)), "
                "0L, (n, x) -> n + x)")
REPEATED_WORDS = ("if(size(w) < 6, 0L, " + _bind(
    WINDOWS, "h", f"if(size(array_distinct(h)) = size(h), 0L, {COVERED})") + ")")


def bucket_weights(docs: DataFrame, trusted: DataFrame, buckets: int = 1 << 14, smoothing: float = 1.0) -> list[float]:
    """Log-likelihood ratio of each bucket between trusted and all documents.

    Every document is counted; ``buckets`` numbers at most reach the driver.
    """
    def counts(frame):
        hashed = frame.select(F.explode(F.expr(_bind(WORDS, "w", _grams(buckets)))).alias("bucket"))
        found = {r["bucket"]: r["count"] for r in hashed.groupBy("bucket").count().collect()}
        return [found.get(b, 0) for b in range(buckets)]

    def logs(found):
        total = sum(found) + smoothing * buckets
        return [math.log((n + smoothing) / total) for n in found]

    return [t - r for t, r in zip(logs(counts(trusted)), logs(counts(docs)))]


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All documents labelled good. Labels grow with the documents, so both are dealt by id."""
    good = labels.where("quality = 1").select("doc_id")
    return docs.join(good.hint("shuffle_hash"), "doc_id", "left_semi")


def judge_quality(docs: DataFrame, weights: list[float], threshold: float = -0.15,
                  keep: list[str] | None = None) -> DataFrame:
    """Measure and judge every whole text.

    Returns ``doc_id``; ``n_words``; ``word_chars``, their code points; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``,
    words in repeated five-word windows; ``base_failed``, fewer than ten words or over
    a fifth of them repeated; ``target_score``; and ``kept``, whether the base rules pass
    and the score reaches ``threshold``. A null text counts as empty and fails. Repeated
    rows are judged alike. Columns other than doc_id and text are ignored, unless
    ``keep`` names those to return as they are in place of doc_id.
    """
    # A constant array: Spark parses it once, when it optimises the query.
    table = f"cast(split('{','.join(f'{w:.5f}' for w in weights)}', ',') as array<double>)"
    lines = r"filter(split(coalesce(text, ''), '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')"
    score = (f"aggregate({_grams(len(weights))}, 0D, (a, g) -> a + {table}[g]) / greatest(2 * size(w), 1)")
    measured = f"""inline(transform(array({WORDS}), w -> named_struct(
        'n_words', cast(size(w) as long),
        'word_chars', cast(char_length(array_join(w, '')) as long),
        'n_symbols', cast(regexp_count(coalesce(text, ''), '{SYMBOLS}') as long),
        'n_dup_lines', {_bind(lines, "l", "cast(size(l) - size(array_distinct(l)) as long)")},
        'n_repeat_words', {REPEATED_WORDS},
        'target_score', {score})))"""
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    kept = [F.col(c) for c in keep or ["doc_id"]]
    return (docs.select(*kept, F.expr(measured)).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("target_score") >= threshold)))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict for every document, against those labelled good."""
    docs = read_documents(spark, source_dir)
    trusted = trusted_documents(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return judge_quality(docs, bucket_weights(docs, trusted))
