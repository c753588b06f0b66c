"""Toxicity scores from a convolutional text classifier trained in numpy.

A word's embedding is the mean of hashed rows: one for the word and one for each
run of four of its letters, so inflected and invented forms keep the signal of
their stem. Filters one, two and three words wide slide over the whole text, each
keeps its largest response, and a logistic layer turns these into a score.
"""

from __future__ import annotations

import copy
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldchain.llm.texts import likely_among, mix, read_documents, utf8_texts
from coldchain.session import ensure_checkpoint_dir

GRAM = 4  # letters in a run, with one mark before and after the word
EDGES = b".,;:!?\"'()[]{}<>|*%&$#+=~_-"
CHUNK = 50_000  # words of a text that are convolved at once
BATCH_BYTES = 1 << 22  # of texts that are learned at once, unless one alone is longer
MOST_PARTS = 64  # that learn side by side: each sends its whole model to be averaged
SLICE = 1 << 16  # weights that are averaged at once


@dataclass
class ToxicityModel:
    """Hashed embeddings, filters by width, and thresholds by language."""

    buckets: int = 1 << 17
    size: int = 12
    filters: int = 8
    widths: tuple = (1, 2, 3)
    seed: int = 7
    thresholds: dict = field(default_factory=dict)
    default_threshold: float = 0.5

    def __post_init__(self):
        rng = np.random.default_rng(self.seed)
        self.embeddings = np.zeros((self.buckets, self.size), np.float32)
        self.kernels = [rng.normal(0, 0.5, (w, self.size, self.filters)).astype(np.float32)
                        for w in self.widths]
        self.biases = [np.zeros(self.filters, np.float32) for _ in self.widths]
        self.out = np.abs(rng.normal(0, 0.5, len(self.widths) * self.filters)).astype(np.float32)
        self.out_bias = np.float32(-1)
        self.prior_shift = 0.0

    def parts(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Embedding rows of lower-case ``words``, one after another, and where each word's begin:
        first its runs of letters, then itself."""
        bare = [word.strip(EDGES) or word for word in words]
        letters = np.frombuffer(b"<" + b"><".join(bare) + b">" + bytes(GRAM), np.uint8).astype(np.uint64)
        sizes = np.fromiter(map(len, bare), np.int64, len(bare)) + 2
        ends = np.cumsum(sizes)
        runs = sum(letters[i:i + ends[-1]] << np.uint64(8 * i) for i in range(GRAM))
        # The last three letters begin no run within the word: one place is the word's, two go.
        runs[ends - 3] = np.fromiter(map(zlib.crc32, bare), np.uint64, len(bare)) + np.uint64(1 << 32)
        inside = np.ones(len(runs), bool)
        inside[ends - 2] = inside[ends - 1] = False
        return (mix(runs[inside]) % np.uint64(self.buckets)).astype(np.int64), np.cumsum(sizes - 2) - sizes + 2

    def weights(self) -> np.ndarray:
        """All weights in one row, the embeddings first."""
        return np.concatenate([w.ravel() for w in (self.embeddings, *self.kernels, *self.biases, self.out)]
                              + [np.array([self.out_bias], np.float32)])

    def set_weights(self, weights: np.ndarray):
        at = 0
        for held in (self.embeddings, *self.kernels, *self.biases, self.out):
            held[:] = weights[at:at + held.size].reshape(held.shape)
            at += held.size
        self.out_bias = np.float32(weights[at])


def _means(table: np.ndarray, parts: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Mean of the rows ``parts`` of ``table`` from each of ``begins`` to the next."""
    sizes = np.diff(begins, append=len(parts))
    return np.add.reduceat(table[parts], begins, axis=0) / sizes[:, None].astype(np.float32)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Scorer:
    """Scores texts; keeps each word's products with all filter columns."""

    def __init__(self, model: ToxicityModel, limit: int = 150_000):
        self.model, self.limit = model, limit
        # Columns: for each width, for each offset in the filter, its filters.
        self.columns = np.concatenate([k for kernel in model.kernels for k in kernel], axis=1)
        self._start()

    def _start(self):
        self.rows, self.new = {}, []
        self.table = np.zeros((4096, self.columns.shape[1]), np.float32)

    def _products(self, text: bytes) -> np.ndarray:
        if len(self.rows) > self.limit:
            self._start()
        words, rows = text.lower().split(), self.rows
        new = [word for word in dict.fromkeys(words) if word not in rows]
        if new:
            rows.update(zip(new, range(len(rows), len(rows) + len(new))))
            while len(self.table) < len(rows):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            self.table[len(rows) - len(new):len(rows)] = _means(self.model.embeddings, *self.model.parts(new)) @ self.columns
        return np.fromiter(map(rows.__getitem__, words), np.int64, len(words))

    def score(self, text: bytes) -> float:
        model, rows = self.model, self._products(text)
        widest = max(model.widths)
        best = np.full(len(model.out), -np.inf, np.float32)
        for start in range(0, max(len(rows), 1), CHUNK):
            # Silence around the text lets each filter see its first and last words.
            part = self.table[rows[max(start - widest + 1, 0):start + CHUNK]]
            gap = np.zeros((widest - 1, part.shape[1]), np.float32)
            part = np.concatenate([gap, part, gap, gap[:1]])
            column = 0
            for i, width in enumerate(model.widths):
                count = len(part) - width + 1
                total = 0
                for j in range(width):
                    total = total + part[j:j + count, column:column + model.filters]
                    column += model.filters
                mine = slice(i * model.filters, (i + 1) * model.filters)
                best[mine] = np.maximum(best[mine], total.max(axis=0))
        hidden = np.maximum(best + np.concatenate(model.biases), 0)
        return float(_sigmoid(hidden @ model.out + model.out_bias + model.prior_shift))


class Learner:
    """Improves a model by stochastic gradient descent, one batch of texts after another."""

    def __init__(self, model: ToxicityModel, rate: float = 0.05):
        self.model, self.rate = model, rate
        self.weights = [*model.kernels, *model.biases, model.out]
        self.squares = [np.full_like(w, 1e-2) for w in self.weights]
        self.square_of = np.full_like(model.embeddings, 1e-4)
        self.seen = np.zeros(model.buckets, bool)  # embedding rows of the words so far

    def learn(self, texts: Sequence[bytes], labels: Sequence[int]):
        """Take one step against the mean error over these texts."""
        model, split = self.model, [text.lower().split() for text in texts]
        numbers = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(split)))}
        widest, size = max(model.widths), model.filters
        vectors = np.zeros((len(numbers) + 1, model.size), np.float32)  # the last one is silence
        if numbers:
            parts, begins = model.parts(list(numbers))
            vectors[:-1] = _means(model.embeddings, parts, begins)
            self.seen[parts] = True
        lengths = np.array([len(words) for words in split])
        starts = widest + np.cumsum(lengths + widest) - lengths - widest
        flat = np.full(widest * (len(texts) + 2) + lengths.sum(), len(numbers), np.int64)
        for start, words in zip(starts, split):
            flat[start:start + len(words)] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        spoken, places, pooled = vectors[flat], [], []
        for kernel in model.kernels:
            width, count = len(kernel), len(flat) - widest
            total = sum(spoken[j:j + count] @ kernel[j] for j in range(width))
            place = np.stack([start - width + 1 + total[start - width + 1:start + length + 1].argmax(axis=0)
                              for start, length in zip(starts, lengths)])
            places.append(place)
            pooled.append(np.take_along_axis(total, place, 0))
        hidden = np.maximum(np.concatenate(pooled, axis=1) + np.concatenate(model.biases), 0)
        error = (_sigmoid(hidden @ model.out + model.out_bias) - np.array(labels, np.float32)) / len(texts)
        back = (np.outer(error, model.out) * (hidden > 0)).astype(np.float32)
        change = np.zeros_like(vectors)
        kernels, biases = [np.zeros_like(k) for k in model.kernels], []
        for w, (kernel, place) in enumerate(zip(model.kernels, places)):
            part = back[:, w * size:(w + 1) * size]
            biases.append(part.sum(axis=0))
            for j in range(len(kernel)):
                at = flat[place + j]
                kernels[w][j] = np.einsum("bfe,bf->ef", vectors[at], part)
                np.add.at(change, at, part[:, :, None] * kernel[j].T[None])
        for weight, square, grad in zip(self.weights, self.squares, [*kernels, *biases, hidden.T @ error]):
            square += grad ** 2
            weight -= self.rate * grad / np.sqrt(square)
        model.out_bias -= np.float32(self.rate * error.sum())
        moved = np.flatnonzero(np.abs(change[:-1]).sum(axis=1))
        if len(moved):
            sizes = np.diff(begins, append=len(parts))[moved]
            among = np.repeat(begins[moved] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            at, place = np.unique(parts[among], return_inverse=True)
            grad = np.zeros((len(at), model.size), np.float32)
            np.add.at(grad, place, np.repeat(change[moved] / sizes[:, None].astype(np.float32), sizes, axis=0))
            self.square_of[at] += grad ** 2
            model.embeddings[at] -= self.rate * grad / np.sqrt(self.square_of[at])


def _single_class(model: ToxicityModel, toxic: bool) -> ToxicityModel:
    """The model that gives every text the score of the one class there is."""
    model.out[:] = 0
    model.out_bias = np.float32(4 if toxic else -4)
    return model


def fit_toxicity(texts: list[bytes], labels: np.ndarray, langs: list, share_toxic: float,
                 epochs: int = 3, batch: int = 8, rate: float = 0.05, **settings) -> ToxicityModel:
    """Train on UTF-8 ``texts`` with 0/1 ``labels`` that fit in memory.

    ``share_toxic`` is the share of toxic texts where the model will be used; scores
    are shifted from the share among ``texts`` to it. Each language gets the
    threshold that separates its training texts best (both classes weighing the
    same); one with a single class gets the common one. Without texts of both
    classes every score is that of the one class.
    """
    model = ToxicityModel(**settings)
    labels = np.asarray(labels, np.float32)
    if len(texts) == 0 or labels.min() == labels.max():
        return _single_class(model, len(texts) > 0 and labels.max() > 0)
    rng = np.random.default_rng(model.seed)
    model.embeddings[:] = rng.normal(0, 0.1, model.embeddings.shape)
    learner = Learner(model, rate)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            learner.learn([texts[i] for i in chosen], labels[chosen])
    model.embeddings[~learner.seen] = 0
    share = float(labels.mean())
    model.prior_shift = float(np.log(share_toxic / (1 - share_toxic)) - np.log(share / (1 - share)))
    scorer = Scorer(model)
    _set_thresholds(model, [(lang, scorer.score(text), 1 - label, label) for text, label, lang in zip(texts, labels, langs)])
    return model


def _set_thresholds(model: ToxicityModel, scored: list[tuple]):
    """Thresholds from ``(lang, score, clean texts, toxic texts)``."""
    langs = np.array([row[0] for row in scored], object)
    scores, clean, toxic = np.array([row[1:] for row in scored], np.float64).T
    model.default_threshold = _threshold(scores, clean, toxic)
    for lang in {x for x in langs if x is not None}:
        mine = langs == lang
        if clean[mine].sum() and toxic[mine].sum():
            model.thresholds[lang] = _threshold(scores[mine], clean[mine], toxic[mine])


def _threshold(scores: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """Midway between the two neighbouring scores whose split has most right."""
    order = np.argsort(scores, kind="stable")
    ranked = scores[order]
    right = np.cumsum(clean[order]) / clean.sum() + 1 - np.cumsum(toxic[order]) / toxic.sum()
    best = int(np.argmax(right))
    return float((ranked[best] + ranked[min(best + 1, len(ranked) - 1)]) / 2)


def _with_lang(docs: DataFrame) -> DataFrame:
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    return docs.select("doc_id", "text", lang.alias("lang"))


def _training_texts(docs: DataFrame, labels: DataFrame, texts_per_part: int) -> DataFrame:
    """``text``, ``lang`` and ``toxic`` of all labelled documents, dealt at random into ``part``.
    Each part lies in one partition, its rows in random order one after another."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic").checkpoint()
    parts = min(max(known.count() // texts_per_part, 1), MOST_PARTS)
    texts = likely_among(_with_lang(docs).where("text is not null"), known, ("doc_id", "text", "lang"))
    # Labels meet their texts where these will be learned, so a text is shuffled only once.
    turn = F.xxhash64("doc_id")
    dealt = (texts.unionByName(known, allowMissingColumns=True).withColumn("turn", turn)
             .withColumn("part", F.pmod("turn", F.lit(parts))).repartition(parts, "part"))
    of_document = Window.partitionBy("part", "turn", "doc_id")
    return (dealt.withColumn("labels", F.collect_list("toxic").over(of_document)).where("text is not null")
            .select("part", "turn", "text", "lang", F.explode("labels").alias("toxic"))
            .sortWithinPartitions("part", "turn", "toxic", "text").checkpoint())


def _improved(texts: DataFrame, model: ToxicityModel, batch: int, rate: float) -> tuple[np.ndarray, np.ndarray]:
    """The weights after one pass over all ``texts``, and which of them any text had a use for.

    Each part trains a copy of the model, reading its texts as a stream. Slice by slice, Spark
    then averages what the copies changed, an embedding row over the parts whose words use it.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def changes(learner):
        change = learner.model.weights() - shared.value.weights()
        used = np.ones(len(change), np.float32)
        used[:learner.model.embeddings.size] = np.repeat(learner.seen, learner.model.size)
        starts = range(0, len(change), SLICE)
        return pa.RecordBatch.from_arrays(
            [pa.array(starts, pa.int64()), *(pa.array([x[i:i + SLICE].tobytes() for i in starts], pa.binary())
                                             for x in (change, used))], names=["start", "change", "used"])

    def train(batches):
        rows = ((part, text, toxic) for rows in batches for part, text, toxic in zip(
            rows.column("part").to_pylist(), utf8_texts(rows, "text"), rows.column("toxic").to_pylist()))
        for _, own in groupby(rows, key=lambda row: row[0]):
            learner, chosen, held = Learner(copy.deepcopy(shared.value), rate), [], 0
            for _, text, toxic in own:
                chosen.append((text, toxic))
                held += len(text)
                if len(chosen) == batch or held > BATCH_BYTES:
                    learner.learn(*zip(*chosen))
                    chosen, held = [], 0
            if chosen:
                learner.learn(*zip(*chosen))
            yield changes(learner)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1))  # in double precision, so that the order of the parts does not show
        for rows in batches:
            for start, *found in zip(*(rows.column(c).to_pylist() for c in ("start", "change", "used"))):
                sums = sums + np.stack([np.frombuffer(x, np.float32) for x in found])
        yield pa.RecordBatch.from_arrays(
            [pa.array([start]), *(pa.array([x.astype(np.float32).tobytes()], pa.binary()) for x in sums)],
            names=["start", "change", "used"])

    schema = "start long, change binary, used binary"
    learned = texts.select("part", "text", "toxic").mapInArrow(train, schema)
    slices = learned.groupBy("start").applyInArrow(total, schema).collect()
    change, used = (np.concatenate([np.frombuffer(row[c], np.float32) for row in sorted(slices)]) for c in ("change", "used"))
    return model.weights() + change / np.maximum(used, 1), used > 0


def train_toxicity_model(docs: DataFrame, labels: DataFrame, rounds: int = 3, texts_per_part: int = 4000,
                         batch: int = 8, rate: float = 0.05, **settings) -> ToxicityModel:
    """Fit the classifier on all labelled documents, in ``rounds`` passes over their whole texts.

    Texts are dealt into parts of about ``texts_per_part``, ``MOST_PARTS`` at most, that learn side by
    side; after each pass their models are averaged. Thresholds, as those of ``fit_toxicity``, come from
    the scores of all these texts, to four digits. Rows without a label or text are left out. ``labels``
    has ``doc_id`` and ``toxic``, and decides which documents may teach.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    model, texts = ToxicityModel(**settings), _training_texts(docs, labels, texts_per_part)
    classes = {r["toxic"] for r in texts.select("toxic").distinct().collect()}
    if len(classes) < 2:
        return _single_class(model, classes == {1})
    model.embeddings[:] = np.random.default_rng(model.seed).normal(0, 0.1, model.embeddings.shape)
    for number in range(rounds):
        weights, used = _improved(texts, model, batch, rate)
        model.set_weights(weights if number else weights * used)  # words that no text has say nothing
    scored = _scored(texts, model, ["lang", "toxic"]).groupBy("lang", F.round("score", 4).alias("score")).agg(
        F.sum(1 - F.col("toxic")), F.sum("toxic"))
    _set_thresholds(model, [tuple(row) for row in scored.collect()])
    return model


def _scored(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row, and the ``score`` of its whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        scorer = Scorer(shared.value)
        for batch in batches:
            scores = pa.array([scorer.score(text) for text in utf8_texts(batch, "text")], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), scores], names=[*keep, "score"])

    return docs.select(*keep, "text").mapInArrow(run, docs.select(*keep, F.lit(0.0).alias("score")).schema)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` (0 to 1) and ``toxic``, whether
    the score reaches the threshold of the document's language.

    Null and empty texts get the score of a text without words. Repeated rows are
    scored alike; columns other than doc_id, text and lang are ignored.
    """
    limits = F.lit(model.default_threshold)
    for lang, limit in model.thresholds.items():
        limits = F.when(F.col("lang") == lang, limit).otherwise(limits)
    return _scored(_with_lang(docs), model, ["doc_id", "lang"]).select("doc_id", "score", (F.col("score") >= limits).alias("toxic"))


def held_out():
    """Documents kept from training, a quarter of all, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a model trained on the labels of those that
    are not held out. ``predicted`` marks scores of at least 0.3."""
    docs = read_documents(spark, source_dir)
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out())
    scored = score_toxicity(docs, train_toxicity_model(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic")
