"""Token counts of byte-level BPE vocabularies by merging whole arrays at once.

A batch's distinct pre-tokens lie one after another in one array of symbols. In
each round every pre-token merges all occurrences of its own lowest-ranked pair;
those without a pair left drop out with the number of symbols they hold.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from coldchain.llm.texts import MEMORY_LIMIT, read_documents, utf8_texts

# The split pattern of byte-level BPE tokenizers.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEVER = np.int64(1) << 40  # rank of a pair that does not merge
SLICE = 4_000_000  # bytes of text whose pre-tokens are held at once


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file:
    printable Latin-1 bytes stand for themselves, the others for the characters
    from 256 on, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """``ranks``: token bytes to id. ``special``: added token strings to id. ``stored``: the file's text."""

    ranks: dict[bytes, int]
    merges: list[tuple[int, int, int]]  # left id, right id, merged id, by rank
    special: dict[str, int]
    stored: str = ""


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a byte-level BPE ``.json`` file, by default that of ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        text = file.read()
    stored = json.loads(text)
    ids, symbols = stored["model"]["vocab"], byte_symbols()
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
    return Vocabulary({bytes(symbols[c] for c in token): i for token, i in ids.items() if token not in special},
                      [(ids[a], ids[b], ids[a + b]) for a, b in pairs], special, text)


class ArrayMerger:
    def __init__(self, vocabulary: Vocabulary):
        merges = np.array(vocabulary.merges, np.int64).reshape(-1, 3)
        keys = merges[:, 0] << 32 | merges[:, 1]
        order = np.argsort(keys, kind="stable")
        # A last key beyond all others keeps every search inside the array.
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(order, NEVER)
        self.merged = np.append(merges[:, 2], 0)
        self.first = np.array([vocabulary.ranks[bytes([b])] for b in range(256)], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def counts(self, tokens: list[bytes]) -> np.ndarray:
        """Number of symbols each pre-token ends with."""
        done = np.fromiter(map(len, tokens), np.int64, len(tokens))
        owner = np.repeat(np.arange(len(tokens)), done)
        symbols = self.first[np.frombuffer(b"".join(tokens), np.uint8)]
        # ranks[i] belongs to symbols i and i + 1; the last symbol of a pre-token has none.
        ranks = np.full(len(symbols), NEVER)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inside] = self._rank(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(owner)))
            lowest = np.minimum.reduceat(ranks, starts)
            done[owner[starts]] = sizes
            active = lowest < NEVER
            if not active.all():
                keep = np.repeat(active, sizes)
                symbols, ranks, owner = symbols[keep], ranks[keep], owner[keep]
                lowest, sizes = lowest[active], sizes[active]
            if not len(symbols):
                break
            hit = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # In a row of overlapping pairs, as in "aaa", every second one merges.
            fresh = np.append(True, np.diff(hit) != 1)
            run = np.flatnonzero(fresh)
            hit = hit[(np.arange(len(hit)) - run[np.cumsum(fresh) - 1]) % 2 == 0]
            symbols[hit] = self.merged[ranks[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            symbols, ranks, owner = symbols[keep], ranks[keep], owner[keep]
            at = hit - np.arange(len(hit))  # each merge before one moved it left by one
            at = np.unique(np.concatenate([at, np.maximum(at - 1, 0)]))
            joined = (at + 1 < len(owner)) & (owner[np.minimum(at + 1, len(owner) - 1)] == owner[at])
            ranks[at[~joined]] = NEVER
            at = at[joined]
            ranks[at] = self._rank(symbols[at], symbols[at + 1])
        return done


class TokenCounter:
    """Counts tokens; remembers the counts of pre-tokens between batches."""

    def __init__(self, vocabulary: Vocabulary):
        self.merger = ArrayMerger(vocabulary)
        self.find = regex.compile(PRE_TOKENS).findall
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.known: dict[str, int] = {}

    def _split(self, text: str) -> tuple[int, list[str]]:
        """Number of special strings, and the pre-tokens between them."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1, [t for part in parts for t in self.find(part)]

    def counts(self, texts: list[str]) -> list[int]:
        if len(self.known) > MEMORY_LIMIT:
            self.known.clear()
        split = [self._split(t) for t in texts]
        new = list({t for _, tokens in split for t in tokens if t not in self.known})
        if new:
            self.known.update(zip(new, self.merger.counts([t.encode() for t in new]).tolist()))
        return [special + sum(map(self.known.__getitem__, tokens)) for special, tokens in split]


def count_tokens(docs: DataFrame, vocabulary: Vocabulary | None = None) -> DataFrame:
    """Tokens of each whole text: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    No begin or end tokens are added; special strings inside a text are one token
    each. A null text counts as empty, with 0 bytes and 0 tokens. Repeated rows are
    counted alike; columns other than doc_id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary or load_vocabulary())

    def run(batches):
        counter = TokenCounter(shared.value)
        for batch in batches:
            sizes, counts, waiting, held = [], [], [], 0
            for text in utf8_texts(batch, "text"):
                sizes.append(len(text))
                waiting.append(text.decode())
                held += len(text)
                if held > SLICE:
                    counts += counter.counts(waiting)
                    waiting, held = [], 0
            counts += counter.counts(waiting)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, source_dir: str, limit: int = 512) -> DataFrame:
    """Token count of every document, and whether it exceeds ``limit``."""
    counted = count_tokens(read_documents(spark, source_dir))
    return counted.withColumn("over_limit", counted["n_tokens"] > limit)
