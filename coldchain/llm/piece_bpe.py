"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

The adjacent symbols whose piece scores best merge first, the leftmost among equals.
The distinct words of many texts merge together, as rows of an array. Where few have one length,
each is searched for its best pair anew each time; in long segments, pairs wait in an agenda ordered
that way, to which each merge offers its new neighbours. Every text is compared with the sentencepiece library.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from coldchain.llm.texts import read_documents, utf8_texts

SPACE = "▁"  # stands for a space inside pieces
NORMAL, BYTE, BPE = 1, 6, 2  # piece types and model type in a model file
WORD = 40  # symbols up to which a plain search for the best pair is faster than an agenda
FEW, MANY = 30, 10_000  # words of one length that are worth merging together, and the most at once
TEXT_BYTES = 8 << 20  # of texts encoded together
LETTERS = 0x110000  # number of code points
NEVER = -math.inf  # score of a pair that forms no piece


@dataclass
class PieceModel:
    """``scores`` and ``ids`` of the pieces that merges may form, ids of the 256
    bytes, and the library's own form of the model.

    In arrays, a piece's symbol is its id, and that of a letter which is no piece is ``size``
    plus its code point. ``formed`` has the pieces that two symbols form, and ``pairs``
    these two, as ``left << 32 | right``."""

    scores: dict[str, float]
    ids: dict[str, int]
    bytes_ids: list[int]
    begin: int
    end: int
    prefix: bool
    proto: bytes
    size: int
    pairs: np.ndarray
    formed: np.ndarray


def load_pieces(path: str | None = None) -> PieceModel:
    """Read a ``.model`` file, by default that of ``$TOKENIZER_DIR``.

    Takes BPE models with byte fallback that leave text and white space as they
    are; for any other it raises ValueError.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        proto = file.read()
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(proto)
    rules = model.normalizer_spec
    kinds = {p.type for p in model.pieces}
    if (model.trainer_spec.model_type != BPE or not model.trainer_spec.byte_fallback or kinds - {1, 2, 3, 6}
            or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces
            or model.trainer_spec.treat_whitespace_as_suffix):
        raise ValueError(f"{path} is not a plain BPE model with byte fallback")
    normal = {p.piece: (i, p.score) for i, p in enumerate(model.pieces) if p.type == NORMAL}
    octets = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
    ids, size = {k: i for k, (i, _) in normal.items()}, len(model.pieces)
    return PieceModel({k: s for k, (_, s) in normal.items()}, ids, [octets[b] for b in range(256)],
                      model.trainer_spec.bos_id, model.trainer_spec.eos_id, rules.add_dummy_prefix, proto,
                      size, *_forming_pairs(ids, size))


def _forming_pairs(ids: dict[str, int], size: int) -> tuple[np.ndarray, np.ndarray]:
    def symbol(part: str) -> int | None:
        return ids.get(part, size + ord(part) if len(part) == 1 else None)

    found = [(left << 32 | right, i) for piece, i in ids.items() for cut in range(1, len(piece))
             if (left := symbol(piece[:cut])) is not None and (right := symbol(piece[cut:])) is not None]
    pairs, formed = np.array(found, np.int64).reshape(-1, 2).T
    return pairs, formed


class PieceCodec:
    def __init__(self, model: PieceModel):
        self.model = model
        # No merge crosses from a letter to a space, nor a line end or tab, unless a
        # piece holds such a pair; then a text is one segment.
        self.crossing = any(SPACE in p.lstrip(SPACE) or len(p) > 1 and re.search("[\n\t]", p) for p in model.ids)
        # By id, and at -1 for none.
        self.texts = np.full(model.size + 1, b"", object)
        self.scores = np.full(model.size + 1, NEVER, np.float32)
        for piece, i in model.ids.items():
            self.texts[i], self.scores[i] = piece.replace(SPACE, " ").encode(), model.scores[piece]
        self.octets = {i: b for b, i in enumerate(model.bytes_ids)}
        for i, b in self.octets.items():
            self.texts[i] = bytes([b])
        self.silent = self.texts == b""
        self.symbols = np.arange(model.size, model.size + LETTERS, dtype=np.int32)  # by code point
        for letter in filter(lambda p: len(p) == 1, model.ids):
            self.symbols[ord(letter)] = model.ids[letter]
        self.symbols[ord(" ")] = self.symbols[ord(SPACE)]
        self.pairs, self.formed = pd.Index(model.pairs), np.append(model.formed, -1).astype(np.int32)

    def merge(self, segment: str) -> np.ndarray:
        """Symbols of one segment, by merging the best-scored adjacent pair first."""
        segment, ids, size = segment.replace(" ", SPACE), self.model.ids, self.model.size
        pieces = self.merged_word(segment) if len(segment) <= WORD else self.merged_by_agenda(segment)
        return np.array([ids[p] if p in ids else size + ord(p) for p in pieces], np.int32)

    def merged_word(self, segment: str) -> list[str]:
        score, pieces = self.model.scores.get, list(segment)
        pairs = [score(a + b, NEVER) for a, b in zip(segment, segment[1:])]
        while pairs and (best := max(pairs)) > NEVER:
            i = pairs.index(best)
            pieces[i] += pieces.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = score(pieces[i] + pieces[i + 1], NEVER)
            if i:
                pairs[i - 1] = score(pieces[i - 1] + pieces[i], NEVER)
        return pieces

    def merged_by_agenda(self, segment: str) -> list[str]:
        scores, pieces = self.model.scores, list(segment)
        n = len(pieces)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(-scores[p], i, p) for i in range(n - 1) if (p := pieces[i] + pieces[i + 1]) in scores]
        heapq.heapify(agenda)
        while agenda:
            _, left, piece = heapq.heappop(agenda)
            right = after[left]
            if right >= n or not pieces[left] or pieces[left] + pieces[right] != piece:
                continue  # one of the two has merged with another neighbour since
            pieces[left], pieces[right] = piece, ""
            after[left] = right = after[right]
            if right < n:
                before[right] = left
                if (p := piece + pieces[right]) in scores:
                    heapq.heappush(agenda, (-scores[p], left, p))
            if (i := before[left]) >= 0 and (p := pieces[i] + piece) in scores:
                heapq.heappush(agenda, (-scores[p], i, p))
        return [p for p in pieces if p]

    def piece_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each two symbols form, or -1."""
        keys = left.astype(np.int64) << 32 | right
        return self.formed[self.pairs.get_indexer(keys.ravel())].reshape(left.shape)

    def merge_together(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Symbols of words of one length, with the words' places, as they get done.
        Each round merges the best pair of every word."""
        _, ends, letters = words.buffers()
        text = str(letters.slice(0, np.frombuffer(ends, np.int64)[len(words)]), "utf-8")
        symbols = self.symbols[np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(len(words), -1)]
        # A symbol that merges with nothing stands at both ends.
        symbols = np.pad(symbols, ((0, 0), (1, 1)), constant_values=self.model.size + LETTERS)
        pieces, places = self.piece_of(symbols[:, :-1], symbols[:, 1:]), np.arange(len(words))
        while len(places):
            best = self.scores[pieces].argmax(1)
            piece = pieces[np.arange(len(places)), best]
            done = piece < 0
            if done.any():
                yield places[done], symbols[done, 1:-1]
                places, symbols, pieces, best, piece = (x[~done] for x in (places, symbols, pieces, best, piece))
            rows = np.arange(len(places))
            symbols[rows, best] = piece
            symbols, pieces = _without(symbols, best + 1), _without(pieces, best)
            beside = np.stack([best - 1, best])
            pieces[rows, beside] = self.piece_of(symbols[rows, beside], symbols[rows, beside + 1])

    def merge_all(self, segments: pa.Array) -> pa.Array:
        """Ids of each segment, as binary values. Segments of one length merge together."""
        lengths = pc.utf8_length(segments).to_numpy()
        order = np.argsort(lengths, kind="stable")
        places, sizes, symbols = [], [], []
        for alike in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            if len(alike) < FEW or lengths[alike[0]] > WORD:
                places.append(alike)
                symbols += (merged := [self.merge(word) for word in segments.take(pa.array(alike)).to_pylist()])
                sizes.append([len(m) for m in merged])
                continue
            for start in range(0, len(alike), MANY):
                part = alike[start:start + MANY]
                for done, merged in self.merge_together(segments.take(pa.array(part))):
                    places.append(part[done])
                    symbols.append(merged.ravel())
                    sizes.append(np.full(len(done), merged.shape[1]))
        ids, sizes = self.with_bytes(np.concatenate(symbols), np.concatenate(sizes))
        ends = np.append(0, np.cumsum(sizes)) * 4
        found = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
        return found.take(pa.array(np.argsort(np.concatenate(places))))

    def with_bytes(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the symbols of segments of these sizes, and the sizes then: a letter that is no piece
        gives the ids of its bytes."""
        unknown = symbols >= self.model.size
        if unknown.any():
            letters = symbols[unknown] - self.model.size
            octets = np.frombuffer(letters.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
            counts = np.ones(len(symbols), np.int64)
            counts[unknown] += (letters >= 0x80) + (letters >= 0x800).astype(int) + (letters >= 0x10000)
            sizes = np.add.reduceat(counts, np.cumsum(sizes) - sizes)
            symbols, unknown = np.repeat(symbols, counts), np.repeat(unknown, counts)
            symbols[unknown] = np.array(self.model.bytes_ids)[octets]
        return symbols.astype("<u4"), sizes

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each whole text, without begin and end."""
        prefix = " " if self.model.prefix else ""
        marked = [(prefix + text if text else text).replace(SPACE, " ").encode() for text in texts]
        ends = np.cumsum([len(text) for text in marked])
        letters = np.frombuffer(b"".join(marked), np.uint8)
        if not len(letters):
            return [np.zeros(0, "<u4") for _ in texts]
        first = np.zeros(len(letters) + 1, bool)  # of a segment
        if not self.crossing:
            space, line = letters == ord(" "), (letters == ord("\n")) | (letters == ord("\t"))
            first[:-1] = line | space
            first[1:-1] &= ~(space[1:] & space[:-1])
            first[1:] |= line
        first[[0, *ends]] = True
        starts = np.flatnonzero(first)
        segments = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(letters))
        distinct = segments.dictionary_encode()
        found = self.merge_all(distinct.dictionary).take(distinct.indices)
        _, places, ids = found.buffers()
        cuts = np.frombuffer(places, np.int64)[np.searchsorted(starts, ends)] // 4
        return np.split(np.frombuffer(ids, "<u4", cuts[-1]), cuts[:-1])

    def decoded_by_runs(self, ids: list[int]) -> bytes:
        parts, run = [], bytearray()
        for i in [*ids, -1]:
            if i in self.octets:
                run.append(self.octets[i])
                continue
            if run:
                parts.append(_valid(bytes(run)))
                run.clear()
            parts.append(self.texts[i])
        return b"".join(parts)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; begin, end and unknown control ids give nothing. Bytes
        that are not UTF-8 become replacement characters, one for each."""
        joined = b"".join(self.texts[ids].tolist())
        try:
            text = joined.decode()
        except UnicodeDecodeError:
            text = None
        if text is None or self.silent[ids[1:-1]].any():  # bytes around a silent id form no letter
            text = self.decoded_by_runs(ids.tolist()).decode()
        return text[1:] if self.model.prefix and text.startswith(" ") else text


def _without(table: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The table without one entry of each row."""
    return table[np.arange(table.shape[1]) != column[:, None]].reshape(len(table), table.shape[1] - 1)


def _valid(run: bytes) -> bytes:
    """UTF-8 of a run of bytes, with a replacement character for each stray one."""
    try:
        run.decode()
        return run
    except UnicodeDecodeError as error:
        return run[:error.start] + "�".encode() + _valid(run[error.start + 1:])


def encode_pieces(docs: DataFrame, model: PieceModel | None = None) -> DataFrame:
    """Encode each whole text with begin and end ids, then decode the ids.

    Returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers), ``decoded``
    and ``agrees``, whether the sentencepiece library gives the same ids and text.
    A null text counts as empty. Repeated rows are treated alike; columns other than
    doc_id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or load_pieces())

    def run(batches):
        model = shared.value
        codec, library = PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model.proto)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // TEXT_BYTES)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(batch)]):
                part = batch.slice(start, end - start)
                texts = [t.decode() for t in utf8_texts(part, "text")]
                expected = library.encode(texts, add_bos=True, add_eos=True, num_threads=1, return_type="numpy")
                encoded, decoded, agrees = [], [], []
                for inner, ids in zip(codec.encode(texts), expected):
                    mine = np.concatenate([[model.begin], inner, [model.end]]).astype("<u4")
                    encoded.append(mine.tobytes())
                    decoded.append(codec.decode(mine))
                    agrees.append(np.array_equal(mine, ids) and decoded[-1] == library.decode(ids))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(encoded, pa.binary()), pa.array(decoded, pa.string()),
                     pa.array(agrees, pa.bool_())], names=["doc_id", "ids", "decoded", "agrees"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, ids binary, decoded string, agrees boolean")


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the number of ids, and checksums of the ids and decoded text."""
    coded = encode_pieces(read_documents(spark, source_dir))
    return coded.selectExpr("doc_id", "cast(octet_length(ids) div 4 as long) n_tokens", "sha2(ids, 256) ids_sha256",
                            "sha2(cast(decoded as binary), 256) decoded_sha256", "agrees")
