"""Fill-in-the-middle training texts: cut a document in three and move its middle last.

A whole batch of texts is rearranged at once. The texts lie one after another in one
byte array; a scan finds where their words end, and so where each text is cut. Every
byte of a part moves by the same distance, so a difference array holds the distances
at the cuts, its running sum gives each byte its new place, and one scatter writes all
outputs. The way back finds the marks in the outputs and gathers the bytes again.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldchain.llm.texts import WHITE, read_documents

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = 3  # bytes of each mark
FORMS = np.array(["plain", "psm", "spm"])
BATCH_BYTES = 1 << 21  # texts that are rearranged together; a longer one goes alone


def _batch_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each starts and the last ends."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def _texts(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [
        None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])


def _slices(column: pa.Array):
    """Row ranges whose texts hold some ``BATCH_BYTES`` together."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    groups = np.cumsum(sizes) // BATCH_BYTES
    cuts = np.flatnonzero(np.diff(groups)) + 1
    return zip([0, *cuts.tolist()], [*cuts.tolist(), len(column)]) if len(column) else ()


def _moves(size: int, places: list[np.ndarray], distances: list[np.ndarray]) -> np.ndarray:
    """Where each of ``size`` bytes goes or comes from, when all from ``places[k]`` up to
    the next place move by ``distances[k]``. Parts may be empty."""
    kind = np.int32 if size < 1 << 30 else np.int64
    steps = np.zeros(size + 1, kind)
    np.add.at(steps, np.stack(places, 1).ravel(), np.diff(np.stack(distances, 1).ravel(), prepend=0).astype(kind))
    return np.arange(size, dtype=kind) + np.cumsum(steps[:size], dtype=kind)


def token_ends(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Ends of all tokens: words with the white space before them, or a text's last white space."""
    white = WHITE[data]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:-1] = ~white[:-1] & white[1:]
    ends[bounds[1:][np.diff(bounds) > 0]] = True
    return np.flatnonzero(ends)


def rearrange(data: np.ndarray, bounds: np.ndarray, draws: np.ndarray, marked: np.ndarray,
              fim_percent: int, spm_percent: int) -> dict[str, np.ndarray]:
    """Cut and rearrange a batch; ``draws`` holds four random numbers for each text and
    ``marked`` tells which texts hold a mark already."""
    starts, stops = bounds[:-1], bounds[1:]
    ends = token_ends(data, bounds)
    first = np.searchsorted(ends, starts, side="right")
    n = np.searchsorted(ends, stops, side="right") - first
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    ends = np.append(ends, 0)  # read where a text has no token
    a, b = (np.where(c > 0, ends[np.maximum(first + c - 1, 0)], starts) for c in cuts.T)
    plain = (stops == starts) | marked | (draws[:, 2] % 100 >= fim_percent)
    form = np.where(plain, 0, np.where(draws[:, 3] % 100 < spm_percent, 2, 1))

    new_bounds = np.append(0, np.cumsum(stops - starts + np.where(plain, 0, 3 * MARK)))
    shift, tail, head, middle = new_bounds[:-1] - starts, stops - b, a - starts, b - a
    moves = _moves(len(data), [starts, a, b], [
        shift + np.choose(form, [0, MARK, 2 * MARK + tail]),
        shift + np.choose(form, [0, 3 * MARK + tail, 3 * MARK + tail]),
        shift + np.choose(form, [0, 2 * MARK - middle, MARK - head - middle])])
    out = np.zeros(new_bounds[-1], np.uint8)
    out[moves] = data
    for kind, marks in ((1, (PREFIX, SUFFIX)), (2, (SUFFIX, PREFIX))):
        chosen = form == kind
        at = new_bounds[:-1][chosen]
        lead = (head if kind == 1 else tail)[chosen]
        for mark, place in zip((*marks, MIDDLE), (at, at + MARK + lead, at + 2 * MARK + (head + tail)[chosen])):
            out[place[:, None] + np.arange(MARK)] = np.frombuffer(mark, np.uint8)
    letters = np.append(0, np.cumsum((data & 0xC0) != 0x80))  # code points begun before each byte
    return {"n": n, "form": form, "prefix_chars": letters[a] - letters[starts],
            "middle_chars": letters[b] - letters[a], "data": out, "bounds": new_bounds}


def restore(data: np.ndarray, bounds: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that gave these outputs. Rearranged texts hold each mark exactly once."""
    starts, stops = bounds[:-1], bounds[1:]
    moved = form > 0
    second, third = starts.copy(), starts.copy()
    if moved.any():
        opened = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">")) & np.isin(data[1:-1], list(b"PSM")))
        owner = np.searchsorted(bounds, opened, side="right") - 1
        marks = opened[moved[owner] & (opened + MARK <= stops[owner])].reshape(-1, 3)
        second[moved], third[moved] = marks[:, 1], marks[:, 2]
    new_bounds = np.append(0, np.cumsum(stops - starts - np.where(moved, 3 * MARK, 0)))
    begins = new_bounds[:-1]
    one, two, middle = second - starts - MARK, third - second - MARK, stops - third - MARK
    head = np.choose(form, [stops - starts, one, two])
    middle = np.where(moved, middle, 0)
    shift = starts - begins
    sources = _moves(int(new_bounds[-1]), [begins, begins + head, begins + head + middle], [
        shift + np.choose(form, [0, MARK, 2 * MARK + one]),
        shift + np.where(moved, third - starts + MARK - head, 0),
        shift + np.choose(form, [0, 2 * MARK - middle, MARK - head - middle])])
    return data[sources], new_bounds


def fill_in_middle(docs: DataFrame, seed: int = 42, fim_percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """Rearrange about ``fim_percent`` of all texts for fill-in-the-middle training.

    Returns ``doc_id``; ``n``, the text's tokens (words with the white space before them);
    ``form``; ``prefix_chars`` and ``middle_chars``, null for plain texts; and ``output``:
    the text itself if ``plain``, ``<P>prefix<S>suffix<M>middle`` if ``psm``, and
    ``<S>suffix<P>prefix<M>middle`` if ``spm`` (``spm_percent`` of those rearranged).

    Form and cuts depend on ``seed`` and ``doc_id`` alone, so repeated rows are treated
    alike. Null texts count as empty; empty texts and those that hold a mark stay plain. A
    null id draws like an empty one. Columns other than doc_id and text are ignored.
    """
    def run(batches):
        for whole in batches:
            for begin, end in _slices(whole.column("text")):
                batch = whole.slice(begin, end - begin)
                texts, ids = batch.column("text"), batch.column("doc_id")
                draws = b"".join(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16]
                                 for i in ids.to_pylist())
                marked = pc.fill_null(pc.match_substring_regex(texts, "<[PSM]>"), False)
                found = rearrange(*_batch_bytes(texts), np.frombuffer(draws, ">u4").astype(np.int64).reshape(-1, 4),
                                  marked.to_numpy(zero_copy_only=False), fim_percent, spm_percent)
                plain = found["form"] == 0
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(found["n"]), pa.array(FORMS[found["form"]]),
                     pa.array(found["prefix_chars"], mask=plain), pa.array(found["middle_chars"], mask=plain),
                     _texts(found["data"], found["bounds"]).cast(pa.string())],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_texts(outputs: DataFrame) -> DataFrame:
    """Add ``restored``, the text behind each ``output`` of the given ``form``, in place of any such column."""
    given = [c for c in outputs.columns if c != "restored"]

    def run(batches):
        for whole in batches:
            for begin, end in _slices(whole.column("output")):
                batch = whole.slice(begin, end - begin)
                form = np.searchsorted(FORMS, batch.column("form").to_pylist())
                restored = _texts(*restore(*_batch_bytes(batch.column("output")), form))
                yield pa.RecordBatch.from_arrays([*batch.select(given).columns, restored.cast(pa.string())],
                                                 names=[*given, "restored"])

    return outputs.select(*given).mapInArrow(run, outputs.select(*given, F.lit("").alias("restored")).schema)


def rearranged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every document is rearranged, with digests of its output and of the text restored from that."""
    outputs = restore_texts(fill_in_middle(read_documents(spark, source_dir)))
    return outputs.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                          F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
