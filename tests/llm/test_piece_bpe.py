"""Merging of symbols into pieces, on made-up words and texts."""

import random

import numpy as np
import sentencepiece

from coldchain.llm import piece_bpe
from coldchain.llm.piece_bpe import PieceCodec, load_pieces


def test_words_merge_alike_with_and_without_an_agenda():
    codec, rng = PieceCodec(load_pieces()), random.Random(5)
    for _ in range(3000):
        word = "▁" + "".join(rng.choices("aaabcdeeeinorst.,-019é語", k=rng.randint(0, 39)))
        assert codec.merged_word(word) == codec.merged_by_agenda(word)


def test_words_of_many_texts_merge_together_into_the_ids_of_the_library(monkeypatch):
    model, rng = load_pieces(), random.Random(6)
    codec, library = PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model.proto)
    letters = "aaabcdeeeinorst.,-019é語𓀀\0\r ▁  \n\t"
    texts = ["", " ", "▁", "\n", "\t \n  a", "", *("".join(rng.choices(letters, k=rng.randint(0, 90))) for _ in range(3000)), ""]
    alone = []
    monkeypatch.setattr(codec, "merge", lambda word, merge=codec.merge: alone.append(word) or merge(word))
    ids = codec.encode(texts)
    assert [i.tolist() for i in ids] == library.encode(texts)
    assert [codec.decode(i) for i in ids] == [library.decode(i.tolist()) for i in ids]
    assert len(alone) < 40 * piece_bpe.FEW  # of some 30,000 distinct words
    assert codec.encode([]) == [] and [len(i) for i in codec.encode(["", ""])] == [0, 0]


def test_stray_bytes_decode_as_the_library_does():
    model, rng = load_pieces(), random.Random(7)
    codec, library = PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model.proto)
    known = [*(model.bytes_ids[b] for b in "é語".encode()), model.ids["▁a"], model.end]
    for _ in range(500):
        ids = rng.choices(known, k=rng.randint(1, 8))
        assert codec.decode(np.array(ids, "<u4")) == library.decode(ids)
