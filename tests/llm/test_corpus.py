"""Corpus operators on small documents, against libraries and brute force.

All texts, credentials among them, are made up for these tests."""

import random
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from coldchain.llm import (byte_bpe, fingerprints, jaccard_join, line_dedup, packing, piece_bpe, quality, secrets,
                           sharding, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long"
RNG = random.Random(5)
WORDS = ["".join(RNG.choices("abcdefghij", k=RNG.randint(2, 7))) for _ in range(3000)]
LONG = " ".join(RNG.choices(WORDS, k=200)) + "."
TEXTS = [None, "", " \n\t", "one", LONG, LONG, LONG.replace(LONG.split()[50], "edited", 1),
         "Start here. " + LONG + " More of it.", "a" * 30_000, "<|endoftext|> é 漢字 ▁ x\n\ny  z",
         *[" ".join(RNG.choices(WORDS, k=60)) for _ in range(6)]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", None, None, 7) for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_empty_tables_give_empty_results(empty):
    for job in (byte_bpe.count_tokens, piece_bpe.encode_pieces, secrets.find_secrets, sharding.shard_documents,
                packing.pack_documents, jaccard_join.join_similar, line_dedup.remove_repeated_passages,
                fingerprints.fingerprint_with_edits):
        assert job(empty).count() == 0


def test_token_counts_and_pieces_match_the_libraries(docs):
    import os
    folder = os.environ["TOKENIZER_DIR"]
    bpe = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    counts = {r.doc_id: r.n_tokens for r in byte_bpe.count_tokens(docs).collect()}
    assert counts == {i: len(bpe.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
    library = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    for row in piece_bpe.encode_pieces(docs).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids) and row.agrees


def test_packing_places_every_token_once(docs):
    rows = packing.pack_documents(docs, capacity=128, keep_ids=True).collect()
    spans, bpe = {}, packing.load_vocabulary()
    for row in rows:
        spans.setdefault(row.sequence_id, []).append((row.offset, row.length))
        assert zlib.crc32(row.ids) == row.ids_crc32
    for parts in spans.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 128
    for i in range(len(TEXTS)):
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert sum(r.length for r in mine) == mine[0].doc_tokens
    assert bpe.special


def test_ids_of_very_long_white_space_match_the_library(spark):
    import os
    text = "a" + " " * 1_000_000 + "b\n"
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [*library.encode(text, add_special_tokens=False).ids, 1]
    rows = packing.pack_documents(spark.createDataFrame([(3, text)], "doc_id long, text string"), keep_ids=True).collect()
    found = b"".join(r.ids for r in sorted(rows, key=lambda r: r.start))
    assert np.frombuffer(found, "<u4").tolist() == ids


def test_similar_documents_match_brute_force(docs):
    sets = [set(zip(*[(t or "").lower().split()[k:] for k in range(3)])) or ({t} if (t or "").split() else set())
            for t in TEXTS]
    group = list(range(len(TEXTS)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= 90 * len(one | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: r.component_id for r in jaccard_join.join_similar(docs, 3, 90).collect()}
    assert found == dict(enumerate(group))


def test_repeated_passage_stays_only_in_the_first_document(docs):
    texts = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert texts[4] == LONG and texts[5] == "" and texts[0] is None
    assert texts[7] == "Start here. More of it."
    assert texts[12] == TEXTS[12]


def _without_repeats(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in line_dedup.remove_repeated_passages(frame).orderBy("doc_id").collect()]


def test_passage_goes_although_other_documents_held_its_sentences_first(spark):
    sentences = [" ".join(RNG.choices(WORDS, k=15)) + "." for _ in range(5)]
    scattered = " ".join(s + " " + " ".join(RNG.choices(WORDS, k=20)) + "." for s in sentences)
    texts = [scattered, "One. " + " ".join(sentences), "Two. " + " ".join(sentences) + " End."]
    assert _without_repeats(spark, texts) == [*texts[:2], "Two. End."]


def test_passage_goes_wherever_sentences_end(spark):
    passage = " ".join(RNG.choices(WORDS, k=50))
    texts = [f"{mark} {passage} {mark} {mark}" for mark in ("one", "two")] + ["three " + passage[:passage.rindex(" ")]]
    assert _without_repeats(spark, texts) == [texts[0], "two two two", texts[2]]


def test_pipeline_keeps_few_own_words_beside_a_long_passage(spark):
    own = " ".join(RNG.choices(WORDS, k=30))
    texts = [LONG, f"{LONG} {own}", LONG]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.line_dedup(spark, frame, "").orderBy("doc_id").collect()
    assert [tuple(r) for r in kept] == [(0, LONG, len(LONG)), (1, own, len(own))]


def test_shards_keep_copies_together_and_number_slots(docs):
    rows = sharding.shard_documents(docs, shards=3).collect()
    assert len({r.shard for r in rows if r.doc_id in (4, 5)}) == 1
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_contiguous_shards_have_the_smallest_largest_shard():
    from itertools import combinations
    for _ in range(50):
        sizes = [RNG.randint(1, 20) for _ in range(8)]

        def largest(cuts):
            ends = [0, *cuts, len(sizes)]
            return max(sum(sizes[a:b]) for a, b in zip(ends, ends[1:]))

        assert largest(sharding.contiguous_shards(sizes, 3)) == min(map(largest, combinations(range(9), 2)))


def test_quality_measures_match_brute_force(spark):
    texts = [*TEXTS, "a b c d e f a b c d e f a b c d e x", "x #1\nx #1\n\ny | z"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for row in quality.judge_quality(frame, [0.0] * 64).collect():
        text = texts[row.doc_id] or ""
        words = text.split()
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if x.split()]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated))


def test_all_documents_labelled_good_are_trusted(spark):
    frame = spark.range(10_100).selectExpr("id as doc_id", "'a' as text")
    labels = frame.selectExpr("doc_id", "if(doc_id < 10050, 1, 0) as quality")
    assert quality.trusted_documents(frame, labels).count() == 10_050


def test_secrets_follow_constants_and_are_masked():
    text = 'k = "Zx81-qpLm-77Wd"\npassword = k\nnote: hello\napi_key=abcdef123'
    assert [(kind, text[a:b]) for kind, a, b in secrets.secret_spans(text)] == [
        ("literal", "Zx81-qpLm-77Wd"), ("assign", "api_key=abcdef123")]
    assert secrets.mask(text) == 'k = "<secret>"\npassword = k\nnote: hello\napi_key=<secret>'


def test_fingerprints_tell_edits_from_other_texts(docs):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_with_edits(docs, rows_per_part=4).collect()}
    assert len(rows) == len(TEXTS)
    assert rows[4].fingerprint == rows[5].fingerprint and rows[4].near_next == 1
    assert rows[12].near_edited > 0.15 > rows[12].near_next
    quarter = len(TEXTS[12]) // 4
    assert rows[12].edited == TEXTS[12][:-quarter] + TEXTS[13][:quarter]


def test_secrets_of_many_pieces_are_found_whole():
    pieces = [f"p{i}X" for i in range(100)]  # made up for this test
    text = "k = " + " + ".join(f'"{p}"' for p in pieces) + "\n" + "k = k + k\n" * 40 + "password = k\n"
    assert [text[a:b] for _, a, b in secrets.secret_spans(text)] == pieces


def test_near_copies_of_other_lengths_have_like_fingerprints():
    text = " ".join(RNG.choices(WORDS, k=400))
    for length in (520, 1030, 2050):
        near = fingerprints.likeness(fingerprints.fingerprint(text[:length]), fingerprints.fingerprint(text[:length + 10]))
        assert near > 0.8


def test_toxicity_separates_held_out_texts():
    def text(bad):
        return " ".join([*RNG.choices(WORDS, k=40), *(["vilest", "grotty"] if bad else []), *RNG.choices(WORDS, k=9)])

    labels = [i % 2 for i in range(300)]
    model = toxicity.fit_toxicity([text(y).encode() for y in labels], labels, ["en"] * 300, 0.5, epochs=6)
    scorer = toxicity.Scorer(model)
    right = [(scorer.score(text(y).encode()) >= 0.5) == bool(y) for y in labels[:100]]
    assert sum(right) >= 90 and 0 <= scorer.score(b"") <= 1


def test_toxicity_is_learned_from_every_labelled_document(spark):
    # Made-up texts. Whatever order documents are taken in, a word that only the last ones have is learned too.
    order = Window.orderBy(F.xxhash64("doc_id"), "doc_id")
    docs = (spark.range(9000).selectExpr("id doc_id", "cast(id % 2 as int) toxic")
            .withColumn("turn", F.row_number().over(order))
            .selectExpr("doc_id", "toxic", "concat('plain words ', if(toxic = 0, 'here', if(turn < 5000, 'vilest', 'grotty'))) text"))
    model = toxicity.train_toxicity_model(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    scores = [toxicity.Scorer(model).score(f"plain words {word}".encode()) for word in ("here", "vilest", "grotty")]
    assert scores[0] < 0.2 and min(scores[1:]) > 0.8
