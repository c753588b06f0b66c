"""Removal of repeated passages against brute force, on made-up texts."""

import random

import pytest

from coldchain.llm.line_dedup import patience_chains, remove_repeated_passages

SIZE = 8  # words of the shortest passage to remove


def brute_force(texts):
    """Delete every word of each window that any earlier text holds."""
    held, results = set(), []
    for text in texts:
        words = text.split()
        windows = [tuple(words[i:i + SIZE]) for i in range(len(words) - SIZE + 1)]
        gone = {i + k for i, w in enumerate(windows) if w in held for k in range(SIZE)}
        results.append(([] if text in texts[:len(results)] else [w for i, w in enumerate(words) if i not in gone]))
        held.update(windows)
    return results


@pytest.mark.parametrize("shares", [1, 1000])  # no passage counts as common, or each one does
def test_random_moved_and_repeated_passages_match_brute_force(spark, shares):
    rng = random.Random(11)
    passages = [[f"p{i}w{k}" for k in range(rng.randint(5, 25))] for i in range(12)]
    texts = []
    for i in range(60):
        words = []
        for passage in rng.choices(passages, k=rng.randint(1, 6)):
            words += passage[rng.randint(0, 3):] + [f"own{rng.randint(0, 400)}" for _ in range(rng.randint(0, 4))]
        texts.append(" ".join(words))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = remove_repeated_passages(frame, SIZE, shares).orderBy("doc_id").collect()
    expected = brute_force(texts)
    assert [r.text.split() for r in rows] == expected
    assert [r.n_removed for r in rows] == [len(t.split()) - len(e) for t, e in zip(texts, expected)]


def test_chains_keep_the_order_of_both_documents():
    rng = random.Random(3)
    for _ in range(50):
        places = [rng.randint(0, 30) for _ in range(20)]
        blocks = [(i, place, 1) for i, place in enumerate(places)]
        chains = patience_chains(blocks)
        assert sorted(b for chain in chains for b in chain) == blocks
        assert all(a[:2] < b[:2] and a[1] < b[1] for chain in chains for a, b in zip(chain, chain[1:]))
        # No fewer chains would do: their number is the length of the longest run that never rises.
        longest = []
        for i, place in enumerate(places):
            longest.append(1 + max((longest[j] for j in range(i) if places[j] >= place), default=0))
        assert len(chains) == max(longest)


def test_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(None, passage, 1), (1, None, 2), (2, "", 3), (3, passage, 4), (3, passage, 5), (4, f"x {passage}", 6)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, place int"), SIZE).collect()
    assert {r.place: r.text for r in found} == {1: passage, 2: None, 3: "", 4: passage, 5: passage, 6: "x "}


def test_texts_that_share_nothing_are_not_shuffled(spark):
    """Made-up texts: two share a passage, all others have words of their own."""
    passage = " ".join(f"w{i}" for i in range(20))
    texts = [passage, f"x {passage}"] + [" ".join(f"t{i}w{k}" for k in range(20)) for i in range(50)]
    found = remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), SIZE)
    parts = found._jdf.queryExecution().optimizedPlan().children()
    assert sorted("Join" in parts.apply(i).toString() for i in range(parts.size())) == [False, True]
    assert {r.doc_id: r.text for r in found.collect()} == {**dict(enumerate(texts)), 1: "x "}
