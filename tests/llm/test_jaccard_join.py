"""Groups of similar documents against all pairs, with lists dealt into parts and not."""

import random

import pytest

from coldchain.llm.jaccard_join import _compare, join_similar
from coldchain.session import ensure_checkpoint_dir


def _all_pairs(texts, words, percent):
    sets, group = [], {i: i for i in range(len(texts))}
    for text in texts:
        found = (text or "").lower().split()
        size = min(words, len(found))
        sets.append({tuple(found[i:i + size]) for i in range(len(found) - size + 1)} if size else set())
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= percent * len(one | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("words, percent, shares", [(3, 90, 1), (3, 90, 100), (5, 80, 100), (1, 60, 20)])
def test_groups_equal_all_pairs_when_most_texts_share_passages(spark, words, percent, shares):
    """Made-up texts: edited copies of a few originals of many lengths, most of which
    begin with one of two common passages, so some index lists hold nearly all of them."""
    rng = random.Random(words * percent)
    vocabulary = [f"w{i}" for i in range(400)]
    passages = [rng.choices(vocabulary, k=60) for _ in range(2)]
    texts = [None, "", " ", "one", "One", "one two"]
    for _ in range(25):
        original = rng.choice(passages)[:rng.randint(20, 60)] + rng.choices(vocabulary, k=rng.randint(0, 25))
        for _ in range(rng.choice([1, 3, 12])):
            copy = list(original)
            for _ in range(rng.randint(0, 3)):
                place = rng.randrange(len(copy))
                copy[place:place + rng.randint(0, 1)] = rng.choices(vocabulary, k=rng.randint(0, 2))
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in join_similar(docs, words, percent, shares).collect()}
    assert found == _all_pairs(texts, words, percent)


def test_pairs_are_compared_from_texts_not_from_stored_sets(spark):
    """Sets of hashes take more room than the made-up texts they come from."""
    ensure_checkpoint_dir(spark)
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c e"), (3, "x")], "doc_id long, text string")
    found = _compare(spark.createDataFrame([(1, 2)], "a long, b long"), docs, 3)
    joined = found._jdf.queryExecution().analyzed().children().apply(0)
    assert joined.schema().simpleString() == "struct<a:bigint,b:bigint,one:string,other:string>"
    assert [tuple(r) for r in found.collect()] == [(1, 2, 2, 3)]
