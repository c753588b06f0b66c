"""Fill-in-the-middle texts against a plain restatement, and back again. All texts are made up."""

import hashlib
import random
import re

from coldchain.llm import fill_middle

RNG = random.Random(3)
TEXTS = [None, "", " ", "\n\t one", "a", "x <P> y z", "x<", "P> y z", "é漢 字 b c  \n", "a" * 3000, " " * 900 + "b",
         *["".join(RNG.choices("ab é漢 \n<PSM>", k=RNG.randint(1, 60))) for _ in range(200)],
         *[" ".join(RNG.choices(["one", "two", "drei", "漢字"], k=50)) for _ in range(60)]]


def expected(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    head, middle, tail = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(head), len(middle), f"<S>{tail}<P>{head}<M>{middle}"
    return len(tokens), "psm", len(head), len(middle), f"<P>{head}<S>{tail}<M>{middle}"


def test_outputs_match_a_plain_restatement_and_restore(spark):
    # Columns with clashing names do no harm, nor do repeated rows.
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n int").coalesce(2)
    found = fill_middle.restore_texts(fill_middle.fill_in_middle(docs)).collect()
    assert len(found) == len(rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert tuple(r)[1:6] == expected(r.doc_id, TEXTS[r.doc_id])
        assert r.restored == (TEXTS[r.doc_id] or "")


def test_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two")], "doc_id long, text string")
    assert fill_middle.restore_texts(fill_middle.fill_in_middle(docs)).first().restored == "one two"
    assert fill_middle.restore_texts(fill_middle.fill_in_middle(docs.where("false"))).count() == 0
