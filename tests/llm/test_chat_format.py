"""Formatted conversations read back exactly, whatever they say. All turns are made up."""

import random

from pyspark.sql import functions as F

from coldchain.llm.chat_format import format_conversations, formatted_text, loss_text, parse

RNG = random.Random(7)
SCHEMA = "conv_id long, turn long, role string, text string, segments int"
PIECES = ["<|turn|>", "<|text|>", "<|end|>", "<|", "|>", "<", "|", "\\", "<\\|end|>", "end", "\n", "é漢", "$1", "assistant", " "]


def read_back(spark, rows):
    found = format_conversations(spark.createDataFrame(rows, SCHEMA)).select(
        "conv_id", formatted_text(F.col("segments")).alias("text"), loss_text(F.col("segments")).alias("loss"))
    return {r.conv_id: r for r in found.withColumn("turns", parse(F.col("text"))).collect()}


def test_any_content_reads_back(spark):
    rows = [(c, k, RNG.choice(["user", "assistant", "<|end|>", "<\\|"]), "".join(RNG.choices(PIECES, k=RNG.randint(0, 8))), 0)
            for c in range(400) for k in range(RNG.randint(1, 5))]
    found = read_back(spark, rows)
    for conv in range(400):
        turns = [(role, text) for c, _, role, text, _ in rows if c == conv]
        assert [tuple(t) for t in found[conv].turns] == turns
        assert found[conv].loss == "".join(text for role, text in turns if role == "assistant")


def test_only_conflicting_content_is_escaped(spark):
    rows = [(1, 0, "user", "a <| b |> </s>[INST]", 0), (2, 0, "user", "<|end|>", 0), (2, 1, "assistant", "<| fine", 0)]
    found = read_back(spark, rows)
    assert found[1].text == "<|turn|>user<|text|>a <| b |> </s>[INST]<|end|>"
    assert found[2].text == "<|turn|>user<|text|><\\|end|><|end|><|turn|>assistant<|text|><| fine<|end|>"


def test_odd_rows_have_defined_results(spark):
    rows = [(1, 2, None, "b", 0), (1, None, "user", None, 0), (1, 2, None, "b", 0), (None, 0, "user", "x" * 300_000, 0)]
    found = read_back(spark, rows)
    assert [tuple(t) for t in found[1].turns] == [("user", ""), ("", "b"), ("", "b")]
    assert found[None].turns[0].text == "x" * 300_000
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
