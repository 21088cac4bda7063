from __future__ import annotations

import random

from pyspark.sql import functions as F

from orderlens.llm import chat

# Made-up turns: control strings whole, in parts, already escaped, and next to the template's own.
PARTS = ["<", "|im_end|>", "<|im_end|>", "<|im_start|>", "\n", "\\", "<\\", "[", "[\\", "INST]", "/INST]", "</s>", "s>", "é", "user", " ", "<|im_end|>\n<|im_start|>assistant\n", "$1", "\\Q", "😀", "\x00"]


def source(rows):
    """Each conversation's turns in order."""
    ordered = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, (r[2] or "").encode(), (r[3] or "").encode()))
    found = {}
    for conv, _, role, text in ordered:
        found.setdefault(conv, []).append((role or "", text or ""))
    return found


def test_every_conversation_parses_to_its_source(spark):
    rng = random.Random(5)
    rows = [(conv, turn, rng.choice(["user", "assistant", "system"]), "".join(rng.choices(PARTS, k=rng.randint(0, 9)))) for conv in range(300) for turn in range(rng.randint(1, 5))]
    rows += [(None, 0, "user", "a"), (-1, None, None, None), (-1, None, "a\nb<s> %0A+", "x"), (-1, 2, "assistant", None), (-1, 2, "assistant", None), (-2, 1, "assistant", "long </s> " * 200_000)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, pieces string")
    formatted = chat.formatted_conversations(table)
    got = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    expected = source(rows)
    assert got.keys() == expected.keys()
    for conv, turns in expected.items():
        assert [tuple(t) for t in got[conv].turns] == turns
        assert got[conv].loss_text == "".join(text for role, text in turns if role == "assistant")
    assert chat.formatted_conversations(table.limit(0)).collect() == []


def test_only_conflicting_content_changes(spark):
    rows = [(1, 0, "user", "a < b [x] \\ fine"), (1, 1, "assistant", "</s>[INST] ok [/INST]")]
    formatted = chat.read_back(chat.formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).first().formatted
    assert formatted == "<|im_start|>user\na < b [x] \\ fine<|im_end|>\n<|im_start|>assistant\n<\\/s>[\\INST] ok [\\/INST]<|im_end|>\n"


def test_parser_rejects_other_texts(spark):
    good = "<|im_start|>user\nhi<|im_end|>\n"
    bad = ["x" + good, good + "x", good[:-1], "<|im_start|>user<|im_end|>\n", "<|im_start|>user\n</s><|im_end|>\n", "<|im_start|>" + good]
    table = spark.createDataFrame([(t,) for t in [good, "", *bad]], "t string")
    found = [r[0] for r in table.select(F.size(chat.parsed_turns(F.col("t")))).collect()]
    assert found[:2] == [1, 0] and set(found[2:]) <= {None, -1}
