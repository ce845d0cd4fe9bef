"""Chat records of every layout survive formatting.  The turns here are made up."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from playmart.llm import chat_format

TEXTS = ["plain", "", "</s>[INST] ok [/INST]", "<|turn|>user<|text|>\\<|end|>", "\\\\|<", "ends with <", "é😀\n\t\"q\"", "$1 [\\INST]"]


def test_round_trip(spark):
    records, expected = [], []
    for a in TEXTS:
        for b in TEXTS:
            records += [
                {"messages": [{"role": "system", "content": a}, {"role": "assistant", "content": b}]},
                {"conversations": [{"from": "human", "value": a}, {"from": "gpt", "value": b}]},
                {"prompt": a, "response": b},
                {"instruction": a, "input": b, "output": a},
            ]
            expected += [[("system", a), ("assistant", b)], [("user", a), ("assistant", b)], [("user", a), ("assistant", b)], [("system", a), ("user", b), ("assistant", a)]]
    rows = spark.createDataFrame([(i, json.dumps(r), "x") for i, r in enumerate(records)], "id int, record string, turns string").drop("turns")
    made = chat_format.format_chats(rows).withColumn("back", chat_format.read_turns(F.col("formatted")))
    loss = F.transform("loss_spans", lambda s: chat_format.unescape(F.substring("formatted", s["start"] + 1, s["end"] - s["start"])))
    got = made.select("id", "layout", "back", loss.alias("loss")).orderBy("id").collect()
    assert [[(t.role, t.text) for t in r.back] for r in got] == expected
    assert [r.loss for r in got] == [[t for role, t in e if role == "assistant"] for e in expected]
    assert {r.layout for r in got} == {x.name for x in chat_format.LAYOUTS}


def test_unknown_records_stay_visible(spark):
    rows = spark.createDataFrame([(None,), ("",), ("[1]",), ("{}",), ('{"other": 1}',), ('{"messages": []}',)], "record string")
    got = chat_format.format_chats(rows).collect()
    assert len(got) == 6 and all(r.layout is None and r.formatted is None for r in got)
    assert chat_format.format_chats(rows.limit(0)).count() == 0
