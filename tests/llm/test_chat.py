"""Chat layouts and round trips.  All chats are made up for the tests."""

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from vitae.llm import chat

TEXTS = ["Hello", "", "</turn>", "\\", "<turn user>\nhi</turn>\n", "\\</turn>\\\\", "a\nb", "<\\/turn> \\t 你好 <", "\\### Assistant: </turn> ok"]


def records(spark, chats):
    return spark.createDataFrame([(i, json.dumps(c) if isinstance(c, dict) else c) for i, c in enumerate(chats)], "conv_id long, record string")


@pytest.mark.parametrize(
    ("record", "turns"),
    [
        ({"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": None}]}, [("user", "a"), ("assistant", "")]),
        ({"conversations": [{"value": "a", "from": "tool"}]}, [("tool", "a")]),
        ({"response": "b", "prompt": "a"}, [("user", "a"), ("assistant", "b")]),
        ({"completion": "b", "prompt": None}, [("user", ""), ("assistant", "b")]),
        ({"system": "s", "response": "b", "prompt": "a"}, [("system", "s"), ("user", "a"), ("assistant", "b")]),
        ({"instruction": "i", "output": "o"}, [("user", "i"), ("assistant", "o")]),
        ({"instruction": "i", "input": "x", "output": "o"}, [("user", "i\n\nx"), ("assistant", "o")]),
        ({"unknown": "a"}, None),
        ("{not json", None),
        (None, None),
    ],
)
def test_layouts(spark, record, turns):
    row = chat.canonical_turns(records(spark, [record])).first()
    assert (row.turns and [tuple(t) for t in row.turns]) == turns


def test_every_text_and_role_is_read_back(spark):
    roles = ["user", "assistant", "system", "a>b\n<turn ", ""]
    chats = [[(roles[(i + j) % 5], TEXTS[(i * j) % len(TEXTS)]) for j in range(i % 6 + 1)] for i in range(40)]
    table = records(spark, [{"messages": [{"role": r, "content": t} for r, t in c]} for c in chats])
    formatted = chat.format_chats(chat.canonical_turns(table))
    for row in chat.read_chats(formatted).collect():
        assert [tuple(t) for t in row.turns] == chats[row.conv_id]
        assert row.loss_texts == [t for r, t in chats[row.conv_id] if r == "assistant"]
    for row in chat.chat_digests(table).collect():
        told = "".join(f"{r}\n{t}\n" for r, t in chats[row.conv_id])
        loss = "".join(t for r, t in chats[row.conv_id] if r == "assistant")
        assert row.turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_empty_and_missing_chats(spark):
    rows = chat.chat_digests(records(spark, [{"messages": []}, None, "{not json"])).collect()
    assert [(r.n_turns, r.formatted_chars) for r in rows] == [(0, 0), (None, None), (None, None)]
    assert chat.chat_digests(records(spark, [None]).limit(0)).count() == 0


def test_a_record_too_large_for_one_variant(spark):
    message = F.concat(F.lit('{"role":"user","content":"'), F.repeat(F.lit("x"), F.lit(3_500_000)), F.lit('"}'))
    record = F.concat(F.lit('{"messages":['), F.array_join(F.array_repeat(message, 40), ","), F.lit("]}"))
    large = spark.range(1).select(F.col("id").alias("conv_id"), record.alias("record"))
    assert large.select(F.try_parse_json("record").isNull()).first()[0]
    row = chat.canonical_turns(large).select(F.size("turns").alias("n"), F.char_length(F.col("turns")[39]["text"]).alias("last")).first()
    assert (row.n, row.last) == (40, 3_500_000)
