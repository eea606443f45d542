"""Chat records of several layouts against a plain reading of them.  All dialogues are made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from stallbook.llm import chats

ODD = ["<turn>\nuser\n</turn>\n", "\\<\\turn </\\turn> <\\/turn", "<", "", "\\", "a\n\nb %0A", "日<turn😀", None]


def test_texts_read_back_and_masks_hold_what_is_learned(spark):
    talks = [[]] + [[("user", a), ("assistant", b), ("<r>\n%25", a), ("assistant", "")] for a in ODD for b in ODD] + [[(None, "x")], [("assistant", "y" * 70000)]]
    rows = [(k, [(r, t) for r, t in talk], "clash", "clash") for k, talk in enumerate(talks)]
    records = spark.createDataFrame(rows, "conv_id long, messages array<struct<role:string,content:string>>, loss string, head string")
    found = chats.with_chat(chats.canonical_turns(records))
    found = found.withColumns({"again": chats.turns_of("formatted"), "learned": chats.learned_text("formatted", "loss")})
    for row in found.collect():
        talk = [(r or "", t or "") for r, t in talks[row.conv_id]]
        assert [tuple(t) for t in row.again] == talk
        assert row.formatted.count("<turn>") == row.formatted.count("</turn>") == len(talk)
        at, learned = 0, []
        for skip, take in row.loss:
            learned.append(row.formatted[at + skip : at + skip + take])
            at += skip + take
        wanted = "".join(t for r, t in talk if r == "assistant")
        assert row.learned == wanted
        assert "".join(learned).replace("\\", "") == wanted.replace("\\", "")
    digest = chats.chat_digests(records).where("conv_id = 0").first()
    assert digest == (0, 0, hashlib.sha256(b"").hexdigest(), 0, hashlib.sha256(b"").hexdigest(), 0)


def test_fingerprints_pick_the_layout(spark):
    kinds = "prompt string, response string, system_prompt string, question string, instruction string, input string, output string, id int"
    rows = [
        ("p", "r", None, None, None, None, None, 1),
        (None, "r", "s", "q", None, None, None, 2),
        (None, "r", None, "q", None, None, None, 3),
        (None, None, None, None, "i", "in", "o", None),
        (None, None, None, None, "i", "", "o", 5),
        (None, None, None, None, "i", None, "o", 6),
        ("p", None, None, None, None, None, None, 7),
        ("p", "r", None, "q", None, None, None, 8),
        (None,) * 8,
    ]
    found = [(r.layout, [tuple(t) for t in r.turns]) for r in chats.canonical_turns(spark.createDataFrame(rows, kinds).coalesce(1)).collect()]
    ask = [("user", "i"), ("assistant", "o")]
    assert found == [
        ("prompt", [("user", "p"), ("assistant", "r")]),
        ("question", [("system", "s"), ("user", "q"), ("assistant", "r")]),
        ("question", [("user", "q"), ("assistant", "r")]),
        ("instruction", [("user", "i\n\nin"), ("assistant", "o")]),
        ("instruction", ask), ("instruction", ask), (None, []), (None, []), (None, []),
    ]
    shared = spark.range(1).select(F.expr("array(named_struct('from', 'human', 'value', 'a'), named_struct('from', 'gpt', 'value', null))").alias("conversations"))
    assert [tuple(t) for t in chats.canonical_turns(shared).first().turns] == [("user", "a"), ("assistant", "")]
    # Without the optional columns, and with nothing that any layout knows.
    few = spark.createDataFrame([("i", "o")], "instruction string, output string")
    assert [tuple(t) for t in chats.canonical_turns(few).first().turns] == ask
    assert chats.canonical_turns(spark.range(1)).first().turns == []
    assert chats.with_chat(chats.canonical_turns(few.where("false"))).count() == 0
