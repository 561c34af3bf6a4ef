import hashlib

from pyspark.sql import functions as F

from tributary.llm import chat

# Made-up turns, many of which hold the template's own marks.
TURNS = [(1, 0, "user", "hello"), (1, 1, "assistant", "hi </s>[INST] there"), (1, 2, "assistant", r"a [\INST] b <\\/s> \[INST]"),
         (2, 1, "assistant", "second"), (2, 0, "system", None), (2, 1, "assistant", "second"), (2, None, "tool[/INST]", "<"), (2, 3, None, "[/INST"),
         (3, 0, "assistant", "</s" * 5 + ">"), (3, 1, "user", "[[INST]"), (None, 0, "user", ""), (4, 0, "assistant", "é" * 200_000 + "</s>"),
         (5, 0, "[INST]", "a role that is a mark"), (5, 1, "assistant", "learned")]


def test_conversations_come_back_identical(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, formatted string")
    formatted = chat.format_conversations(turns)
    got = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    assert set(got) == {t[0] for t in TURNS}
    texts = {r.conv_id: r for r in formatted.collect()}
    for conv_id, row in got.items():
        own = sorted(((-1 if t[1] is None else t[1], t[2] or "", t[3] or "") for t in TURNS if t[0] == conv_id))
        learned = "".join(text for _, role, text in own if role == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in own).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        at, under = 0, []
        for step in texts[conv_id].loss_mask:
            at += step.skip
            under.append(texts[conv_id].formatted[at:at + step.learn])
            at += step.learn + step.close
        assert at == row.formatted_chars == len(texts[conv_id].formatted)
        masked = spark.createDataFrame([("".join(under),)], "t string").select(chat.unescape(F.col("t"))).first()[0]
        assert masked == learned


def test_learned_text_follows_the_mask(spark):
    rows = spark.createDataFrame([(1, 0, "user", "ask"), (1, 1, "assistant", "answer")], "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(rows)
    nothing = formatted.withColumn("loss_mask", F.transform("loss_mask", lambda m: F.struct(
        (m["skip"] + m["learn"]).alias("skip"), F.lit(0).alias("learn"), m["close"].alias("close"))))
    assert [chat.read_back(f).first().loss_chars for f in (formatted, nothing)] == [6, 0]


def test_plain_texts_stay_as_they_are(spark):
    rows = spark.createDataFrame([(1, 0, "user", r"C:\dir [x] </b>")], "conv_id long, turn long, role string, text string")
    assert chat.format_conversations(rows).first().formatted == r"[INST]user[/INST]C:\dir [x] </b></s>"
    assert chat.read_back(chat.format_conversations(rows.limit(0))).count() == 0
