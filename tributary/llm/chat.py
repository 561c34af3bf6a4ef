"""Chat formatting that is proven by reading it back.

A turn is written ``[INST]role[/INST]text</s>``.  A text that holds such marks
would be read back as something else; every turn is therefore parsed again
and, where the result differs from its source, written with its marks escaped:
a backslash goes behind the first character of each, and of each mark that
already has some.  Taking one away restores the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, BODY, END = "[INST]", "[/INST]", "</s>"
LEARNED_ROLE = "assistant"
_MARK = r"(/?INST\]|/s>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])(\\*){_MARK}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])\\(\\*){_MARK}", "$1$2$3")


def _written(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(BODY), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: ``role`` and ``text``, with the ``role_chars`` and ``chars`` they have as written."""
    def turn(part: Column) -> Column:
        at = F.instr(part, BODY)
        text = F.substr(part, at + F.lit(len(BODY)))
        role = F.substr(part, F.lit(len(OPEN) + 1), at - F.lit(len(OPEN) + 1))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"),
                        F.length(role).alias("role_chars"), F.length(text).alias("chars"))

    parts = F.split(formatted, END, -1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def format_turn(role: Column, text: Column) -> Column:
    """One turn, escaped only where it would not be read back as it was."""
    def same(written: Column) -> Column:
        turns = parse(written)
        return ((F.size(turns) == 1) & F.startswith(written, F.lit(OPEN))
                & (turns[0]["role"] == role) & (turns[0]["text"] == text))

    plain, escaped = _written(role, text), _written(escape(role), escape(text))
    return (F.when(same(plain), plain).when(same(escaped), escaped)
            .otherwise(F.raise_error(F.concat(F.lit("turn cannot be formatted: "), text))))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_mask`` of ``conv_id``, ``turn``, ``role``, ``text`` rows.

    Turns are ordered by ``turn``, ties by role and text; a null turn comes
    first, and repeated rows are repeated turns.  Null roles and texts are
    empty.  Rows without ``conv_id`` form one conversation.  ``loss_mask``
    lists per turn how many characters to ``skip`` and then to ``learn``.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    written = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    written = written.withColumn("formatted", format_turn(F.col("role"), F.col("text")))
    whole = (written.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", "formatted"))).alias("turns"))
             .select("conv_id", F.array_join(F.col("turns.formatted"), "").alias("formatted")))

    def masked(turn: Column) -> Column:
        learned = turn["role"] == LEARNED_ROLE
        around = len(OPEN + BODY) + turn["role_chars"]
        return F.struct((around + F.when(learned, 0).otherwise(turn["chars"])).alias("skip"),
                        F.when(learned, turn["chars"]).otherwise(0).alias("learn"), F.lit(len(END)).alias("close"))

    return whole.withColumn("loss_mask", F.transform(parse(F.col("formatted")), masked))


def learned_text(formatted: Column, loss_mask: Column) -> Column:
    """What ``loss_mask`` leaves to learn of ``formatted``, each piece as it was before escaping."""
    def cut(done: Column, part: Column) -> Column:
        start = done["at"] + part["skip"]
        piece = unescape(F.substr(formatted, start + 1, part["learn"]))
        return F.struct((start + part["learn"] + part["close"]).alias("at"), F.concat(done["text"], piece).alias("text"))

    return F.aggregate(loss_mask, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut, lambda done: done["text"])


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of the turns, as the formatted text yields them, and of the text under the loss mask."""
    parsed = formatted.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                              parse(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned"))
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (parsed.select("conv_id", "formatted_chars", F.size("turns").cast("long").alias("n_turns"),
                          every.alias("every"), "learned")
            .select("conv_id", "n_turns", F.sha2(F.col("every").cast("binary"), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"), "formatted_chars"))
