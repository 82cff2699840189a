"""Training examples from conversations: one per assistant turn, trained on that reply alone.

Every turn is written as ``<|im_start|>role``, a line feed, the text and ``<|im_end|>`` with a
line feed. Control strings of common chat templates that occur inside a text get a backslash
after their first character (one more, if they have some), so no text can end its turn or
begin another, and :func:`read_turns` gives back exactly what was written. Roles are
URL-encoded for the same reason; usual role names stay as they are.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: Control strings without their first character, as a pattern; texts never hold them unescaped.
CONTROL = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|<SYS>>|</SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2$3")


def format_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n"), escape(text), F.lit(TURN_END))


def prefix_target_examples(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One example for every turn of ``trained_role``, with all turns before it as context.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns go by number, those with equal numbers by role and text; repeated rows are
    turns of their own, and a null role or text is empty. Returns ``conv_id``, ``example``
    (from 0), ``n_turns`` (turns it holds), ``text``, and ``loss_begin`` and ``loss_chars``, the
    only characters to train on: the reply without its markers. Turns after the last reply end
    up in a last example with nothing to train on, so a conversation's longest example always
    holds all of it.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    held = conversations.select("conv_id", turn.alias("t")).groupBy("conv_id") \
        .agg(F.sort_array(F.collect_list("t")).alias("turns")) \
        .select("conv_id", F.transform("turns", lambda t: F.struct(
            t["role"].alias("role"), format_turn(t["role"], t["text"]).alias("text"),
            F.length(escape(t["text"])).alias("chars"))).alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda n: (
        F.get("turns", n - 1)["role"] == trained_role) | (n == F.size("turns")))
    last = F.get("turns", F.col("n_turns") - 1)
    trained = last["role"] == trained_role
    text = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("n_turns")), lambda t: t["text"]), "")
    return held.select("conv_id", "turns", F.posexplode(ends).alias("example", "n_turns")) \
        .select("conv_id", "example", "n_turns", text.alias("text"), trained.alias("trained"), last["chars"].alias("chars")) \
        .select("conv_id", "example", "n_turns", "text",
                F.when(F.col("trained"), F.length("text") - len(TURN_END) - F.col("chars")).alias("loss_begin"),
                F.when(F.col("trained"), F.col("chars")).otherwise(0).alias("loss_chars"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text: an array of ``(role, text)`` as they were before."""
    turns = F.split(text, r"<\|im_end\|>\n")
    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), lambda t: F.struct(
        F.url_decode(F.substring_index(F.substr(t, F.lit(len(TURN_START) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(t, F.locate("\n", t) + 1)).alias("text")))


def trained_text(example: Column, loss_begin: Column, loss_chars: Column) -> Column:
    """The reply that an example is trained on, as it was before; empty if there is none."""
    return F.when(loss_chars > 0, unescape(F.substr(example, loss_begin + 1, loss_chars))).otherwise("")
