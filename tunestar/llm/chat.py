r"""Render conversations as training text that reads back to exactly the same turns.

A turn is rendered as ``### role: text``, a line feed, ``</turn>`` and a line feed.  The
parser takes every ``### `` and ``</turn>`` without a backslash before it as a mark.  A text
that does not come back from the parser as it was gets one more backslash before each such
string in it, which the parser takes off again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
_OPEN, _CLOSE = "### ", "</turn>"
_MARK = f"(?:{_OPEN}|{_CLOSE})"


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(_OPEN), F.url_encode(role), F.lit(": "), text, F.lit(f"\n{_CLOSE}\n"))


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(\\*{_MARK})", r"\\$1")


def unescape(text: Column) -> Column:
    """A text as it was before it was rendered."""
    return F.regexp_replace(text, rf"\\(\\*{_MARK})", "$1")


def parse_turns(formatted: Column) -> Column:
    """Turns of a rendered conversation as an array of (role, text); a malformed turn has a null text."""
    def turn(piece: Column) -> Column:
        body = F.substr(piece, F.instr(piece, ": ") + 2)
        closed = F.left(body, F.length(body) - len(_CLOSE) - 2)
        whole = piece.contains(": ") & body.endswith(f"\n{_CLOSE}\n") & ~closed.rlike(rf"(?<!\\){_CLOSE}")
        return F.struct(F.url_decode(F.substring_index(piece, ": ", 1)).alias("role"),
                        F.when(whole, unescape(closed)).alias("text"))
    pieces = F.split(formatted, rf"(?<!\\){_OPEN}")
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def format_conversations(rows: DataFrame) -> DataFrame:
    """One text for each conversation, and where the model is to learn from it.

    Reads ``conv_id, turn, role, text``; returns ``conv_id, formatted, loss_spans``.  The spans give
    the first code point (from 0) and the length of each assistant text in ``formatted``.  Turns stand
    in the order of ``turn`` (null first), repeated numbers by role and text.  A null role or text
    counts as empty.  All rows of a conversation end in one text, so it must fit in a row.  Other
    columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    plain, escaped = _render(role, text), _render(role, _escape(text))
    same = lambda rendered: parse_turns(rendered) == source
    rendered = (F.when(same(plain), plain).when(same(escaped), escaped)
                .otherwise(F.raise_error(F.lit("a turn does not read back as it was"))))
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    start = F.coalesce(F.sum(F.length("rendered")).over(by_turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    head = F.length(F.url_encode("role")) + len(_OPEN) + 2
    span = F.struct((F.col("start") + head).alias("start"),
                    (F.length("rendered") - head - len(_CLOSE) - 2).cast("long").alias("length"))
    return (rows.select("conv_id", "turn", role.alias("role"), text.alias("text"), rendered.alias("rendered"))
            .withColumn("start", start).groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("start", "rendered", "role", span.alias("span")))).alias("turns"))
            .select("conv_id", F.array_join(F.transform("turns", lambda t: t["rendered"]), "").alias("formatted"),
                    F.transform(F.filter("turns", lambda t: t["role"] == TRAINED_ROLE), lambda t: t["span"])
                    .alias("loss_spans")))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations, read the texts back and return digests of what they hold.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``: the first digest is over
    role, line feed, text, line feed of every turn, the second over all texts that the model learns from.
    """
    turns = format_conversations(rows).select("conv_id", "formatted", "loss_spans", parse_turns(F.col("formatted")).alias("turns"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s["start"].cast("int") + 1, s["length"].cast("int")))), "")
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
