r"""Format conversations as training text whose turns can be read back exactly.

A turn is ``<s>`` role, line feed, text ``</s>``.  Each text is first written
as it is and read back by the parser.  Where that doesn't return the text,
because it holds a control string or what looks like an escaped one, every
such string gets a backslash after its first character; the parser takes one
away.  After that the text always reads back.  Each rendered conversation is
then parsed as a whole and its turns are compared with the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
#: Strings that mark turns here or in common templates: <s>, </s>, [INST], [/INST].
_FIRST, _REST = r"([<\[])", r"(/?s>|/?INST\])"
CONTROL = _FIRST + _REST


def escape(text: Column) -> Column:
    r"""``</s>`` becomes ``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``."""
    return F.regexp_replace(text, _FIRST + r"(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _FIRST + r"\\(\\*)" + _REST, "$1$2$3")


def read_text(written: Column) -> Column:
    """What the parser recovers from a turn's written text; null where it would see a control string."""
    return F.when(~written.rlike(CONTROL), unescape(written))


# Roles are names: what could end one early is written in hexadecimal.
_ROLE_SIGNS = {"%": "%25", "\n": "%0A", "<": "%3C", "[": "%5B"}


def _write_role(role: Column) -> Column:
    for sign, code in _ROLE_SIGNS.items():
        role = F.replace(role, F.lit(sign), F.lit(code))
    return role


def _read_role(role: Column) -> Column:
    for sign, code in reversed(_ROLE_SIGNS.items()):
        role = F.replace(role, F.lit(code), F.lit(sign))
    return role


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of structs (role, text)."""
    parts = F.split(formatted, CLOSE, -1)
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        return F.struct(_read_role(F.substring(role, len(OPEN) + 1, 2 ** 31 - 1)).alias("role"),
                        unescape(part.substr(F.length(role) + 2, F.length(part))).alias("text"))
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", learn_role: str = "assistant") -> DataFrame:
    """Per conversation: its id, ``formatted``, and ``loss_spans``.

    ``loss_spans`` has the first character (from 0) and the number of
    characters of each text of ``learn_role`` in ``formatted``: the loss mask.
    Turns stand by ``turn``, nulls first, then by role and text; every row is
    a turn, repeated ones too.  Null roles and texts count as empty.  Rows
    with a null id form one conversation.  Other columns are ignored; an empty
    table gives no rows.  One conversation is one row, so it must fit a task.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    written = F.when(read_text(F.col("text")) == F.col("text"), F.col("text")).otherwise(escape(F.col("text")))
    head = F.concat(F.lit(OPEN), _write_role(F.col("role")), F.lit("\n"))
    rows = rows.select("id", "turn", "role", head.alias("head"), written.alias("written"),
                       F.xxhash64("role", "text").alias("source"))
    order = Window.partitionBy("id").orderBy("turn", "role", "written")
    size = F.length("head") + F.length("written") + len(CLOSE)
    rows = rows.select("id", "role", "head", "written", "source", F.row_number().over(order).alias("place"),
                       (F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - len(CLOSE)
                        - F.length("written")).alias("start"))
    placed = F.array_sort(F.collect_list(F.struct("place", "role", "start", "head", "written", "source")))
    mask = F.transform(F.filter("turns", lambda t: t["role"] == learn_role),
                       lambda t: F.struct(t["start"].alias("start"), F.length(t["written"]).alias("length")))
    text = F.transform("turns", lambda t: F.concat(t["head"], t["written"], F.lit(CLOSE)))
    rows = rows.groupBy("id").agg(placed.alias("turns")).select(
        F.col("id").alias(id_col), F.array_join(text, "").alias("formatted"), mask.alias("loss_spans"),
        F.transform("turns", lambda t: t["source"]).alias("source"))
    recovered = F.transform(parse(F.col("formatted")), lambda t: F.xxhash64(t["role"], t["text"]))
    failure = F.raise_error(F.lit("a formatted conversation doesn't read back as its source"))
    return rows.select(id_col, F.when(recovered == F.col("source"), F.col("formatted")).otherwise(failure).alias("formatted"),
                       "loss_spans")


def masked_text(formatted: Column, spans: Column) -> Column:
    """The unescaped text under the loss mask.

    Spans are cut from a copy with four bytes a character, in which any place
    is reached at once.  Each piece is decoded behind a letter of its own, as
    a first character could be taken for a byte-order mark.
    """
    letter = F.encode(F.lit("x"), "UTF-32")
    def cut(wide: Column) -> Column:
        piece = lambda s: F.substring(wide, (s["start"] * 4 + 1).cast("int"), (s["length"] * 4).cast("int"))
        return F.array_join(F.transform(spans, lambda s: unescape(
            F.substring(F.decode(F.concat(letter, piece(s)), "UTF-32"), 2, 2 ** 31 - 1))), "")
    return F.element_at(F.transform(F.array(F.encode(formatted, "UTF-32")), cut), 1)


def read_back(formatted: DataFrame) -> DataFrame:
    """Add ``turns``, parsed from ``formatted``, and ``loss_text``, the unescaped text under the mask."""
    return (formatted.withColumn("turns", parse(F.col("formatted")))
            .withColumn("loss_text", masked_text(F.col("formatted"), F.col("loss_spans"))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of all turns and of all learned text, read back from the formatted conversations."""
    rows = read_back(format_conversations(turns))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return rows.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"),
                       F.sha2("loss_text", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
