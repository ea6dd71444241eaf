"""Chat records of many layouts, written in one template.

The names of all nested fields of a JSON record are hashed.  The hash selects a
layout, and the layout says where the turns are.  Turns are written between
control strings, with the same strings inside texts escaped, and the character
ranges of the assistant's texts are kept as the loss mask.  All work is done by
SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>\n"
_TURNS = "array<struct<role string, text string>>"
#: The JSON parser takes no text of more characters than this, and no record of more than 128 MiB.
MOST_JSON_CHARS = 20_000_000


@dataclass(frozen=True)
class TurnList:
    """A layout with a list of turns: where the list is, and what its role and text fields are called."""

    name: str
    example: str
    path: str
    role: str
    text: str
    roles: tuple[tuple[str, str], ...] = ()

    def turns(self, record: Column) -> Column:
        found = F.try_variant_get(record, self.path, f"array<struct<`{self.role}` string, `{self.text}` string>>")

        def turn(x: Column) -> Column:
            role = x.getField(self.role)
            named = F.coalesce(*[F.when(role == theirs, F.lit(ours)) for theirs, ours in self.roles], role)
            return F.struct(F.coalesce(named, F.lit("")).alias("role"),
                            F.coalesce(x.getField(self.text), F.lit("")).alias("text"))

        return F.transform(found, turn)


@dataclass(frozen=True)
class TurnFields:
    """A layout with one field or more per turn: (role, paths); the texts of several paths are joined by a blank line."""

    name: str
    example: str
    parts: tuple[tuple[str, tuple[str, ...]], ...]

    def turns(self, record: Column) -> Column:
        return F.array(*[F.struct(F.lit(role).alias("role"), F.coalesce(F.concat_ws("\n\n", *[
            F.try_variant_get(record, p, "string") for p in paths]), F.lit("")).alias("text")) for role, paths in self.parts])


#: Known layouts; the example's field names make the fingerprint.
LAYOUTS: tuple[TurnList | TurnFields, ...] = (
    TurnList("messages", '{"messages": [{"role": "", "content": ""}]}', "$.messages", "role", "content"),
    TurnList("conversations", '{"conversations": [{"from": "", "value": ""}]}', "$.conversations", "from", "value",
             (("human", "user"), ("gpt", "assistant"))),
    TurnFields("prompt", '{"prompt": "", "completion": ""}',
               (("user", ("$.prompt",)), ("assistant", ("$.completion",)))),
    TurnFields("instruction", '{"instruction": "", "output": ""}',
               (("user", ("$.instruction",)), ("assistant", ("$.output",)))),
    TurnFields("instruction_with_input", '{"instruction": "", "input": "", "output": ""}',
               (("user", ("$.instruction", "$.input")), ("assistant", ("$.output",)))),
)


def fingerprint(record: Column) -> Column:
    """Hash of the names and nesting of a variant's fields; the types of single values do not count."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), r": [A-Z]+(\([0-9, ]+\))?(?=[,>])", ""))


def escape(text: Column) -> Column:
    """One more backslash between ``<`` and ``|``, so that no text holds the start of a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def parse_record(record: Column) -> Column:
    """The record as a variant, null if malformed; an error if it is only too large for the parser."""
    escapes, long_text = r'\\(["\\/bfnrt]|u[0-9a-fA-F]{4})', r'"([^"\\\x00-\x1f]{0,100}+)[^"\\\x00-\x1f]*+"'
    # With its texts cut short, a well-formed record can be told from a malformed one.
    short = F.regexp_replace(F.regexp_replace(record, escapes, ""), long_text, '"$1"')
    refused = (F.length(record) > MOST_JSON_CHARS) & (F.try_parse_json(short).isNotNull() | (F.length(short) > MOST_JSON_CHARS))
    error = F.raise_error(F.lit("A chat record is too large for the JSON parser; give its turns as a column"))
    return F.coalesce(F.try_parse_json(record), F.when(refused, error.cast("variant")))


def format_records(records: DataFrame, id_col: str, record_col: str = "record",
                   layouts: tuple[TurnList | TurnFields, ...] = LAYOUTS, turns_col: str | None = None) -> DataFrame:
    """Write JSON records as chats: ``id_col``, ``layout``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` lists start (from 0) and length, in characters, of every
    assistant text in ``formatted``.  A null, malformed or unknown record has the
    layout ``unknown`` and no text.  A null role or text is empty.

    Rows with a list of (role, text) in ``turns_col`` skip the JSON step and have
    the layout ``turns``.  Chats too large for the JSON parser must come that way;
    as records they raise an error.
    """
    given = F.lit(None).cast(_TURNS) if turns_col is None else F.transform(F.col(turns_col).cast(_TURNS), lambda t: F.struct(
        F.coalesce(t.role, F.lit("")).alias("role"), F.coalesce(t.text, F.lit("")).alias("text")))
    record = F.when(given.isNull(), F.col(record_col).cast("string"))
    parsed = records.select(F.col(id_col).alias("id"), given.alias("given"), record.alias("record")).withColumn(
        "record", parse_record(F.col("record")))
    marked = parsed.withColumn("print", fingerprint(F.col("record")))
    layout, turns = F.when(F.col("given").isNotNull(), "turns"), F.col("given")
    for x in reversed(layouts):
        same = F.col("print") == fingerprint(F.parse_json(F.lit(x.example)))
        layout = F.when(same, F.lit(x.name)).otherwise(layout)
        turns = F.when(same, x.turns(F.col("record")).cast(_TURNS)).otherwise(turns)
    written = marked.select("id", F.coalesce(layout, F.lit("unknown")).alias("layout"), F.transform(turns, lambda t: F.struct(
        (t.role == "assistant").alias("learned"),
        F.concat(F.lit(TURN), F.url_encode(t.role), F.lit("\n")).alias("head"), escape(t.text).alias("body"))).alias("turns"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start int, length int>>").alias("spans"))

    def add(done: Column, t: Column) -> Column:
        first, size = done.at + F.length(t["head"]), F.length(t["body"])
        span = F.array(F.struct(first.alias("start"), size.alias("length")))
        return F.struct((first + size + len(END)).alias("at"),
                        F.when(t["learned"], F.concat(done.spans, span)).otherwise(done.spans).alias("spans"))

    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    return written.select(F.col("id").alias(id_col), "layout", text.alias("formatted"),
                          F.aggregate("turns", start, add).spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, as (role, text)."""
    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        size = F.length(part) - F.length(head) - 1 - len(END)
        return F.struct(F.url_decode(head).alias("role"), unescape(F.substring(part, F.length(head) + 2, size)).alias("text"))

    parts = F.split(formatted, r"<\|turn\|>")
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def read_loss(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, one after the other."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s.start + 1, s.length))), "")


def chat_digests(formatted: DataFrame, id_col: str) -> DataFrame:
    """Number of turns, length and SHA-256 of turns and learned text, all read back from the formatted chats."""
    read = formatted.select(id_col, "formatted", read_turns(F.col("formatted")).alias("turns"),
                            read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        id_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
