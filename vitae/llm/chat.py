"""Chat records of many layouts as one training text each, and back again.

Collections of chats name and nest their fields in different ways.  The field paths of a
record, without its values, are its layout; their hash selects the expression that reads
the record's turns.  New layouts are added by declaring their paths and expression.

The training text marks where a turn begins, its role and where it ends:

    <turn user>
    Hello</turn>
    <turn assistant>
    Hi there</turn>

The same marks inside a text are escaped with a backslash, which is doubled itself, so
every text can be read back exactly.  A loss mask gives the spans of assistant texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role string, text string>>"


@dataclass(frozen=True)
class Layout:
    """Field paths of a kind of record, and SQL that reads its turns from the variant ``doc``."""

    paths: str
    turns: str


def _listed(path: str, role: str, text: str) -> str:
    """SQL for turns that lie in a list of objects."""
    items = f"cast(variant_get(doc, '$.{path}', 'array<variant>') as array<variant>)"
    read = "coalesce(try_variant_get(x, '$.{}', 'string'), '')"
    return f"transform({items}, x -> struct({read.format(role)} as role, {read.format(text)} as text))"


def _fields(**roles: str) -> str:
    """SQL for turns that each have a field of their own; absent and null ones are empty."""
    read = "struct('{}' as role, coalesce(try_variant_get(doc, '$.{}', 'string'), '') as text)"
    return f"array({', '.join(read.format(role, path) for role, path in roles.items())})"


def _no_turns(path: str) -> str:
    """SQL for an empty list of turns; a list of anything but objects isn't read."""
    return f"if(try_variant_get(doc, '$.{path}[0]', 'variant') is null, array(), null)"


LAYOUTS = (
    Layout("messages", _no_turns("messages")),
    Layout("conversations", _no_turns("conversations")),
    Layout("messages[].content, messages[].role", _listed("messages", "role", "content")),
    Layout("conversations[].from, conversations[].value", _listed("conversations", "from", "value")),
    Layout("prompt, response", _fields(user="prompt", assistant="response")),
    Layout("completion, prompt", _fields(user="prompt", assistant="completion")),
    Layout("prompt, response, system", _fields(system="system", user="prompt", assistant="response")),
    Layout("instruction, output", _fields(user="instruction", assistant="output")),
    Layout(
        "input, instruction, output",
        "array(struct('user' as role, concat_ws('\\n\\n', try_variant_get(doc, '$.instruction', 'string'),"
        " nullif(try_variant_get(doc, '$.input', 'string'), '')) as text),"
        " struct('assistant' as role, coalesce(try_variant_get(doc, '$.output', 'string'), '') as text))",
    ),
)


#: SQL for the turns of a record that is read without a variant.
LARGE_TURNS = """coalesce(
    transform(from_json(record, 'messages array<struct<role string, content string>>').messages,
              x -> struct(coalesce(x.role, '') as role, coalesce(x.content, '') as text)),
    transform(from_json(record, 'conversations array<struct<`from` string, value string>>').conversations,
              x -> struct(coalesce(x.`from`, '') as role, coalesce(x.value, '') as text)))"""


def field_paths(doc: Column) -> Column:
    """The sorted field paths of a variant, two levels deep, with ``[]`` for the objects of a list."""
    fields = F.map_keys(F.try_variant_get(doc, "$", "map<string,variant>"))

    def below(name: Column) -> Column:
        value = F.try_variant_get(doc, "$", "map<string,variant>")[name]
        items = F.try_variant_get(value, "$", "array<map<string,variant>>")
        inner = F.array_distinct(F.flatten(F.transform(items, F.map_keys)))
        return F.when(F.size(inner) > 0, F.transform(inner, lambda x: F.concat(name, F.lit("[]."), x))).otherwise(
            F.array(name)
        )

    return F.array_join(F.array_sort(F.flatten(F.transform(fields, below))), ", ")


def canonical_turns(records: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` (role, text) of each of ``records`` (conv_id, record as JSON text).

    Also returns ``layout``, the hash of the record's field paths.  Records of a layout
    that isn't declared, and those that aren't JSON, have null turns.  A record too large for
    one variant is read message by message; its layout is null.
    """
    parsed = records.select("conv_id", "record", F.try_parse_json("record").alias("doc"))
    known = parsed.withColumn("layout", F.when(F.col("doc").isNotNull(), F.xxhash64(field_paths(F.col("doc")))))
    turns = F.when(F.col("doc").isNull(), F.expr(LARGE_TURNS))
    for layout in LAYOUTS:
        turns = F.when(F.col("layout") == F.xxhash64(F.lit(layout.paths)), F.expr(layout.turns)).otherwise(turns)
    return known.select("conv_id", "layout", turns.cast(TURNS).alias("turns"))


def escape(text: Column) -> Column:
    """The text with a backslash inside each mark of the template, and backslashes doubled."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>"))
    return F.replace(text, F.lit("<turn "), F.lit("<\\turn "))


def unescape(text: Column) -> Column:
    """The text before ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(chats: DataFrame) -> DataFrame:
    """Adds the training text ``formatted`` and its ``loss_spans`` to ``chats`` (conv_id, turns).

    Each span is the first character of an assistant's escaped text, counted from 1, and
    its length.  A chat without turns gives an empty text, one that couldn't be read a null.
    """

    def written(turn: Column) -> Column:
        head = F.concat(F.lit("<turn "), F.replace(escape(turn["role"]), F.lit(">"), F.lit("\\>")), F.lit(">\n"))
        return F.struct(head.alias("head"), escape(turn["text"]).alias("body"), turn["role"].alias("role"))

    end = F.lit("</turn>\n")
    parts = F.transform("turns", written)
    formatted = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], end)), "")

    def add_span(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["head"])
        length = F.char_length(part["body"])
        span = F.struct((start + 1).alias("start"), length.alias("length"))
        spans = F.when(part["role"] == "assistant", F.array_append(done["spans"], span)).otherwise(done["spans"])
        return F.struct((start + length + 8).alias("at"), spans.alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start int, length int>>").alias("spans"))
    spans = F.aggregate("parts", nothing, add_span, lambda done: done["spans"])
    return chats.select("conv_id", parts.alias("parts")).select(
        "conv_id", formatted.alias("formatted"), spans.alias("loss_spans")
    )


def read_chats(formatted: DataFrame) -> DataFrame:
    """Reads the output of ``format_chats`` back: ``conv_id``, ``turns`` and ``loss_texts``."""
    pieces = F.filter(F.split("formatted", "</turn>\n"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        head = F.regexp_extract(piece, r"(?s)^<turn ((?:[^>\\]|\\.)*)>\n", 1)
        body = F.substr(piece, F.char_length(head) + len("<turn >\n") + 1)
        return F.struct(unescape(head).alias("role"), unescape(body).alias("text"))

    masked = F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s["start"], s["length"])))
    return formatted.select("conv_id", F.transform(pieces, turn).alias("turns"), masked.alias("loss_texts"), "formatted")


def chat_digests(records: DataFrame) -> DataFrame:
    """Formats ``records`` (conv_id, record) and describes what can be read back from the result.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text, newline of
    each turn), ``loss_chars`` and ``loss_sha256`` (of all text under the loss mask) and
    ``formatted_chars``.
    """
    chats = read_chats(format_chats(canonical_turns(records)))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss_texts", "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
