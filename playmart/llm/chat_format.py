"""Formatting chat records of many layouts for training.

Records come as JSON objects in the layouts that chat corpora use: a list of
messages, a prompt with its response, an instruction with an input and an
output.  A record's layout is known by its schema fingerprint, a hash of
its sorted nested field paths.  Each known fingerprint selects a
declarative mapping, SQL text that turns such a record into turns of a role
and a text; only the layouts' distinct fingerprints are looked up, never
single records.

The template marks each turn, and every mark inside a text is escaped so
that the texts can be read back unchanged.  Everything is built from
DataFrame and SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.annotate import quoted

#: Marks of a turn, its text and its end, and the escape character.
TURN, BODY, END, ESCAPE = "<|turn|>", "<|text|>", "<|end|>", "\\"
#: First characters of control strings: these marks, and those that other chat templates use.
CONTROL = r"(<(?=\||/?s>)|\[(?=/?INST\])|\\)"


@dataclass(frozen=True)
class Layout:
    """Field paths of a kind of record and the SQL that reads its turns.

    ``schema`` is the DDL type of the record, ``turns`` an SQL expression
    over the parsed record ``r`` giving array<struct<role, text>>.
    """

    name: str
    paths: tuple[str, ...]
    schema: str
    turns: str


def _turn(role: str, text: str) -> str:
    return f"named_struct('role', {role}, 'text', {text})"


LAYOUTS = (
    Layout(
        "messages",
        ("messages[].content", "messages[].role"),
        "messages array<struct<role string, content string>>",
        f"transform(r.messages, m -> {_turn('m.role', 'm.content')})",
    ),
    Layout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        "conversations array<struct<`from` string, value string>>",
        "transform(r.conversations, m -> "
        + _turn("CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.`from` END", "m.value")
        + ")",
    ),
    Layout(
        "prompt",
        ("prompt", "response"),
        "prompt string, response string",
        f"array({_turn(repr('user'), 'r.prompt')}, {_turn(repr('assistant'), 'r.response')})",
    ),
    Layout(
        "instruction",
        ("input", "instruction", "output"),
        "instruction string, input string, output string",
        f"array({_turn(repr('system'), 'r.instruction')}, {_turn(repr('user'), 'r.input')}, {_turn(repr('assistant'), 'r.output')})",
    ),
)


def field_paths(record: Column) -> Column:
    """The sorted distinct paths of a JSON object's fields, two levels deep.

    A list of objects gives the paths of its objects' fields.
    """
    names = F.coalesce(F.json_object_keys(record), F.array().cast("array<string>"))

    def below(name: Column) -> Column:
        first = F.call_function("get_json_object", record, F.concat(F.lit("$['"), name, F.lit("'][0]")))
        inner = F.json_object_keys(first)
        return F.when(inner.isNull(), F.array(name)).otherwise(F.transform(inner, lambda k: F.concat(name, F.lit("[]."), k)))

    return F.array_sort(F.array_distinct(F.flatten(F.transform(names, below))))


def fingerprint(paths: Column) -> Column:
    """Hash of a record's field paths."""
    return F.xxhash64(F.array_join(paths, "\n"))


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``layout`` and ``turns`` (array of role and text) to JSON records.

    A null role or text reads as empty.  A record of an unknown layout, or
    that is not a JSON object, has a null ``layout`` and null ``turns``, so
    nothing is lost silently.
    """
    text = F.col(quoted(record))
    known = records.withColumn("fingerprint", fingerprint(field_paths(text)))
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role string, text string>>")
    for way in layouts:
        same = F.col("fingerprint") == fingerprint(F.array(*[F.lit(p) for p in sorted(way.paths)]))
        parsed = F.expr(f"transform(array(from_json({quoted(record)}, '{way.schema}')), r -> {way.turns})[0]")
        layout, turns = F.when(same, way.name).otherwise(layout), F.when(same, parsed).otherwise(turns)
    filled = F.transform(
        turns,
        lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")),
    )
    return known.withColumn("layout", layout).withColumn("turns", filled).drop("fingerprint")


def escape(text: Column) -> Column:
    """Put an escape character after the first character of each control string, and after each escape character."""
    return F.regexp_replace(text, CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"(<|\[|\\)\\", "$1")


def format_turns(turns: Column) -> Column:
    """One string for training: each turn's mark, role, text and end."""
    return F.array_join(
        F.transform(turns, lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(BODY), escape(t["text"]), F.lit(END))), ""
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string, unescaped, with the place of each text.

    Returns array<struct<role, text, start, end>>; ``start`` and ``end`` are
    the code points of the escaped text in the string.
    """
    # Nothing stands before the first mark.
    parts = F.filter(F.split(formatted, r"<\|turn\|>"), lambda part, i: i > 0)
    empty = F.array().cast("array<struct<role string, text string, start int, end int>>")

    def step(state: Column, part: Column) -> Column:
        role = F.substring_index(part, BODY, 1)
        start = state["at"] + len(TURN) + F.length(role) + len(BODY)
        end = state["at"] + len(TURN) + F.length(part) - len(END)
        body = F.substring(part, F.length(role) + len(BODY) + 1, end - start)
        turn = F.struct(unescape(role).alias("role"), unescape(body).alias("text"), start.alias("start"), end.alias("end"))
        return F.struct((end + len(END)).alias("at"), F.concat(state["turns"], F.array(turn)).alias("turns"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("turns")), step, lambda s: s["turns"])


def format_chats(records: DataFrame, record: str = "record", trained_role: str = "assistant") -> DataFrame:
    """Add ``layout``, ``formatted`` and ``loss_spans`` to JSON chat records.

    ``loss_spans`` are the code points (start, end exclusive) of the texts
    that training should predict: those of ``trained_role``.
    """
    made = canonical_turns(records, record).withColumn("formatted", format_turns(F.col("turns"))).drop("turns")
    trained = F.filter(read_turns(F.col("formatted")), lambda t: t["role"] == trained_role)
    return made.withColumn("loss_spans", F.transform(trained, lambda t: F.struct(t["start"], t["end"])))
