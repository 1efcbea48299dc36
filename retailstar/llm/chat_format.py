"""Turns chat records of many layouts into one marked-up training format.

Records are JSON texts whose producers name and nest things differently. The
nested field paths of a record are hashed to a fingerprint, which selects the
layout that says where roles and texts are. Layouts are data: supporting a new
producer takes one more entry, no code.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Stands for a line break in a role, as a role ends with its line.
BREAK = "<|lf|>"


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    With `turns`, the path of an array ("$" if the record is itself one turn),
    each element has its role and text under the names given. Without it,
    `fields` maps single text fields, in order, to roles.
    """

    paths: tuple[str, ...]
    turns: str | None = None
    role: str = "role"
    text: str = "content"
    fields: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout(("messages[].content", "messages[].role"), turns="$.messages"),
    Layout(("conversations[].from", "conversations[].value"), turns="$.conversations", role="from", text="value"),
    Layout(("role", "text"), turns="$", text="text"),
    Layout(("content", "role"), turns="$"),
    Layout(("prompt", "response"), fields=(("prompt", "user"), ("response", "assistant"))),
    Layout(("instruction", "output"), fields=(("instruction", "user"), ("output", "assistant"))),
    Layout(("input", "instruction", "output"), fields=(("instruction", "system"), ("input", "user"), ("output", "assistant"))),
)
#: What producers call the three roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(paths), ","))


def field_paths(record: Column) -> Column:
    """Paths of the fields of a JSON object and of objects in its arrays, two levels deep.

    Values keep their JSON types, so a string that looks like an array is still a string.
    """
    none = F.array().cast("array<string>")
    names = lambda value: F.coalesce(F.map_keys(F.try_variant_get(value, "$", "map<string,variant>")), none)

    def below(field: Column) -> Column:
        items = F.coalesce(F.try_variant_get(field["value"], "$", "array<variant>"), F.array().cast("array<variant>"))
        deeper = F.transform(F.array_distinct(F.flatten(F.transform(items, names))), lambda d: F.concat(field["key"], F.lit("[]."), d))
        return F.when(F.size(deeper) > 0, deeper).otherwise(F.array(field["key"]))

    return F.flatten(F.transform(F.map_entries(F.from_json(record, "map<string,variant>")), below))


def schema_paths(kind: T.StructType) -> set[str]:
    """The same paths for records that come as columns."""
    inner = lambda f: f.dataType.elementType if isinstance(f.dataType, T.ArrayType) else None
    return {p for f in kind for p in ([f"{f.name}[].{g.name}" for g in inner(f)] if isinstance(inner(f), T.StructType) else [f.name])}


def turns_by(layout: Layout, record: Column, typed: bool = False) -> Column:
    """The turns of a record with this layout: array of struct(role, text). Typed records are structs, others JSON."""
    turn = lambda role, text: F.struct(role.cast("string").alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))
    if layout.turns is None:
        field = record.getField if typed else lambda name: F.get_json_object(record, f"$.{name}")
        return F.array(*[turn(F.lit(role), field(name)) for name, role in layout.fields])
    whole = f"{layout.role} string, {layout.text} string"
    if layout.turns == "$":
        one = record if typed else F.from_json(record, whole)
        return F.array(turn(one[layout.role], one[layout.text]))
    if typed:
        items = record[layout.turns.removeprefix("$.")]
    else:
        items = F.from_json(F.get_json_object(record, layout.turns), f"array<struct<{layout.role}:string,{layout.text}:string>>")
    return F.transform(items, lambda x: turn(x[layout.role], x[layout.text]))


def usual_roles(turns: Column) -> Column:
    usual = lambda r: functools.reduce(lambda c, x: c.when(r == x[0], x[1]), ROLES.items(), F.when(F.lit(False), r)).otherwise(r)
    return F.transform(turns, lambda t: F.struct(usual(t["role"]).alias("role"), t["text"].alias("text")))


def canonical_turns(record: Column | str, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """The turns of a JSON record, array of struct(role, text), by the layout its fingerprint selects.

    Null if the record is null, no JSON object, or of no known layout. A null
    text is empty; roles get their usual names, and a null role stays null.
    """
    record = F.col(record) if isinstance(record, str) else record
    own = fingerprint(field_paths(record))
    chosen = F.when(F.lit(False), None)
    for layout in layouts:
        chosen = chosen.when(own == fingerprint(F.array(*map(F.lit, layout.paths))), turns_by(layout, record))
    return usual_roles(chosen)


def typed_turns(kind: T.StructType, record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """canonical_turns for a struct column of this type; its layout is the same for all rows.

    Texts never pass through JSON, whose parser ends at 20 million characters.
    """
    for layout in layouts:
        if set(layout.paths) == schema_paths(kind):
            return usual_roles(F.when(record.isNotNull(), turns_by(layout, record, typed=True)))
    raise ValueError(f"no layout has the fields {sorted(schema_paths(kind))}")


def escape(text: Column) -> Column:
    """Makes control strings in a text harmless: between < and | goes one more backslash than there was."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_turn(turn: Column) -> Column:
    """struct(formatted, loss_start, loss_length) of a canonical turn.

    A turn is its role and text between control strings. The loss covers the
    (escaped) text of assistant turns: loss_length code points from loss_start.
    """
    role, text = F.coalesce(turn["role"], F.lit("")), escape(turn["text"])
    head = F.concat(F.lit(OPEN), F.replace(escape(role), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
    size = F.when(role == "assistant", F.length(text)).otherwise(0)
    return F.struct(F.concat(head, text, F.lit(CLOSE + "\n")).alias("formatted"), F.length(head).alias("loss_start"), size.alias("loss_length"))


def read_turn(formatted: Column) -> Column:
    """The canonical turn, struct(role, text), that format_turn wrote."""
    head = F.instr(formatted, "\n")
    role = F.substring(formatted, F.lit(len(OPEN) + 1), head - len(OPEN) - 1)
    text = F.substring(formatted, head + 1, F.length(formatted) - head - len(CLOSE) - 1)
    role = F.replace(role, F.lit(BREAK), F.lit("\n"))
    return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))


def learned_text(turn: Column) -> Column:
    """The text under the loss mask of a format_turn result, unescaped."""
    return unescape(F.substring(turn["formatted"], turn["loss_start"] + 1, turn["loss_length"]))


def format_chats(records: DataFrame, record_col: str = "record") -> DataFrame:
    """records with one row per turn: turn_no (from 0) and the columns of format_turn come last.

    Records are JSON texts or structs. Columns of those names are replaced. A
    record that canonical_turns can't read gives one row with nulls.
    """
    kind = records.schema[record_col].dataType
    read = typed_turns(kind, F.col(record_col)) if isinstance(kind, T.StructType) else canonical_turns(record_col)
    turns = records.withColumn("turn_no", read)
    rest = [F.col(f"`{c}`") for c in records.columns if c not in ("turn_no", "formatted", "loss_start", "loss_length")]
    rows = turns.select(*rest, F.posexplode_outer("turn_no").alias("turn_no", "one_turn"))
    done = F.when(F.col("one_turn").isNotNull(), format_turn(F.col("one_turn")))
    return rows.withColumn("one_turn", done).select(*rest, "turn_no", "one_turn.*")
