"""Chat records of many layouts as one training format.

A record's layout is recognised by a hash over the nested paths of the fields it
fills.  The hash selects a declarative mapping, which says where the turns are.
The canonical turns are then written with markers, and text is escaped so that
it can never be taken for a marker and can be read back exactly.
"""

from __future__ import annotations

import hashlib
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

# How to read each known layout.  "turns" lists (role, field); "messages" names
# an array with its role and text fields.  Fields in "optional" may be empty.
LAYOUTS = {
    "prompt": {"turns": [("system", "system"), ("user", "prompt"), ("assistant", "response")], "optional": ["system", "response"]},
    "completion": {"turns": [("user", "prompt"), ("assistant", "completion")], "optional": []},
    "instruction": {"turns": [("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")],
                    "optional": ["system", "input", "output"]},
    "messages": {"messages": "messages", "role": "role", "text": "content", "optional": []},
    "message_texts": {"messages": "messages", "role": "role", "text": "text", "optional": []},
    "conversations": {"messages": "conversations", "role": "from", "text": "value", "optional": []},
}
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
TURNS = "array<struct<role:string,text:string>>"
END = "\n</turn>\n"


def _paths(layout: dict) -> list[str]:
    if "turns" in layout:
        return [field for _, field in layout["turns"]]
    top = layout["messages"]
    return [top, f"{top}[].{layout['role']}", f"{top}[].{layout['text']}"]


def _digest(paths) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def layout_digests(layouts: dict = LAYOUTS) -> dict[str, str]:
    """Layout name by the hash of each set of paths that a record of that layout may fill."""
    found: dict[str, str] = {}
    for name, layout in layouts.items():
        for k in range(len(layout["optional"]) + 1):
            for absent in combinations(layout["optional"], k):
                found.setdefault(_digest(p for p in _paths(layout) if p not in absent), name)
    return found


def _element_fields(field: StructField) -> list[str]:
    """Paths of the fields of an array's elements."""
    inner = field.dataType.elementType if isinstance(field.dataType, ArrayType) else None
    return [f"{field.name}[].{f.name}" for f in inner.fields] if isinstance(inner, StructType) else []


def _filled_paths(schema: StructType, known: set[str]) -> Column:
    """Sorted known paths that a record fills; the fields of array elements count with their array."""
    none = F.array().cast("array<string>")
    filled = [F.when(F.col(f"`{f.name}`").isNotNull(),
                     F.array(*[F.lit(p) for p in (f.name, *_element_fields(f)) if p in known])).otherwise(none)
              for f in schema.fields if f.name in known]
    return F.array_sort(F.flatten(F.array(none, *filled)))


def _turns(layout: dict) -> Column:
    turn = lambda role, text: F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    if "turns" in layout:
        present = F.array(*[F.when(F.col(f"`{field}`").isNotNull(), turn(F.lit(role), F.col(f"`{field}`").cast("string"))) for role, field in layout["turns"]])
        return F.filter(present, lambda t: t.isNotNull())
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    return F.transform(F.col(f"`{layout['messages']}`"), lambda m: turn(
        F.coalesce(F.try_element_at(names, m[layout["role"]]), m[layout["role"]]), m[layout["text"]].cast("string")))


def canonical_turns(records: DataFrame, layouts: dict = LAYOUTS) -> DataFrame:
    """``records`` with two more columns: layout, and turns as an array of (role, text).

    Records of several layouts may share one table, each filling its own fields;
    columns that no layout knows are left alone.  Null texts become empty.  A
    record of no known layout keeps a null layout and null turns.  Columns
    already named layout or turns are replaced.
    """
    known = {p for layout in layouts.values() for p in _paths(layout)}
    names = layout_digests(layouts)
    digest = F.sha2(F.concat_ws("\n", _filled_paths(records.schema, known)), 256)
    name = F.try_element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), digest)
    there = {p for f in records.schema.fields for p in (f.name, *_element_fields(f))}
    turns = F.lit(None).cast(TURNS)
    for key, layout in layouts.items():
        if "turns" in layout:
            layout = {**layout, "turns": [t for t in layout["turns"] if t[1] in there]}
        if _paths(layout) and there.issuperset(_paths(layout)):
            turns = F.when(name == key, _turns(layout)).otherwise(turns)
    return records.withColumns({"layout": name, "turns": turns})


def gather_turns(rows: DataFrame) -> DataFrame:
    """One record (conv_id, messages) per conversation from rows (conv_id, turn, role, text).

    Messages are in the order of turn; equal turns are ordered by role and text.
    Repeated rows stay, and rows without a conv_id form one conversation.
    """
    turn = F.struct("turn", "role", "text")
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("messages"))


def escape(text: Column) -> Column:
    r"""Write ``\`` as ``\b`` and ``<`` as ``\l``, so that no marker can occur in a text."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("\\n"))


def training_segments(turns: str = "turns") -> Column:
    """The formatted conversation as segments (text, loss), which follow each other without gaps.

    The loss covers what an assistant says and no marker.  Joined, the segments
    are the formatted text.
    """
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return F.flatten(F.transform(F.col(turns), lambda t: F.array(
        segment(F.concat(F.lit("<turn "), _escape_role(t["role"]), F.lit(">\n")), F.lit(False)),
        segment(escape(t["text"]), t["role"] == "assistant"),
        segment(F.lit(END), F.lit(False)))))


def formatted_text(segments: str = "segments") -> Column:
    return F.array_join(F.col(segments)["text"], "")


def read_turns(formatted: str = "formatted") -> Column:
    """The turns of a formatted text, unescaped: the inverse of the formatting."""
    parts = F.filter(F.split(F.col(formatted), END), lambda p: p != "")
    head = F.lit(len("<turn ") + 1)
    role = lambda p: F.substring_index(p, ">\n", 1)
    return F.transform(parts, lambda p: F.struct(
        unescape(F.replace(role(p).substr(head, F.length(p)), F.lit("\\n"), F.lit("\n"))).alias("role"),
        unescape(p.substr(F.length(role(p)) + 3, F.length(p))).alias("text")))


def format_conversations(rows: DataFrame) -> DataFrame:
    """(conv_id, segments, formatted) for all conversations of ``rows`` (conv_id, turn, role, text)."""
    turns = canonical_turns(gather_turns(rows))
    segments = turns.select("conv_id", training_segments().alias("segments"))
    return segments.select("conv_id", "segments", formatted_text().alias("formatted"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Check sums of formatted conversations, taken from what can be read back out of them."""
    read = format_conversations(rows).select(
        "conv_id", F.length("formatted").cast("bigint").alias("formatted_chars"), read_turns().alias("turns"),
        unescape(F.array_join(F.filter("segments", lambda s: s["loss"])["text"], "")).alias("loss_text"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("bigint").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                       "formatted_chars")
