"""Chat formatting: differently laid out conversation tables to one marked-up text each.

Conversations come as prompts with responses, instructions with outputs, lists
of messages, or one row per turn.  The nested field paths of a table are
hashed, and the fingerprint selects a declarative mapping that turns its rows
into canonical turns.  A new layout is one more entry in ``LAYOUTS``.

The template writes each turn as ``<turn role>text</turn>``.  Inside roles and
texts the characters that could form a mark are escaped, so any text can be
read back exactly, control strings included.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MESSAGES = "transform({0}, (m, i) -> struct(i AS turn, m.{1} AS role, m.{2} AS text))"

#: Layout -> its field paths, and its turns as SQL: array<struct<turn, role, text>>.
LAYOUTS: dict[str, tuple[tuple[str, ...], str]] = {
    "turn rows": (("conv_id", "role", "text", "turn"), "array(struct(turn, role, text))"),
    "messages": (("conv_id", "messages.content", "messages.role"), _MESSAGES.format("messages", "role", "content")),
    "from and value": (("conv_id", "conversations.from", "conversations.value"),
                       "transform(conversations, (m, i) -> struct(i AS turn, CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.`from` END AS role, m.value AS text))"),
    "instruction": (("conv_id", "input", "instruction", "output"),
                    "array(struct(0 AS turn, 'user' AS role, concat_ws('\\n\\n', instruction, nullif(input, '')) AS text), struct(1 AS turn, 'assistant' AS role, output AS text))"),
    "prompt": (("conv_id", "prompt", "response"),
               "array(struct(0 AS turn, 'user' AS role, prompt AS text), struct(1 AS turn, 'assistant' AS role, response AS text))"),
}

LEARNED_ROLE = "assistant"      # whose texts are under the loss mask
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def field_paths(kind: T.DataType, prefix: str = "") -> list[str]:
    """Dotted paths of all leaf fields; lists add nothing to a path."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, prefix)
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]
    return [prefix]


def fingerprint(paths: list[str] | tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


_BY_FINGERPRINT = {fingerprint(paths): name for name, (paths, _) in LAYOUTS.items()}
_KNOWN_PATHS = {p for paths, _ in LAYOUTS.values() for p in paths}


def layout_of(df: DataFrame) -> str:
    """The layout whose fingerprint the table has; fields that no layout knows don't count.

    Where fields of several layouts are present, the first complete one in
    the order of LAYOUTS applies. Raises ValueError if none is complete.
    """
    paths = [p for p in field_paths(df.schema) if p in _KNOWN_PATHS]
    found = _BY_FINGERPRINT.get(fingerprint(paths)) or next((n for n, (own, _) in LAYOUTS.items() if {*own} <= {*paths}), None)
    if found is None:
        raise ValueError(f"no chat layout has the fields {', '.join(sorted(field_paths(df.schema)))}")
    return found


def canonical_turns(df: DataFrame) -> DataFrame:
    """Turns of a table in any known layout: conv_id, turn, role, text."""
    turns = F.expr(LAYOUTS[layout_of(df)][1])
    return df.select(F.col("conv_id").cast("long").alias("conv_id"), F.explode(turns).alias("t")).select(
        "conv_id", F.col("t.turn").cast("long").alias("turn"), F.coalesce(F.col("t.role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("t.text").cast("string"), F.lit("")).alias("text"))


def escape(text: str) -> str:
    for plain, safe in _ESCAPES:
        text = text.replace(plain, safe)
    return text


def unescape(text: str) -> str:
    for plain, safe in reversed(_ESCAPES):
        text = text.replace(safe, plain)
    return text


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Formatted conversation, and start and end (in characters) of what is under the loss mask."""
    parts, masked, at = [], [], 0
    for role, text in turns:
        head, body = f"<turn {escape(role)}>", escape(text)
        if role == LEARNED_ROLE:
            masked.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "</turn>"]
        at += len(head) + len(body) + len("</turn>")
    return "".join(parts), masked


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    marked = [x.removeprefix("<turn ").partition(">") for x in formatted.split("</turn>")[:-1]]
    return [(unescape(role), unescape(text)) for role, _, text in marked]


def format_chats(tables: list[DataFrame]) -> DataFrame:
    """Format the conversations of all tables: conv_id, formatted and loss_spans.

    Turns are ordered by their number, of equals by role and text; rows that
    repeat a turn are turns of their own. Null roles and texts are empty, and
    rows without conv_id form one conversation. Each table's extra columns
    are ignored.
    """
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            done = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in column.to_pylist()]
            yield pa.array([{"formatted": text, "loss_spans": [{"start": a, "end": b} for a, b in spans]} for text, spans in done], kind)

    kind = pa.struct([("formatted", pa.string()), ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    write = F.arrow_udf(run, "formatted string, loss_spans array<struct<start:long,end:long>>").asNondeterministic()
    turns = canonical_turns(tables[0])
    for table in tables[1:]:
        turns = turns.unionByName(canonical_turns(table))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return grouped.select("conv_id", write("turns").alias("chat")).select("conv_id", "chat.*")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest them.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline
    per turn), loss_chars and loss_sha256 (characters and digest of all text
    under the loss mask) and formatted_chars.
    """
    def run(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in columns:
            rows = []
            for text, masked in zip(texts.to_pylist(), spans.to_pylist()):
                turns = read_turns(text)
                loss = "".join(unescape(text[s["start"]:s["end"]]) for s in masked)
                rows.append({"n_turns": len(turns), "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                             "loss_chars": len(loss), "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(), "formatted_chars": len(text)})
            yield pa.array(rows, kind)

    names = {"n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
    kind = pa.struct(list(names.items()))
    run.__annotations__ = {"columns": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    read = F.arrow_udf(run, ", ".join(f"{n} {'long' if k == pa.int64() else 'string'}" for n, k in names.items())).asNondeterministic()
    return chats.select("conv_id", read("formatted", "loss_spans").alias("d")).select("conv_id", "d.*")
