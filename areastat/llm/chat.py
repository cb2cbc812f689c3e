r"""Chat formatting with a grammar that reads its own output.

A turn is written as ``### role: text</turn>`` and a line break.  A parser
without lookahead reads formatted text back.  After rendering, each turn is
parsed again; if the recovered role and text aren't those of the source, the
control strings inside them are escaped with backslashes, and the result is
parsed once more.  Texts without a conflict stay as they are.

Null roles and texts count as empty.  Turns of a conversation are ordered by
their number; repeated rows are turns of their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.llm.frames import ship_package

OPEN, COLON, CLOSE, BREAK = "### ", ": ", "</turn>", "\n"
IN_ROLE = re.compile(r"(\\*)(###|</turn>|: )")
IN_TEXT = re.compile(r"(\\*)(###|</turn>)")
LEARNED = "assistant"  # the role whose texts count for the loss


def escape(field: str, control: re.Pattern) -> str:
    """Backslashes before a control string are doubled and one more is added; those at the end are doubled."""
    field = control.sub(lambda m: 2 * m[1] + "\\" + m[2], field)
    return field + "\\" * (len(field) - len(field.rstrip("\\")))


def read_field(text: str, at: int, control: re.Pattern, stop: str) -> tuple[str, int, int]:
    """The field that begins at ``at``, where it ends, and where what follows its ``stop`` begins."""
    parts = []
    for m in control.finditer(text, at):
        half, odd = divmod(len(m[1]), 2)
        parts += [text[at:m.start()], "\\" * half]
        if not odd:
            if m[2] != stop:
                raise ValueError(f"{m[2]!r} at {m.start()} inside a field")
            return "".join(parts), m.end() - len(stop), m.end()
        parts.append(m[2])
        at = m.end()
    raise ValueError(f"no {stop!r} behind {at}")


def parse(text: str) -> list[tuple[str, str, int, int]]:
    """Role, text, and begin and end of the text's place in the formatted string, for every turn."""
    turns, at = [], 0
    while at < len(text):
        if not text.startswith(OPEN, at):
            raise ValueError(f"no turn at {at}")
        role, _, at = read_field(text, at + len(OPEN), IN_ROLE, COLON)
        begin = at
        said, end, at = read_field(text, at, IN_TEXT, CLOSE)
        if not text.startswith(BREAK, at):
            raise ValueError(f"no line break at {at}")
        at += len(BREAK)
        turns.append((role, said, begin, end))
    return turns


def render(role: str | None, text: str | None) -> str:
    """One formatted turn that parses to exactly this role and text."""
    source = role or "", text or ""
    for fields in (source, (source[0], escape(source[1], IN_TEXT)), (escape(source[0], IN_ROLE), source[1]),
                   (escape(source[0], IN_ROLE), escape(source[1], IN_TEXT))):
        out = f"{OPEN}{fields[0]}{COLON}{fields[1]}{CLOSE}{BREAK}"
        try:
            if [turn[:2] for turn in parse(out)] == [source]:
                return out
        except ValueError:
            continue
    raise ValueError(f"no rendering of {source!r} reads back")


def format_turns(df: DataFrame) -> DataFrame:
    """``conv_id`` and ``turn`` with ``formatted`` and the part of it under the loss mask.

    The conversation is the concatenation of its turns' ``formatted`` in order.
    ``loss_begin`` and ``loss_end`` are places in it, equal where nothing is learned.
    """
    ship_package(df.sparkSession)
    schema = df.select("conv_id", "turn").schema.add("formatted", "string").add("loss_begin", "integer").add("loss_end", "integer")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [render(r, t) for r, t in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            masks = []
            for text in out:
                (role, _, begin, end), = parse(text)
                masks.append((begin, end) if role == LEARNED else (0, 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(out, pa.string()),
                 *(pa.array([m[k] for m in masks], pa.int32()) for k in (0, 1))], schema.names)

    return df.select("conv_id", "turn", "role", "text").mapInArrow(run, schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """Size and digests of every conversation, read from its formatted turns.

    Turns stream through in order, so a conversation of any length needs the
    memory of one batch.
    """
    ship_package(formatted.sparkSession)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = formatted.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row():
            return [current, n, turns.hexdigest(), learned, loss.hexdigest(), size]

        current, n = None, 0
        for batch in batches:
            done = []
            for conv, text, begin, end in zip(*(batch.column(k).to_pylist() for k in range(4))):
                if not n or conv != current:
                    if n:
                        done.append(row())
                    current, n, learned, size, turns, loss = conv, 0, 0, 0, sha256(), sha256()
                for role, said, _, _ in parse(text):
                    n += 1
                    turns.update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                if end > begin:
                    said = read_field(text[begin:end] + CLOSE, 0, IN_TEXT, CLOSE)[0]
                    learned += len(said)
                    loss.update(said.encode("utf-8", "surrogatepass"))
                size += len(text)
            yield from table(done)
        yield from table([row()] if n else [])

    def table(rows: list[list]) -> Iterator[pa.RecordBatch]:
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    ordered = (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
               .select("conv_id", "formatted", "loss_begin", "loss_end"))
    return ordered.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                   "loss_sha256 string, formatted_chars long")
