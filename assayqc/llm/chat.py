"""Chat conversations as training text, checked by reading them back.

Every turn stands between control strings. A turn is rendered, parsed again by a deterministic parser and compared
with its source. Where the two differ, because the text itself holds a control string or looks like an escaped one,
those places are escaped with one more backslash, and the turn must then come back unchanged. The parser takes that
backslash away again.

Turns are complete in themselves, so the text of a conversation is that of its turns in a row. A conversation of any
length passes through a task turn by turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Control strings before and after the text of each role.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}

# A turn of any other role names it: [ROLE]tool[SAYS]text[/ROLE].
ROLE, SAYS, ROLE_END = "[ROLE]", "[SAYS]", "[/ROLE]"

# The role whose text a model learns to write.
LEARNED = "assistant"

_OPENS = {opening: (role, closing) for role, (opening, closing) in MARKS.items()}
_CONTROL = {ROLE, SAYS, ROLE_END, *(mark for pair in MARKS.values() for mark in pair)}
# any control string, with any number of backslashes after its first character
_MARK = re.compile("|".join(re.escape(m[0]) + r"\\*" + re.escape(m[1:]) for m in sorted(_CONTROL)))


class Turn(NamedTuple):
    role: str
    text: str
    start: int   # place of the text, still escaped, in what was parsed
    end: int


def escape(text: str) -> str:
    """One more backslash in everything that is a control string or an escaped one."""
    return _MARK.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _MARK.sub(lambda m: m[0].replace("\\", "", 1), text)


def parse(formatted: str) -> Iterator[Turn]:
    """The turns of a formatted text; raises ValueError where it breaks the grammar."""
    marks = (m for m in _MARK.finditer(formatted) if m[0] in _CONTROL)
    at = 0
    for mark in marks:
        if mark.start() != at:
            break
        role, closing = _OPENS.get(mark[0], (None, ROLE_END))
        if role is None:
            says = next(marks, None)
            if mark[0] != ROLE or says is None or says[0] != SAYS:
                break
            role, mark = unescape(formatted[mark.end():says.start()]), says
        end = next(marks, None)
        if end is None or end[0] != closing:
            break
        yield Turn(role, unescape(formatted[mark.end():end.start()]), mark.end(), end.start())
        at = end.end()
    if at != len(formatted):
        raise ValueError(f"not a turn at character {at}")


def render(role: str, text: str) -> tuple[str, Turn]:
    """A turn as training text, and as the parser reads it back."""
    for named, said in ((role, text), (escape(role), escape(text))):
        opening, closing = MARKS.get(role, (f"{ROLE}{named}{SAYS}", ROLE_END))
        formatted = f"{opening}{said}{closing}"
        try:
            turns = list(parse(formatted))
        except ValueError:
            continue
        if [t[:2] for t in turns] == [(role, text)]:
            return formatted, turns[0]
    raise ValueError(f"a turn of role {role!r} does not come back unchanged")


def format_turns(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """(conversation, turn, formatted, learn_from, learn_to) of every row.

    Turns of a conversation follow each other in the same partition, by turn, then role and text; those without a
    turn number come last, repeated rows stay. ``formatted`` holds the turn with its marks. Characters from
    ``learn_from`` up to ``learn_to`` count in training, all others are masked; both are missing for turns that are
    not the assistant's. A missing role or text is empty. Rows without a conversation form one together.
    """
    source = rows.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                         *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))])
    out = StructType([source.schema["conversation"], source.schema["turn"], *StructType.fromDDL(
        "formatted string, learn_from int, learn_to int")])
    arrow = to_arrow_schema(out)

    def run(batches):
        for batch in batches:
            made = []
            for who, said in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                formatted, back = render(who, said)
                made.append((formatted, back.start, back.end) if who == LEARNED else (formatted, None, None))
            columns = zip(*made, strict=True) if made else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(arrow.field(0).type), batch.column(1).cast(arrow.field(1).type),
                 *(pa.array(c, f.type) for c, f in zip(columns, list(arrow)[2:], strict=True))], schema=arrow)

    ordered = source.repartition("conversation").sortWithinPartitions(
        "conversation", F.col("turn").asc_nulls_last(), "role", "text")
    return ordered.mapInArrow(run, out)


class _Digest:
    """What is read back of one conversation, turn by turn."""

    def __init__(self):
        self.turns, self.learned = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.n_learned = self.n_formatted = 0

    def add(self, formatted: str, learn_from: int | None, learn_to: int | None) -> None:
        for turn in parse(formatted):
            self.turns.update(f"{turn.role}\n{turn.text}\n".encode())
            self.n_turns += 1
        if learn_from is not None:
            learned = unescape(formatted[learn_from:learn_to])
            self.learned.update(learned.encode())
            self.n_learned += len(learned)
        self.n_formatted += len(formatted)

    def row(self) -> tuple:
        return (self.n_turns, self.turns.hexdigest(), self.n_learned, self.learned.hexdigest(), self.n_formatted)


def read_back(turns: DataFrame) -> DataFrame:
    """One row per conversation of what :func:`format_turns` returns, as a reader of the formatted text finds it.

    (conversation, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars): digests of all turns (role and
    text, each followed by a line feed) and of the text that counts in training. Only running digests are held, so
    very long conversations are safe.
    """
    key = turns.schema[0]
    out = StructType([key, *StructType.fromDDL(
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")])
    arrow = to_arrow_schema(out)

    def table(rows):
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    def run(batches):
        current, digest = None, None
        for batch in batches:
            done = []
            for conversation, *turn in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4)), strict=True):
                if digest is None or conversation != current:
                    if digest is not None:
                        done.append((current, *digest.row()))
                    current, digest = conversation, _Digest()
                digest.add(*turn)
            if done:
                yield table(done)
        if digest is not None:
            yield table([(current, *digest.row())])

    return turns.mapInArrow(run, out)
