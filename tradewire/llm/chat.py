r"""Conversations as training text that parses back to the same turns.

A turn is ``### role: text</turn>`` and a line break.  A backslash makes the
character after it ordinary text.  Each rendered turn is read again by the same
parser that readers use; only a turn that comes back different is escaped, so
most text stays as it was.
"""

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewire.llm.staging import by_value

by_value(__name__)

TURN = re.compile(r"### ((?:[^\\:]|\\.)*+): ((?:[^\\<#]|\\.|<(?!/turn>)|#(?!## ))*+)</turn>\n", re.DOTALL)
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
#: What can be read as a mark, in a role and in a text.
ROLE_MARKS, TEXT_MARKS = re.compile(r"[\\:]"), re.compile(r"\\|</turn>|### ")


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """The turns of a formatted text: role, text, and where the text stands.
    Anything that isn't a whole turn is an error."""
    turns, at = [], 0
    while at < len(formatted):
        found = TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        turns.append((ESCAPED.sub(r"\1", found[1]), ESCAPED.sub(r"\1", found[2]), found.start(2), found.end(2)))
        at = found.end()
    return turns


def _reads_as(formatted: str, role: str, text: str) -> bool:
    try:
        return [t[:2] for t in parse(formatted)] == [(role, text)]
    except ValueError:
        return False


def render(role: str, text: str) -> str:
    """One turn, escaped where its plain form would be read differently."""
    shown_role, shown_text = role, text
    for escape in ("text", "role", None):
        formatted = f"### {shown_role}: {shown_text}</turn>\n"
        if _reads_as(formatted, role, text):
            return formatted
        if escape == "text":
            shown_text = TEXT_MARKS.sub(lambda m: "\\" + m[0], text)
        elif escape == "role":
            shown_role = ROLE_MARKS.sub(lambda m: "\\" + m[0], role)
    raise ValueError("a turn does not survive formatting")


def _render_all(batches):
    for batch in batches:
        formatted, starts, ends = [], [], []
        for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist()):
            formatted.append(render(role, text))
            _, _, start, end = parse(formatted[-1])[0]
            learned = role == "assistant"
            starts.append(start if learned else 0)
            ends.append(end if learned else 0)
        yield pa.record_batch({"conv_id": batch.column("conv_id"), "formatted": pa.array(formatted, pa.string()), "loss_start": pa.array(starts, pa.int64()), "loss_end": pa.array(ends, pa.int64())})


def format_conversations(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` -> ``(conv_id, formatted, loss_start,
    loss_end)``, a row per turn; a conversation's rows stand together and in order.

    ``loss_start`` and ``loss_end`` mark the assistant's text within the row.
    Null roles and texts count as empty.  Turns with the same number are ordered
    by role and text, null numbers come first, and repeated rows stay.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.mapInArrow(_render_all, "conv_id long, formatted string, loss_start long, loss_end long")


class _Summary:
    def __init__(self, conv_id):
        self.conv_id, self.turns, self.learned, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, end: int) -> None:
        for role, text, _, _ in parse(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        learned = ESCAPED.sub(r"\1", formatted[start:end])
        self.loss.update(learned.encode())
        self.learned += len(learned)
        self.chars += len(formatted)

    def row(self) -> dict:
        return {
            "conv_id": self.conv_id, "n_turns": self.turns, "turns_sha256": self.all.hexdigest(),
            "loss_chars": self.learned, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars,
        }


SUMMARY = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _summaries(batches):
    types = pa.schema([(n, pa.string() if t == "string" else pa.int64()) for n, t in (c.split() for c in SUMMARY.split(", "))])
    current = None
    for batch in batches:
        done = []
        for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or current.conv_id != conv_id:
                done += [current.row()] if current else []
                current = _Summary(conv_id)
            current.add(*turn)
        yield pa.RecordBatch.from_pylist(done, types)
    if current:
        yield pa.RecordBatch.from_pylist([current.row()], types)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Checksums of what a reader recovers from ``format_conversations``: one row
    per conversation with its turns, all of its text, and the text under the loss
    mask.  Turns stream through, so a long conversation takes no more memory."""
    return formatted.mapInArrow(_summaries, SUMMARY)
