"""Chat formatting: cut conversations into training windows of a token budget.

A window holds whole turns. The system turn opens every window, then come a few repeated turns
as history, then new ones. Running sums of the turns' tokens decide where windows end. The loss
mask covers each assistant text once: where it is new, not where it is repeated.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUDGET = 2048
HISTORY = 512

START, END = "<|turn|>", "<|end|>\n"
# Control strings of common chat formats: <|...|>, <s>, </s>, [INST] and [/INST].
_CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])(\\*)\\(\||/?s>|/?INST\])")


def escape(text: str) -> str:
    """Break every control string with one more backslash after its first character."""
    return _CONTROL.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _header(role: str) -> str:
    return START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"


def _role(header: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(header))


@dataclass
class _Turn:
    role: str
    text: str
    tokens: int


@dataclass
class _Packer:
    """Takes the turns of one conversation in order and gives out windows as they fill up."""

    conv_id: int | None
    budget: int
    history: int
    system: _Turn | None = None
    recent: list[_Turn] = field(default_factory=list)
    new: list[_Turn] = field(default_factory=list)
    used: int = 0
    window: int = 0

    def add(self, turn: _Turn) -> Iterator[tuple]:
        if self.new and self.used + turn.tokens > self.budget:
            yield self.close()
        while not self.new and self.recent and self.used + turn.tokens > self.budget:
            self.used -= self.recent.pop(0).tokens
        self.new.append(turn)
        self.used += turn.tokens

    def close(self) -> tuple:
        """Format the window, then keep the last turns within the history budget for the next one."""
        opening = [self.system] if self.system else []
        parts, spans, length = [], [], 0
        repeated = len(opening) + len(self.recent)
        for k, turn in enumerate([*opening, *self.recent, *self.new]):
            head, body = _header(turn.role), escape(turn.text)
            if turn.role == "assistant" and k >= repeated:
                spans.append({"start": length + len(head), "end": length + len(head) + len(body)})
            parts += [head, body, END]
            length += len(head) + len(body) + len(END)
        out = (self.conv_id, self.window, "".join(parts), repeated, spans)
        if self.system is None and self.window == 0 and self.new[0].role == "system":
            self.system = self.new.pop(0)
        fixed = self.system.tokens if self.system else 0
        kept, size = [], 0
        for turn in reversed(self.recent + self.new):
            if size + turn.tokens > self.history:
                break
            kept.insert(0, turn)
            size += turn.tokens
        self.recent, self.new, self.used = kept, [], fixed + size
        self.window += 1
        return out


WINDOWS = "conv_id long, window int, text string, n_repeated int, loss array<struct<start:int,end:int>>"


def format_chats(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows (conv_id, window, text, n_repeated, loss) of the conversations in `turns` (conv_id, turn, role, text).

    `budget` and `history` count tokens, taken as runs of letters and digits and single other
    characters. Repeated turns make way for a new one that would not fit. A turn that is
    over the budget alone, or with the system turn, gets a window of its own; no text is cut.
    Turns follow `turn` (NULL first), equal ones by role and text. A NULL role or text is empty,
    rows with a NULL conv_id are one conversation, and further columns are ignored. `n_repeated`
    says how many turns at the window's start were in earlier ones, `loss` has character ranges.

    A conversation passes through one task as a stream: only its open window is in memory.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("tokens", F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]")) + 3)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = None
        for frame in frames:
            out = []
            ids = frame["conv_id"].astype(object).where(frame["conv_id"].notna(), None)
            for conv, role, text, tokens in zip(ids, frame["role"], frame["text"], frame["tokens"], strict=True):
                if packer is None or packer.conv_id != conv:
                    if packer:
                        out.append(packer.close())
                    packer = _Packer(conv, budget, history)
                out += packer.add(_Turn(role, text, tokens))
            yield _frame(out)
        if packer:
            yield _frame([packer.close()])

    return ordered.mapInPandas(pack, WINDOWS)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=["conv_id", "window", "text", "n_repeated", "loss"])
    return out.astype({"conv_id": "Int64"})


def read_turns(text: str) -> list[tuple[str, str, int, int]]:
    """Role, text and the character range of each turn of a formatted window."""
    out, at = [], 0
    while at < len(text):
        body = text.index("\n", at) + 1
        end = text.index(END, body)
        out.append((_role(text[at + len(START) : body - 1]), unescape(text[body:end]), body, end))
        at = end + len(END)
    return out


DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long"
)


def digest_chats(windows: DataFrame) -> DataFrame:
    """Read formatted windows back and sum up each conversation, to compare it with its source.

    turns_sha256 covers role, newline, text, newline of every turn that isn't repeated;
    loss_sha256 covers the unescaped text under the loss mask.
    """
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: list | None = None

        def row() -> tuple:
            conv, turns, told, chars, loss, size, n = current
            return conv, turns, told.hexdigest(), chars, loss.hexdigest(), size, n

        for frame in frames:
            out = []
            ids = frame["conv_id"].astype(object).where(frame["conv_id"].notna(), None)
            for conv, text, repeated, spans in zip(ids, frame["text"], frame["n_repeated"], frame["loss"], strict=True):
                if current is None or current[0] != conv:
                    if current:
                        out.append(row())
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                for role, said, _, _ in read_turns(text)[repeated:]:
                    current[1] += 1
                    current[2].update(f"{role}\n{said}\n".encode())
                for span in spans:
                    target = unescape(text[span["start"] : span["end"]])
                    current[3] += len(target)
                    current[4].update(target.encode())
                current[5] += len(text)
                current[6] += 1
            yield _digests(out)
        if current:
            yield _digests([row()])

    return ordered.mapInPandas(read, DIGESTS)


def _digests(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=[c.split()[0] for c in DIGESTS.split(", ")])
    return out.astype({"conv_id": "Int64"})
