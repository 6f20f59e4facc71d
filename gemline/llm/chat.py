"""Conversations formatted for training in windows of limited length.

Turns become ``<|turn|>role``, a line feed, the text, ``<|end|>`` and a line feed.  Strings in roles or texts that
could pass for control marks of this or other common templates get a backslash, which reading takes away.

A window holds whole turns.  When the next turn would exceed the token budget, a new window starts with the system turn
and as much recent history as a smaller budget allows.  Running sums of turn tokens decide both.  An answer brings
along at least the turn before it, however long, if the window has room for it.
Repeated turns are context only.  The loss covers each assistant text once, where it is new.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemline.llm.token_shards import RANKS, load_ranks, tokenizer

TARGET_ROLE, SYSTEM_ROLE = "assistant", "system"
_MARK = r"(?:\||/?s>|unk>|pad>|/?INST\]|/?SYS>>|/?think>)"
_PLAIN = re.compile(r"([<\[])(\\*)(?=" + _MARK + ")")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=" + _MARK + ")")
_TURN = re.compile(r"<\|turn\|>(.*?)\n(.*?)<\|end\|>\n", re.S)
WINDOWS = "conv_id long, window long, text string, repeated int, tokens long, loss array<struct<start:long,end:long>>"


def escaped(text: str) -> str:
    """``text`` without control marks; ``unescaped`` gives it back exactly."""
    return _PLAIN.sub(r"\1\2\\", text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _role(role: str) -> str:
    return escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_back(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))


def turns_of(window: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a formatted window, repeated ones included."""
    return [(_role_back(role), unescaped(text)) for role, text in _TURN.findall(window)]


class _Windows:
    """Builds the windows of one conversation, turn by turn."""

    def __init__(self, conv_id: int | None, budget: int, history: int):
        self.conv_id, self.budget, self.history = conv_id, budget, history
        self.number, self.total = 0, 0  # windows so far, running sum of turn tokens
        self.system: tuple | None = None
        self.turns: list[tuple] = []  # (role, formatted head, body, tokens) of the open window
        self.repeated = 0
        self.recent: deque[tuple] = deque()  # (running sum before it, turn)

    def add(self, role: str, head: str, body: str, tokens: int) -> Iterator[tuple]:
        turn = (role, head, body, tokens)
        if len(self.turns) > self.repeated and sum(t[3] for t in self.turns) + tokens > self.budget:
            yield self.close()
            kept = [self.system] if self.system else []
            room = self.budget - tokens - sum(t[3] for t in kept)
            recent = [t for before, t in self.recent if self.total - before <= min(self.history, room) and t is not self.system]
            last = self.turns[-1]
            if not recent and role == TARGET_ROLE and last is not self.system and last[3] <= room:
                recent = [last]
            self.turns, self.repeated = kept + recent, len(kept + recent)
        if not self.total and role == SYSTEM_ROLE:
            self.system = turn
        self.recent.append((self.total, turn))
        self.total += tokens
        while self.recent and self.total - self.recent[0][0] > self.history:
            self.recent.popleft()
        self.turns.append(turn)

    def close(self) -> tuple:
        """The open window as a row of ``WINDOWS``."""
        loss, at, parts = [], 0, []
        for k, (role, head, body, _) in enumerate(self.turns):
            if k >= self.repeated and role == TARGET_ROLE and body:
                loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
            parts += (head, body, "<|end|>\n")
            at += len(head) + len(body) + len("<|end|>\n")
        self.number += 1
        return (self.conv_id, self.number - 1, "".join(parts), self.repeated, sum(t[3] for t in self.turns), loss)


def _as_id(value) -> int | None:
    return None if pd.isna(value) else int(value)


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 512,
                         ranks_path: str | None = None) -> DataFrame:
    """Windows of every conversation: ``conv_id``, ``window``, ``text``, ``repeated`` (leading turns that are
    context only), ``tokens`` and ``loss`` (spans in code points).

    Turns follow ``turn`` (nulls first), then role and text.  A null role or text counts as empty.  A turn that does
    not fit into ``budget`` beside the system turn stays whole, in a window with that turn alone.  Repeated rows are
    turns of their own.  Rows come sorted by conversation and window in their partition, and a long conversation
    streams through its task.
    """
    shared = turns.sparkSession.sparkContext.broadcast(
        load_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)))
    names = [c.split()[0] for c in WINDOWS.split(", ")]

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = tokenizer(shared.value).encode_ordinary
        open_: _Windows | None = None
        for batch in batches:
            rows = []
            for conv, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                conv = _as_id(conv)
                if open_ is None or open_.conv_id != conv:
                    rows += [open_.close()] if open_ else []
                    open_ = _Windows(conv, budget, history)
                head, body = f"<|turn|>{_role(role or '')}\n", escaped(text or "")
                rows += open_.add(role or "", head, body, len(encode(head + body)) + 2)
            yield pd.DataFrame(rows, columns=names)
        if open_:
            yield pd.DataFrame([open_.close()], columns=names)

    order = ["conv_id", "turn", "role", "text"]
    own = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    return own.repartition("conv_id").sortWithinPartitions(*order).mapInPandas(build, WINDOWS)


def read_back(windows: DataFrame) -> DataFrame:
    """What a trainer sees in the windows of ``format_conversations``, one row for each conversation.

    ``n_turns`` and ``turns_sha256`` cover all turns once, ``loss_chars`` and ``loss_sha256`` the
    text under the loss mask, ``formatted_chars`` all windows.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, state = None, None

        def row() -> tuple:
            return conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

        for batch in batches:
            rows = []
            for at, text, repeated, loss in zip(batch["conv_id"], batch["text"], batch["repeated"], batch["loss"]):
                if state is None or _as_id(at) != conv:
                    rows += [row()] if state else []
                    conv, state = _as_id(at), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in turns_of(text)[repeated:]:
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                for span in loss:
                    said = unescaped(text[span["start"]:span["end"]])
                    state[2] += len(said)
                    state[3].update(said.encode())
                state[4] += len(text)
            yield pd.DataFrame(rows, columns=names)
        if state:
            yield pd.DataFrame([row()], columns=names)

    return windows.mapInPandas(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
