"""Chat conversations as packed prefix trees.

Conversations that begin with the same turns share them: a tree emits every
turn once, depth first. Each segment (one turn) carries the position its
first symbol has in its own conversation and the intervals of its ancestors,
which are all it may attend to besides itself. Only the texts of assistant
turns are under the loss mask.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
TREE_SCHEMA = """text string, token_ids array<int>,
    segments array<struct<parent: int, start: bigint, stop: bigint, position: bigint,
        loss_start: bigint, loss_stop: bigint, attends: array<struct<start: bigint, stop: bigint>>>>,
    conversations array<struct<conv_id: bigint, segment: int>>"""


def escaped(text: str) -> str:
    """``text`` such that it holds no control string; ``unescaped`` undoes it."""
    return text.replace("<|", "<||")


def unescaped(text: str) -> str:
    return text.replace("<||", "<|")


def turn_parts(role: str, text: str) -> tuple[str, str, str]:
    """What stands before a turn's text, the text, and what stands after it."""
    return START + escaped(role).replace("\n", "<|n") + "\n", escaped(text), END + "\n"


def read_turns(formatted: str) -> list[dict[str, str]]:
    """The turns of one formatted conversation, as they were before."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, text = part[:-len(END) - 1].split("\n", 1)
        turns.append({"role": unescaped(role.replace("<|n", "\n")), "text": unescaped(text)})
    return turns


class _Tree:
    """A tree under construction: conversations come in depth-first order."""

    def __init__(self, encode: Callable[[str], Sequence[int]] | None):
        self.encode, self.size = encode, 0
        self.symbols, self.segments, self.conversations = [], [], []
        self.path, self.turns = [], []

    def shared(self, turns: list[tuple[str, str]]) -> int:
        n = 0
        while n < min(len(turns), len(self.turns)) and turns[n] == self.turns[n]:
            n += 1
        return n

    def is_full(self, turns: list[tuple[str, str]], max_symbols: int) -> bool:
        """Whether so much stands beside the beginning shared with ``turns``
        that a new tree may repeat that beginning."""
        n = self.shared(turns)
        last = self.segments[self.path[n - 1]] if n else None
        repeated = last["position"] + last["stop"] - last["start"] if last else 0
        return self.size - repeated >= max(max_symbols, repeated)

    def add(self, conv_id: int, turns: list[tuple[str, str]]) -> None:
        n = self.shared(turns)
        del self.path[n:], self.turns[n:]
        for role, text in turns[n:]:
            parent = self.path[-1] if self.path else -1
            attends, position = [], 0
            if parent >= 0:
                above = self.segments[parent]
                attends = [dict(x) for x in above["attends"]]
                position = above["position"] + above["stop"] - above["start"]
                if attends and attends[-1]["stop"] == above["start"]:
                    attends[-1]["stop"] = above["stop"]
                else:
                    attends.append({"start": above["start"], "stop": above["stop"]})
            parts = [self.encode(x) if self.encode else x for x in turn_parts(role, text)]
            before, body, after = map(len, parts)
            learned = body if role == LEARNED_ROLE else 0
            self.path.append(len(self.segments))
            self.turns.append((role, text))
            self.segments.append({
                "parent": parent, "start": self.size, "stop": self.size + before + body + after,
                "position": position, "loss_start": self.size + before,
                "loss_stop": self.size + before + learned, "attends": attends})
            self.symbols.extend(parts)
            self.size += before + body + after
        self.conversations.append({"conv_id": conv_id, "segment": self.path[-1]})

    def row(self) -> dict:
        ids = [int(x) for part in self.symbols for x in part] if self.encode else None
        return {"text": None if self.encode else "".join(self.symbols), "token_ids": ids,
                "segments": self.segments, "conversations": self.conversations}


def _grow(frames: Iterable[pd.DataFrame], encode, max_symbols: int, max_conversations: int) -> Iterator[pd.DataFrame]:
    tree, rows, size = None, [], 0
    for frame in frames:
        for conv_id, turns in zip(frame["conv_id"], frame["turns"]):
            turns = [(t["role"], t["text"]) for t in turns]
            full = tree and (tree.is_full(turns, max_symbols) or len(tree.conversations) >= max_conversations)
            if tree and (full or not tree.shared(turns)):
                rows.append(tree.row())
                size += tree.size
                tree = None
            tree = tree or _Tree(encode)
            tree.add(int(conv_id), turns)
            if size >= 16 * max_symbols or len(rows) >= 1000:
                yield pd.DataFrame(rows)
                rows, size = [], 0
    if tree:
        yield pd.DataFrame([*rows, tree.row()])


def chat_trees(turns: DataFrame, encode: Callable[[str], Sequence[int]] | None = None,
               max_symbols: int = 65_536, max_conversations: int = 4_096) -> DataFrame:
    """Trees of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    One row per tree: its ``text`` (or, with ``encode``, its ``token_ids``), its
    ``segments`` and the last segment of each of its ``conversations``.
    Offsets count code points, or tokens with ``encode``. A tree ends when it
    holds ``max_conversations``, or ``max_symbols`` beside what the next
    conversation shares with it, and at least as many as that; the next tree
    repeats the turns they share; no conversation is cut. A null role or text
    is empty. Rows with the same turn number are all turns, ordered by role
    and text; those without a number come first, rows without ``conv_id`` are
    left out. A conversation has to fit a task's memory.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    whole = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", text("role").alias("role"), text("text").alias("text")))
                     ).alias("turns"))
    ordered = whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    return ordered.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").select(
        "conv_id", "turns").mapInPandas(
            lambda frames: _grow(frames, encode, max_symbols, max_conversations), TREE_SCHEMA)


def conversations_in(trees: DataFrame) -> DataFrame:
    """Conversations read back from trees of text: ``conv_id``, ``formatted``,
    ``turns`` (role and text) and ``learned``, the texts under the loss mask."""

    def read(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for text, segments, members in zip(frame["text"], frame["segments"], frame["conversations"]):
                rows = []
                for member in members:
                    last = segments[member["segment"]]
                    spans = [*last["attends"], last]
                    formatted = "".join(text[s["start"]:s["stop"]] for s in spans)
                    learned, at = [], member["segment"]
                    while at >= 0:
                        learned.append(text[segments[at]["loss_start"]:segments[at]["loss_stop"]])
                        at = segments[at]["parent"]
                    rows.append((member["conv_id"], formatted, read_turns(formatted),
                                 [unescaped(x) for x in reversed(learned)]))
                    if len(rows) >= 256:
                        yield pd.DataFrame(rows, columns=["conv_id", "formatted", "turns", "learned"])
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=["conv_id", "formatted", "turns", "learned"])

    return trees.mapInPandas(
        read, "conv_id bigint, formatted string, turns array<struct<role: string, text: string>>, learned array<string>")


def conversation_digests(trees: DataFrame) -> DataFrame:
    """Lengths and SHA-256 digests of every conversation as the trees hold it."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return conversations_in(trees).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
