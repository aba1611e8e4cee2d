"""Conversations formatted for training, with the turns that they share stored once.

Conversations that begin with the same turns form a prefix tree. A tree is laid out depth-first in one
token sequence. Each turn keeps the position ids it would have in its own conversation, and the
intervals of the sequence that hold its ancestors: a token may attend to those and to the earlier tokens
of its own turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.llm.byte_bpe import ByteBpe

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"
#: Beginnings of the control strings of this template and of other common ones, after their first
#: character and any backslashes.
CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\]|</?SYS>>)")
ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\]|</?SYS>>)")

INTERVAL = pa.struct([("start", pa.int32()), ("end", pa.int32())])
TURN = pa.struct([("start", pa.int32()), ("text_start", pa.int32()), ("text_end", pa.int32()), ("end", pa.int32()),
                  ("trained", pa.bool_()), ("ancestors", pa.list_(INTERVAL))])
CONVERSATION = pa.struct([("conv_id", pa.int64()), ("turns", pa.list_(pa.int32()))])
SEQUENCE = pa.schema([("tokens", pa.list_(pa.int32())), ("positions", pa.list_(pa.int32())),
                      ("turns", pa.list_(TURN)), ("conversations", pa.list_(CONVERSATION))])
SEQUENCE_DDL = ("tokens array<int>, positions array<int>, turns array<struct<start:int,text_start:int,text_end:int,"
                "end:int,trained:boolean,ancestors:array<struct<start:int,end:int>>>>, "
                "conversations array<struct<conv_id:bigint,turns:array<int>>>")


def escape(text: str) -> str:
    """Put one more backslash inside every control string, so that none is left in the text."""
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


class _Tree:
    """One token sequence under construction; ``path`` holds the turns of the latest conversation."""

    def __init__(self, bpe: ByteBpe):
        self.bpe = bpe
        self.tokens: list[np.ndarray] = []
        self.positions: list[np.ndarray] = []
        self.size = 0
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[str, str]] = []
        self.path_turns: list[int] = []
        self.depth: list[int] = [0]

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and turns[shared] == self.path[shared]:
            shared += 1
        del self.path_turns[shared:], self.depth[shared + 1:]
        for role, text in turns[shared:]:
            self._append(role, text)
        self.path = turns
        self.conversations.append({"conv_id": conv_id, "turns": list(self.path_turns)})

    def _append(self, role: str, text: str) -> None:
        parts = [np.frombuffer(self.bpe.encode(p), np.uint32).astype(np.int32)
                 for p in (f"{TURN_START}{escape(role)}\n", escape(text), TURN_END)]
        ancestors: list[dict] = []
        if self.path_turns:
            parent = self.turns[self.path_turns[-1]]
            ancestors = [dict(x) for x in parent["ancestors"]]
            if ancestors and ancestors[-1]["end"] == parent["start"]:
                ancestors[-1]["end"] = parent["end"]
            else:
                ancestors.append({"start": parent["start"], "end": parent["end"]})
        start, text_start = self.size, self.size + len(parts[0])
        text_end = text_start + len(parts[1])
        self.size = text_end + len(parts[2])
        self.turns.append({"start": start, "text_start": text_start, "text_end": text_end, "end": self.size,
                           "trained": role == TRAINED_ROLE, "ancestors": ancestors})
        self.path_turns.append(len(self.turns) - 1)
        self.tokens += parts
        self.positions.append(np.arange(self.depth[-1], self.depth[-1] + self.size - start, dtype=np.int32))
        self.depth.append(self.depth[-1] + self.size - start)

    def row(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([np.concatenate(self.tokens)], SEQUENCE.field("tokens").type),
            pa.array([np.concatenate(self.positions)], SEQUENCE.field("positions").type),
            pa.array([self.turns], SEQUENCE.field("turns").type),
            pa.array([self.conversations], SEQUENCE.field("conversations").type)], schema=SEQUENCE)


def conversation_trees(turns: DataFrame, definition: str, max_tokens: int = 65_536) -> DataFrame:
    """Format conversations and merge those that share their first turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. One row per tree: ``tokens``,
    ``positions``, ``turns`` (token ranges, whether the text is trained on, ancestor intervals) and
    ``conversations`` (each one's turns in order). Turns are ordered by ``turn``, then role and text;
    repeated rows are turns of their own; missing roles and texts are empty; the rows without
    ``conv_id`` are one conversation.

    Conversations are range-sorted by their turns, so a first turn that very many share spreads over
    tasks. A tree that reaches ``max_tokens`` or the end of its range goes on in a further sequence,
    which repeats only the path it needs, since a token cannot attend to another sequence.
    """
    shared = turns.sparkSession.sparkContext.broadcast(definition)
    whole = (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
        .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t.role, t.text))))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, tree = ByteBpe(shared.value), None
        for batch in batches:
            for conv_id, rows in zip(batch.column("conv_id"), batch.column("turns"), strict=True):
                conversation = [(t["role"], t["text"]) for t in rows.as_py()]
                if tree and (tree.path[0] != conversation[0] or tree.size >= max_tokens
                             or len(tree.conversations) >= max_tokens):
                    yield tree.row()
                    tree = None
                tree = tree or _Tree(bpe)
                tree.add(conv_id.as_py(), conversation)
        if tree:
            yield tree.row()

    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (whole.repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id")
            .select("conv_id", "turns").mapInArrow(merge, SEQUENCE_DDL))


def read_back(trees: DataFrame, definition: str) -> DataFrame:
    """One row per conversation, read from the token sequences alone.

    ``turns_sha256`` covers role, newline, text, newline of each turn; ``loss_chars`` and
    ``loss_sha256`` cover the texts that are trained on; ``formatted_chars`` is the length of the
    conversation as formatted.
    """
    shared = trees.sparkSession.sparkContext.broadcast(definition)
    kind = pa.list_(pa.struct([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                               ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                               ("formatted_chars", pa.int64())]))

    @F.arrow_udf("array<struct<conv_id:bigint,n_turns:bigint,turns_sha256:string,loss_chars:bigint,"
                 "loss_sha256:string,formatted_chars:bigint>>")
    def read(tokens: pa.Array, turns: pa.Array, conversations: pa.Array) -> pa.Array:
        bpe, out = ByteBpe(shared.value), []
        for ids, marks, members in zip(tokens, turns, conversations, strict=True):
            ids = ids.values.to_numpy(zero_copy_only=False)
            texts = []
            for t in marks.as_py():
                head, text, tail = (bpe.decode(ids[a:b].tolist()) for a, b in (
                    (t["start"], t["text_start"]), (t["text_start"], t["text_end"]), (t["text_end"], t["end"])))
                texts.append((unescape(head.removeprefix(TURN_START)[:-1]), unescape(text), t["trained"],
                              len(head) + len(text) + len(tail)))
            rows = []
            for member in members.as_py():
                said = [texts[i] for i in member["turns"]]
                loss = "".join(text for _, text, trained, _ in said if trained)
                rows.append({
                    "conv_id": member["conv_id"], "n_turns": len(said),
                    "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t, _, _ in said).encode()).hexdigest(),
                    "loss_chars": len(loss), "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
                    "formatted_chars": sum(n for *_, n in said)})
            out.append(rows)
        return pa.array(out, kind)

    return trees.select(F.explode(read("tokens", "turns", "conversations")).alias("c")).select("c.*")
