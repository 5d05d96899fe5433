"""Conversations as training sequences that hold shared turns only once.

Conversations that begin with the same turns form a prefix tree. Sorted by the
hashes of their turns they arrive in depth-first order, so each task builds the
tree as it reads: a turn that the last conversation had too is not written again.
A tree is cut where its sequence is full; the next one repeats the turns it needs.
Each token carries its position within its own conversation, and each turn the
intervals of the sequence that its tokens may attend to: its ancestors.

The template marks turns with control strings. Where a text contains one, or what
looks like an escaped one, a backslash behind its first character tells them apart.

Defined cases: a null text or role is empty; turns are ordered by number, null
first, then by role and text, and repeated ones stay; a conversation longer than
a sequence gets one of its own; an empty table gives no sequences.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewire.operators.ordering import chunk_count

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Strings that common chat templates and tokenizers give a meaning.
CONTROLS = (OPEN, CLOSE, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_RESTS = "|".join(re.escape(c[1:]) for c in CONTROLS)
_PLAIN = re.compile(rf"([<\[])(\\*)({_RESTS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_RESTS})")
#: How byte-level BPE vocabularies of about 50,000 entries split text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SEQUENCE = ("tokens array<int>, positions array<int>, loss array<boolean>, "
            "turns array<struct<start:int,end:int,parent:int,attends:array<struct<start:int,end:int>>>>, "
            "conversations array<struct<conv_id:long,last_turn:int>>")
DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def turn_parts(role: str, text: str) -> tuple[str, str, str]:
    """A formatted turn: its heading, its text and its end."""
    heading = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    return f"{OPEN}{heading}\n", escape(text), f"{CLOSE}\n"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted conversation."""
    turns = []
    for part in formatted.split(f"{CLOSE}\n")[:-1]:
        role, _, text = part.removeprefix(OPEN).partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(text)))
    return turns


@lru_cache(maxsize=2)
def _tokenizer(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    first = max(merges.values()) + 1
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={OPEN: first, CLOSE: first + 1})


class _Sequence:
    """One sequence: the part of the prefix tree that is being written."""

    def __init__(self) -> None:
        self.tokens, self.positions, self.loss, self.turns, self.conversations = [], [], [], [], []
        self.path: list[tuple[tuple[str, str], int]] = []  # the last conversation's turns and their numbers

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """How many of the first turns the last conversation had too."""
        n = 0
        while n < min(len(turns), len(self.path)) and self.path[n][0] == turns[n]:
            n += 1
        return n

    def add(self, conv_id: int | None, turns: list[tuple[str, str]], encoded: list[tuple[list[int], int, int]]) -> None:
        """``encoded``: for each turn not shared its tokens, and where its loss begins and ends."""
        del self.path[len(turns) - len(encoded):]
        for turn, (tokens, loss_from, loss_to) in zip(turns[len(self.path):], encoded):
            parent = self.path[-1][1] if self.path else -1
            start, position, attends = len(self.tokens), 0, []
            if self.path:
                above = self.turns[parent]
                position = self.positions[above["end"] - 1] + 1
                attends = [dict(i) for i in above["attends"]]
                if attends and attends[-1]["end"] == above["start"]:
                    attends[-1]["end"] = above["end"]
                else:
                    attends.append({"start": above["start"], "end": above["end"]})
            self.tokens += tokens
            self.positions += range(position, position + len(tokens))
            self.loss += [loss_from <= i < loss_to for i in range(len(tokens))]
            self.path.append((turn, len(self.turns)))
            self.turns.append({"start": start, "end": len(self.tokens), "parent": parent, "attends": attends})
        self.conversations.append({"conv_id": conv_id, "last_turn": self.path[-1][1]})

    def row(self) -> dict:
        return {k: getattr(self, k) for k in ("tokens", "positions", "loss", "turns", "conversations")}


def _pack(ranks: bytes, length: int, members: int, learn: str):
    def encode(turn: tuple[str, str]) -> tuple[list[int], int, int]:
        tokenizer = _tokenizer(ranks)
        heading, text, end = turn_parts(*turn)
        control = {OPEN, CLOSE}
        head, body = tokenizer.encode(heading, allowed_special=control), tokenizer.encode_ordinary(text)
        tokens = head + body + tokenizer.encode(end, allowed_special=control)
        return tokens, len(head), len(head) + len(body) if turn[0] == learn else len(head)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = _Sequence()
        for batch in batches:
            for conv_id, rows in zip(batch["conv_id"].to_pylist(), batch["rows"]):
                turns = [(r["role"], r["text"]) for r in rows.as_py()]
                new = [encode(t) for t in turns[current.shared(turns):]]
                size = len(current.tokens) + sum(len(t[0]) for t in new)
                if current.conversations and (size > length or len(current.conversations) >= members):
                    yield _batch([current.row()], SEQUENCE_TYPE)
                    current, new = _Sequence(), [encode(t) for t in turns]
                current.add(conv_id, turns, new)
        if current.conversations:
            yield _batch([current.row()], SEQUENCE_TYPE)

    return pack


_SPAN = [("start", pa.int32()), ("end", pa.int32())]
SEQUENCE_TYPE = pa.schema([
    ("tokens", pa.list_(pa.int32())), ("positions", pa.list_(pa.int32())), ("loss", pa.list_(pa.bool_())),
    ("turns", pa.list_(pa.struct([*_SPAN, ("parent", pa.int32()), ("attends", pa.list_(pa.struct(_SPAN)))]))),
    ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("last_turn", pa.int32())])))])
DIGEST_TYPE = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                         ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


def _ranks(path: str | None) -> bytes:
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return file.read()


def pack_conversations(turns: DataFrame, vocabulary: str | None = None, length: int = 32_768, members: int = 1000,
                       learn: str = "assistant") -> DataFrame:
    """Training sequences of about ``length`` tokens from rows (conv_id, turn, role, text).

    ``vocabulary`` is a file of BPE ranks that the driver reads and ships with the
    tasks. ``loss`` marks the text of turns by ``learn``. ``members`` bounds the
    conversations that end in one sequence, as many may be equal.
    """
    text = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = (turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(text)).alias("rows"))
             .withColumn("path", F.transform("rows", lambda r: F.xxhash64(r["role"], r["text"]))))
    ordered = (whole.repartitionByRange(chunk_count(turns), "path", "conv_id")
               .sortWithinPartitions("path", "conv_id").select("conv_id", "rows"))
    return ordered.mapInArrow(_pack(_ranks(vocabulary), length, members, learn), SEQUENCE)


def conversation_digests(sequences: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Reads every conversation back from the sequences and returns its digests.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn,
    ``loss_sha256`` and ``loss_chars`` all text under the loss mask, and
    ``formatted_chars`` is the length of the formatted conversation.
    """
    ranks = _ranks(vocabulary)

    def digest(formatted: str, learned: str) -> dict:
        turns = read_turns(formatted)
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        return {"n_turns": len(turns), "turns_sha256": hashlib.sha256(said.encode()).hexdigest(),
                "loss_chars": len(learned), "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
                "formatted_chars": len(formatted)}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _tokenizer(ranks).decode
        for batch in batches:
            for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                parts = []
                for turn in row["turns"]:
                    tokens = row["tokens"][turn["start"]:turn["end"]]
                    learned = [t for t, on in zip(tokens, row["loss"][turn["start"]:turn["end"]]) if on]
                    parts.append((decode(tokens), unescape(decode(learned))))
                out, known = [], {}
                for conversation in row["conversations"]:
                    last = at = conversation["last_turn"]
                    path = []
                    while at >= 0 and last not in known:
                        path.append(parts[at])
                        at = row["turns"][at]["parent"]
                    if last not in known:
                        known[last] = digest(*("".join(p) for p in zip(*reversed(path))))
                    out.append({"conv_id": conversation["conv_id"], **known[last]})
                yield _batch(out, DIGEST_TYPE)

    return sequences.mapInArrow(read, DIGEST)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of all conversations, read back from their packed sequences."""
    return conversation_digests(pack_conversations(turns))
