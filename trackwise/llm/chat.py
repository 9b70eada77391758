"""Conversations as token trees in which shared beginnings come once.

Conversations that start with the same turns share these turns' tokens.  A tree
is written depth first, with two numbers for each token: its position in its own
conversation, and the place up to which later tokens may attend to it.  Token j
attends to token i exactly if ``i <= j < visible_until[i]``, so each branch sees its
ancestors and no other branch.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwise.llm.byte_pairs import encoder

# Strings that mark a turn: before its role, between role and text, after the text.
MARKS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
# A mark inside a text, perhaps escaped already.
_INSIDE = re.compile(r"<(\\*)(\|im_(?:start|sep|end)\|>)")
_ESCAPED = re.compile(r"<\\(\\*)(\|im_(?:start|sep|end)\|>)")
TREE_TOKENS = 1 << 15
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """``text`` with a backslash more in each mark that it holds."""
    return _INSIDE.sub(r"<\\\1\2", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"<\1\2", text)


@dataclass
class Tree:
    """Tokens in depth-first order, and the conversations that end in it."""

    ids: list[int] = field(default_factory=list)
    positions: list[int] = field(default_factory=list)
    visible_until: list[int] = field(default_factory=list)
    learned: list[bool] = field(default_factory=list)
    conversations: list[dict] = field(default_factory=list)


def build_trees(conversations, vocabulary: str, tree_tokens: int = TREE_TOKENS):
    """Trees of conversations that come in the order of their turns.

    ``conversations`` gives pairs of an id and a list of ``(role, text)``.  A tree is
    closed once it has ``tree_tokens`` tokens, so that it fits in memory and in a
    training batch; the next one repeats the turns that it shares.  A tree of which
    over half would be repeated goes on, so however long a shared beginning is, all
    trees together are at most twice as long as one.
    """
    coder = encoder(vocabulary)
    start, middle, end = range(coder.size, coder.size + len(MARKS))
    tree, path = Tree(), []  # path: turn, its first token, position after it

    def leave(depth: int) -> None:
        """Close the branch below ``depth``: what it holds is visible up to here."""
        if depth < len(path):
            first = path[depth][1]
            tree.visible_until[first:] = [until or len(tree.ids) for until in tree.visible_until[first:]]
            del path[depth:]

    for conv_id, turns in conversations:
        shared = 0
        while shared < min(len(path), len(turns)) and path[shared][0] == turns[shared]:
            shared += 1
        repeated = path[shared - 1][2] if shared else 0
        if len(tree.ids) >= max(tree_tokens, 2 * repeated):
            leave(0)
            yield tree
            tree, shared = Tree(), 0
        leave(shared)
        for role, text in turns[shared:]:
            first, position = len(tree.ids), path[-1][2] if path else 0
            said = coder.encode_plain(escape(text))
            ids = [start, *coder.encode_plain(escape(role)), middle, *said, end]
            tree.ids += ids
            tree.positions += range(position, position + len(ids))
            tree.visible_until += [0] * len(ids)
            tree.learned += [False] * (len(ids) - len(said) - 1) + [role == LEARNED_ROLE] * len(said) + [False]
            path.append(((role, text), first, position + len(ids)))
        tree.conversations.append({"conv_id": conv_id, "last": path[-1][1] if path else -1, "tokens": path[-1][2] if path else 0})
    leave(0)
    if tree.conversations:
        yield tree


SCHEMA = (
    "ids array<int>, positions array<int>, visible_until array<int>, learned array<boolean>, "
    "conversations array<struct<conv_id: long, last: int, tokens: int>>"
)
_ARROW = pa.schema(
    [(name, pa.list_(pa.int32())) for name in ("ids", "positions", "visible_until")]
    + [
        ("learned", pa.list_(pa.bool_())),
        ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("last", pa.int32()), ("tokens", pa.int32())]))),
    ]
)


_DIGEST = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string())]
    + [("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


def format_conversations(conversations: DataFrame, vocabulary: str, tree_tokens: int = TREE_TOKENS) -> DataFrame:
    """Token trees of all conversations, one row each.

    ``conversations`` has a row for each turn: ``conv_id, turn, role, text``.  Turns
    are taken in the order of ``turn``, then role and text; repeated rows are turns
    of their own.  A null role or text counts as empty.  Conversations are sorted by
    the hashes of their beginnings, so those that share turns are next to each
    other, and a popular first turn can fill many tasks.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    beginnings = F.aggregate(
        "turns",
        F.array().cast("array<long>"),
        lambda before, t: F.concat(before, F.array(F.xxhash64(F.coalesce(F.try_element_at(before, F.lit(-1)), F.lit(0)), t["role"], t["text"]))),
    )
    ordered = whole.withColumn("path", beginnings).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")

    def build(batches):
        rows = (
            (conv_id.as_py(), [(t["role"], t["text"]) for t in turns.as_py()])
            for batch in batches
            for conv_id, turns in zip(batch["conv_id"], batch["turns"])
        )
        for tree in build_trees(rows, vocabulary, tree_tokens):
            yield pa.RecordBatch.from_pylist([vars(tree)], _ARROW)

    return ordered.select("conv_id", "turns").mapInArrow(build, SCHEMA)


def read_tree(tree: dict, vocabulary: str):
    """Id, formatted text, turns and learned text of each conversation of a row of ``format_conversations``.

    A conversation is what its last token attends to.
    """
    coder = encoder(vocabulary)
    ids, positions, until = (np.asarray(tree[name]) for name in ("ids", "positions", "visible_until"))
    learned = np.asarray(tree["learned"], bool)
    for conversation in tree["conversations"]:
        last, formatted, turns, said = conversation["last"], [], [], []
        stop = last + conversation["tokens"] - int(positions[last]) if last >= 0 else 0
        seen = np.flatnonzero(until[:stop] >= stop)
        marks = np.flatnonzero(ids[seen] >= coder.size)
        for before, at in zip([-1, *marks.tolist()], marks.tolist()):
            part, mark = seen[before + 1 : at], int(ids[seen[at]]) - coder.size
            text = coder.decode(ids[part].tolist())
            formatted += [text, MARKS[mark]]
            if mark == 1:
                role = unescape(text)
            elif mark == 2:
                turns.append((role, unescape(text)))
                said.append(unescape(coder.decode(ids[part[learned[part]]].tolist())))
        yield conversation["conv_id"], "".join(formatted), turns, "".join(said)


def conversation_digests(trees: DataFrame, vocabulary: str) -> DataFrame:
    """What token trees say of each conversation, to compare it with its source.

    ``turns_sha256`` is taken of each turn's role and text, a line break after each;
    ``loss_chars`` and ``loss_sha256`` of the text that is learned from.
    """

    def digest(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                rows = [
                    {
                        "conv_id": conv_id,
                        "n_turns": len(turns),
                        "turns_sha256": sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest(),
                        "loss_chars": len(learned),
                        "loss_sha256": sha256(learned.encode()).hexdigest(),
                        "formatted_chars": len(formatted),
                    }
                    for conv_id, formatted, turns, learned in read_tree(batch.slice(k, 1).to_pylist()[0], vocabulary)
                ]
                yield pa.RecordBatch.from_pylist(rows, _DIGEST)

    return trees.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
