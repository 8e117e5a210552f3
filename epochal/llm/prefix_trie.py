"""The tree of all openings that conversations share, with what each shared opening saves.

A node is a distinct sequence of first turns. Each conversation becomes a path of 16 bytes a turn, and
paths are dealt out to tasks by ranges of their order, so that a node's conversations stand
together. A task reads them in blocks: a matrix of turn ids, padded with zeros and put in order, where
the first column that differs from the row above marks the nodes that start in a row. Nodes that
lie inside a block are finished there. Those on the path of its first or last row may go on in
its neighbours; only they are put together along the ranges, first within a task, then across tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochal.llm.shared import lookup
from epochal.session import Scratch

# A turn's id: 12 bytes of a hash of its role and text, then the text's length in bytes.
ID_BYTES = 16
# Ids of one block's matrix, which bounds a task's memory, however long a conversation is.
CELLS = 1 << 18
# Nodes of the paths a task holds are numbered from its partition's number times this.
NUMBERS = 1 << 32

NODE = "conv_id long, depth int, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, parent long, parent_number long"
FOUND = NODE + ", numbers array<long>, turn binary, ends binary"
FOUND_TYPE = pa.schema(
    [
        ("conv_id", pa.int64()), ("depth", pa.int32()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
        ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("parent", pa.int64()), ("parent_number", pa.int64()),
        ("numbers", pa.list_(pa.int64())), ("turn", pa.binary()), ("ends", pa.binary()),
    ]
)
NO_ENDS = hashlib.sha256().hexdigest()


@dataclass
class Node:
    """A node whose conversations are still coming in; sums are over its finished descendants."""

    depth: int
    turn: bytes
    numbers: list[int]
    conv_id: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: list[bytes] = field(default_factory=list)
    at_edge: bool = False


class OpenPath:
    """The nodes that the next rows may still belong to, from the root down."""

    def __init__(self) -> None:
        self.nodes: list[Node] = []
        self.done: list[dict] = []
        self.unfinished: list[Node] = []

    def add(self, part: Node) -> Node:
        """Takes the part of a node that lies in the next rows; parents come before their children."""
        if len(self.nodes) > part.depth and self.nodes[part.depth].turn == part.turn:
            node = self.nodes[part.depth]
            node.numbers += part.numbers
            node.conv_id = min(node.conv_id, part.conv_id)
            for name in ("n_convs", "n_children", "n_leaves", "saved"):
                setattr(node, name, getattr(node, name) + getattr(part, name))
            node.ends += part.ends
            return node
        self.close(part.depth)
        self.nodes.append(part)
        return part

    def close(self, depth: int) -> None:
        """Finishes the open nodes of at least this depth. Those at the edge of a task's range are kept apart."""
        while len(self.nodes) > depth:
            node = self.nodes.pop()
            if node.at_edge:
                self.unfinished.append(node)
                continue
            node.n_leaves += node.n_children == 0
            node.saved += (node.n_convs - 1) * int.from_bytes(node.turn[-4:])
            parent = self.nodes[-1] if self.nodes else None
            if parent:
                parent.n_children += 1
                parent.n_leaves += node.n_leaves
                parent.saved += node.saved
            self.done.append(_row(node, hashlib.sha256(b",".join(node.ends)).hexdigest(), parent and parent.numbers[0]))


def _row(node: Node, sha: str | None, parent: int | None) -> dict:
    return {
        "conv_id": node.conv_id, "depth": node.depth, "n_convs": node.n_convs, "n_children": node.n_children, "n_leaves": node.n_leaves,
        "saved_tokens": node.saved, "ends_sha256": sha, "parent": None, "parent_number": parent, "numbers": node.numbers,
        "turn": node.turn if sha is None else None, "ends": b",".join(node.ends) if sha is None else None,
    }


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Successive rows whose padded matrix has at most `CELLS` ids, or a single row."""
    for batch in batches:
        paths, ids = batch["path"].to_pylist(), batch["conv_id"].to_numpy()
        start = longest = 0
        for i, path in enumerate(paths):
            longest = max(longest, len(path) // ID_BYTES)
            if i > start and (i + 1 - start) * longest > CELLS:
                yield paths[start:i], ids[start:i]
                start, longest = i, len(path) // ID_BYTES
        if paths:
            yield paths[start:], ids[start:]


def _trie_of_block(paths: list[bytes], conv_ids: np.ndarray, open_path: OpenPath, number: Iterator[int], is_first: bool) -> Iterator[pa.RecordBatch]:
    """Adds the nodes on the block's first and last path to `open_path`, and yields all others.

    The path of the first row of a task's first block may have begun in the range before."""
    lengths = np.array([len(p) // ID_BYTES for p in paths])
    n, deepest = len(paths), int(lengths.max())
    turns = np.frombuffer(b"".join([p.ljust(deepest * ID_BYTES, b"\0") for p in paths]), ">u8").astype(np.uint64).reshape(n, deepest, 2)
    order = np.lexsort((conv_ids, *turns.reshape(n, 2 * deepest).T[::-1]))
    turns, lengths, conv_ids = turns[order], lengths[order], conv_ids[order]
    starts = np.ones((n, deepest + 1), bool)
    starts[1:, 0] = False
    np.logical_or.accumulate((turns[1:] != turns[:-1]).any(axis=2), axis=1, out=starts[1:, 1:])

    levels, edges = [], []
    child, leaves, saved = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
    for depth in range(deepest, -1, -1):
        at = np.flatnonzero(starts[:, depth])
        ended = lengths == depth
        node = lengths[at] >= depth
        edge = np.zeros(len(at), bool)
        edge[[0, -1]] = True
        inside = node & ~edge
        size = np.diff(np.append(at, n))
        n_children = np.add.reduceat(child, at)
        text_bytes = (turns[at, depth - 1, 1] & np.uint64(0xFFFFFFFF)).astype(np.int64) if depth else np.zeros(1, np.int64)
        leaves[at[inside & (n_children == 0)]] += 1
        saved[at[inside]] += ((size - 1) * text_bytes)[inside]
        level = {
            "at": at, "conv_id": np.minimum.reduceat(conv_ids, at), "n_convs": size, "n_children": n_children,
            "n_leaves": np.add.reduceat(leaves, at), "saved": np.add.reduceat(saved, at), "ends": np.add.reduceat(ended.astype(np.int64), at),
        }
        levels.append((depth, inside, level))
        # what lies below a node of an edge reaches the nodes above it when that node is finished
        passed = np.repeat(inside, size)
        leaves, saved = leaves * passed, saved * passed
        edges += [(i, depth) for i in {0, len(at) - 1} if node[i]]
        child = np.zeros(n, np.int64)
        child[at[inside]] = 1
    levels.reverse()

    def ends(level: dict, i: int) -> bytes:
        first = level["at"][i]
        return ",".join(map(str, conv_ids[first : first + level["ends"][i]].tolist())).encode()

    numbers: dict[tuple[int, int], int] = {}
    for i, depth in sorted(edges, key=lambda e: (e[0] > 0, e[1])):
        level = levels[depth][2]
        turn = turns[level["at"][i], depth - 1].astype(">u8").tobytes() if depth else bytes(ID_BYTES)
        sums = {k: int(level[k][i]) for k in ("conv_id", "n_convs", "n_children", "n_leaves", "saved")}
        part = Node(depth, turn, [next(number)], ends=[ends(level, i)] if level["ends"][i] else [], at_edge=is_first and i == 0, **sums)
        numbers[depth, i] = open_path.add(part).numbers[0]

    for depth, inside, level in levels[1:]:
        chosen = np.flatnonzero(inside)
        if not len(chosen):
            continue
        above = levels[depth - 1][2]
        parent = np.searchsorted(above["at"], level["at"][chosen], "right") - 1
        opened = {i: k for (d, i), k in numbers.items() if d == depth - 1}
        known = ~np.isin(parent, list(opened))
        yield pa.record_batch(
            {
                "conv_id": level["conv_id"][chosen], "depth": np.full(len(chosen), depth, np.int32), "n_convs": level["n_convs"][chosen],
                "n_children": level["n_children"][chosen], "n_leaves": level["n_leaves"][chosen], "saved_tokens": level["saved"][chosen],
                "ends_sha256": pa.array([hashlib.sha256(ends(level, i)).hexdigest() if level["ends"][i] else NO_ENDS for i in chosen.tolist()]),
                "parent": pa.array(above["conv_id"][parent], mask=~known),
                "parent_number": pa.array([opened.get(p) for p in parent.tolist()], pa.int64()),
                "numbers": pa.nulls(len(chosen), pa.list_(pa.int64())), "turn": pa.nulls(len(chosen), pa.binary()), "ends": pa.nulls(len(chosen), pa.binary()),
            }
        )


def _nodes_of_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one task's range. Those on its first or last path are unfinished: they have `turn`."""
    first = TaskContext.get().partitionId() * NUMBERS
    number = iter(range(first, first + NUMBERS))
    path = OpenPath()
    for i, (paths, conv_ids) in enumerate(_blocks(batches)):
        yield from _trie_of_block(paths, conv_ids, path, number, i == 0)
        yield pa.RecordBatch.from_pylist(path.done, FOUND_TYPE)
        path.done.clear()
    for node in path.nodes:
        node.at_edge = True
    path.close(0)
    yield pa.RecordBatch.from_pylist([_row(node, None, None) for node in path.unfinished], FOUND_TYPE)


def _join_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts together the unfinished nodes of all ranges, which come in the order of the ranges."""
    path = OpenPath()
    for batch in batches:
        for r in batch.to_pylist():
            sums = {k: r[k] for k in ("conv_id", "n_convs", "n_children", "n_leaves")}
            path.add(Node(r["depth"], r["turn"], r["numbers"], saved=r["saved_tokens"], ends=[r["ends"]] if r["ends"] else [], **sums))
        yield pa.RecordBatch.from_pylist(path.done, FOUND_TYPE)
        path.done.clear()
    path.close(0)
    yield pa.RecordBatch.from_pylist(path.done, FOUND_TYPE)


def conversation_trie(conversations: DataFrame, id: str = "conv_id") -> DataFrame:
    """One row per distinct opening of the conversations (their id and `turns`, as `gather_turns` returns them).

    `conv_id` is the smallest id that begins so, and with `depth`, the number of turns, it names the node;
    `parent_conv_id` is that of the opening one turn shorter, NULL for the root. `n_convs` counts the
    conversations, `n_children` the longer openings by one turn, `n_leaves` the nodes below or at this one
    that nothing continues. `saved_tokens` is what storing each shared turn once saves in this node and all
    below it, in bytes of text. `ends_sha256` is the digest of the ids, ascending and joined by commas,
    of those that end here.

    A conversation without turns ends at the root. Repeated rows count as often as they stand there.
    Conversations without an id are left out, as no node could name them. An empty table has no root.
    Other columns are not read. The digest of one node is worked out in one task, from joined ids."""
    scratch = Scratch(conversations.sparkSession)

    def turn_id(t):
        role, text = F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))
        code = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
        return F.concat(F.substring(code, 1, 24), F.lpad(F.hex(F.octet_length(text)), 8, "0"))

    path = F.unhex(F.array_join(F.transform("turns", turn_id), ""))
    paths = scratch.save(conversations.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("conv_id"), F.coalesce(path, F.lit(b"")).alias("path")))
    ranges = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    found = scratch.save(ranges.mapInArrow(_nodes_of_range, FOUND))
    unfinished = found.where("turn is not null").repartition(1).sortWithinPartitions(F.col("numbers")[0])
    nodes = found.where("turn is null").union(scratch.save(unfinished.mapInArrow(_join_ranges, FOUND)))
    named = nodes.where("numbers is not null").select(
        F.explode("numbers").alias("parent_number"), F.col("conv_id").alias("named"), F.ceil(F.col("n_children") / F.size("numbers")).alias("n")
    )
    known = nodes.where("parent_number is null").withColumn("named", F.lit(None).cast("long"))
    looked_up = lookup(nodes.where("parent_number is not null"), scratch.save(named), "parent_number", "named", "n", F.xxhash64("conv_id", "depth"))
    return known.unionByName(looked_up).select(
        "conv_id", "depth", F.coalesce("named", "parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
