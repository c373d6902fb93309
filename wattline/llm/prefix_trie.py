"""A trie of the prefixes that conversations share.

Every turn gets an id of fixed width, so a conversation is a string of bytes and
shared beginnings are common prefixes. Conversations are sorted by these
strings. Tasks build adaptive radix trees over runs of them: nodes grow through
four layouts, and bytes without a fork are kept as one run. Only byte depths that
end a turn are nodes of the result.

Sorting puts all conversations below a node side by side. So a node is complete
within a run unless it begins the run's first or last conversation. Those few
are added up over all runs, and the sums of their subtrees follow by doubling the
distance that each node looks up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.tables import freeze, whole_text, word_count

WIDTH = 16
#: Turns of the conversations in one radix tree; a longer conversation has one of its own.
RUN_TURNS = 1 << 16
#: Conversation ids whose members are listed in one row.
BLOCK = 1024


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row for each conversation of a table (conv_id, turn, role, text):
    conv_id and turns, an array of (id, words), in order of turn, null first.
    Null roles and texts are empty. Turns of one number are ordered by id."""
    role, text = whole_text("role"), whole_text()
    turn = F.struct("turn", F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
                    .alias("id"), word_count().alias("words"))
    gathered = rows.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return gathered.select("conv_id", F.transform("t", lambda t: F.struct(t["id"], t["words"])).alias("turns"))


class Node:
    """A radix-tree node: the bytes that lead to it without a fork, the
    conversation that ends here, if any, and its children by their next byte.

    With room for 4 or 16 children, `index` lists their bytes; with room for
    48 it gives each byte's place plus one; with 256 a byte is its own place.
    """

    __slots__ = ("run", "key", "room", "index", "kids")

    def __init__(self, run: bytes, key: int | None = None):
        self.run, self.key = run, key
        self.room, self.index, self.kids = 4, bytearray(), []

    def place(self, byte: int) -> int:
        """Where the child for `byte` stands among `kids`, or -1."""
        if self.room <= 16:
            return self.index.find(byte)
        if self.room == 48:
            return self.index[byte] - 1
        return byte if self.kids[byte] else -1

    def add(self, byte: int, kid: Node) -> None:
        if self.room < 256 and len(self.kids) == self.room:
            self._grow()
        if self.room == 256:
            self.kids[byte] = kid
            return
        self.kids.append(kid)
        if self.room == 48:
            self.index[byte] = len(self.kids)
        else:
            self.index.append(byte)

    def _grow(self) -> None:
        if self.room == 16:
            places = bytearray(256)
            for i, byte in enumerate(self.index):
                places[byte] = i + 1
            self.index = places
        elif self.room == 48:
            self.kids = [self.kids[i - 1] if i else None for i in self.index]
        self.room = {4: 16, 16: 48, 48: 256}[self.room]

    def children(self) -> list[Node]:
        return [kid for kid in self.kids if kid]


def insert(root: Node, key: bytes, number: int) -> None:
    node, at = root, 0
    while True:
        run = node.run
        same = len(run) if key.startswith(run, at) else next(
            i for i, byte in enumerate(run) if key[at + i:at + i + 1] != bytes([byte]))
        if same < len(run):  # fork within the run
            lower = Node(run[same + 1:], node.key)
            lower.room, lower.index, lower.kids = node.room, node.index, node.kids
            node.run, node.key, node.room, node.index, node.kids = run[:same], None, 4, bytearray(), []
            node.add(run[same], lower)
        at += same
        if at == len(key):
            node.key = number
            return
        place = node.place(key[at])
        if place < 0:
            node.add(key[at], Node(key[at + 1:], number))
            return
        node, at = node.kids[place], at + 1


@dataclass
class Ending:
    """A conversation's turns and all that consist of just them."""

    path: bytes
    words: list[int]
    n: int = 0
    least: int | None = None
    ids: object = field(default_factory=hashlib.sha256)

    def add(self, n: int, least: int, ids: str) -> None:
        self.ids.update((("," if self.n else "") + ids).encode())
        self.n += n
        self.least = least if self.least is None else min(self.least, least)

    def names(self) -> list[bytes]:
        """The names of its nodes from the root down, each a hash of the turns so far."""
        out = [b"\0" * WIDTH]
        for at in range(0, len(self.path), WIDTH):
            out.append(hashlib.md5(out[-1] + self.path[at:at + WIDTH]).digest())
        return out


NODES = ("node binary, parent binary, depth long, open boolean, n long, conv_id long, parent_conv_id long, "
         "children long, leaves long, saved long, words long, ends string")


@dataclass
class _Below:
    """Sums over the part of a tree at and below a radix-tree node."""

    n: int = 0
    least: int | None = None
    leaves: int = 0
    saved: int = 0
    some: int = 0  # a conversation below
    tops: list[int] = field(default_factory=list)  # rows of the uppermost nodes


def tree_nodes(run: list[Ending]) -> list[dict]:
    """The nodes of a sorted run of different conversations. Open ones, which
    other runs may share, hold sums over the complete nodes below them."""
    root = Node(b"")
    for i, ending in enumerate(run):
        insert(root, ending.path, i)
    names = [e.names() for e in run]
    shared, rows = {*names[0], *names[-1]}, []
    results: dict[int, _Below] = {}
    stack = [(root, 0, False)]
    while stack:
        node, start, done = stack.pop()
        end = start + len(node.run)
        if not done:
            stack.append((node, start, True))
            stack.extend((kid, end + 1, False) for kid in node.children())
            continue
        parts = [results.pop(id(kid)) for kid in node.children()]
        own = None if node.key is None else run[node.key]
        if own:
            parts.append(_Below(own.n, own.least, some=node.key))
        below = _Below(sum(p.n for p in parts), min(p.least for p in parts), sum(p.leaves for p in parts),
                       sum(p.saved for p in parts), parts[0].some, [t for p in parts for t in p.tops])
        # the turns that end on the way to this node, the last one first
        for depth in range(end // WIDTH, -(-start // WIDTH) - 1, -1):
            name, words = names[below.some][depth], run[below.some].words[depth - 1] if depth else 0
            is_open = name in shared
            if not is_open:
                below.leaves += not below.tops
                below.saved += (below.n - 1) * words
            for top in below.tops:
                rows[top] |= {"parent_conv_id": None if is_open else below.least}
            rows.append({
                "node": name, "parent": names[below.some][depth - 1] if depth else None, "depth": depth,
                "open": is_open, "n": below.n, "conv_id": below.least, "parent_conv_id": None,
                "children": sum(not rows[t]["open"] for t in below.tops), "leaves": below.leaves,
                "saved": below.saved, "words": words,
                "ends": own.ids.hexdigest() if own and depth * WIDTH == end else None})
            below.tops = [len(rows) - 1]
        results[id(node)] = below
    return rows


def _trees(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The nodes of sorted conversations, in radix trees of up to `most` turns."""
    kinds = {"binary": pa.binary(), "long": pa.int64(), "boolean": pa.bool_(), "string": pa.string()}
    shape = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in NODES.split(", "))])
    run, turns = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if not run or run[-1].path != row["path"]:
                turns += len(row["words"])
                if run and turns > most:
                    yield pa.RecordBatch.from_pylist(tree_nodes(run), shape)
                    run, turns = [], len(row["words"])
                run.append(Ending(row["path"], row["words"]))
            run[-1].add(row["n"], row["least"], row["ids"])
    if run:
        yield pa.RecordBatch.from_pylist(tree_nodes(run), shape)


def _subtree_sums(nodes: DataFrame, depth: int) -> DataFrame:
    """Replace leaves and saved of a forest (node, up, leaves, saved) by their
    sums over each node's subtree. In every round nodes look up twice as far."""
    reach = 1
    while reach <= depth:
        given = nodes.where("up IS NOT NULL").groupBy(F.col("up").alias("node")).agg(
            F.sum("leaves").alias("_leaves"), F.sum("saved").alias("_saved"))
        higher = nodes.select(F.col("node").alias("up"), F.col("up").alias("_up"))
        nodes = freeze(nodes.join(given, "node", "left").join(higher, "up", "left").select(
            "node", F.col("_up").alias("up"), (F.col("leaves") + F.coalesce("_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("_saved", F.lit(0))).alias("saved")), "trie-sums")
        reach *= 2
    return nodes.drop("up")


def prefix_trie(conversations: DataFrame, run_turns: int = RUN_TURNS) -> DataFrame:
    """The trie of conversations (conv_id, turns), as `gather_turns` gives them.

    One row for each different beginning: conv_id (the smallest of those that
    begin so), depth in turns, parent_conv_id, n_convs, n_children, n_leaves
    (ends of branches in its subtree), saved_tokens (words that needn't be read
    again when each node of its subtree is read once) and ends_sha256 (a digest
    of the ids of conversations that end here, in order). Conversations without
    turns end at the root. Without conversations there are no nodes. Repeated
    ids are members of their own.
    """
    paths = conversations.select(
        "conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["id"])), "")).alias("path"),
        F.transform("turns", lambda t: t["words"]).alias("words"))
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    endings = freeze(paths.groupBy("path", F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(
        F.first("words").alias("words"), F.count("*").alias("n"), F.min("conv_id").alias("least"),
        F.array_join(ids, ",").alias("ids")), "trie-endings")
    parts = freeze(endings.repartitionByRange("path").sortWithinPartitions("path", "block").mapInArrow(
        lambda batches: _trees(batches, run_turns), NODES), "trie-nodes")

    shared = freeze(parts.where("open").groupBy("node").agg(
        *[F.first(c).alias(c) for c in ("parent", "depth", "words")], F.min("conv_id").alias("conv_id"),
        F.max("ends").alias("ends"), *[F.sum(c).alias(c) for c in ("n", "children", "leaves", "saved")]), "trie-shared")
    kids = shared.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("_kids"))
    shared = shared.join(kids, "node", "left").withColumn("children", F.col("children") + F.coalesce("_kids", F.lit(0)))
    sums = _subtree_sums(shared.select(
        "node", F.col("parent").alias("up"), (F.col("children") == 0).cast("long").alias("leaves"),
        ((F.col("n") - 1) * F.col("words")).alias("saved")), shared.agg(F.max("depth")).first()[0] or 0)
    shared = shared.alias("s").join(sums.alias("o"), "node").select(
        "node", "parent", "depth", "n", "conv_id", "children", (F.col("s.leaves") + F.col("o.leaves")).alias("leaves"),
        (F.col("s.saved") + F.col("o.saved")).alias("saved"), "ends", F.lit(None).cast("long").alias("parent_conv_id"))
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    nodes = parts.where("NOT open").select(shared.columns).unionByName(shared).join(above, "parent", "left")
    return nodes.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_above").alias("parent_conv_id"), F.col("n").alias("n_convs"),
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
