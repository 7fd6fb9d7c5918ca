"""Prefix trie of conversations: what is said once although many conversations begin with it.

Each distinct turn (role and text) gets a number. Conversations, as sequences of these
numbers, are spread in ranges of their order, so that a task holds neighbours in the trie. There they go
into a ternary search tree, the middle one of each range first, which keeps the tree balanced, and
one pass from the last node to the root adds up members, leaves and savings. Nodes on the path of
a task's first or last conversation may continue in the next task; those that do are merged afterwards.
There are at most as many of them as tasks times the longest prefix that crosses a border.

Copies of a conversation may lie in several tasks, so a hot group of copies is no special case. The
numbers of one conversation's turns (8 bytes each) have to fit in a row.

Turns without a number come first; turns of equal number have a fixed but arbitrary order. A null role or text
counts as empty. Turns without a conversation id are one conversation, whose id is null. Other columns are ignored.
"""

from __future__ import annotations

from hashlib import blake2b, sha256

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge._shipping import ship_by_value
from feedforge.session import ensure_checkpoint_dir

ship_by_value(__name__)

SPACE = r"\x20\x09-\x0D"
SHARD_TURNS = 1 << 16
NO_ID = 2**63 - 1  # stands for a null conversation id: above all others

TOTALS = "n_convs long, n_children long, n_leaves long, saved_tokens long"
SHARD = (
    f"member long, conv_id long, depth long, parent_conv_id long, {TOTALS}, key binary, parent_key binary, "
    "words long, inner_children long, inner_leaves long, inner_saved long"
)
SHARED = f"conv_id long, depth long, parent_conv_id long, {TOTALS}, key binary"
REPORT = f"conv_id long, depth long, parent_conv_id long, {TOTALS}, ends_sha256 string"


class SearchTree:
    """A trie whose nodes find their children in binary search trees; parents have lower numbers than children."""

    def __init__(self):
        self.turn, self.low, self.high, self.down = [-1], [0], [0], [0]
        self.parent, self.depth, self.words = [0], [0], [0]

    def add(self, turns: list[int], words: list[int]) -> int:
        """The node where the sequence ends."""
        turn, low, high, down = self.turn, self.low, self.high, self.down
        node = 0
        for x, n in zip(turns, words, strict=True):
            above, side, at = node, down, down[node]
            while at and turn[at] != x:
                above, side = at, low if x < turn[at] else high
                at = side[at]
            if not at:
                at = side[above] = len(turn)
                turn.append(x)
                low.append(0)
                high.append(0)
                down.append(0)
                self.parent.append(node)
                self.depth.append(self.depth[node] + 1)
                self.words.append(n)
            node = at
        return node

    def path(self, node: int) -> list[int]:
        """Nodes from the root to ``node``."""
        found = [node]
        while node:
            node = self.parent[node]
            found.append(node)
        return found[::-1]


def middles_first(n: int):
    """0 to n - 1, the middle of each range before its halves."""
    ranges = [(0, n)]
    while ranges:
        a, b = ranges.pop()
        if a < b:
            yield (a + b) // 2
            ranges += [((a + b) // 2 + 1, b), (a, (a + b) // 2)]


def shard_rows(convs: np.ndarray, turns: list, words: list) -> dict[str, list]:
    """Columns as in ``SHARD``: a row for each node, and one for each conversation with the node where it ends.

    ``turns`` is sorted; equal neighbours are added once.
    """
    first = [i for i in range(len(turns)) if not i or turns[i] != turns[i - 1]]
    tree, ends = SearchTree(), [0] * len(first)
    for i in middles_first(len(first)):
        ends[i] = tree.add(turns[first[i]], words[first[i]])
    size = len(tree.turn)
    end_of = np.repeat(ends, np.diff([*first, len(turns)]))
    members = np.bincount(end_of, minlength=size).tolist()
    least = np.full(size, NO_ID)
    np.minimum.at(least, end_of, convs)
    least = least.tolist()

    keys: dict[int, bytes] = {}
    for end in (ends[0], ends[-1]):
        for node in tree.path(end):
            keys[node] = blake2b(keys[tree.parent[node]] + tree.turn[node].to_bytes(8), digest_size=16).digest() if node else b""
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    inner = {node: [0, 0, 0] for node in keys}
    for node in range(size - 1, -1, -1):
        leaves[node] = leaves[node] or 1
        saved[node] += (members[node] - 1) * tree.words[node]
        if node:
            up = tree.parent[node]
            members[up] += members[node]
            least[up] = min(least[up], least[node])
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
            if up in inner and node not in keys:
                inner[up] = [inner[up][0] + 1, inner[up][1] + leaves[node], inner[up][2] + saved[node]]
    nodes = range(size)
    none, nothing = [None] * len(convs), [None] * 3
    of_inner = list(zip(*(inner.get(node, nothing) for node in nodes), strict=True))
    return {
        "member": [None] * size + convs.tolist(),
        "conv_id": least + [least[node] for node in end_of],
        "depth": tree.depth + [tree.depth[node] for node in end_of],
        "parent_conv_id": [least[tree.parent[node]] if node else None for node in nodes] + none,
        "n_convs": members + none, "n_children": children + none, "n_leaves": leaves + none, "saved_tokens": saved + none,
        "key": [keys.get(node) for node in nodes] + [keys.get(node) for node in end_of],
        "parent_key": [keys.get(tree.parent[node]) if node else None for node in nodes] + none,
        "words": tree.words + none,
        "inner_children": [*of_inner[0], *none], "inner_leaves": [*of_inner[1], *none], "inner_saved": [*of_inner[2], *none],
    }


def sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, turns, words) for each conversation: the numbers of its turns and their word counts."""
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    conv_id = F.coalesce("conv_id", F.lit(NO_ID)).alias("conv_id")
    key = F.unhex(F.md5(F.concat(F.length(filled("role")).cast("string"), F.lit(":"), filled("role"), filled("text"))))
    words = F.size(F.array_remove(F.split(filled("text"), f"[{SPACE}]+"), ""))
    said = turns.select(conv_id, "turn", key.alias("said"), words.alias("words")).checkpoint()
    numbered = said.groupBy("said").agg(F.first("words").alias("words")).withColumn("number", F.monotonically_increasing_id()).checkpoint()
    rows = said.drop("words").join(numbered, "said")
    ordered = F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("has"), "turn", "said", "number", "words")))
    own = rows.groupBy("conv_id").agg(ordered.alias("own"))
    own = own.select("conv_id", F.col("own.number").alias("turns"), F.col("own.words").alias("words"))
    held = conversations.select(conv_id).distinct().join(own, "conv_id", "left")
    return held.select("conv_id", *[F.coalesce(c, F.array().cast(f"array<{t}>")).alias(c) for c, t in (("turns", "long"), ("words", "int"))])


def merged_borders(shared: DataFrame) -> DataFrame:
    """Totals of the nodes that several tasks hold, as in ``SHARED``; their parents are such nodes as well."""

    def run(batches):
        import pandas as pd

        rows = [row for batch in batches for row in batch.to_dict("records")]  # the deepest first
        by_key = {row["key"]: row for row in rows}
        for row in rows:
            row["n_leaves"] = row["n_leaves"] or 1
            row["saved_tokens"] += (row["n_convs"] - 1) * row["words"]
            row["parent_conv_id"] = None
            if row["depth"]:
                up = by_key[row["parent_key"]]
                row["parent_conv_id"] = up["conv_id"]
                up["n_children"] += 1
                up["n_leaves"] += row["n_leaves"]
                up["saved_tokens"] += row["saved_tokens"]
        if rows:
            made = pd.DataFrame(rows)[[c.split()[0] for c in SHARED.split(", ")]]
            yield made.astype({"parent_conv_id": "Int64"})

    return shared.repartition(1).sortWithinPartitions(F.desc("depth")).mapInPandas(run, SHARED)


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie, and the node where each conversation ends.

    ``turns`` has (conv_id, turn, role, text), ``conversations`` every conv_id, also of those without turns.
    A node is named by ``conv_id``, the smallest of the conversations that begin with it, and ``depth``, its
    number of turns. ``saved_tokens`` are the words below it that need not be repeated. The second table
    has (member, conv_id, depth).
    """
    ensure_checkpoint_dir(turns.sparkSession)
    held = sequences(turns, conversations).checkpoint()
    size = held.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    ranged = held.repartitionByRange(-(-size // SHARD_TURNS) or 1, "turns", "conv_id").sortWithinPartitions("turns", "conv_id")

    def run(batches):
        import pyarrow as pa

        tables = [batch for batch in batches if batch.num_rows]
        if tables:
            rows = pa.Table.from_batches(tables)
            made = shard_rows(rows["conv_id"].to_numpy(), rows["turns"].to_pylist(), rows["words"].to_pylist())
            kind = lambda c: pa.binary() if c.endswith("key") else pa.int64()
            yield pa.record_batch({c: pa.array(v, kind(c)) for c, v in made.items()})

    made = ranged.mapInArrow(run, SHARD).checkpoint()
    is_node, columns = F.col("member").isNull(), ["conv_id", "depth", "parent_conv_id", *[c.split()[0] for c in TOTALS.split(", ")]]
    same = ["depth", "parent_key", "parent_conv_id", "words", "n_children", "n_leaves", "saved_tokens"]
    border = made.filter(is_node & F.col("key").isNotNull()).groupBy("key").agg(
        F.count("*").alias("tasks"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        *[F.first(c).alias(c) for c in same], *[F.sum(c).alias(c) for c in ("inner_children", "inner_leaves", "inner_saved")],
    ).checkpoint()
    whole = border.filter("tasks = 1")
    # What whole nodes of one task add to a parent that several tasks hold.
    below = whole.groupBy(F.col("parent_key").alias("key")).agg(
        F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")
    )
    total = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    shared = border.filter("tasks > 1").drop("n_children", "n_leaves", "saved_tokens").join(below, "key", "left").select(
        "key", "parent_key", "conv_id", "depth", "n_convs", "words", total("inner_children", "children").alias("n_children"),
        total("inner_leaves", "leaves").alias("n_leaves"), total("inner_saved", "saved").alias("saved_tokens"),
    )
    shared = merged_borders(shared).checkpoint()
    names = shared.select(F.col("key").alias("shared_key"), F.col("conv_id").alias("shared_conv_id"))

    def renamed(rows: DataFrame, key: str, column: str) -> DataFrame:
        """``column`` names the node with that key: by the smallest conversation of all tasks."""
        found = rows.filter(F.col(key).isNotNull()).join(names, F.col(key) == F.col("shared_key"), "left")
        return found.withColumn(column, F.coalesce("shared_conv_id", column)).select(*rows.columns).unionAll(rows.filter(F.col(key).isNull()))

    single = made.filter(is_node & F.col("key").isNull()).select("parent_key", *columns).unionAll(whole.select("parent_key", *columns))
    nodes = renamed(single, "parent_key", "parent_conv_id").select(*columns).unionAll(shared.select(*columns))
    members = renamed(made.filter(~is_node).select("key", "member", "conv_id", "depth"), "key", "conv_id").drop("key")
    known = lambda c: F.nullif(F.col(c), F.lit(NO_ID)).alias(c)
    nodes = nodes.select(*[known(c) if c.endswith("conv_id") else c for c in columns])
    return nodes, members.select(known("member"), known("conv_id"), "depth")


def trie_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of the trie, each with a hash of the ids of the conversations that end there."""
    nodes, members = prefix_trie(turns, conversations)
    rows = nodes.withColumns({"is_member": F.lit(False), "member": F.lit(None).cast("long")})
    rows = rows.unionByName(members.withColumn("is_member", F.lit(True)), allowMissingColumns=True)
    # A node's row comes first, then its members: a hash needs no more memory for many of them.
    rows = rows.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "is_member", F.asc_nulls_last("member"))

    def run(batches):
        import pyarrow as pa

        kinds = {c: pa.string() if t == "string" else pa.int64() for c, t in (column.split() for column in REPORT.split(", "))}
        table = lambda done: pa.record_batch({c: pa.array([row[i] for row in done], kinds[c]) for i, c in enumerate(kinds)})
        node, digest, glue = None, sha256(), b""
        for batch in batches:
            done = []
            columns = [batch.column(c).to_pylist() for c in (*list(kinds)[:-1], "is_member", "member")]
            for *row, is_member, member in zip(*columns, strict=True):
                if is_member:
                    digest.update(glue + (b"null" if member is None else str(member).encode()))
                    glue = b","
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest, glue = row, sha256(), b""
            yield table(done)
        yield table([(*node, digest.hexdigest())] if node else [])

    return rows.mapInArrow(run, REPORT)
