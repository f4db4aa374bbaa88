"""A prefix trie of conversations: one node for each distinct sequence of first turns.

A conversation is the row of its turns' codes, each a digest and a number of words.  Equal ones are joined into one
path before anything else.  The trie is built as a burst trie.  Its heads start with the root; below a head hangs
one container for each next turn, with the rest of all paths that go on with it.  A container that holds too many
paths bursts: its own first turns become a head, and its paths go to smaller containers by their next turn.  When all
are small enough, tasks sort the containers and sweep over them once, which gives the nodes in them; the few heads are
added up from what hangs below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vendorsnap.session import materialize

#: Bytes in the code of a turn: digest and number of words.
DIGEST, CODE = 16, 20
#: Paths that a container may hold, whatever the number of all paths, and the heads of one depth, at most.
SMALL_CONTAINER, MOST_HEADS = 256, 1 << 16
#: Depths that one pass over the paths looks at.
DEPTHS = 4
#: Conversation ids that are joined to one text: those that agree but for so many low bits.
JOINED_BITS = 16
ROOT = 0
WORD = r"[^\x20\x09-\x0D]+"
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, path_id string"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path): the codes of each conversation's turns in order, null turns first, ties by role and then by digest."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # A role's length before it keeps apart what role and text could share.
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    code = F.concat(digest, F.lpad(F.lower(F.hex(F.regexp_count(text, F.lit(WORD)))), 2 * (CODE - DIGEST), "0"))
    found = turns.select(F.col("conv_id").cast("long"), F.struct(F.col("turn").alias("turn"), role.alias("role"), code.alias("code")).alias("turn"))
    if conversations is not None:
        found = found.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("turn"))
    return found.groupBy("conv_id").agg(F.unhex(F.array_join(ordered["code"], "")).alias("path")).where("conv_id is not null")


def prefix_key(path: bytes, depth: int) -> int:
    """A hash of the first turns of a path, as Spark's `xxhash64` gives it."""
    key = xxh64_intdigest(path[:CODE * depth], 42)
    return key - (1 << 64) if key >> 63 else key


def burst_heads(paths: DataFrame) -> dict[int, tuple[int, int, int]]:
    """Heads below which more paths hang than a container may hold: key -> (depth, key of the head above, words in its last turn)."""
    limit = max(SMALL_CONTAINER, paths.count() // MOST_HEADS)
    key = lambda depth: F.xxhash64(F.substring("path", 1, CODE * depth)) if depth else F.lit(ROOT).cast("long")
    words = lambda depth: F.conv(F.hex(F.substring("path", CODE * depth - CODE + DIGEST + 1, CODE - DIGEST)), 16, 10).cast("long")
    heads, above, depth = {}, [ROOT], 0
    while above:
        below = paths.where(key(depth).isin(above)) if depth else paths
        levels = F.array(*(F.when(F.length("path") >= CODE * d, F.struct(F.lit(d).alias("depth"), key(d).alias("key"), key(d - 1).alias("above"), words(d).alias("words"))) for d in range(depth + 1, depth + DEPTHS + 1)))
        large = below.select(F.explode(levels).alias("prefix")).where("prefix is not null").groupBy("prefix").count().where(F.col("count") > limit).select("prefix.*").collect()
        heads |= {r["key"]: (r["depth"], r["above"], r["words"]) for r in large}
        depth += DEPTHS
        above = [r["key"] for r in large if r["depth"] == depth]
    return heads


class Node:
    """An open node of a sweep, and its finished children, who wait for its smallest member."""

    __slots__ = ("children", "conv_id", "depth", "n_children", "n_convs", "n_leaves", "path_id", "saved", "words")

    def __init__(self, depth: int, words: int):
        self.depth, self.words, self.children = depth, words, []
        self.conv_id, self.path_id = None, None
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0

    def add(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs

    def add_child(self, conv_id: int, n_convs: int, n_leaves: int, saved: int) -> None:
        self.add(conv_id, n_convs)
        self.n_children += 1
        self.n_leaves += n_leaves
        self.saved += saved

    def finish(self) -> None:
        self.n_leaves = self.n_leaves or 1
        self.saved += (self.n_convs - 1) * self.words

    def row(self, parent: int | None) -> tuple:
        return self.conv_id, self.depth, parent, self.n_convs, self.n_children, self.n_leaves, self.saved, self.path_id


def sweep(rows: Iterator[tuple[int, int, bytes, int, int, str]]) -> Iterator[tuple]:
    """Nodes of containers whose paths come in order, each with the head above it where it is the top of a container.

    A row is (head, depth of the container's top, path, number of conversations, smallest of them, id of the path).
    Paths that end at a head give a row without depth.
    """
    open_nodes: list[Node] = []
    before, above = b"", None

    def close(depth: int) -> Iterator[tuple]:
        while open_nodes and open_nodes[-1].depth > depth:
            node = open_nodes.pop()
            node.finish()
            yield from ((*child.row(node.conv_id), None) for child in node.children)
            node.children = []
            if open_nodes:
                open_nodes[-1].add_child(node.conv_id, node.n_convs, node.n_leaves, node.saved)
                open_nodes[-1].children.append(node)
            else:
                yield (*node.row(None), above)

    for head, top, path, n_convs, conv_id, path_id in rows:
        length, same = len(path) // CODE, 0
        while same < length and before[CODE * same:CODE * same + CODE] == path[CODE * same:CODE * same + CODE]:
            same += 1
        yield from close(same)
        before, above = path, head
        if top > length:
            yield conv_id, None, None, n_convs, 0, 0, 0, path_id, head
            continue
        for depth in range(max(same + 1, top), length + 1):
            open_nodes.append(Node(depth, int.from_bytes(path[CODE * depth - CODE + DIGEST:CODE * depth])))
        open_nodes[-1].add(conv_id, n_convs)
        open_nodes[-1].path_id = path_id
    yield from close(-1)


def build_trie(paths: DataFrame) -> DataFrame:
    """Nodes of the trie over (conv_id, path); `path_id` is the MD5 of a node's path where conversations end at it."""
    spark = paths.sparkSession
    whole = materialize(paths.groupBy("path").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id")))
    heads = burst_heads(whole)
    shared = spark.sparkContext.broadcast(frozenset(heads))

    def hang(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path in batch.column(0).to_pylist():
                top, head, key = 1, ROOT, prefix_key(path, 1)
                while key in shared.value and CODE * top <= len(path):
                    head, top = key, top + 1
                    key = prefix_key(path, top)
                found.append((head, top, key))
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in zip(*found, strict=True)), *batch.columns], ["head", "top", "container", *batch.schema.names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, pa.string() if name == "path_id" else pa.int64()) for name in [f.split()[0] for f in NODE.split(", ")] + ["head"]])
        rows, held = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True)), []
        for node in sweep(rows):
            held.append(node)
            if len(held) == 1 << 14:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)

    hung = whole.select("path", "n", "conv_id", F.md5("path").alias("path_id")).mapInArrow(hang, "head long, top long, container long, path binary, n long, conv_id long, path_id string")
    swept = materialize(hung.repartition("container").sortWithinPartitions("path").select("head", "top", "path", "n", "conv_id", "path_id").mapInArrow(read, f"{NODE}, head long"))

    nodes = {key: Node(depth, words) for key, (depth, _, words) in heads.items()} | {ROOT: Node(0, 0)}
    below = swept.where("head is not null").groupBy("head").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.count("depth").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved"), F.max(F.when(F.col("depth").isNull(), F.col("path_id"))).alias("path_id"),
    )
    for r in below.collect():
        node = nodes[r["head"]]
        node.add(r["conv_id"], r["n_convs"])
        node.n_children, node.n_leaves, node.saved, node.path_id = r["n_children"], r["n_leaves"], r["saved"], r["path_id"]
    for key, (_, above, _) in sorted(heads.items(), key=lambda item: -item[1][0]):
        node = nodes[key]
        node.finish()
        nodes[above].add_child(node.conv_id, node.n_convs, node.n_leaves, node.saved)
    nodes[ROOT].finish()
    rows = [nodes[key].row(nodes[heads[key][1]].conv_id if key != ROOT else None) for key in nodes if nodes[key].n_convs]
    smallest = spark.createDataFrame([(key, node.conv_id) for key, node in nodes.items()], "head long, smallest long")
    inner = swept.where("depth is not null").join(F.broadcast(smallest), "head", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "smallest"))
    return inner.select(*[f.split()[0] for f in NODE.split(", ")]).union(spark.createDataFrame(rows, NODE))


def joined_digests(members: DataFrame, key: str, into: str) -> DataFrame:
    """SHA-256 of each key's distinct conversation ids in ascending order, joined by commas; no task holds a key's ids at once."""
    part = F.shiftright("conv_id", JOINED_BITS)
    joined = members.groupBy(key, part.alias("part")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if name == current:
                    digest.update(b",")
                else:
                    if current is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = name, sha256()
                digest.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], [key, into])
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], [key, into])

    return joined.repartition(key).sortWithinPartitions(key, "part").select(key, "ids").mapInArrow(read, f"{key} string, {into} string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the root, which has none.

    Reads conv_id, turn, role and text; null roles and texts are empty, and rows without a conv_id take no part.
    `conversations` may name further ones that have no turns.  Gives conv_id (the smallest conversation that starts
    so), depth, parent_conv_id (that of the node above), n_convs, n_children, n_leaves (nodes below without
    children, or the node itself), saved_tokens (words that need no second encoding where conversations share turns, here
    and below) and ends_sha256 (a digest of the conversations that end here).  An empty table has no nodes.
    """
    paths = materialize(conversation_paths(turns, conversations))
    ends = joined_digests(paths.select(F.md5("path").alias("path_id"), "conv_id"), "path_id", "ends_sha256")
    return build_trie(paths).join(ends, "path_id", "left").select(
        *[f.split()[0] for f in NODE.split(", ")[:-1]], F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )
