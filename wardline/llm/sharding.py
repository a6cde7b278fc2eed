"""Shards of near equal bytes by a k-d tree over document metadata.

The tree starts with all texts and splits each node at a weighted median along the dimension in which
the node is widest, until its leaves have the target bytes.  So a shard holds documents that are alike in
language, source and length.  Medians come from histograms that Spark sums up over all rows: a node's
histogram of ``BINS`` bins shows the bin in which the median lies, and the next pass looks into that bin
only, until its bytes no longer matter.  The tree itself has a row per shard.

Equal texts share a shard.  So the tree splits groups of equal texts, not documents: every dimension is a whole
number that goes on with the text's checksum, which no cut can divide.  Groups too large for that, of which there
are at most ``1 / LARGE`` for each shard, are placed first, the largest one first and each in the emptiest shard.
The tree then fills every shard with what it has room for.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.tables import read_documents
from wardline.operators.numbering import number_rows
from wardline.session import materialize

ROW_BYTES = 16  # what a row takes besides its text
BINS_BITS = 11
KEY_BITS = 63
PLACE_BITS = 20  # of a dimension; then come 32 bits of checksum and 11 of the text's length
TOLERANCE = 0.005  # of a shard's bytes
LARGE = 0.005  # of a shard's bytes; larger groups of equal texts are placed before the tree


@dataclass
class Node:
    """Part of the tree: a leaf is one shard; other nodes send keys up to ``cut`` to ``low``."""

    room: list[tuple[int, float]]  # the node's shards, each with the bytes it can take
    path: int = 1
    dimension: int = 0
    cut: int = 0
    low: Node | None = None
    high: Node | None = None

    @property
    def first(self) -> int:
        return self.room[0][0]

    def share(self) -> float:
        """The part of the bytes that belongs below the cut."""
        below = sum(size for _, size in self.room[:len(self.room) // 2])
        return below / max(sum(size for _, size in self.room), 1)

    def shard(self, keys: list[Column], leaf: str = "first") -> Column:
        """The number of the shard, or with ``path`` of the leaf so far, as an expression."""
        if self.low is None or self.high is None:
            return F.lit(getattr(self, leaf))
        return F.when(keys[self.dimension] <= self.cut, self.low.shard(keys, leaf)).otherwise(self.high.shard(keys, leaf))


def _split(rows: DataFrame, keys: list[Column], root: Node, nodes: list[Node]) -> None:
    """Give each of the nodes, which are leaves, its dimension, cut and two children."""
    placed = rows.withColumn("_node", root.shard(keys, "path"))
    widths = placed.groupBy("_node").agg(
        F.sum("bytes").alias("bytes"), *[(F.shiftright(F.max(k), KEY_BITS - PLACE_BITS)
                                         - F.shiftright(F.min(k), KEY_BITS - PLACE_BITS)).alias(f"w{i}")
                                        for i, k in enumerate(keys)])
    found = {r["_node"]: r for r in widths.collect()}
    state: dict[int, list[int]] = {}  # by node: prefix so far, bytes below it, bytes wanted below the cut
    for node in nodes:
        r = found.get(node.path)
        spread = [r[f"w{i}"] for i in range(len(keys))] if r else [0]
        node.dimension = spread.index(max(spread))
        total = r["bytes"] if r else 0
        state[node.path] = [0, 0, int(total * node.share())]
    allowed = {n.path: TOLERANCE * (found[n.path]["bytes"] if n.path in found else 0) / len(n.room) for n in nodes}
    by_path = {n.path: n for n in nodes}
    left, open_nodes = KEY_BITS, list(by_path)
    while open_nodes and left > 0:
        shift = max(0, left - BINS_BITS)
        key = F.lit(None).cast("long")
        inside = F.lit(False)
        for path in open_nodes:
            own = keys[by_path[path].dimension]
            here = F.col("_node") == path
            key = F.when(here, own).otherwise(key)
            inside = inside | (here & (F.shiftright(own, left) == state[path][0]))
        bins = placed.filter(inside).groupBy("_node", F.shiftright(key, shift).alias("bin")).agg(F.sum("bytes").alias("bytes"))
        histogram: dict[int, list[tuple[int, int]]] = {}
        for r in bins.collect():  # at most 2 ** BINS_BITS rows by node
            histogram.setdefault(r["_node"], []).append((r["bin"], r["bytes"]))
        still = []
        for path in open_nodes:
            _, below, wanted = state[path]
            for number, size in sorted(histogram.get(path, [])):
                if below + size > wanted:
                    if size > allowed[path] and shift:
                        state[path] = [number, below, wanted]
                        still.append(path)
                    else:  # cut before or after this bin, whichever is nearer
                        after = below + size - wanted < wanted - below
                        by_path[path].cut = ((number + after) << shift) - 1
                    break
                below += size
        left, open_nodes = shift, still
    for node in nodes:
        half = len(node.room) // 2
        node.low = Node(node.room[:half], 2 * node.path)
        node.high = Node(node.room[half:], 2 * node.path + 1)


def k_d_tree(rows: DataFrame, keys: list[Column], room: list[tuple[int, float]]) -> Node:
    """A tree with a leaf for each shard in ``room``, which gets ``bytes`` in proportion to its number there."""
    root = Node(room)
    leaves = [root]
    while splitting := [n for n in leaves if len(n.room) > 1]:
        _split(rows, keys, root, splitting)
        leaves = [child for n in splitting for child in (n.low, n.high) if child]
    return root


def place_large(sizes: list[int], shards: int) -> tuple[list[int], list[int]]:
    """The emptiest shard for each of some descending sizes, and the bytes of every shard after that."""
    loads = [(0, shard) for shard in range(shards)]
    chosen = []
    for size in sizes:
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        chosen.append(shard)
    return chosen, [load for load, _ in sorted(loads, key=lambda x: x[1])]


def room_left(loads: list[int], rest: int) -> list[tuple[int, float]]:
    """Shards that must take some of ``rest`` more bytes for all to be as equal as they can be, and how much."""
    ascending = sorted(loads)
    filled, level = 0, 0.0
    for count, load in enumerate(ascending, 1):
        filled += load
        level = (filled + rest) / count
        if count == len(loads) or level <= ascending[count]:
            break
    return [(shard, level - load) for shard, load in enumerate(loads) if load < level] or [(0, 0.0)]


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot (gapless from 0 in each shard) and grown_shard (null).

    Size is the text's UTF-8 bytes plus 16; a null text has none and the checksum of an empty one.  Null
    languages and sources are values like others.  Equal texts, repeated rows included, share a shard, so one can
    only be as near to the mean as its largest group of equal texts allows; with fewer texts than shards some
    stay empty.  An empty table gives no rows.  Other columns are ignored, whatever their names.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    same = ["text_crc32", "size"]
    rows = materialize(docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                                   F.crc32(text).alias("text_crc32"), "lang", "source"), "shard-rows")
    rest = F.col("text_crc32") * (1 << KEY_BITS - PLACE_BITS - 32) + F.pmod(F.xxhash64("size"), F.lit(1 << 11))
    spots = [F.crc32(F.coalesce(F.col(c), F.lit(""))) / (1 << 32) for c in ("_lang", "_source")] + [F.log2("size") / 40]
    # copies of a text lie where the first of them does
    groups = rows.groupBy(*same).agg(F.min("lang").alias("_lang"), F.min("source").alias("_source"),
                                     F.sum("size").alias("bytes")).select(
        *same, "bytes", *[(F.floor(s * ((1 << PLACE_BITS) - 1)).cast("long") * (1 << KEY_BITS - PLACE_BITS) + rest
                           ).alias(f"_key{i}") for i, s in enumerate(spots)])
    groups = materialize(groups, "shard-groups")  # each level of the tree reads it
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    is_large = F.col("bytes") > LARGE * total / shards
    large = groups.filter(is_large).select(*same, "bytes").orderBy(F.desc("bytes"), *same).collect()
    chosen, loads = place_large([r["bytes"] for r in large], shards)
    placed = docs.sparkSession.createDataFrame(
        [(r["text_crc32"], r["size"], shard) for r, shard in zip(large, chosen)], "text_crc32 long, size long, shard int")
    keys = [F.col(f"_key{i}") for i in range(len(spots))]
    others = groups.filter(~is_large)
    tree = k_d_tree(others, keys, room_left(loads, total - sum(loads)))
    # the rows of large groups meet their shard without a shuffle; no other group is large enough to burden a task
    found = rows.select("doc_id", *same).join(F.broadcast(placed), same, "left")
    sharded = found.filter("shard is not null").unionByName(found.filter("shard is null").drop("shard").join(
        others.select(*same, tree.shard(keys).cast("int").alias("shard")), same))
    numbered = number_rows(sharded, [F.col("shard"), F.col("text_crc32"), F.col("doc_id")], "_number")
    starts = F.broadcast(numbered.groupBy("shard").agg(F.min("_number").alias("_start")))  # a row per shard
    return numbered.join(starts, "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        (F.col("_number") - F.col("_start")).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, source_dir: str, shards: int = 40) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    return shard_documents(read_documents(spark, source_dir), shards)
