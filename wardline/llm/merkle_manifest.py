"""A Merkle manifest of a dataset: one root for all rows, and a short proof for each of them.

Rows are leaves.  The leaves of each part (such as a language) form a binary tree in id order, and the
parts' roots form the tree above them.  Trees are cut into superblocks of equal height.  Each superblock
is reduced on its own to one node, and these nodes are treated the same way until one is left.  Then the
nodes that a superblock needs from outside travel back to its leaves: both are cogrouped by superblock,
and one function call reduces the block, completes the proofs and folds every leaf up to the root.
So no task ever holds more than a superblock and the path above it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.tables import read_documents
from wardline.llm.texts import share_package
from wardline.operators.numbering import number_rows
from wardline.session import materialize

# Levels of a superblock: 4,096 leaves.
BLOCK_LEVELS = 12

_NODE = "tree long, place long, size long, hash string"
_PATH = "tree long, block long, steps array<string>, top string"


def leaf_hash(values: Sequence[Column]) -> Column:
    """SHA-256 over a row's values, each led by its length in bytes; a null is told apart from empty text."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[field(v) for v in values]), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(nodes: list[str], size: int, levels: int) -> list[list[str]]:
    """The nodes of a superblock and of each level above them, in a tree of ``size`` such nodes."""
    out = [nodes]
    for _ in range(min(levels, (size - 1).bit_length())):
        nodes = [_hash("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        out.append(nodes)
    return out


def _steps(levels: list[list[str]], at: int) -> list[str]:
    """The siblings on the way up from node ``at``: L or R for their side, then the hash; empty if there is none."""
    out = []
    for nodes in levels[:-1]:
        beside = at ^ 1
        out.append(("L" if beside < at else "R") + nodes[beside] if beside < len(nodes) else "")
        at >>= 1
    return out


def fold(leaf: str, steps: Sequence[str]) -> str:
    """The root that a leaf and its proof lead to."""
    for step in steps:
        leaf = _hash(step[1:] + leaf if step[:1] == "L" else leaf + step[1:])
    return leaf


def _by_block(nodes: DataFrame, levels: int):
    return nodes.withColumn("block", F.shiftright("place", levels)).groupBy("tree", "block")


def _block_paths(nodes: DataFrame, levels: int) -> DataFrame:
    """For each superblock of the trees: the steps from its top node to the tree's root, and that root."""
    def reduce(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        size = int(block["size"].iloc[0])
        top = _levels(block["hash"].tolist(), size, levels)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "size": [-(-size >> levels)], "hash": [top]})

    tops = materialize(_by_block(nodes, levels).applyInPandas(reduce, _NODE), "superblocks")
    if tops.filter("size > 1").isEmpty():
        return tops.select("tree", F.col("place").alias("block"), F.array().cast("array<string>").alias("steps"),
                           F.col("hash").alias("top"))
    return node_paths(tops, levels).withColumnRenamed("place", "block")


def node_paths(nodes: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """For each node (tree, place from 0, size of the tree, hash): the steps up to its tree's root, and that root."""
    def join(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        local = _levels(block["hash"].tolist(), int(block["size"].iloc[0]), levels)
        above = list(outer["steps"].iloc[0])
        return pd.DataFrame({"tree": block["tree"], "place": block["place"],
                             "steps": [_steps(local, i) + above for i in range(len(block))], "top": outer["top"].iloc[0]})

    paths = _block_paths(nodes, levels)
    return _by_block(nodes, levels).cogroup(paths.groupBy("tree", "block")).applyInPandas(
        join, _PATH.replace("block", "place"))


def dataset_manifest(docs: DataFrame, values: Sequence[str], part: str, received: Mapping[str, Column] | None = None,
                     doc_id: str = "doc_id", levels: int = BLOCK_LEVELS) -> DataFrame:
    """Every row's ``leaf``, its part's ``subroot``, the dataset's ``root`` and the row's ``proof``.

    ``values`` are the columns that count, in order; rows are parted by ``part`` and ordered by ``doc_id``.
    ``received`` gives columns as a copy of the dataset has them; ``folded_root`` is what the copy's row and
    the proof lead to, so it differs from the root if the row was changed.  A proof lists the siblings from
    the leaf up, each led by L or R for its side, and empty where a node is alone.

    Nulls count as values of their own, unlike empty texts; null parts and ids come first, and texts of any
    length are hashed whole.  Rows that share an id are leaves of their own, ordered by their hashes; an empty
    table gives no rows.  Columns not in ``values`` play no part, whatever their names.
    """
    share_package(docs.sparkSession)
    copy = [(received or {}).get(v, F.col(v)) for v in values]
    leaves = number_rows(
        docs.select(F.col(part).cast("string").alias("part"), F.col(doc_id).alias("id"),
                    leaf_hash([F.col(v) for v in values]).alias("hash"), leaf_hash(copy).alias("copy")),
        [F.asc_nulls_first("part"), F.asc_nulls_first("id"), F.asc("hash")], "number")
    parts = leaves.groupBy("part").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size"))
    parts = materialize(number_rows(parts, [F.col("first")], "tree"), "manifest-parts")
    nodes = leaves.join(parts.withColumnRenamed("part", "_part"), F.col("part").eqNullSafe(F.col("_part"))).select(
        "tree", (F.col("number") - F.col("first")).alias("place"), "size", "hash", "copy",
        F.col("id").cast("string").alias("id"))  # as text: pandas would make floats of whole numbers with nulls

    blocks = materialize(_block_paths(nodes.select("tree", "place", "size", "hash"), levels), "manifest-paths")
    subroots = blocks.filter("block = 0").join(parts, "tree").select(
        F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(parts.count()).alias("size"),
        F.col("top").alias("hash"))
    above = node_paths(subroots, levels).select((F.col("place") + 1).alias("tree"), F.col("steps").alias("_above"),
                                                F.col("top").alias("root"))
    outer = blocks.join(above, "tree").select(
        "tree", "block", F.concat("steps", "_above").alias("steps"), F.col("top").alias("subroot"), "root")

    def finish(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        local = _levels(block["hash"].tolist(), int(block["size"].iloc[0]), levels)
        steps = list(outer["steps"].iloc[0])
        proofs = [_steps(local, i) + steps for i in range(len(block))]
        return pd.DataFrame({
            "id": block["id"], "leaf": block["hash"], "subroot": outer["subroot"].iloc[0], "root": outer["root"].iloc[0],
            "proof": proofs, "folded_root": [fold(leaf, proof) for leaf, proof in zip(block["copy"], proofs)]})

    done = _by_block(nodes, levels).cogroup(outer.groupBy("tree", "block")).applyInPandas(
        finish, "id string, leaf string, subroot string, root string, proof array<string>, folded_root string")
    return done.select(F.col("id").cast(docs.schema[doc_id].dataType).alias(doc_id), *done.columns[1:])


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest of all documents by language, and whether it exposes a copy in which every seventh length is off by one.

    The copy's rows are chosen by a hash of their id; rows without a length stay as they are.
    """
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    found = dataset_manifest(read_documents(spark, source_dir), ["doc_id", "source", "lang", "n_chars", "text"], "lang",
                             {"n_chars": F.col("n_chars") + F.when(changed, 1).otherwise(0)})
    siblings = F.array_join(F.transform("proof", lambda step: F.substring(step, 2, 64)), "")
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
