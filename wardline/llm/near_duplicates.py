"""Near duplicates by the Jaccard similarity of five-word shingles, through a MinHash LSH forest.

Each distinct text gets a MinHash signature, dealt out to ``TREES`` prefix tries.  Texts that share a long
prefix in a trie are probably alike.  The matched prefix starts at full depth and is shortened until texts
at the similarity sought share one in some trie with probability ``RECALL``.  A text's keys are its prefixes
at that depth, so the texts under one trie node are candidates without any pair being written.

Candidates are then verified exactly.  Texts connected through trie nodes come together, in blocks of a
bounded number of texts, so that a very large group is spread over many tasks as pairs of blocks.  A task
compares the shingle sets of the candidates among its texts and returns one row per text: how many others it
is linked to, and the first text that it is connected with.  Those rows give the final classes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.tables import read_documents
from wardline.llm.texts import share_package, text_key, under_own_names, with_text_columns
from wardline.llm.words import SPACED, RollingHash, Slice, find_words, mix, shingles, slices
from wardline.operators.linkage import component_labels
from wardline.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
TREES = 24
DEEPEST = 8
BLOCK_TEXTS = 2_000
_NO_ID = (1 << 63) - 1


def prefix_depth(similarity: float = SIMILARITY, recall: float = RECALL, trees: int = TREES) -> int:
    """The longest matched prefix at which texts of this similarity meet in some trie as often as wanted."""
    depth = DEEPEST
    while depth > 1 and 1 - (1 - similarity ** depth) ** trees < recall:
        depth -= 1
    return depth


def _text_shingles(part: Slice, width: int) -> tuple[np.ndarray, np.ndarray]:
    mapped = SPACED[part.data]
    words = find_words(part, mapped)
    return shingles(RollingHash(part.data).ranges(words.start, words.end), words, width)


def trie_keys(part: Slice, width: int, trees: int, depth: int) -> Sequence:
    """For each text, the prefixes of its MinHash signature in all tries; none for a text without words."""
    hashes, bounds = _text_shingles(part, width)
    full = np.flatnonzero(np.diff(bounds))
    keys = np.zeros((trees, len(full)), np.uint64)
    if len(full):
        steps = mix(np.arange(1, trees * depth + 1, dtype=np.uint64)) | np.uint64(1)
        for tree in range(trees):
            for step in steps[tree * depth:(tree + 1) * depth]:
                least = np.minimum.reduceat((hashes ^ (step >> np.uint64(7))) * step, bounds[full])
                keys[tree] = mix(keys[tree] + least)
            keys[tree] += np.uint64(tree)
    counts = np.zeros(len(part), np.int64)
    counts[full] = trees
    ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    return [pa.ListArray.from_arrays(ends, pa.array(keys.T.reshape(-1).view(np.int64)))]


def linked_texts(ids: np.ndarray, block: np.ndarray, keys: np.ndarray, hashes: np.ndarray, bounds: np.ndarray,
                 similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each text with others of its group, and the least id that it is connected with.

    ``block`` is 0 where all pairs count, else 1 and 2: then only pairs of one with the other do.
    """
    n = len(ids)
    # shingles as numbers from 0, each once per text
    values, number = np.unique(hashes, return_inverse=True)
    own = np.unique(np.repeat(np.arange(n), np.diff(bounds)) * len(values) + number)
    text, number = own // len(values), own % len(values)
    edge = np.searchsorted(text, np.arange(n + 1))
    size = np.diff(edge)
    links, parent = np.zeros(n, np.int64), np.arange(n)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    mark = np.zeros(len(values), bool)
    for i in range(n - 1):
        other = i + 1 + np.flatnonzero((keys[i + 1:] == keys[i]).any(axis=1))
        if block[i]:
            other = other[block[other] != block[i]]
        least, most = np.minimum(size[other], size[i]), np.maximum(size[other], size[i])
        other = other[least >= similarity * most]  # sets of such sizes can be alike
        if not len(other):
            continue
        mark[number[edge[i]:edge[i + 1]]] = True
        start = np.concatenate([[0], np.cumsum(size[other])])
        at = np.repeat(edge[other] - start[:-1], size[other]) + np.arange(start[-1])
        both = np.add.reduceat(mark[number[at]].astype(np.int64), start[:-1])
        mark[number[edge[i]:edge[i + 1]]] = False
        alike = other[both >= similarity * (size[i] + size[other] - both)]
        links[i] += len(alike)
        links[alike] += 1
        for j in alike.tolist():
            a, b = root(i), root(j)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return links, ids[[root(i) for i in range(n)]]


def _verify(width: int, similarity: float):
    """Compare the texts of each group of an Arrow stream sorted by (group, low, high)."""
    names = ["number", "links", "first"]

    def compare(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.sort_by("number").combine_chunks()
        number = rows["number"].to_numpy()
        rows = rows.filter(pa.array(np.concatenate([[True], number[1:] != number[:-1]])))  # a repeated row counts once
        found = [_text_shingles(part, width) for part in slices(rows["text"])]
        hashes = np.concatenate([h for h, _ in found])
        bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(b) for _, b in found]))])
        keys = np.array(rows["keys"].combine_chunks().flatten()).reshape(rows.num_rows, -1)
        low, high, own = (rows[c].to_numpy() for c in ("low", "high", "own"))
        block = np.where(low == high, 0, np.where(own == low, 1, 2))
        ids = rows["number"].to_numpy()
        links, first = linked_texts(ids, block, keys, hashes, bounds, similarity)
        some = links > 0
        return pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, links, first)], names)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []
        last = None
        for batch in batches:
            group = np.stack([batch.column(c).to_numpy() for c in ("group", "low", "high")], axis=1)
            new = np.flatnonzero((group[1:] != group[:-1]).any(axis=1)) + 1
            for a, b in zip([0, *new.tolist()], [*new.tolist(), len(group)]):
                if a == b:
                    continue
                key = tuple(group[a])
                if key != last and waiting:
                    yield compare(pa.concat_tables(waiting))
                    waiting = []
                last = key
                waiting.append(pa.Table.from_batches([batch.slice(a, b - a)]))
        if waiting:
            yield compare(pa.concat_tables(waiting))

    return verify


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, width: int = SHINGLE_WORDS,
                    recall: float = RECALL, trees: int = TREES, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """doc_id, class_id, text_id and n_links of every document.

    Two different texts are linked if the Jaccard similarity of their sets of five consecutive words is at
    least ``similarity``; words are runs of anything but ASCII white space, and a text of fewer than five,
    but not none, has one shingle.  ``text_id`` is the least doc_id with the same text, ``n_links`` the
    number of other texts linked to it, and ``class_id`` the least doc_id that links and copies connect
    it with.  A text that is null or has no word is alone in its class.  Repeated rows are copies; a null
    doc_id counts as larger than all others.
    """
    return _text_classes(docs, similarity, width, recall, trees, block_texts).select("doc_id", "class_id", "text_id", "n_links")


def _text_classes(docs: DataFrame, similarity: float = SIMILARITY, width: int = SHINGLE_WORDS, recall: float = RECALL,
                  trees: int = TREES, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """Also the text's hashes ``_a`` and ``_b``, and ``_first``, whether it is the one text that stands for its class."""
    spark = docs.sparkSession
    depth = prefix_depth(similarity, recall, trees)
    keyed = materialize(with_text_columns(
        docs.select("doc_id", *text_key(F.col("text")), "text"), "text", ["doc_id", "_a", "_b"], "keys array<long>",
        lambda part: trie_keys(part, width, trees, depth)), "trie-keys")
    wordless = keyed.filter(F.size("keys") == 0).select(
        "doc_id", F.col("doc_id").alias("class_id"), F.col("doc_id").alias("text_id"), F.lit(0).cast("long").alias("n_links"),
        "_a", "_b", F.lit(True).alias("_first"))
    copies = keyed.filter(F.size("keys") > 0)
    # numbered once written, so the numbers hold whatever is run again
    texts = materialize(copies.groupBy("_a", "_b").agg(F.min("doc_id").alias("text_id"), F.first("keys").alias("keys"))
                        .withColumn("number", F.monotonically_increasing_id()), "distinct-texts")
    label = F.struct(F.coalesce("text_id", F.lit(_NO_ID)).alias("order"), F.col("number").alias("id")).alias("label")

    # texts that meet under some trie node, directly or through others
    candidates = component_labels(
        texts.select(F.col("number").alias("node"), F.explode("keys").alias("ident")),
        texts.select(F.col("number").alias("node"), label))
    candidates = candidates.select(F.col("node").alias("number"), F.col("label.id").alias("group"))
    sizes = candidates.groupBy("group").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(
        "group", F.ceil(F.col("_n") / block_texts).cast("int").alias("_blocks"))
    block = F.pmod(F.xxhash64("number"), F.col("_blocks")).cast("int")
    blocks = candidates.join(sizes, "group").withColumn("own", block).join(
        texts.withColumn("_id", F.coalesce("text_id", F.lit(_NO_ID))).drop("text_id"), "number")
    source = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("_id"), *text_key(F.col("text")), "text")
    rows = blocks.join(source, ["_id", "_a", "_b"]).select(
        "group", "own", "number", "keys", "text",
        F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other")).select(
        "group", F.least("own", "_other").alias("low"), F.greatest("own", "_other").alias("high"),
        "own", "number", "keys", "text")
    share_package(spark)
    linked = materialize(
        rows.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high").mapInArrow(
            _verify(width, similarity), "number long, links long, first long"), "verified-links")

    links = linked.groupBy("number").agg(F.sum("links").alias("n_links"))
    members = linked.select(F.col("number").alias("node"), F.col("first").alias("ident")).union(
        linked.select("first", "first"))
    classes = component_labels(members, links.join(texts, "number").select(F.col("number").alias("node"), label))
    found = links.join(classes, links["number"] == classes["node"]).select(
        "number", F.col("label.order").alias("class_id"), "n_links", (F.col("label.id") == F.col("number")).alias("_first"))
    named = texts.select("_a", "_b", "text_id", "number").join(found, "number", "left")
    return copies.select("doc_id", "_a", "_b").join(named, ["_a", "_b"]).select(
        "doc_id", F.nullif(F.coalesce("class_id", "text_id"), F.lit(_NO_ID)).alias("class_id"), "text_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"), "_a", "_b",
        F.coalesce("_first", F.lit(True)).alias("_first")).unionByName(wordless)


def one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the least doc_id of every class of near duplicates.

    Documents are told apart by doc_id and text, so different texts that share a doc_id, or have none, are judged
    one by one.  Of rows that agree in both one stays.
    """
    def pick(docs: DataFrame) -> DataFrame:
        key = ["_id", "_a", "_b"]
        number = F.coalesce("doc_id", F.lit(_NO_ID)).alias("_id")
        first = _text_classes(docs).filter("_first and doc_id <=> text_id").select(number, "_a", "_b")
        return docs.select("*", number, *text_key(F.col("text"))).join(first, key, "left_semi").dropDuplicates(key).drop(*key)

    return under_own_names(docs, pick)


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return near_duplicates(read_documents(spark, source_dir))
