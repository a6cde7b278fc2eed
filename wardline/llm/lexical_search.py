"""Ranked lexical search: the best documents for each query item by weighted term frequency.

One pass over the texts keeps, for every document, its length and how often it holds each query term.
The ranking then works on blocks of documents.  A bitmap for each term says which documents of a block
hold it; read across the terms of an item, the bitmaps give every document a presence mask, and
documents with equal masks form a group.  A group's score can't exceed the sum of its terms' greatest
scores in the block, so the groups are scored from the highest bound down until the next bound is below
the worst document still on the item's list.  The list lives on from block to block within a task, and
Spark ranks the lists of all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.llm.tables import read_corpus_table, read_documents
from wardline.llm.texts import share_package, text_rows, with_text_columns
from wardline.llm.words import ALPHANUMERIC, RollingHash, Slice, find_words
from wardline.session import materialize

# Terms of all items searched in one pass; more items than that make for further passes.
PASS_TERMS = 500_000
# Documents scored at first; the number doubles until no group can reach the list any more.
FIRST_SCORED = 256
_NO_ID = np.iinfo(np.int64).min  # sorts before every other id


def _term_hashes(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and text number of every term, and the number of terms of each text."""
    mapped = ALPHANUMERIC[part.data]
    words = find_words(part, mapped)
    return RollingHash(mapped).ranges(words.start, words.end), words.text, words.counts


def _item_terms(part: Slice) -> tuple[np.ndarray, Sequence]:
    hashes, text, _ = _term_hashes(part)
    return text, [hashes.view(np.int64)]


def _passes(items: DataFrame, item_id: str, pass_terms: int) -> Iterator[list[tuple[object, np.ndarray]]]:
    """Items and their distinct terms, in portions of at most ``pass_terms`` terms (or one longer item)."""
    terms = text_rows(items, "text", [item_id], "term long", _item_terms)
    some, total = [], 0
    for item, own in terms.groupBy(item_id).agg(F.collect_set("term")).toLocalIterator():
        if some and total + len(own) > pass_terms:
            yield some
            some, total = [], 0
        some.append((item, np.array(own, np.int64).view(np.uint64)))
        total += len(own)
    if some:
        yield some


def _postings(vocabulary) -> Callable[[Slice], Sequence]:
    """Length of each text, and the vocabulary's terms in it with their numbers of occurrences."""
    def count(part: Slice) -> Sequence:
        known, terms = vocabulary.value
        hashes, text, lengths = _term_hashes(part)
        at = np.flatnonzero(known[hashes >> np.uint64(44)])
        number = np.minimum(np.searchsorted(terms, hashes[at]), len(terms) - 1)
        real = terms[number] == hashes[at]
        pairs, times = np.unique(text[at[real]] * len(terms) + number[real], return_counts=True)
        bounds = pa.array(np.searchsorted(pairs, np.arange(len(part) + 1) * len(terms)), pa.int32())
        return [lengths, pa.ListArray.from_arrays(bounds, pa.array(pairs % len(terms), pa.int32())),
                pa.ListArray.from_arrays(bounds, pa.array(times, pa.int32()))]

    return count


def _groups(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of each document and one document of each group, from a row of bits per term."""
    mask = np.packbits(present, axis=0)
    mask = np.vstack([mask, np.zeros((-len(mask) % 8, mask.shape[1]), np.uint8)])
    group = np.zeros(mask.shape[1], np.int64)
    for word in np.ascontiguousarray(mask.T).view(np.uint64).T:  # 64 terms at a time
        _, own = np.unique(word, return_inverse=True)
        _, first, group = np.unique(group * (own.max() + 1) + own, return_index=True, return_inverse=True)
    return group, first


class _Block:
    """Consecutive documents: ids, a bitmap for each term, and the scores that their terms bring."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, total: int):
        ids, lengths, terms, times = batch.columns
        self.ids = pc.fill_null(ids.cast(pa.int64()), int(_NO_ID)).to_numpy()
        self.bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(terms).to_numpy())])
        self.term = terms.flatten().to_numpy().astype(np.int64)
        tf = times.flatten().to_numpy().astype(np.int64)
        distinct, back = np.unique(lengths.to_numpy(), return_inverse=True)
        # in whole numbers of any size: length times documents may exceed 64 bits
        norm = np.array([50 + 50 * n * documents // total for n in distinct.tolist()], np.int64)[back]
        doc = np.repeat(np.arange(len(batch)), np.diff(self.bounds))
        self.score = weights[self.term] * (1_000_000_000 * tf // (1000 * tf + 20 * norm[doc]))
        self.best = np.zeros(len(weights), np.int64)
        np.maximum.at(self.best, self.term, self.score)
        present = np.zeros((len(weights), len(batch)), bool) if len(weights) * len(batch) < 1 << 26 else None
        self._bits = None
        if present is not None:
            present[self.term, doc] = True
            self._bits = np.packbits(present, axis=1)
        else:  # a large vocabulary: bitmaps are made for each item
            order = np.argsort(self.term, kind="stable")
            self._doc = doc[order]
            self._from = np.searchsorted(self.term[order], np.arange(len(weights) + 1))

    def presence(self, terms: np.ndarray) -> np.ndarray:
        """For each of ``terms``, which documents hold it."""
        if self._bits is not None:
            return np.unpackbits(self._bits[terms], axis=1, count=len(self.ids))
        out = np.zeros((len(terms), len(self.ids)), np.uint8)
        for row, term in zip(out, terms.tolist()):
            row[self._doc[self._from[term]:self._from[term + 1]]] = 1
        return out

    def scores(self, docs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Scores of some documents for the terms that ``wanted`` marks."""
        count = np.diff(self.bounds)[docs]
        ends = np.cumsum(count)
        at = np.repeat(self.bounds[docs] - ends + count, count) + np.arange(count.sum())
        until = np.concatenate([[0], np.cumsum(np.where(wanted[self.term[at]], self.score[at], 0))])
        return until[ends] - until[ends - count]


def _improve(block: _Block, terms: np.ndarray, wanted: np.ndarray, best: tuple[np.ndarray, np.ndarray],
             size: int) -> tuple[np.ndarray, np.ndarray]:
    """An item's list (scores, ids) after a block, by groups of equal presence masks."""
    terms = terms[block.best[terms] > 0]
    if not len(terms):
        return best
    present = block.presence(terms)
    group, first = _groups(present)
    bound = block.best[terms] @ present[:, first].astype(np.int64)
    order = np.argsort(-bound[group], kind="stable")  # documents by their group's bound
    bound = bound[group][order]
    start, step = 0, FIRST_SCORED
    while start < len(order):
        worst = best[0][-1] if len(best[0]) == size else 1
        # documents that tie with the last one may still come before it by their id
        end = min(start + step, int(np.searchsorted(-bound, -worst, "right")))
        if end <= start:
            break
        docs = order[start:end]
        scores = np.concatenate([best[0], block.scores(docs, wanted)])
        ids = np.concatenate([best[1], block.ids[docs]])
        ranked = np.lexsort((ids, -scores))[:size]
        ranked = ranked[scores[ranked] > 0]
        best = scores[ranked], ids[ranked]
        start, step = end, step * 2
    return best


def _rank(search, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best documents of a task's blocks for each item."""
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, documents, total = search.value
        none = np.zeros(0, np.int64)
        lists = [(none, none)] * len(items)
        wanted = np.zeros(len(weights), bool)
        for batch in batches:
            if not len(batch):
                continue
            block = _Block(batch, weights, documents, total)
            for i, terms in enumerate(items):
                wanted[terms] = True
                lists[i] = _improve(block, terms, wanted, lists[i], size)
                wanted[terms] = False
        for i, (scores, ids) in enumerate(lists):
            if len(ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), i, np.int32)), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)],
                    names=["item", "doc_id", "score"])

    return rank


def _search(docs: DataFrame, items: list[tuple[object, np.ndarray]], id_field: T.StructField, size: int) -> DataFrame:
    """The ranking of one portion of the items."""
    spark = docs.sparkSession
    vocabulary = np.unique(np.concatenate([terms for _, terms in items]))
    known = np.zeros(1 << 20, bool)
    known[vocabulary >> np.uint64(44)] = True
    postings = materialize(with_text_columns(
        docs, "text", ["doc_id"], "length long, terms array<int>, times array<int>",
        _postings(spark.sparkContext.broadcast((known, vocabulary)))), "postings")

    documents, total = postings.filter("length > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    # one row for each term of this pass at most
    holders = dict(map(tuple, postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator()))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(t, 0) + 1)))
                        for t in range(len(vocabulary))], np.int64)
    numbered = [np.searchsorted(vocabulary, terms) for _, terms in items]
    search = spark.sparkContext.broadcast((numbered, weights, documents, total))
    found = postings.filter(F.size("terms") > 0).mapInArrow(_rank(search, size), "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], T.StructType(
        [T.StructField("item", T.IntegerType()), T.StructField("item_id", id_field.dataType)]))
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, size: int = 50, item_id: str = "item_id",
                     pass_terms: int = PASS_TERMS) -> DataFrame:
    """The ``size`` best documents of every item: item_id, rank, doc_id (a whole number) and score.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, A-Z in lower case; a document of
    any length counts whole.  Rare terms weigh more, and occurrences count for less in longer documents and
    the more there are.  Equal scores rank by ascending doc_id, a null id first.  Null and empty texts have
    no terms: such documents are never found and such items find nothing, so empty tables give no rows.
    Repeated documents are ranked one by one; rows that share an item id make one item of all their terms.
    Other columns, whatever their names, play no part.
    """
    share_package(docs.sparkSession)
    docs, field = docs.select("doc_id", "text"), items.schema[item_id]
    result = T.StructType([T.StructField("item_id", field.dataType), *T.StructType.fromDDL("rank int, doc_id long, score long")])
    found = docs.sparkSession.createDataFrame([], result)
    for some in _passes(items.select(item_id, "text"), item_id, pass_terms):
        found = found.unionByName(_search(docs, some, field, size))
    return found


def benchmark_rankings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents closest in words to each benchmark item."""
    return ranked_documents(read_documents(spark, source_dir), read_corpus_table(spark, source_dir, "benchmark"))
