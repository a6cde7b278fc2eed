"""Removing every stretch of 200 bytes that a corpus has more than once.

A shard of text gets a suffix array, and neighbours in it that share 200 bytes mark repeated windows.  So
that equal windows meet in one shard, texts are not dealt out by document but by content: every window has
an anchor, the 64 bytes in it with the least hash, and equal windows have equal anchors.  Anchors that the
corpus has only once need no further look, which leaves the passages that may repeat.

Passages with a very common anchor are dealt over several shards.  These keep a sorted list of the windows'
hashes, cut at the same values everywhere, and each looks its own up in the others' by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.suffix_arrays import common_prefixes, suffix_array
from wardline.llm.tables import read_documents
from wardline.llm.texts import share_package, text_rows, under_own_names, with_text_columns
from wardline.llm.words import RollingHash, Slice, sums
from wardline.session import materialize

WINDOW = 200
ANCHOR = 64
LONGEST_RUN = 1024  # windows of one passage; a longer run of the same anchor gives several
SHARD_BYTES = 1 << 20
SHARD_PASSAGES = 1_000  # passages of one anchor in a shard


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


def passages(part: Slice) -> tuple[np.ndarray, Sequence[np.ndarray]]:
    """Runs of windows with the same anchor: text, anchor, hash of all bytes, first window, end, anchor's places."""
    empty = np.zeros(0, np.int64)
    if len(part.data) < WINDOW:
        return empty, [empty] * 5
    rolling = RollingHash(part.data)
    grams = rolling.windows(ANCHOR)
    least = _least(grams, WINDOW - ANCHOR + 1)
    size = np.diff(part.offsets)
    fits = np.flatnonzero(size >= WINDOW)
    new = np.concatenate([[True], least[1:] != least[:-1]])
    new[part.offsets[:-1][fits]] = True
    inside = np.zeros(len(least) + 1, np.int8)
    np.add.at(inside, part.offsets[:-1][fits], 1)
    np.add.at(inside, part.offsets[1:][fits] - WINDOW + 1, -1)
    inside = np.cumsum(inside[:-1]).astype(bool)
    edges = np.flatnonzero(new | np.concatenate([[False], inside[1:] != inside[:-1]]))
    start, end = edges, np.append(edges[1:], len(least))
    start, end = start[inside[start]], end[inside[start]]
    pieces = -(-(end - start) // LONGEST_RUN)
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.repeat(start, pieces) + number * LONGEST_RUN
    end = np.minimum(start + LONGEST_RUN, np.repeat(end, pieces))
    if not len(start):
        return empty, [empty] * 5
    # an anchor that a passage has in two places may stand for windows that repeat within it
    values = least[start]
    anchors = np.sort(grams[np.isin(grams, values)]) if len(values) < 64 else np.sort(grams[_members(grams, values)])
    places = np.searchsorted(anchors, values, "right") - np.searchsorted(anchors, values, "left")
    text = np.searchsorted(part.offsets, start, "right") - 1
    begin = part.offsets[text]
    return text, [values.view(np.int64), rolling.ranges(start, end + WINDOW - 1).view(np.int64), start - begin,
                  end - begin, np.minimum(places, 2)]


def _members(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which values are among the wanted ones."""
    some = np.zeros(1 << 16, bool)
    some[wanted >> np.uint64(48)] = True
    maybe = np.flatnonzero(some[values >> np.uint64(48)])
    wanted = np.sort(wanted)
    at = np.minimum(np.searchsorted(wanted, values[maybe]), len(wanted) - 1)
    return maybe[wanted[at] == values[maybe]]


def _runs(flags: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end of each run of true flags with one owner."""
    new = np.concatenate([[True], owner[1:] != owner[:-1]])
    last = np.append(new[1:], True)
    first = np.flatnonzero(flags & (new | ~np.concatenate([[False], flags[:-1]])))
    return first, np.flatnonzero(flags & (last | ~np.append(flags[1:], False))) + 1


def _groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """An Arrow stream sorted by ``keys`` as tables of whole groups, with the first row of each group."""
    held: list[pa.Table] = []

    def starts(table: pa.Table) -> np.ndarray:
        key = np.stack([table[k].to_numpy() for k in keys], axis=1)
        return np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]).any(axis=1)]))

    for batch in batches:
        if not batch.num_rows:
            continue
        own = pa.Table.from_batches([batch])
        last = int(starts(own)[-1])
        if held:
            same = all(held[-1][k][-1].as_py() == own[k][0].as_py() for k in keys)
            if same and last == 0:  # one group goes on
                held.append(own)
                continue
        table = pa.concat_tables([*held, own.slice(0, last)])
        held = [own.slice(last)]
        if table.num_rows:
            yield table, starts(table)
    if held:
        table = pa.concat_tables(held)
        yield table, starts(table)


def repeated_windows(texts: list[bytes], windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the first ``windows`` windows of each text: their text, their place in it, and whether another is equal."""
    size = np.array([len(t) for t in texts])
    starts = np.cumsum(size) - size
    data = np.frombuffer(b"".join(texts), np.uint8)
    owner = np.repeat(np.arange(len(texts)), windows)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    place = starts[owner] + at
    wanted = np.zeros(len(data), bool)
    wanted[place] = True
    order = suffix_array(data, WINDOW, wanted)
    equal = common_prefixes(data, order, starts, WINDOW) >= WINDOW
    repeated = np.zeros(len(data), bool)
    repeated[order] = equal | np.append(equal[1:], False)
    return owner, at, repeated[place]


_RESULT = ("anchor long, passage long, spans array<int>, part int, shard int, hashes array<long>, "
           "passages array<long>, places array<int>")


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of each passage; of anchors in several shards also the sorted hashes of all windows."""
    names = [f.split()[0] for f in _RESULT.split(", ")]
    for table, groups in _groups(batches, ["anchor", "shard"]):
        text = table["text"].combine_chunks()
        total = np.concatenate([[0], np.cumsum(pc.binary_length(text).to_numpy())])
        bounds = np.append(groups, table.num_rows)
        k = 0
        while k < len(groups):
            end = int(np.searchsorted(total[bounds], total[bounds[k]] + SHARD_BYTES, "right")) - 1
            end = max(end, k + 1)
            rows = table.slice(bounds[k], bounds[end] - bounds[k])
            k = end
            texts = rows["text"].to_pylist()
            anchor, passage, shard, shards = (rows[c].to_numpy() for c in ("anchor", "passage", "shard", "shards"))
            count = np.array([len(t) - WINDOW + 1 for t in texts])
            owner, at, repeated = repeated_windows(texts, count)
            first, last = _runs(repeated, owner)
            spans: list[list[int]] = [[] for _ in texts]
            for t, a, b in zip(owner[first].tolist(), at[first].tolist(), at[last - 1].tolist()):
                spans[t] += [a, b + 1]
            out = [(int(anchor[t]), int(passage[t]), s, None, None, None, None, None) for t, s in enumerate(spans) if s]
            for value in np.unique(anchor[shards > 1]):  # merged with other shards later
                own = np.flatnonzero(anchor == value)
                parts = int(shards[own[0]])
                hashes = np.concatenate([RollingHash(np.frombuffer(texts[t], np.uint8)).windows(WINDOW) for t in own])
                whose, where = np.repeat(passage[own], count[own]), np.concatenate([np.arange(count[t]) for t in own])
                order = np.argsort(hashes, kind="stable")
                cuts = np.array([(p << 64) // parts for p in range(parts)], np.uint64)
                edge = np.append(np.searchsorted(hashes[order], cuts), len(order))
                for p in range(parts):
                    some = order[edge[p]:edge[p + 1]]
                    out.append((int(value), 0, None, p, int(shard[own[0]]), hashes[some].view(np.int64), whose[some],
                                where[some]))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), _RESULT_TYPES)], names)


_RESULT_TYPES = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.int32(), pa.int32(), pa.list_(pa.int64()),
                 pa.list_(pa.int64()), pa.list_(pa.int32())]


def _merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that another shard of the same anchor has too, found by binary search in its sorted hashes."""
    for table, groups in _groups(batches, ["anchor", "part"]):
        for a, b in zip(groups, np.append(groups[1:], table.num_rows)):
            lists = [table["hashes"][i].values.to_numpy().view(np.uint64) for i in range(a, b)]
            passage, place = [], []
            for i, own in enumerate(lists):
                found = np.zeros(len(own), bool)
                for j, other in enumerate(lists):
                    if i != j and len(other):
                        found |= other[np.minimum(np.searchsorted(other, own), len(other) - 1)] == own
                passage.append(table["passages"][int(a) + i].values.to_numpy()[found])
                place.append(table["places"][int(a) + i].values.to_numpy()[found])
            passage, place = np.concatenate(passage), np.concatenate(place)
            order = np.lexsort((place, passage))
            passage, place = passage[order], place[order]
            first = np.flatnonzero(np.concatenate([[True], (passage[1:] != passage[:-1]) | (place[1:] != place[:-1] + 1)]))
            if len(passage):
                last = np.append(first[1:], len(place)) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first), table["anchor"][int(a)].as_py())), pa.array(passage[first]),
                     pa.array(np.stack([place[first], place[last] + 1], axis=1).tolist(), pa.list_(pa.int32()))],
                    ["anchor", "passage", "spans"])


def _cut_passages(part: Slice, wanted: pa.Array) -> tuple[np.ndarray, Sequence]:
    """The bytes of the passages that ``wanted`` lists for each text."""
    owner = np.repeat(np.arange(len(part)), pc.list_value_length(wanted).to_numpy())
    flat = wanted.flatten()
    begin = part.offsets[owner]
    start, end = begin + flat.field("start").to_numpy(), begin + flat.field("stop").to_numpy() + WINDOW - 1
    data = part.data.tobytes()
    return owner, [flat.field("anchor"), flat.field("passage"), flat.field("shard"), flat.field("shards"),
                   pa.array([data[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary())]


def _keyed(docs: DataFrame) -> DataFrame:
    """Adds ``_id`` and ``_text``, by which documents are told apart even if they share an id or have none."""
    return docs.withColumns({"_id": F.coalesce("doc_id", F.lit(-1)), "_text": F.xxhash64("text")})


def repeated_spans(docs: DataFrame, shard_passages: int = SHARD_PASSAGES) -> DataFrame:
    """``_id``, ``_text`` and ``repeated``, the windows of each text that the corpus has elsewhere: first, end, first, end ...

    ``_id`` and ``_text`` stand for a document, as ``_keyed`` adds them.
    """
    spark = docs.sparkSession
    share_package(spark)
    docs = _keyed(docs.select("doc_id", "text"))
    found = materialize(text_rows(docs, "text", ["_id", "_text"], "anchor long, passage long, start int, stop int, places int",
                                  passages), "passages")
    common = found.groupBy("anchor").agg(F.sum("places").alias("_places")).filter("_places > 1").select("anchor")
    found = materialize(found.join(common, "anchor", "left_semi"), "repeated-anchors")

    distinct = found.groupBy("anchor", "passage").agg(
        F.min(F.struct("_id", "_text", "start", "stop")).alias("_at"), F.sum("places").alias("_places"))
    shards = distinct.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / shard_passages).cast("int").alias("shards"))
    listed = distinct.join(shards, "anchor").withColumn("shard", F.pmod(F.xxhash64("passage"), "shards").cast("int"))
    by_text = listed.groupBy("_at._id", "_at._text").agg(F.collect_list(F.struct(
        "anchor", "passage", "shard", "shards", F.col("_at.start").alias("start"), F.col("_at.stop").alias("stop"))).alias("_wanted"))
    texts = text_rows(docs.join(by_text, ["_id", "_text"]),
                      "text", [], "anchor long, passage long, shard int, shards int, text binary", _cut_passages, ["_wanted"])
    searched = materialize(texts.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard").mapInArrow(
        _search_shards, _RESULT), "shard-windows")
    merged = searched.filter("part is not null").select("anchor", "part", "hashes", "passages", "places").repartition(
        "anchor", "part").sortWithinPartitions("anchor", "part").mapInArrow(
        _merge_shards, "anchor long, passage long, spans array<int>")
    # a passage that the corpus has twice as a whole is repeated as a whole
    whole = found.groupBy("anchor", "passage").agg(F.count(F.lit(1)).alias("_n"), F.max(F.col("stop") - F.col("start")).alias(
        "_size")).filter("_n > 1").select("anchor", "passage", F.array(F.lit(0), F.col("_size")).alias("spans"))
    spans = searched.filter("part is null").select("anchor", "passage", "spans").union(merged).union(whole).groupBy(
        "anchor", "passage").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    return found.join(spans, ["anchor", "passage"]).groupBy("_id", "_text").agg(F.flatten(F.collect_list(
        F.transform("spans", lambda at: at + F.col("start")))).alias("repeated"))


def _covered(part: Slice, windows: pa.Array) -> np.ndarray:
    """Which bytes lie in a repeated window."""
    counts = pc.fill_null(pc.list_value_length(windows), 0).to_numpy()
    flat = windows.flatten().to_numpy().astype(np.int64) + np.repeat(part.offsets[:-1], counts)
    change = np.zeros(len(part.data) + WINDOW, np.int64)
    np.add.at(change, flat[::2], 1)
    np.add.at(change, flat[1::2] + WINDOW - 1, -1)
    return np.cumsum(change)[:len(part.data)] > 0


def _digest(part: Slice, windows: pa.Array) -> Sequence:
    gone = _covered(part, windows)
    first, _ = _runs(gone, np.repeat(np.arange(len(part)), np.diff(part.offsets))) if len(gone) else (gone, gone)
    kept, size = part.data[~gone], np.diff(part.offsets)
    removed = sums(gone.astype(np.int64), part.offsets)
    ends = np.concatenate([[0], np.cumsum(size - removed)])
    spans = np.searchsorted(first, part.offsets)
    return [size, removed, np.diff(spans), [hashlib.sha256(kept[a:b]).hexdigest() for a, b in zip(ends, ends[1:])]]


def _cleaned(part: Slice, windows: pa.Array) -> Sequence:
    gone = _covered(part, windows)
    kept = part.data[~gone].tobytes()
    ends = np.concatenate([[0], np.cumsum(np.diff(part.offsets) - sums(gone.astype(np.int64), part.offsets))]).tolist()
    return [[kept[a:b].decode("utf-8", "ignore") for a, b in zip(ends, ends[1:])]]


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated window cut out of the text, the first occurrence too.

    Where a cut leaves part of a character, that is dropped as well.  Null texts stay null.
    """
    def cut(docs: DataFrame) -> DataFrame:
        marked = _keyed(docs).join(repeated_spans(docs), ["_id", "_text"], "left")
        others = [c for c in docs.columns if c != "text"]
        kept = with_text_columns(marked.withColumn("_null", F.col("text").isNull()), "text", [*others, "_null"],
                                 "_kept string", _cleaned, ["repeated"])
        return kept.select(*[F.when(~F.col("_null"), F.col("_kept")).alias(c) if c == "text" else c for c in docs.columns])

    return under_own_names(docs, cut)


def repeat_digests(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of every text, as if repeats had been cut out.

    A null text is empty; texts under 200 bytes have no window.  Repeated rows are documents of their own,
    so all their windows repeat.
    """
    marked = _keyed(docs.select("doc_id", "text")).join(repeated_spans(docs), ["_id", "_text"], "left")
    return with_text_columns(marked, "text", ["doc_id"], "n_bytes long, n_removed long, n_spans long, kept_sha256 string",
                             _digest, ["repeated"])


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each document loses if everything that the corpus has twice is removed."""
    return repeat_digests(read_documents(spark, source_dir))
