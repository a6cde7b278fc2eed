"""Benchmark passages in a corpus, found with a generalised suffix automaton of the test items.

The automaton accepts every run of words that occurs in any item.  Streaming a document's words through
it gives, at each word, the longest run that ends there and occurs in an item; the word is hit where that
run holds a whole window.  Words that no item has end every run, and so do pairs that no item has, so
numpy first picks the stretches of known pairs that are long enough, and only these are streamed.

A passage in which words were changed may hold no whole window.  With a coverage limit, shorter runs count
too: a stretch about as long as an item is hit as a whole if its runs hold that share of the item's words.

The items are the small side: they are read into automata of at most ``PART_WORDS`` words each, which
bounds what is broadcast; a longer benchmark takes several automata, one pass over the documents each.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.tables import read_corpus_table, read_documents
from wardline.llm.texts import under_own_names, with_text_columns
from wardline.llm.words import ALPHANUMERIC, RollingHash, Slice, find_words, slices

PART_WORDS = 500_000
COVERAGE = 0.8  # share of an item's words from which a changed copy counts as one
RUN_WORDS = 5  # shortest run that counts for the coverage


class ItemAutomaton:
    """Suffix automaton over the word numbers of many items, with the items in which each window occurs."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int, coverage: float | None = None):
        self.window, self.coverage = window, coverage
        self._names, self._sizes = [i for i, _ in items], [len(h) for _, h in items]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(h for _, h in items)]))
        self.shortest = min([window if coverage is None else min(window, RUN_WORDS), *self._sizes])
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]
        self._items: dict[int, set[str]] = {}  # by the state of a whole window
        self._short: dict[int, dict[int, set[str]]] = {}  # by state and length, of items below a window
        numbered = [(i, np.searchsorted(self.vocabulary, h).tolist()) for i, h in items]
        pairs = set()
        for _, words in numbered:
            last = 0
            for word in words:
                last = self._extend(last, word)
            pairs.update(a * len(self.vocabulary) + b for a, b in zip(words, words[1:]))
        self.pairs = np.array(sorted(pairs), np.int64)
        runs = array("q")  # state, item and place of every run of RUN_WORDS words
        for own, (item, words) in enumerate(numbered):
            if len(words) < window:
                state = self._walk(words)
                self._short.setdefault(state, {}).setdefault(len(words), set()).add(item)
            else:
                state, length = 0, 0
                for at, word in enumerate(words, 1):
                    state, length = self._step(state, length, word)
                    if length >= window:
                        self._items.setdefault(self._shorten(state, window), set()).add(item)
                    if coverage is not None and length >= RUN_WORDS:
                        runs.extend((self._shorten(state, RUN_WORDS), own, at - RUN_WORDS))
        table = np.array(runs, np.int64).reshape(-1, 3)
        self._runs = table[np.argsort(table[:, 0], kind="stable")].T.copy()
        self.known = np.zeros(1 << 20, bool)
        self.known[self.vocabulary >> np.uint64(44)] = True

    def _new(self, following: dict[int, int], length: int) -> int:
        self._next.append(following)
        self._length.append(length)
        self._link.append(0)
        return len(self._next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """A copy of ``target`` for the runs that reach it over ``state``."""
        copy = self._new(dict(self._next[target]), self._length[state] + 1)
        self._link[copy] = self._link[target]
        self._link[target] = copy
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = copy
            state = self._link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        target = self._next[last].get(word)
        if target is not None:  # another item has this run already
            return target if self._length[target] == self._length[last] + 1 else self._split(last, word, target)
        state, new = last, self._new({}, self._length[last] + 1)
        while state >= 0 and word not in self._next[state]:
            self._next[state][word] = new
            state = self._link[state]
        if state >= 0:
            target = self._next[state][word]
            self._link[new] = target if self._length[target] == self._length[state] + 1 else self._split(
                state, word, target)
        return new

    def _walk(self, words: list[int]) -> int:
        state = 0
        for word in words:
            state = self._next[state][word]
        return state

    def _step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """The longest run that ends with ``word`` and occurs in an item."""
        while state and word not in self._next[state]:
            state = self._link[state]
            length = self._length[state]
        state = self._next[state].get(word, -1)
        return (state, length + 1) if state >= 0 else (0, 0)

    def _shorten(self, state: int, length: int) -> int:
        """The state of a run's last ``length`` words."""
        while self._length[self._link[state]] >= length:
            state = self._link[state]
        return state

    def match(self, words: list[int], hit: np.ndarray, first: int, found: set[str], runs: list[tuple[int, int]]) -> None:
        """Mark in ``hit`` the words of one stretch, the first at ``first``, that lie in a window.

        With a coverage limit, ``runs`` gets the first word and the state of each run of RUN_WORDS words.
        """
        state, length, marked = 0, 0, first
        for i, word in enumerate(words, first + 1):
            state, length = self._step(state, length, word)
            if length >= self.window:
                hit[max(marked, i - self.window):i] = True
                marked = i
                found |= self._items.get(self._shorten(state, self.window), set())
            if self.coverage is not None and length >= RUN_WORDS:
                runs.append((i - RUN_WORDS, self._shorten(state, RUN_WORDS)))
            if self._short:
                above, most = state, length
                while above > 0:
                    for size, items in self._short.get(above, {}).items():
                        if size <= most:
                            hit[i - size:i] = True
                            found |= items
                    above = self._link[above]
                    most = self._length[above]

    def cover(self, runs: list[tuple[int, int]], hit: np.ndarray, found: set[str]) -> None:
        """Mark the stretches of one text whose ``runs`` hold enough of an item's words."""
        word, state = np.array(runs, np.int64).reshape(-1, 2).T
        first, last = (np.searchsorted(self._runs[0], state, side) for side in ("left", "right"))
        count = last - first
        at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        item, place, word = self._runs[1][at], self._runs[2][at], np.repeat(word, count)
        order = np.argsort(item, kind="stable")  # the words of each item stay in order
        names, starts = np.unique(item[order], return_index=True)
        for own, a, b in zip(names.tolist(), starts.tolist(), [*starts[1:].tolist(), len(order)]):
            size = self._sizes[own]
            if (b - a) * RUN_WORDS < self.coverage * size:
                continue
            words, places = word[order[a:b]].tolist(), place[order[a:b]].tolist()
            times, held, left = [0] * size, 0, 0
            for right, start in enumerate(words):
                for p in range(places[right], places[right] + RUN_WORDS):
                    held += not times[p]
                    times[p] += 1
                while start + RUN_WORDS - words[left] > size / self.coverage:
                    for p in range(places[left], places[left] + RUN_WORDS):
                        times[p] -= 1
                        held -= not times[p]
                    left += 1
                if held >= self.coverage * size:
                    hit[words[left]:start + RUN_WORDS] = True
                    found.add(self._names[own])

    def stretches(self, hashes: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """Runs of words that may hold a window: (first word, word numbers)."""
        if not len(self.vocabulary):
            return
        at = np.flatnonzero(self.known[hashes >> np.uint64(44)])
        number = np.minimum(np.searchsorted(self.vocabulary, hashes[at]), len(self.vocabulary) - 1)
        real = self.vocabulary[number] == hashes[at]
        at, number = at[real], number[real]
        if not len(at):
            return
        joined = (at[1:] == at[:-1] + 1) & (text[at[1:]] == text[at[:-1]])
        if len(self.pairs):
            pair = number[:-1] * len(self.vocabulary) + number[1:]
            joined &= self.pairs[np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)] == pair
        else:
            joined[:] = False
        starts = np.flatnonzero(np.concatenate([[True], ~joined]))
        ends = np.append(starts[1:], len(at))
        for a, b in zip(starts[ends - starts >= self.shortest], ends[ends - starts >= self.shortest]):
            yield int(at[a]), number[a:b].tolist()


def item_automata(benchmark: DataFrame, window: int, part_words: int = PART_WORDS,
                  coverage: float | None = None) -> Iterator[ItemAutomaton]:
    """Automata over all items, each of at most ``part_words`` words (or one longer item)."""
    items, total = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).filter("text is not null")
    for item, text in rows.toLocalIterator():
        (part,) = slices(pa.array([text]))
        mapped = ALPHANUMERIC[part.data]
        words = find_words(part, mapped)
        if not len(words.start):
            continue
        if items and total + len(words.start) > part_words:
            yield ItemAutomaton(items, window, coverage)
            items, total = [], 0
        items.append((item, RollingHash(mapped).ranges(words.start, words.end)))
        total += len(words.start)
    yield ItemAutomaton(items, window, coverage)


def _matches(automaton) -> Callable[[Slice], Sequence]:
    def match(part: Slice) -> Sequence:
        own = automaton.value
        mapped = ALPHANUMERIC[part.data]
        words = find_words(part, mapped)
        text = words.text
        hit = np.zeros(len(text), bool)
        found: dict[int, set[str]] = {}
        runs: dict[int, list[tuple[int, int]]] = {}
        for first, numbers in own.stretches(RollingHash(mapped).ranges(words.start, words.end), text):
            t = int(text[first])
            own.match(numbers, hit, first, found.setdefault(t, set()), runs.setdefault(t, []))
        for t, some in runs.items():
            if some:
                own.cover(some, hit, found[t])
        spans: list[list[list[int]]] = [[] for _ in range(len(part))]
        new = np.zeros(len(hit) + 1, bool)
        new[words.bounds] = True  # a run of hit words ends with its text
        starts = np.flatnonzero(hit & (new[:-1] | ~np.concatenate([[False], hit[:-1]])))
        ends = np.flatnonzero(hit & (new[1:] | ~np.concatenate([hit[1:], [False]]))) if len(hit) else starts
        for a, b in zip(starts.tolist(), ends.tolist()):
            t = int(text[a])
            spans[t].append([a - int(words.bounds[t]), b + 1 - int(words.bounds[t]),
                             int(words.start[a] - part.offsets[t]), int(words.end[b] - part.offsets[t])])
        items = [sorted(x for x in found.get(t, ()) if x is not None) for t in range(len(part))]
        return [words.counts, spans, items]

    return match


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, keep: Sequence[str] = ("doc_id",),
                      text: str = "text", part_words: int = PART_WORDS, coverage: float | None = None) -> DataFrame:
    """Words of every document that lie in a benchmark window, and the items they come from.

    Words are runs of letters, digits and characters beyond ASCII, A-Z in lower case.  A window is
    ``window`` consecutive words of an item; an item of fewer words, but not none, is one window.  With
    ``coverage``, a stretch that holds this share of an item's words in runs of at least RUN_WORDS is hit too, with
    the changed words in it; it may be longer than the item by the same share.  Adds
    ``n_words``, ``n_hit``, ``items`` (distinct ids as text, sorted) and ``hit_spans``, arrays of first
    word, end word, first byte and end byte.  A null text has no words; an empty benchmark hits nothing;
    repeated documents are searched one by one; repeated items count once, by their id.
    """
    context = docs.sparkSession.sparkContext
    found = docs.select(*keep, F.col(text).alias("_text"))
    names: list[str] = []
    for k, automaton in enumerate(item_automata(benchmark, window, part_words, coverage)):
        found = with_text_columns(found, "_text", [*keep, *names, "_text"],
                                  f"_words{k} long, _spans{k} array<array<int>>, _items{k} array<string>",
                                  _matches(context.broadcast(automaton)))
        names += [f"_words{k}", f"_spans{k}", f"_items{k}"]
    spans = F.flatten(F.array(*names[1::3]))
    hit = F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s[0], s[1] - 1))))
    return found.select(
        *keep, F.col("_words0").alias("n_words"), F.size(hit).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*names[2::3])))).alias("items"), spans.alias("hit_spans"))


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the byte ranges of ``hit_spans``, which may overlap."""
    data = text.cast("binary")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))

    def piece(a: Column, b: Column) -> Column:
        return data.substr(a + 1, F.greatest(b - a, F.lit(0))).cast("string")

    return F.aggregate(
        F.array_sort(F.transform(spans, lambda s: F.array(s[2], s[3]))), start,
        lambda done, s: F.struct(F.greatest(done["at"], s[1]).alias("at"),
                                 F.concat(done["kept"], piece(done["at"], s[0])).alias("kept")),
        lambda done: F.concat(done["kept"], piece(done["at"], F.octet_length(text))))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` with every benchmark window, and every changed copy of an item, cut out of the text; null texts stay null."""
    def cut(docs: DataFrame) -> DataFrame:
        found = benchmark_matches(docs, benchmark, window, keep=docs.columns, coverage=coverage)
        clean = F.when(F.size("hit_spans") > 0, without_spans(F.col("text"), F.col("hit_spans"))).otherwise(F.col("text"))
        return found.select(*[clean.alias(c) if c == "text" else c for c in docs.columns])

    return under_own_names(docs, cut)


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's words inside benchmark passages of 10 words, and a digest of the items concerned."""
    docs, benchmark = read_documents(spark, source_dir), read_corpus_table(spark, source_dir, "benchmark")
    return benchmark_matches(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
