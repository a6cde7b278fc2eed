"""A document classifier whose verdict also weighs what its site is like, by hierarchical empirical Bayes.

A logistic model on labelled documents gives each document's own evidence.  Averaged over all documents
of a host, and of a path below it, that evidence says how common bad documents are there.  A site with few
documents tells little, so its rate is shrunk toward its host's, and the host's toward the corpus's; how
strongly is estimated from how much the groups differ (the method of moments for a beta prior).  The site's
rate then takes the place of the corpus's as the prior of each of its documents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.quality_rules import text_counts
from wardline.llm.tables import read_corpus_table, read_documents
from wardline.llm.texts import text_key, with_text_columns
from wardline.llm.words import ALPHANUMERIC, RollingHash, Slice, find_words, sums
from wardline.session import materialize

SAMPLE_DOCUMENTS = 20_000  # labelled documents that the logistic model is fitted on, at most about
WORD_SLOTS = 1 << 18
TELLING = 9.0  # log likelihood ratio from which a word counts as more common in bad documents
_UPPER = np.zeros(256, bool)
_UPPER[ord("A"):ord("Z") + 1] = True
_MARKS = np.zeros(256, bool)
_MARKS[list(b"!?")] = True


def _shape(part: Slice) -> np.ndarray:
    """Ratios that tell prose from junk, a row per text."""
    words, chars, symbols, lines, repeats = (np.asarray(c, float) for c in text_counts(part))
    upper = sums(_UPPER[part.data].astype(np.int64), part.offsets)
    marks = sums(_MARKS[part.data].astype(np.int64), part.offsets)
    n, letters = np.maximum(words, 1), np.maximum(chars, 1)
    return np.stack([np.minimum(symbols / n, 1), np.minimum(marks / n, 1), upper / letters, repeats / n,
                     np.minimum(lines / n * 10, 1), np.minimum(chars / n / 10, 3), words < 20], axis=1).astype(float)


def _word_slots(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    mapped = ALPHANUMERIC[part.data]
    words = find_words(part, mapped)
    slots = RollingHash(mapped).ranges(words.start, words.end) >> np.uint64(64 - WORD_SLOTS.bit_length() + 1)
    return slots.astype(np.int64), words.text


def _features(part: Slice) -> Sequence:
    slots, text = _word_slots(part)
    own = np.unique(text * WORD_SLOTS + slots)
    bounds = np.searchsorted(own, np.arange(len(part) + 1) * WORD_SLOTS)
    return [list(_shape(part)), [own[a:b] % WORD_SLOTS for a, b in zip(bounds, bounds[1:])]]


@dataclass
class Evidence:
    """Weights of the logistic model: constant, shape ratios, and words by the slot of their hash."""

    constant: float
    shape: np.ndarray
    words: np.ndarray
    base_rate: float

    def log_odds(self, part: Slice) -> np.ndarray:
        """Log odds that each text is bad."""
        slots, text = _word_slots(part)
        telling = np.flatnonzero(self.words[slots])
        own = np.unique(text[telling] * WORD_SLOTS + slots[telling])  # each word counts once per text
        return (self.constant + _shape(part) @ self.shape
                + np.bincount(own // WORD_SLOTS, self.words[own % WORD_SLOTS], len(part)))


def fit_evidence(shapes: np.ndarray, flat: np.ndarray, owner: np.ndarray, bad: np.ndarray,
                 rounds: int = 300) -> Evidence:
    """Logistic regression on the shape ratios and on the words that are clearly more common in bad documents.

    ``flat`` has the word slots of all documents, ``owner`` the document that each belongs to.
    Without both classes in the sample there is nothing to tell apart and all log odds are very low.
    """
    if not len(bad) or bad.all() or not bad.any():
        return Evidence(-20.0, np.zeros(7), np.zeros(WORD_SLOTS), 1e-6)
    within = [np.bincount(flat[bad[owner] == kind], minlength=WORD_SLOTS) for kind in (False, True)]
    total, share = within[0] + within[1], bad.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = (within[1] * np.log(within[1] / (total * share))
                    + np.nan_to_num(within[0] * np.log(within[0] / (total * (1 - share)))))
    chosen = np.flatnonzero((within[1] > total * share) & (surprise > TELLING))
    place = np.full(WORD_SLOTS, -1)
    place[chosen] = np.arange(len(chosen))
    some = place[flat] >= 0
    rows, columns = owner[some], place[flat[some]]

    x = np.hstack([np.ones((len(bad), 1)), shapes])
    dense, sparse = np.zeros(x.shape[1]), np.zeros(len(chosen))
    fast, slow = [np.zeros_like(dense), np.zeros_like(sparse)], [np.ones_like(dense) * 1e-8, np.ones_like(sparse) * 1e-8]
    for step in range(1, rounds + 1):  # Adam on the whole sample
        guess = 1 / (1 + np.exp(-np.clip(x @ dense + np.bincount(rows, sparse[columns], len(bad)), -30, 30)))
        error = (guess - bad) / len(bad)
        slopes = [x.T @ error + 1e-5 * dense, np.bincount(columns, error[rows], len(chosen)) + 1e-5 * sparse]
        for k, (weights, slope) in enumerate(zip((dense, sparse), slopes)):
            fast[k] = 0.9 * fast[k] + 0.1 * slope
            slow[k] = 0.99 * slow[k] + 0.01 * slope ** 2
            weights -= 0.2 * (fast[k] / (1 - 0.9 ** step)) / (np.sqrt(slow[k] / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(WORD_SLOTS)
    weights[chosen] = sparse
    return Evidence(float(dense[0]), dense[1:], weights, float(bad.mean()))


def labelled_sample(docs: DataFrame, labels: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> Evidence:
    """Fit on about ``documents`` labelled rows, chosen by a hash; bad is quality 0 or toxic 1."""
    labels = labels.filter("quality is not null").select(
        "doc_id", ((F.col("quality") == 0) | (F.coalesce("toxic", F.lit(0)) == 1)).alias("_bad"))
    share = documents / max(labels.count(), 1)
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(share * 1_000_000))
    rows = with_text_columns(docs.join(chosen, "doc_id").select("doc_id", "_bad", "text"), "text", ["doc_id", "_bad"],
                             "shape array<double>, words array<int>", _features).toArrow().sort_by("doc_id").combine_chunks()
    # Arrow buffers as they came: lists of Python numbers would take many times the memory
    flat = pc.list_flatten(rows["words"]).to_numpy()
    owner = np.repeat(np.arange(len(rows), dtype=np.int32), pc.list_value_length(rows["words"]).to_numpy())
    return fit_evidence(pc.list_flatten(rows["shape"]).to_numpy().reshape(-1, 7), flat, owner, rows["_bad"].to_numpy())


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_rates(scored: DataFrame, host: str, path: str, base_rate: float) -> DataFrame:
    """``rate`` of bad documents for each host and path, from the column ``_p``, shrunk by size."""
    base = F.lit(base_rate)
    paths = scored.groupBy(host, path).agg(F.count(F.lit(1)).alias("_n"), F.sum("_p").alias("_sum"))
    paths = materialize(paths, "site-evidence")
    hosts = paths.groupBy(host).agg(F.sum("_n").alias("_hn"), F.sum("_sum").alias("_hsum"))

    def strength(groups: DataFrame, n: str, total: str) -> DataFrame:
        """How many documents the prior is worth: few where groups differ much, many where they are alike."""
        mean = F.sum(total) / F.sum(n)
        between = F.sum(F.col(total) * F.col(total) / F.col(n)) / F.sum(n) - mean * mean
        noise = mean * (1 - mean) * F.count(F.lit(1)) / F.sum(n)
        worth = mean * (1 - mean) / F.greatest(between - noise, F.lit(1e-6)) - 1
        return groups.agg(F.coalesce(F.least(F.greatest(worth, F.lit(10.0)), F.lit(10_000.0)), F.lit(100.0)).alias(n + "0"))

    hosts = hosts.join(F.broadcast(strength(hosts, "_hn", "_hsum"))).select(
        F.col(host).alias("_host"), ((F.col("_hsum") + F.col("_hn0") * base) / (F.col("_hn") + F.col("_hn0"))).alias("_hrate"))
    return paths.join(hosts, F.col(host).eqNullSafe(F.col("_host"))).join(F.broadcast(strength(paths, "_n", "_sum"))).select(
        "_host", F.col(path).alias("_path"),
        ((F.col("_sum") + F.col("_n0") * F.col("_hrate")) / (F.col("_n") + F.col("_n0"))).alias("site_rate"))


def _evidence(model) -> Callable[[Slice], Sequence]:
    return lambda part: [model.value.log_odds(part)]


def classify_quality(docs: DataFrame, model: Evidence, host: str = "source", path: str = "lang",
                     keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``site_rate`` of bad documents, ``p_bad`` of the document itself, and ``kept``.

    The columns ``keep`` come first.  A document is kept unless it is more likely bad than not.  A null text counts as empty; null hosts and
    paths are groups of their own; repeated rows are judged, and counted for their site, one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    own = with_text_columns(docs.select(*keep, "doc_id", F.col(host).alias("_h"), F.col(path).alias("_l"), "text"), "text",
                            [*keep, "doc_id", "_h", "_l"], "_odds double", _evidence(shared))
    scored = materialize(own.withColumn("_p", 1 / (1 + F.exp(-F.col("_odds")))), "document-evidence")
    rates = site_rates(scored, "_h", "_l", model.base_rate)
    base = float(np.log(model.base_rate / (1 - model.base_rate)))
    odds = F.col("_odds") - base + _log_odds(F.greatest(F.least("site_rate", F.lit(1 - 1e-6)), F.lit(1e-6)))
    return scored.join(rates, F.col("_h").eqNullSafe(F.col("_host")) & F.col("_l").eqNullSafe(F.col("_path"))).select(
        *keep, "doc_id", "site_rate", (1 / (1 + F.exp(-odds))).alias("p_bad"), (odds <= 0).alias("kept"))


def good_documents(docs: DataFrame, model: Evidence) -> DataFrame:
    """``docs`` without those that ``classify_quality`` rejects.

    Every row has its own verdict, also where rows share a doc_id or have none.
    """
    a, b = text_key(F.col("text"))
    own = docs.select("doc_id", "text", "source", "lang", F.col("source").alias("_source"), F.col("lang").alias("_lang"), a, b)
    rejected = classify_quality(own, model, keep=["_source", "_lang", "_a", "_b"]).filter(~F.col("kept"))
    a, b = text_key(docs["text"])
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["doc_id"]) & (a == rejected["_a"]) & (b == rejected["_b"])
                     & docs["source"].eqNullSafe(rejected["_source"]) & docs["lang"].eqNullSafe(rejected["_lang"]), "left_anti")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's verdict, learned from the labelled ones."""
    docs = read_documents(spark, source_dir)
    return classify_quality(docs, labelled_sample(docs, read_corpus_table(spark, source_dir, "labels")))
