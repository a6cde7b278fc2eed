"""Quality rules whose limits follow each language and source instead of fixed cutoffs.

One pass counts each text's words, symbols and repetitions.  Quantile sketches of these counts by word are
built per language and source, and merged into sketches per language and of the whole corpus.  A group's limit
is its upper quantile plus ``FENCE`` times that quantile's distance from the median.  It is blended with the limit
of the next wider group, which weighs as much as ``PRIOR_TEXTS`` texts, so a small group leans on its language
and a large one speaks for itself.  Limits are blended by their logarithms, as a language whose sources differ
widely has a very high one.  The limits, a row per group, are then joined to the counts.

Counts are compared on a square root scale, on which chance moves rare and common things equally far.  There a
text without any symbol has a value that depends on its length, so a group without symbols still has a spread and
one symbol in a long text is no outlier.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.tables import read_documents
from wardline.llm.texts import with_text_columns
from wardline.llm.words import SPACED, RollingHash, Slice, find_words, mix, sums
from wardline.session import materialize

FENCE = 6.0
UPPER = 0.8  # quantile; up to a fifth of a group may be faulty without moving its limit
PRIOR_TEXTS = 100
SKETCH_K = 800
MEASURES = ["word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CHARACTER = np.ones(256, bool)
_CHARACTER[0x80:0xC0] = False  # bytes that continue a character


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.sort(keys)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def text_counts(part: Slice) -> Sequence[np.ndarray]:
    """The columns of ``COUNTS`` for some texts."""
    mapped = SPACED[part.data]
    words = find_words(part, mapped)
    text = words.text
    rolling = RollingHash(part.data)
    hashes = rolling.ranges(words.start, words.end)
    salt = mix(np.arange(1, len(part) + 1, dtype=np.uint64))  # keeps the texts of a slice apart

    chars = sums((_CHARACTER[part.data] & (mapped != 0)).astype(np.int64), part.offsets)
    symbols = sums(_SYMBOL[part.data].astype(np.int64), part.offsets)

    triples = np.zeros(len(hashes), bool)
    if len(hashes) > 2:
        inside = text[2:] == text[:-2]
        keys = mix(hashes[:-2] * np.uint64(3) + hashes[1:-1] * np.uint64(5) + hashes[2:] * np.uint64(7)) ^ salt[text[:-2]]
        found = np.zeros(len(keys), bool)
        found[inside] = _repeated(keys[inside])
        for k in range(3):
            triples[k:k + len(found)] |= found
    repeats = sums(triples.astype(np.int64), words.bounds)

    line = find_words(part, np.where(part.data == 0x0A, 0, 1))
    full = np.searchsorted(words.start, line.end) > np.searchsorted(words.start, line.start)
    start, end, own = line.start[full], line.end[full], line.text[full]
    keys = rolling.ranges(start, end) ^ salt[own]
    again = np.flatnonzero(_repeated(keys))
    duplicates = np.bincount(own[again], minlength=len(part))
    # the first of equal lines is not a repetition
    firsts = again[np.unique(keys[again], return_index=True)[1]]
    duplicates -= np.bincount(own[firsts], minlength=len(part))
    return [words.counts, chars, symbols, duplicates, repeats]


def _by_word(count: str) -> Column:
    """A count for each word of the text on a square root scale."""
    return F.sqrt((F.col(count) + 0.375) / F.col("n_words"))


def adaptive_limits(counts: DataFrame, by: tuple[str, str], fence: float = FENCE,
                    prior_texts: int = PRIOR_TEXTS) -> DataFrame:
    """An upper limit per measure for each pair of the columns ``by``, from mergeable quantile sketches.

    The pair is in ``_by_`` columns.  Texts without words have no say; a pair with no other text has no row.
    """
    n = F.sum("_n").alias("_n")
    pairs = counts.filter("n_words > 0").groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), *[
        F.kll_sketch_agg_double(_by_word(name), SKETCH_K).alias(name) for name in MEASURES])
    pairs = materialize(pairs, "quality-sketches")  # read three times below
    merged = [F.kll_merge_agg_double(name, SKETCH_K).alias(name) for name in MEASURES]
    wide, all_rows = pairs.groupBy(by[0]).agg(n, *merged), pairs.agg(n, *merged)

    def limits(sketches: DataFrame, prefix: str) -> DataFrame:
        middle, upper = [lambda c, q=q: F.kll_sketch_get_quantile_double(F.col(c), F.lit(q)) for q in (0.5, UPPER)]
        return sketches.select(
            *[F.col(c).alias(prefix + c) for c in sketches.columns if c in by], F.col("_n").alias(prefix + "n"),
            *[(upper(c) + fence * (upper(c) - middle(c))).alias(prefix + c) for c in MEASURES])

    def blend(group: str, measure: str, wider: Column) -> Column:
        size = F.col(f"{group}n")
        return F.exp((size * F.log(group + measure) + prior_texts * F.log(wider)) / (size + prior_texts))

    own, wide, every = limits(pairs, "_own_"), limits(wide, "_wide_"), limits(all_rows, "_all_")
    joined = own.join(wide, F.col(f"_own_{by[0]}").eqNullSafe(F.col(f"_wide_{by[0]}"))).join(F.broadcast(every))
    return joined.select(*[F.col("_own_" + c).alias("_by_" + c) for c in by], *[
        blend("_own_", c, blend("_wide_", c, F.col("_all_" + c))).alias("limit_" + c) for c in MEASURES])


def judge_quality(docs: DataFrame, by: tuple[str, str] = ("lang", "source"), keep: Sequence[str] = ("doc_id",),
                  text: str = "text") -> DataFrame:
    """Counts of every text and whether it is kept.

    Words are runs of anything but ASCII white space.  ``base_failed`` is true below 50 words or if over
    half of the words lie in runs of three that the text repeats; other texts are kept unless a measure is
    beyond the limit of their group; one on the limit is not.  A null or empty text has no words and fails; null
    groups are groups like others; repeated rows are judged one by one; texts of any length count whole.  An
    empty table gives no rows.  Columns besides ``keep``, ``by`` and ``text`` are ignored, whatever their names.
    """
    counts = with_text_columns(docs, text, [*keep, *[c for c in by if c not in keep]], COUNTS, text_counts)
    counts = materialize(counts, "quality-counts")  # read by the sketches and by the join
    limits = adaptive_limits(counts, by)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    within = F.lit(True)
    for name in MEASURES:
        within = within & (_by_word(name) <= F.col("limit_" + name))
    same = [counts[c].eqNullSafe(limits["_by_" + c]) for c in by]
    return counts.join(limits, same[0] & same[1], "left").select(
        *keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & F.coalesce(within, F.lit(True))).alias("kept"))


def document_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word counts of every document and the verdict of its language's and source's limits."""
    return judge_quality(read_documents(spark, source_dir))
