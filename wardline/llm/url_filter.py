"""URL filter: explicit rules first, gradient-boosted trees on the URL's own text for the rest.

All steps are DataFrame expressions and Spark's own tree learner.  The trees see how a URL is written:
length, depth, digits, entropy, parameters, and how often URLs with the same host suffix are blocked.  They
learn from labelled URLs; the registered job labels those that a rule decides.  A rule for one path says
nothing of the rest of its domain, so a suffix has a rate of its own only if a rule covers all of it.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.tables import read_corpus_table
from wardline.session import materialize

# Rule (host, then path from the first slash) and verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SAMPLE_URLS = 20_000  # labelled URLs that the trees are fitted on, at most about
BLOCK_FROM = 0.8  # the trees' probability from which a URL is blocked, so that doubtful ones pass
SUFFIX_PRIOR = 20.0  # URLs that the overall rate counts for in a suffix's own
FEATURES = ("length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "host_labels", "hyphens",
            "suffix_rate")
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """What follows the first ://, up to / ? # or the end, with A-Z in lower case; empty if there is none."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host, up to ? # or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host or a domain above it whose path begins the URL's; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # the longest is asked first
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _count(text: Column, letter: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, letter, F.lit("")))


def with_features(urls: DataFrame) -> DataFrame:
    """Lexical features of the columns url, host and path; ``suffix`` is the last two labels of the host.

    Letters of the suffix count for none of them, as they would give away which domain it is.
    """
    suffix = F.substring_index("host", ".", -2)
    name = F.left("host", F.length("host") - F.length(suffix))
    url = F.concat(name, F.regexp_replace(F.coalesce("url", F.lit("")), r"(?s)^(.*?://)[^/?#]*", "$1"))
    size = F.greatest(F.length(url), F.lit(1))
    letters = F.array_distinct(F.split(url, ""))
    entropy = F.aggregate(F.filter(letters, lambda c: c != ""), F.lit(0.0),
                          lambda total, c: total - (_count(url, c) / size) * F.log2(_count(url, c) / size))
    return urls.withColumns({
        "length": F.length(url), "host_length": F.length(name), "depth": _count(F.col("path"), F.lit("/")),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / size, "entropy": entropy,
        "parameters": _count(url, F.lit("=")), "host_labels": _count(F.col("host"), F.lit(".")),
        "hyphens": _count(F.col("host"), F.lit("-")), "suffix": suffix})


@dataclass
class UrlModel:
    """Fitted trees (none if the labels had one class, which tells nothing apart) and blocked rates by suffix."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    base_rate: float

    def blocked(self, featured: DataFrame) -> DataFrame:
        """Adds ``blocked``, whether the trees would block the URL."""
        if self.trees is None:
            return featured.withColumn("blocked", F.lit(False))
        ready = _assembled(featured, self.suffixes, self.base_rate)
        judged = self.trees.transform(ready)
        return judged.withColumn("blocked", vector_to_array("probability")[1] > BLOCK_FROM)


def _assembled(featured: DataFrame, suffixes: DataFrame, base_rate: float) -> DataFrame:
    rated = featured.join(suffixes, "suffix", "left").fillna(base_rate, ["suffix_rate"])
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rated)


def fit_urls(featured: DataFrame, urls: int = SAMPLE_URLS) -> UrlModel:
    """Fit on about ``urls`` rows, chosen by a hash, that have a ``label`` of 1 (block) or 0.

    ``whole`` tells whether the labels speak for the URL's whole suffix; only those make its rate.  Every
    other URL is learned from as if its suffix were unknown.  Otherwise the trees would take the lack of a rate
    as a sign of the few paths that have rules.
    """
    labelled = featured.filter("label is not null")
    total = labelled.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.avg("label"), F.lit(0.0)).alias("rate")).first()
    n, rate = total["n"], float(total["rate"])
    suffixes = materialize(labelled.filter("whole").groupBy("suffix").agg(
        ((F.sum("label") + SUFFIX_PRIOR * rate) / (F.count(F.lit(1)) + SUFFIX_PRIOR)).alias("suffix_rate")), "url-suffixes")
    if rate in (0.0, 1.0):
        return UrlModel(None, suffixes, rate)
    sample = labelled.filter(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < F.lit(1_000_000 * urls / n))
    sample = sample.withColumn("suffix", F.when(F.pmod(F.xxhash64(F.lit(1), "url"), F.lit(2)) == 0, F.col("suffix")))
    ready = _assembled(sample, suffixes, rate).select("features", F.col("label").cast("double").alias("label")).coalesce(4)
    return UrlModel(GBTClassifier(maxIter=10, maxDepth=4, seed=1).fit(ready), suffixes, rate)


def with_labels(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Features of every page's URL, its rule and verdict by ``rules``, and what ``fit_urls`` learns from."""
    parts = pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule"))
    label = F.when(verdict == "block", 1).when(verdict == "allow", 0)
    whole = matching_rule(F.col("suffix"), F.lit("/"), rules).isNotNull()
    return with_features(parts.withColumn("rule", rule)).withColumns({"ruled": verdict, "label": label, "whole": whole})


def filter_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every page.

    A null url, or one without ://, has an empty host and path and fits no rule.  Where no URL is labelled, or
    all labels agree, URLs without a rule are allowed.  Repeated rows are judged one by one.
    """
    featured = materialize(with_labels(pages, rules), "url-features")
    judged = fit_urls(featured).blocked(featured)
    own = F.when(F.col("blocked"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", own).alias("verdict"))


def page_url_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return filter_urls(read_corpus_table(spark, source_dir, "pages"), RULES)
