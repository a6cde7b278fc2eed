"""Document fingerprints: a Merkle tree over the paragraphs and sections of a text.

A paragraph is a line, a section ends with a blank line.  Every node is the SHA-256 of what lies below it,
so equal roots mean equal texts, and following the branches that differ leads to the edited paragraph.
Paragraphs also keep a short code for each phrase, which tells how much of two texts is alike even where
every paragraph was touched.  Everything is built from SQL functions on one row, so no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.tables import read_documents
from wardline.operators.numbering import number_rows

# Where a text is cut; what ends a part stays with it, so that the parts make up the whole text.
SECTION_END = r"(?<=\n\n)"
PARAGRAPH_END = r"(?<=\n)"
# A phrase: up to three words, fewer where a mark ends it. Phrases follow each other without a gap.
_WORD, _END = r"[^ .,;:!?\n。、，；：！？]*", r"[ .,;:!?\n。、，；：！？]"
PHRASE = f"{_WORD}(?: {_WORD}){{0,2}}(?:{_END}|\\z)"
# A phrase's code holds its length in the lower bits, its hash above them.
LENGTH_BITS = 24
# Neighbouring documents that are compared in one group.
GROUP_ROWS = 200


def _phrase(text: Column) -> Column:
    length = F.least(F.length(text), F.lit((1 << LENGTH_BITS) - 1)).cast("long")
    return F.shiftleft(F.xxhash64(text), LENGTH_BITS).bitwiseOR(length)


def _paragraph(text: Column) -> Column:
    return F.struct(F.sha2(text, 256).alias("hash"),
                    F.transform(F.regexp_extract_all(text, F.lit(PHRASE), F.lit(0)), _phrase).alias("phrases"))


def _parent(children: Column) -> Column:
    """Hash over the hashes of ``children``."""
    return F.sha2(F.array_join(children["hash"], ""), 256)


def text_tree(text: Column) -> Column:
    """The tree of a text: ``sections`` with their hashes and ``paragraphs``, each with its hash and ``phrases``.

    Null counts as an empty text, which has one section of one empty paragraph.
    """
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), SECTION_END), lambda s: F.split(s, PARAGRAPH_END))
    paragraphs = F.transform(lines, lambda section: F.transform(section, _paragraph))
    return F.transform(paragraphs, lambda p: F.struct(_parent(p).alias("hash"), p.alias("paragraphs")))


def root(tree: Column) -> Column:
    """The fingerprint: equal for equal texts only."""
    return _parent(tree)


def phrases(tree: Column) -> Column:
    """Codes of all distinct phrases of a text."""
    return F.array_distinct(F.flatten(F.flatten(F.transform(tree, lambda s: s["paragraphs"]["phrases"]))))


def _characters(codes: Column) -> Column:
    return F.aggregate(codes, F.lit(0).cast("long"), lambda n, code: n + code.bitwiseAND(F.lit((1 << LENGTH_BITS) - 1)))


def likeness(a: Column, b: Column) -> Column:
    """How much of two texts' distinct ``phrases`` both have, by characters: 0 for nothing, 1 for all."""
    both = 2 * _characters(F.array_intersect(a, b))
    total = _characters(a) + _characters(b)
    return F.when(total > 0, both / total).otherwise(F.lit(1.0))


def _first_difference(a: Column, b: Column) -> Column:
    """Number of the first of ``b``'s hashes, from 1, that differs from ``a``'s at its place; 0 if none does."""
    return F.array_position(F.zip_with(a["hash"], b["hash"], lambda x, y: x.eqNullSafe(y)), F.lit(False)).cast("int")


def first_edit(before: Column, after: Column) -> Column:
    """The section and paragraph, counted from 1, where two trees first differ; null for equal texts.

    Only the branch that differs is followed.  What was cut off at the end counts as a paragraph.
    """
    section = _first_difference(before, after)
    paragraph = _first_difference(F.get(before, section - 1)["paragraphs"], F.get(after, section - 1)["paragraphs"])
    return F.when(section > 0, F.struct(section.alias("section"), F.coalesce(paragraph, F.lit(1)).alias("paragraph")))


def with_next(docs: DataFrame, columns: list[str], group_rows: int = GROUP_ROWS) -> DataFrame:
    """Adds ``next``, a struct of ``columns`` of the following document by descending doc_id; the first follows the last.

    Rows are numbered and put in groups of consecutive numbers.  The first row of each group also goes to the
    group before it, so every row meets its successor there and no window spans more than a group.
    """
    hashes = [F.xxhash64(c) for c in columns]  # rows that share an id have an order, too
    rows = number_rows(docs, [F.desc_nulls_last("doc_id"), *hashes], "number").withColumn("number", F.col("number") - 1)
    total = rows.count()
    own = F.struct(F.floor(F.col("number") / group_rows).alias("group"), F.col("number").alias("at"), F.lit(True).alias("own"))
    before = F.when(F.col("number") == 0, F.lit(total)).otherwise(F.col("number"))
    guest = F.struct(F.floor((before - 1) / group_rows).alias("group"), before.alias("at"), F.lit(False).alias("own"))
    placed = rows.withColumn("place", F.explode(
        F.when(F.col("number") % group_rows == 0, F.array(own, guest)).otherwise(F.array(own))))
    following = Window.partitionBy("place.group").orderBy("place.at")
    return placed.withColumn("next", F.struct(*[F.lead(c).over(following).alias(c) for c in columns])).filter("place.own").drop("place", "number")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of each document and of an edited version, whose second half comes from the next document.

    Returns both fingerprints, how alike the document is to its edited version and to the next document, and
    where the edit begins.  Null texts are empty.  Texts of any length are read whole; repeated rows are
    documents of their own, and an empty table gives no rows.
    """
    docs = read_documents(spark, source_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size, half = F.length("text"), F.shiftright(F.length("text"), 1)
    edited = with_next(docs, ["text"]).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), size - half), F.substring("next.text", F.lit(1), half)))
    trees = edited.withColumns({"tree": text_tree(F.col("text")), "edited_tree": text_tree(F.col("edited")),
                                "next_tree": text_tree(F.col("next.text"))})
    found = trees.withColumns({"own": phrases(F.col("tree"))})
    return found.select(
        "doc_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        root(F.col("tree")).alias("fingerprint"), root(F.col("edited_tree")).alias("edited_fingerprint"),
        likeness(F.col("own"), phrases(F.col("edited_tree"))).alias("near_edited"),
        likeness(F.col("own"), phrases(F.col("next_tree"))).alias("near_next"),
        first_edit(F.col("tree"), F.col("edited_tree")).alias("first_edit"))
