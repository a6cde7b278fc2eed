"""Fingerprints against trees built in plain Python."""

import re
from hashlib import sha256

from pyspark.sql import functions as F

from tests.compare import data_dir
from wardline.llm import fingerprints, tables

# invented texts: null, empty, copies, sections and paragraphs, marks and characters beyond ASCII, blank ends, a long one
TEXTS = [None, "", "one", "a b c d e f", "a b c d e f", "head\n\nfirst line.\nsecond line, longer\n\n\nlast\n", "日本語。テスト、です", " \n ",
         "x" * 999, "no marks here " * 40, "é\r\nü! " * 5, "line of words\n" * 30_000]
PHRASE = re.compile(r"[^ .,;:!?\n。、，；：！？]*(?: [^ .,;:!?\n。、，；：！？]*){0,2}(?:[ .,;:!?\n。、，；：！？]|\Z)")


def _sha(text):
    return sha256(text.encode()).hexdigest()


def _root(text):
    sections = [re.split(r"(?<=\n)", s) for s in re.split(r"(?<=\n\n)", text)]
    return _sha("".join(_sha("".join(map(_sha, section))) for section in sections))


def _near(a, b):
    a, b = ({p for line in re.split(r"(?<=\n)", t) for p in PHRASE.findall(line)} for t in (a, b))
    total = sum(map(len, a)) + sum(map(len, b))
    return round(2 * sum(map(len, a & b)) / total, 9) if total else 1.0


def _expected(docs):
    docs = sorted(((i, t or "") for i, t in docs), reverse=True)
    out = []
    for (i, text), (_, after) in zip(docs, docs[1:] + docs[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        out.append((i, len(text), _sha(edited), _root(text), _root(edited), _near(text, edited), _near(text, after)))
    return sorted(out)


def _got(df):
    return sorted((*r[:5], round(r.near_edited, 9), round(r.near_next, 9)) for r in df.drop("first_edit").collect())


def test_small_and_stored_tables(spark, tmp_path):
    spark.createDataFrame([(i * 3, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, number int").write.parquet(
        f"{tmp_path}/documents.parquet")
    for folder in (str(tmp_path), data_dir("sf0.001")):
        docs = [tuple(r) for r in tables.read_documents(spark, folder).select("doc_id", "text").collect()]
        result = fingerprints.document_fingerprints(spark, folder)
        assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
        assert _got(result) == _expected(docs)


def test_next_of_any_table(spark):
    """Groups of one to more rows than there are; null and repeated ids; a single row follows itself."""
    rows = [(i, f"t{i}") for i in range(10)] + [(None, "n"), (4, "t4"), (4, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for size in (1, 3, 13, 100):
        follows = {(r.doc_id, r.text): r.next.text for r in fingerprints.with_next(docs, ["text"], size).collect()}
        assert [follows[i, f"t{i}"] for i in (9, 8, 7, 6, 3, 2, 1, 0)] == ["t8", "t7", "t6", "t5", "t2", "t1", "t0", "n"]
        assert follows[None, "n"] == "t9"
        assert fingerprints.with_next(docs, ["text"], size).count() == 13
    alone = docs.filter("doc_id = 7")
    assert fingerprints.with_next(alone, ["text"]).first().next.text == "t7"
    assert fingerprints.with_next(docs.limit(0), ["text"]).count() == 0


def test_first_edit_follows_the_branch_that_differs(spark):
    text = "a\nb\n\nc\nd\ne\n\nf\n"
    edits = {text: None, text.replace("d", "x"): (2, 2), text.replace("a", "x"): (1, 1), text + "more": (3, 2),
             text.replace("f\n", ""): (3, 1), text.replace("c\nd", "c\n"): (2, 2)}
    rows = spark.createDataFrame([(t,) for t in edits], "t string")
    found = rows.select("t", fingerprints.first_edit(fingerprints.text_tree(F.lit(text)), fingerprints.text_tree(F.col("t"))).alias("at"))
    assert {r.t: r.at and tuple(r.at) for r in found.collect()} == edits
