"""The manifest against trees built in plain Python."""

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.compare import data_dir
from wardline.llm import merkle_manifest as manifest
from wardline.llm import tables

VALUES = ["doc_id", "source", "lang", "n_chars", "text"]


def _sha(text):
    return sha256(text.encode()).hexdigest()


def _leaf(row):
    return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _proofs(nodes):
    """The root, and for each node the siblings with their sides."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path += [("L" if j < i else "R", nodes[j]) for j in (i ^ 1,) if j < len(nodes)] or [("", "")]
        at, nodes = [i // 2 for i in at], [_sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def _expected(rows, change):
    """(doc_id, leaf, subroot, root, siblings, folded root) of rows in the order of VALUES."""
    parts = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))):
        parts.setdefault(row[2], []).append(row)
    langs = sorted(parts, key=lambda x: (x is not None, (x or "").encode()))
    trees = [_proofs([_leaf(r) for r in parts[lang]]) for lang in langs]
    root, above = _proofs([top for top, _ in trees]) if trees else (None, [])
    out = []
    for lang, (subroot, paths), upper in zip(langs, trees, above):
        for row, path in zip(parts[lang], paths):
            node = _leaf(change(row))
            for side, sibling in path + upper:
                node = _sha(sibling + node if side == "L" else node + sibling)
            out.append((row[0], _leaf(row), subroot, root, "".join(s for _, s in path + upper), node))
    return sorted(out, key=repr)


@pytest.mark.parametrize("levels", [2, 12])
def test_small_tables(spark, levels):
    # invented rows: nulls in every column, empty text, a language of one row, repeated rows and ids
    langs = ["en"] * 11 + ["fr"] * 5 + ["日"] + [None] * 3 + ["zz"] * 2
    rows = [(i * 7 % 23, None if i % 5 else "web", lang, None if i % 4 == 0 else i, None if i % 3 == 0 else "é" * (i % 7))
            for i, lang in enumerate(langs)]
    rows += [rows[3], rows[3], (rows[4][0], "x", "en", 1, "y"), (None, None, None, None, None), (2 ** 60 + 1, "a", "en", 2, "b")]
    docs = spark.createDataFrame([(*r, "extra", 5) for r in rows],
                                 "doc_id long, source string, lang string, n_chars long, text string, root string, place int")
    got = manifest.dataset_manifest(docs.repartition(4), VALUES, "lang", {"n_chars": F.col("n_chars") + 1}, levels=levels)
    got = sorted(((r.doc_id, r.leaf, r.subroot, r.root, "".join(s[1:] for s in r.proof), r.folded_root) for r in got.collect()),
                 key=repr)
    want = _expected(rows, lambda r: (*r[:3], None if r[3] is None else r[3] + 1, r[4]))
    assert got == want
    assert manifest.dataset_manifest(docs.limit(0), VALUES, "lang", levels=levels).count() == 0


def test_stored_tables(spark):
    folder = data_dir("sf0.001")
    rows = [tuple(r) for r in tables.read_documents(spark, folder).select(*VALUES).collect()]

    def change(row):
        hit = zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[3] is not None
        return (*row[:3], row[3] + 1, row[4]) if hit else row

    want = [(i, leaf, sub, root, _sha(path), folded, folded == root) for i, leaf, sub, root, path, folded in _expected(rows, change)]
    got = [tuple(r) for r in manifest.document_manifest(spark, folder).collect()]
    assert sorted(got, key=repr) == want
    assert {r[-1] for r in got} == {True, False}
