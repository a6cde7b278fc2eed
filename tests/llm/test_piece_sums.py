"""Piece probabilities summed over all segmentations, against a listing of them."""

import math

import numpy as np

from wardline.llm import language_id
from wardline.llm.language_id import START, PieceModel, fit_pieces

PIECES = sorted({bytes([b]) for b in range(256)} | {b"ab", b"abc", b"ca", START + b"a", b"bcab", "日本".encode(), b"abcabcabcabcabc"})


def _model(languages=("x", "y")):
    draw = np.random.default_rng(3).dirichlet(np.ones(len(PIECES)), len(languages)).T
    return PieceModel(list(languages), PIECES, np.log(draw))


def _cuts(word):
    """All lists of pieces that make up the word."""
    if not word:
        yield []
    for i, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([i, *rest] for rest in _cuts(word[len(piece):]))


def _step_by_step(model, word, language):
    """The same sum for long words, place by place in plain Python."""
    place = [0.0] + [-math.inf] * len(word)
    for end in range(1, len(word) + 1):
        ways = [place[end - len(p)] + model.logs[i, language] for i, p in enumerate(PIECES) if word[:end].endswith(p)]
        place[end] = max(ways) + math.log(sum(math.exp(w - max(ways)) for w in ways))
    return place[-1]


def test_score_sums_all_segmentations():
    model, words = _model(), ["a", "abcab", "cabcabc", "日本日", "zz"]
    got = model.score([w.encode() for w in words])
    for word, row in zip(words, got):
        for language in (0, 1):
            ways = [sum(model.logs[i, language] for i in cut) for cut in _cuts(START + word.encode())]
            assert math.isclose(row[language], math.log(sum(map(math.exp, ways))), rel_tol=1e-9)


def test_long_words_are_summed_whole(monkeypatch):
    model, words = _model(), [b"abc" * 300, b"ab", "日本".encode() * 50]
    whole = model.score(words)
    for word, row in zip(words, whole):
        assert math.isclose(row[1], _step_by_step(model, START + word, 1), rel_tol=1e-9)
    for stretch in (1, 7, 64):
        monkeypatch.setattr(language_id, "STRETCH", stretch)
        assert np.allclose(model.score(words), whole, rtol=1e-12)


def test_fitting_counts_pieces_by_all_segmentations():
    words = [("abcab", 3), ("ca", 2)]
    share = 1 / 256.0 ** np.minimum([len(p) for p in PIECES], 3)
    share = 0.5 * share / share.sum() + 0.5 / len(PIECES)
    expected = np.full(len(PIECES), 0.05)
    for word, count in words:
        cuts = list(_cuts(START + word.encode()))
        odds = np.array([math.prod(share[i] for i in cut) for cut in cuts])
        for cut, part in zip(cuts, odds / odds.sum()):
            np.add.at(expected, cut, count * part)
    assert np.allclose(np.exp(fit_pieces(PIECES, {"x": words}, rounds=1).logs[:, 0]), expected / expected.sum())


def test_text_without_spaces_beyond_a_slice(spark):
    """One made-up run of letters of over 256 KiB among short texts."""
    model = fit_pieces(PIECES, {"x": [("abc", 9)], "y": [("日本", 9)]})
    rows = [(1, "abc" * 90_000), (2, "日本" * 3), (3, "abc")]
    found = language_id.identify_language(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "x", 2: "y", 3: "x"}
