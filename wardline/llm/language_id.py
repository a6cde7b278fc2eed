"""Language identification by unigram pieces, summed over all segmentations of a word.

The pieces are those of a fixed public subword vocabulary, and every single byte.  Each language has its
own piece probabilities, fitted by expectation maximisation on word counts of labelled documents.  The
forward algorithm gives the probability of a word as the sum over every way to cut it into pieces, so no
single segmentation has to be chosen; a text's score is the sum over its words.  Sums are kept as logarithms, so
a word may have any length, as in scripts that set no spaces.  Every distinct word is scored once per task.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.tables import read_documents, tokenizer_file
from wardline.llm.texts import with_text_columns
from wardline.llm.words import RollingHash, Slice, WordTable, byte_classes, find_words, mix, sums

UNKNOWN = "und"
# Words are runs of letters: everything beyond ASCII counts as one.
LETTERS = byte_classes(b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)), lower=True)
START = b"\x01"  # stands before each word, as vocabularies mark pieces that begin one
STRETCH = 1 << 14  # places of a word that are in memory at once; the sums carry over to the next
BATCH = 1 << 16  # places of all words that are summed together
_BASE = np.uint64(0x9E3779B97F4A7C15)

SAMPLE_DOCUMENTS = 2_000
ROUNDS = 4


def vocabulary_pieces(path: str) -> list[bytes]:
    """Lower-case pieces of letters of a sentencepiece vocabulary, with START for its word start, and all bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = {bytes([b]) for b in range(256)}
    for i in range(model.get_piece_size()):
        text = model.id_to_piece(i).replace("▁", START.decode())
        if not model.is_control(i) and not model.is_byte(i) and text.lstrip(START.decode()).isalpha():
            pieces.add(text.lower().encode())
    return sorted(pieces)


@dataclass
class Matches:
    """Pieces found in some words: word ``row`` has ``piece`` from place ``start`` to ``end``."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray


def _sum_paths(total: np.ndarray, row: np.ndarray, source: np.ndarray, target: np.ndarray, logs: np.ndarray,
               step: int) -> None:
    """Fill ``total[row, target]`` with the log sum over all ways there, going up (step 1) or down (-1)."""
    order = np.lexsort((row, step * target))
    row, source, target, logs = row[order], source[order], target[order], logs[order]
    bounds = np.flatnonzero(np.diff(target, prepend=-1, append=-1)).tolist()
    for a, b in zip(bounds, bounds[1:]):
        ways = total[row[a:b], source[a:b]] + logs[a:b]
        first = np.flatnonzero(np.diff(row[a:b], prepend=-1))
        top = np.maximum.reduceat(ways, first)
        ways = np.exp(ways - np.repeat(top, np.diff(first, append=b - a), axis=0))
        total[row[a:b][first], target[a]] = top + np.log(np.add.reduceat(ways, first))


@dataclass
class PieceModel:
    """Piece probabilities by language: ``logs[piece, language]``."""

    languages: list[str]
    pieces: list[bytes]
    logs: np.ndarray

    def __post_init__(self) -> None:
        hashes = np.zeros(len(self.pieces), np.uint64)
        for i, piece in enumerate(self.pieces):
            h = 0
            for b in piece:
                h = (h * int(_BASE) + b + 1) % (1 << 64)
            hashes[i] = h
        hashes = mix(hashes)
        order = np.argsort(hashes)
        self._hashes, self._order = hashes[order], order
        self._known = np.zeros(1 << 20, bool)
        self._known[hashes >> np.uint64(44)] = True
        self._lengths = {len(p) for p in self.pieces}
        self.longest = max(self._lengths)

    def matches(self, letters: np.ndarray, size: np.ndarray) -> Matches:
        """Every piece in words of the given sizes, which are the rows of ``letters``."""
        most = letters.shape[1]
        inside = np.arange(most) < size[:, None]
        h, found = np.zeros(letters.shape, np.uint64), []
        for length in range(1, min(self.longest, most) + 1):
            h = h[:, :most - length + 1] * _BASE + letters[:, length - 1:] + np.uint64(1)
            if length not in self._lengths:
                continue
            mixed = mix(h)
            row, start = np.nonzero(self._known[mixed >> np.uint64(44)] & inside[:, length - 1:])
            wanted = mixed[row, start]
            at = np.minimum(np.searchsorted(self._hashes, wanted), len(self._hashes) - 1)
            same = self._hashes[at] == wanted
            found.append((row[same], start[same], start[same] + length, self._order[at[same]]))
        return Matches(*[np.concatenate(column) for column in zip(*found)])

    def score(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word by language."""
        out = np.zeros((len(words), len(self.languages)))
        for some, letters, size in _batches(words):
            lowest, before = 0, np.zeros((len(some), 1, len(self.languages)))  # sums at places lowest to begin
            for begin in range(0, letters.shape[1], STRETCH):
                stop = min(begin + STRETCH, letters.shape[1])
                found = self.matches(letters[:, lowest:stop], size - lowest)
                new = found.end > begin - lowest
                total = np.full((len(some), stop - lowest + 1, len(self.languages)), -np.inf)
                total[:, :before.shape[1]] = before
                _sum_paths(total, found.row[new], found.start[new], found.end[new], self.logs[found.piece[new]], 1)
                ending = np.flatnonzero((size > begin) & (size <= stop))
                out[some[ending]] = total[ending, size[ending] - lowest]
                following = max(0, stop - self.longest + 1)
                lowest, before = following, total[:, following - lowest:]
        return out


def _batches(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words of similar length: their numbers, their letters as a matrix, and their sizes."""
    marked = [START + w.decode("utf-8", "replace").lower().encode() for w in words]
    size = np.array([len(w) for w in marked], np.int64)
    order, first = np.argsort(size, kind="stable"), 0
    while first < len(order):
        # sizes ascend, so the last word of a batch sets its width
        width = size[order[first:first + BATCH]]
        count = max(1, int(np.searchsorted(width * np.arange(1, len(width) + 1), BATCH, "right")))
        some = order[first:first + count]
        most = int(size[some[-1]])
        letters = np.frombuffer(b"".join(marked[k].ljust(most, b"\0") for k in some), np.uint8)
        yield some, letters.reshape(len(some), most), size[some]
        first += count


def fit_pieces(pieces: list[bytes], words: dict[str, list[tuple[str, int]]], rounds: int = ROUNDS) -> PieceModel:
    """Expectation maximisation of the piece probabilities of each language on its word counts."""
    languages = sorted(words)
    # shorter pieces start as the more likely ones
    share = 1.0 / 256.0 ** np.minimum([len(p) for p in pieces], 3)
    share = 0.5 * share / share.sum() + 0.5 / len(pieces)
    logs = []
    for language in languages:
        counts = np.array([n for _, n in words[language]], float)
        model = PieceModel([language], pieces, np.log(share)[:, None])
        for _ in range(rounds):
            expected = np.zeros(len(pieces))
            for some, letters, size in _batches([w.encode() for w, _ in words[language]]):
                found = model.matches(letters, size)
                own = model.logs[found.piece]
                ahead, behind = np.full((2, len(some), letters.shape[1] + 1, 1), -np.inf)
                ahead[:, 0] = behind[np.arange(len(some)), size] = 0
                _sum_paths(ahead, found.row, found.start, found.end, own, 1)
                _sum_paths(behind, found.row, found.end, found.start, own, -1)
                use = ahead[found.row, found.start] + own + behind[found.row, found.end] - behind[found.row, 0]
                expected += np.bincount(found.piece, np.exp(use[:, 0]) * counts[some][found.row], len(pieces))
            smooth = expected + 0.05
            model.logs = np.log(smooth / smooth.sum())[:, None]
        logs.append(model.logs)
    return PieceModel(languages, pieces, np.hstack(logs) if logs else np.zeros((len(pieces), 0)))


def sample_words(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> dict[str, list[tuple[str, int]]]:
    """All words of a bounded sample of each language's documents (columns lang, text), with their counts.

    At most about ``documents`` texts by language, chosen by a hash.
    """
    labelled = labelled.filter("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("_rows"))
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    chosen = labelled.join(F.broadcast(sizes), "lang").filter(place < documents / F.col("_rows"))
    counted = chosen.select("lang", F.explode(F.split(F.lower("text"), r"[\x00-\x60\x7B-\x7F]+")).alias("word")).filter(
        "word <> ''").groupBy("lang", "word").count()
    out: dict[str, list[tuple[str, int]]] = {}
    for row in counted.collect():
        out.setdefault(row["lang"], []).append((row["word"], row["count"]))
    return {language: sorted(found) for language, found in out.items()}


_tables: dict[str, WordTable] = {}


def _predictions(model, key: str) -> Callable[[Slice], Sequence]:
    def predict(part: Slice) -> Sequence:
        own: PieceModel = model.value
        if key not in _tables:
            _tables.clear()
            _tables[key] = WordTable(own.score, len(own.languages), np.float32, bits=20)
        mapped = LETTERS[part.data]
        words = find_words(part, mapped)
        values = _tables[key].values(mapped, words, RollingHash(mapped).ranges(words.start, words.end))
        total = sums(values.astype(np.float64), words.bounds)
        best = total.argmax(axis=1)
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        return [np.array(own.languages, object)[best].tolist(), 1 / odds.sum(axis=1)]

    return predict


def identify_language(docs: DataFrame, model: PieceModel, keep: Sequence[str] = ("doc_id",),
                      text: str = "text") -> DataFrame:
    """``lang_pred`` and its probability ``score`` among the model's languages, for every text.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if the model has
    learned no language.  Equally likely languages go by name.  Repeated rows are judged one by one, texts and words
    of any length whole.  An empty table gives no rows.  Columns besides ``keep`` and ``text`` are ignored.
    """
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return docs.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    judged = with_text_columns(docs.select(*keep, has_letter.alias("_letter"), F.col(text).alias("_text")), "_text",
                               [*keep, "_letter"], "lang_pred string, score double",
                               _predictions(shared, uuid.uuid4().hex))
    return judged.select(*keep, F.when(F.col("_letter"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                         F.when(F.col("_letter"), F.col("score")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, source_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Predicted language of every document, learned from the four fifths that are not held out."""
    docs = read_documents(spark, source_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    pieces = vocabulary_pieces(vocabulary or tokenizer_file("piece_bpe_32k.model"))
    model = fit_pieces(pieces, sample_words(docs.filter(~held_out).select("lang", "text")))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
