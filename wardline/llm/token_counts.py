"""Exact token counts of every prefix of a text, from the counts of its distinct pieces.

A subword tokenizer that never joins what white space separates gives a text the tokens of its pieces,
one piece after the other.  So the count of a prefix is the count of the prefix before its last piece
plus that piece's own: a running sum.  Each distinct piece is tokenized once, by the tokenizer's own
library, and the table of prefix counts then answers how many tokens a text has, whether it fits a
budget and where it must be cut, without encoding it again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardline.llm.texts import with_text_columns
from wardline.llm.words import SPACED, RollingHash, Slice, Words, WordTable, find_words

_LETTER = np.zeros(256, bool)
_LETTER[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True
# ASCII punctuation but for the apostrophe, which may start a contraction such as 've
_MARK = np.zeros(256, bool)
_MARK[list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")] = True

# A piece of such letters is one unit to the tokenizer, in lower case and composed already
_PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")

_tables: dict[int, "PrefixCounter"] = {}


def _byte_letters() -> list[str]:
    """The letters in which byte-level vocabularies write bytes: itself if printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)]


class PrefixCounter:
    """Token counts of all prefixes that end with a piece, for one word-based tokenizer."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a process for each core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = [t for t in special if t]
        self._letters = dict(enumerate(_byte_letters()))
        self._table = WordTable(self._count, 1, np.int32, bits=21)

    def _count(self, pieces: list[bytes]) -> np.ndarray:
        out, tokenize = np.zeros((len(pieces), 1), np.int32), self._tokenizer.model.tokenize
        for i, piece in enumerate(pieces):
            text = piece.decode("utf-8", "replace")
            if _PLAIN.fullmatch(text):
                out[i] = len(tokenize(text.lower().encode().decode("latin-1").translate(self._letters)))
            else:
                out[i] = len(self._tokenizer.encode(text, add_special_tokens=False).ids)
        return out

    def cut(self, piece: bytes, budget: int) -> int:
        """Bytes up to the last token's end at which the start of a piece has at most ``budget`` tokens itself."""
        text = piece.decode("utf-8", "replace")
        for _, end in reversed(self._tokenizer.encode(text, add_special_tokens=False).offsets[:budget]):
            if len(self._tokenizer.encode(text[:end], add_special_tokens=False).ids) <= budget:
                return len(text[:end].encode())
        return 0

    def token_ids(self, part: Slice) -> list[list[int]]:
        """The tokens of each text of a slice."""
        data, ends = part.data.tobytes(), part.offsets.tolist()
        texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
        return [self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    def prefixes(self, part: Slice) -> tuple[Words, np.ndarray]:
        """The pieces of a slice, and how many tokens come before each piece's end within the slice."""
        mapped = SPACED[part.data]
        breaks = None
        data = part.data.tobytes()
        if not any(t in data for t in self._special):
            # a letter and a mark never share a token, which makes for fewer distinct pieces
            letter, mark = _LETTER[part.data], _MARK[part.data]
            breaks = np.zeros(len(mapped), bool)
            breaks[1:] = (letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1])
            edges = part.offsets[(part.offsets > 0) & (part.offsets < len(mapped))]
            breaks[edges] = False
        pieces = find_words(part, mapped, breaks)
        hashes = RollingHash(mapped).ranges(pieces.start, pieces.end)
        return pieces, np.cumsum(self._table.values(part.data, pieces, hashes)[:, 0], dtype=np.int64)


def prefix_counter(definition: str) -> PrefixCounter:
    """The counter of a tokenizer definition, kept for later batches of the same Python process."""
    key = hash(definition)
    if key not in _tables:
        _tables.clear()
        _tables[key] = PrefixCounter(definition)
    return _tables[key]


def read_definition(path: str) -> str:
    """A tokenizer file, read once where the job is started; tasks get its text (a few MB)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _counts(definition, budget: int, store: bool) -> Callable[[Slice], Sequence]:
    def count(part: Slice) -> Sequence:
        counter = prefix_counter(definition.value)
        pieces, until = counter.prefixes(part)
        until = np.concatenate([[0], until])
        before = until[pieces.bounds[:-1]]
        tokens = until[pieces.bounds[1:]] - before
        # the last piece whose prefix count is within the budget; the counts rise, so binary search finds it
        last = np.searchsorted(until, before + budget, "right") - 1
        last = np.minimum(last, pieces.bounds[1:])
        ends = np.concatenate([[0], pieces.end])
        size = np.diff(part.offsets)
        fits = np.where(tokens <= budget, size, np.where(last > pieces.bounds[:-1], ends[last] - part.offsets[:-1], 0))
        for t in np.flatnonzero(tokens > budget).tolist():  # the budget ends in the next piece
            start, end = int(pieces.start[last[t]]), int(pieces.end[last[t]])
            more = counter.cut(part.data[start:end].tobytes(), int(before[t] + budget - until[last[t]]))
            if more:
                fits[t] = start + more - part.offsets[t]
        out = [size, tokens, tokens > budget, fits]
        if store:
            bounds = pa.array(pieces.bounds, pa.int32())
            own = np.repeat(np.arange(len(part)), pieces.counts)
            out += [pa.ListArray.from_arrays(bounds, pa.array(pieces.end - part.offsets[own], pa.int32())),
                    pa.ListArray.from_arrays(bounds, pa.array(until[1:] - before[own], pa.int32()))]
        return out

    return count


def token_counts(docs: DataFrame, tokenizer: str, budget: int, text: str = "text", keep: Sequence[str] = ("doc_id",),
                 store_prefixes: bool = False) -> DataFrame:
    """Bytes and tokens of every text, and what of it fits a budget.

    ``tokenizer`` is the path of a definition for the ``tokenizers`` library that drops white space and
    marks word ends.  Adds ``n_bytes``, ``n_tokens``, ``over_limit`` (more than ``budget`` tokens) and
    ``bytes_within_limit`` (the longest prefix, ending with a token, within the budget; all of a text that
    fits).  ``store_prefixes`` also keeps the table itself: ``prefix_bytes``, the end of every piece, and
    ``prefix_tokens``, the tokens up to there.  A null text is empty: 0 bytes and tokens.  Repeated rows
    are counted one by one; other columns play no part.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))
    fields = "n_bytes long, n_tokens long, over_limit boolean, bytes_within_limit long"
    if store_prefixes:
        fields += ", prefix_bytes array<int>, prefix_tokens array<int>"
    return with_text_columns(docs, text, keep, fields, _counts(definition, budget, store_prefixes))


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer: str | None = None,
                          budget: int = 2048) -> DataFrame:
    """Token count of every document, by default with the word-based vocabulary in TOKENIZER_DIR."""
    from wardline.llm.tables import read_documents, tokenizer_file

    docs = read_documents(spark, source_dir)
    return token_counts(docs, tokenizer or tokenizer_file("word_bpe_49k.json"), budget)
