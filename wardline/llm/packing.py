"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents are dealt into groups of bounded size by a hash, and each group is packed on its own, longest
piece first.  A piece goes into the open bin that it fills best.  If none has room, a bin is opened of the
size that costs least per token once full; when all pieces are placed, each bin shrinks to the least
permitted length that holds its contents.  No token is lost: a document longer than the longest sequence is
cut into pieces.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.tables import read_documents, tokenizer_file
from wardline.llm.texts import share_package, text_rows
from wardline.llm.token_counts import prefix_counter, read_definition, token_counts
from wardline.llm.words import Slice
from wardline.session import materialize

SIZES = (512, 1024, 2048, 4096, 8192)
SEPARATOR = 1  # token after each piece
GROUP_PIECES = 50_000
# Cost of a sequence: a fixed part, its tokens, and attention that grows with the square of its length.
FIXED_COST = 200.0
ATTENTION_COST = 1 / 20_000


def sequence_cost(size: int) -> float:
    return FIXED_COST + size + ATTENTION_COST * size * size


def pack(lengths: Sequence[int], sizes: Sequence[int] = SIZES) -> tuple[list[int], list[int], list[int]]:
    """Bin and offset of each piece, and the size of each bin; lengths must not rise nor pass the largest size."""
    sizes = sorted(sizes)
    bins, offsets, capacity, used = [], [], [], []
    room = 0  # bit r is set if an open bin has r tokens left
    with_room: dict[int, list[int]] = {}
    for length in lengths:
        fitting = room >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[left].pop()
            if not with_room[left]:
                room ^= 1 << left
        else:
            left = min((s for s in sizes if s >= length), key=lambda s: sequence_cost(s) / s)
            chosen = len(capacity)
            capacity.append(left)
            used.append(0)
        bins.append(chosen)
        offsets.append(used[chosen])
        used[chosen] += length
        left -= length
        if left:
            if not with_room.get(left):
                room |= 1 << left
            with_room.setdefault(left, []).append(chosen)
    return bins, offsets, [next(s for s in sizes if s >= n) for n in used]


def pack_documents(lengths: DataFrame, sizes: Sequence[int] = SIZES, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Where each document's tokens go; ``lengths`` has doc_id and n_tokens.

    One row per piece: doc_id, piece (from 0), first_token (in the document), n_tokens, bin_id,
    bin_offset and bin_size.  A piece takes one more token for the separator that follows it.  A document
    without tokens has no row; a repeated row is packed again.
    """
    longest = max(sizes) - SEPARATOR
    count = F.ceil(F.col("n_tokens") / longest).cast("int")
    pieces = lengths.filter("n_tokens > 0").select(
        "doc_id", "n_tokens", F.explode(F.sequence(F.lit(0), count - 1)).alias("piece")).select(
        "doc_id", "piece", (F.col("piece").cast("long") * longest).alias("first_token"),
        F.least(F.lit(longest), F.col("n_tokens") - F.col("piece").cast("long") * longest).cast("long").alias("n_tokens"))
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n_tokens", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        bins, offsets, size = pack((rows["n_tokens"] + SEPARATOR).tolist(), sizes)
        out = rows[["doc_id", "piece", "first_token", "n_tokens"]]
        return out.assign(bin_id=[(int(rows["_group"].iloc[0]) << 32) + b for b in bins], bin_offset=offsets,
                          bin_size=[size[b] for b in bins])

    share_package(lengths.sparkSession)
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    return pieces.withColumn("_group", group).groupBy("_group").applyInPandas(
        pack_group, "doc_id long, piece int, first_token long, n_tokens long, bin_id long, bin_offset long, bin_size int")


def pack_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Count the tokens of every text, then pack them."""
    counts = token_counts(docs, tokenizer or tokenizer_file("word_bpe_49k.json"), max(SIZES))
    return pack_documents(materialize(counts.select("doc_id", "n_tokens"), "token-lengths"))


def _token_pieces(definition, longest: int) -> Callable[[Slice], tuple[np.ndarray, Sequence]]:
    def cut(part: Slice) -> tuple[np.ndarray, Sequence]:
        ids = prefix_counter(definition.value).token_ids(part)
        places = [(text, k) for text, own in enumerate(ids) for k in range(-(-len(own) // longest))]
        tokens = [ids[text][k * longest:(k + 1) * longest] for text, k in places]
        return np.array([text for text, _ in places], np.int64), [
            [k for _, k in places], [k * longest for _, k in places], [len(t) for t in tokens], tokens]

    return cut


def packed_tokens(docs: DataFrame, tokenizer: str | None = None, sizes: Sequence[int] = SIZES) -> DataFrame:
    """The rows of ``pack_documents`` with ``tokens``, the piece's token ids, so that they hold the sequences themselves.

    A sequence is the pieces of a bin by bin_offset, each followed by a separator.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        read_definition(tokenizer or tokenizer_file("word_bpe_49k.json")))
    pieces = text_rows(docs, "text", ["doc_id"], "piece int, first_token long, n_tokens long, tokens array<int>",
                       _token_pieces(definition, max(sizes) - SEPARATOR))
    # numbered once written, as documents may share an id
    pieces = materialize(pieces.withColumn("_piece", F.monotonically_increasing_id()), "token-pieces")
    placed = pack_documents(pieces.select(F.col("_piece").alias("doc_id"), "n_tokens"), sizes).select(
        F.col("doc_id").alias("_piece"), "bin_id", "bin_offset", "bin_size")
    return pieces.join(placed, "_piece").select(
        "doc_id", "piece", "first_token", "n_tokens", "bin_id", "bin_offset", "bin_size", "tokens")


def document_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training sequences of all documents."""
    return pack_texts(read_documents(spark, source_dir))
