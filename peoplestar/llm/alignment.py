"""Alignment of two tokenizers on the same bytes: which tokens overlap, and the
smallest groups of tokens that both end together.

The byte-level tokenizer sees a space before the text, which the piece tokenizer
adds by itself, so both cover the same bytes. The texts of a batch are laid end
to end: a byte position then stands for a document and a place in it. Every token
start looks up the token of the other side that covers it, which in both directions
gives all overlapping pairs. Those that end together close a group and are linked.
How often two ids are linked in the whole corpus tells how well one stands for the other.

Defined cases: NULL and empty texts have no tokens; neither has a text that one of
the tokenizers doesn't give back byte for byte (such as one with U+2581, the mark
for a space); rows are told apart by themselves, so that ids may repeat or be NULL.
"""

from __future__ import annotations

import functools
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint
from .encoding import _byte_letters as byte_letters

#: Bytes of text aligned at once, unless a single text is longer.
BATCH_BYTES = 1 << 19
#: Linked id pairs that each executor may hold in memory; more are joined by shuffle.
BROADCAST_PAIRS = 4_000_000

SPACE_MARK = "▁"
ALIGNED = "doc_id long, a_ids array<int>, b_ids array<int>, groups array<struct<a: int, b: int>>, links array<struct<a: int, b: int>>"


class Tokens:
    """Token ids of whole texts with a space before them, and the bytes that ids stand for."""

    def __init__(self, token_bytes: list[bytes]) -> None:
        self.token_bytes = token_bytes
        self.sizes = np.array([len(token) for token in token_bytes])
        self.starts = np.cumsum(self.sizes) - self.sizes  # of each token in ``written``
        self.written = np.frombuffer(b"".join(token_bytes), np.uint8)

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        raise NotImplementedError

    def covers(self, found: list[np.ndarray], texts: list[str]) -> list[bool]:
        """Whether the ids found for each text give it back byte for byte, with its space."""
        ids = np.concatenate(found)
        sizes = self.sizes[ids]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        at = np.repeat(self.starts[ids] - ends[:-1], sizes)
        at += np.arange(len(at))
        given_back = self.written[at].tobytes()
        cuts = ends[np.cumsum([0, *map(len, found)])].tolist()
        return [given_back[start:end] == b" " + text.encode() for start, end, text in zip(cuts, cuts[1:], texts)]


class ByteTokens(Tokens):
    """A byte-level BPE file with ids in the order of its merges, so that the ids are all
    that merging needs. Strings of its special tokens are ordinary text."""

    #: Where byte-level BPE cuts a text before merging. The cuts are those of
    #: ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``, found without going back.
    PIECES = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

    def __init__(self, tokenizer_file: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        vocabulary = Tokenizer.from_file(tokenizer_file).get_vocab(with_added_tokens=True)
        letters = byte_letters()
        byte_of = {chr(letters.get(b, b)): b for b in range(256)}
        super().__init__([bytes(map(byte_of.__getitem__, token)) for token in sorted(vocabulary, key=vocabulary.get)])
        special = {token for token in vocabulary if token.startswith("<|")}
        self.encoding = Encoding("bytes", pat_str=self.PIECES, special_tokens={}, mergeable_ranks={
            self.token_bytes[i]: i for token, i in vocabulary.items() if token not in special})

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(array("i", self.encoding.encode_ordinary(" " + text)), np.int32) for text in texts]


class PieceTokens(Tokens):
    """A sentencepiece model, which puts a space before each text by itself."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        super().__init__([bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE_MARK, " ").encode()
                          for i, p in enumerate(pieces)])

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return self.model.encode(texts, return_type="numpy", num_threads=1)


@functools.lru_cache(maxsize=2)
def tokenizers(byte_file: str, piece_file: str) -> tuple[ByteTokens, PieceTokens]:
    """The worker's two tokenizers."""
    return ByteTokens(byte_file), PieceTokens(piece_file)


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> pd.DataFrame:
    """All pairs of overlapping tokens ``a`` and ``b`` (their indexes) of two
    tokenisations that cover the same bytes, given where their tokens end."""
    a, b = np.arange(len(a_ends)), np.arange(len(b_ends))
    a_sizes, b_sizes = np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
    a_starts, b_starts = a_ends - a_sizes, b_ends - b_sizes
    found_b = np.repeat(b, b_sizes)[a_starts]
    found_a = np.repeat(a, a_sizes)[b_starts]
    later = a_starts[found_a] < b_starts  # where both start together, the pair is in found_b
    return pd.DataFrame({"a": np.concatenate((a, found_a[later])), "b": np.concatenate((found_b, b[later]))})


def _align(texts: list[str | None], sides: tuple[ByteTokens, PieceTokens]) -> list[pa.Array]:
    """The columns of ``ALIGNED`` after ``doc_id`` for some texts."""
    nothing = np.empty(0, np.int32)
    given = [text or "" for text in texts]
    found = [side.ids(given) for side in sides]
    exact = [text and a and b for text, a, b in zip(given, *[side.covers(ids, given) for side, ids in zip(sides, found)])]
    ids = [[one if ok else nothing for one, ok in zip(side, exact)] for side in found]
    lengths = [np.array([len(one) for one in side]) for side in ids]
    joined = [np.concatenate(side) for side in ids]
    ends = [np.cumsum(side.sizes[tokens]) for side, tokens in zip(sides, joined)]

    overlapping = overlaps(*ends)
    a, b = overlapping["a"].to_numpy(), overlapping["b"].to_numpy()
    together = ends[0][a] == ends[1][b]
    a, b = np.sort(a[together]), np.sort(b[together])  # the last tokens of each group, in order
    sizes = [np.diff(last, prepend=-1).astype(np.int32) for last in (a, b)]
    offsets = [np.concatenate(([0], np.cumsum(n))).astype(np.int32) for n in lengths]
    groups = np.searchsorted(a, offsets[0]).astype(np.int32)
    arrays = [pa.ListArray.from_arrays(o, values) for o, values in zip(offsets, joined)]
    for values in (sizes, [joined[0][a], joined[1][b]]):
        arrays.append(pa.ListArray.from_arrays(groups, pa.StructArray.from_arrays([pa.array(v) for v in values], ["a", "b"])))
    return arrays


def aligned_batches(batches: Iterator[pa.RecordBatch], byte_file: str, piece_file: str) -> Iterator[pa.RecordBatch]:
    """``align_tokens`` inside a task, for batches of ids and texts."""
    sides = tokenizers(byte_file, piece_file)
    for batch in batches:
        sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(batch.column(1)), 0).to_numpy())
        cuts = [0, *(np.flatnonzero(np.diff(sizes // BATCH_BYTES)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([part.column(0), *_align(part.column(1).to_pylist(), sides)],
                                                 ["doc_id", "a_ids", "b_ids", "groups", "links"])


def texts_with_ids(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Per document the ids of both sides; its ``groups`` in order, each with the number
    of tokens of either side; and for each group the ids that end it, which are linked."""
    return texts_with_ids(docs).mapInArrow(lambda batches: aligned_batches(batches, byte_file, piece_file), ALIGNED)


def link_counts(linked: DataFrame) -> DataFrame:
    """For every pair of linked ids how many ``links`` join it in the corpus, and whether
    no other ``a`` is linked with its ``b`` more often (``best``)."""
    pairs = linked.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.count("*").alias("count"))
    most = pairs.groupBy("b").agg(F.max("count").alias("most"))
    return pairs.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def link_support(linked: DataFrame, counts: DataFrame) -> DataFrame:
    """Per ``row_id`` of ``linked``: links that are their ``b``'s most frequent one, and
    the sum of the corpus-wide counts of all links."""
    counts = reliable_checkpoint(counts)
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    links = linked.select("row_id", F.explode("links").alias("link")).select("row_id", "link.*")
    return links.join(counts, ["a", "b"]).groupBy("row_id").agg(
        F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum"))
