r"""How the tokens of two tokenizers lie over each other in the same texts.

Tokenizer A is a byte-level BPE file, B a byte-fallback sentencepiece model.
Both end a token wherever a space follows another character, so such places cut
texts into words that are encoded, and aligned, once for each stretch of
documents, however often they occur.

The ends of all tokens of a stretch are merged as in a parallel merge: diagonals
of the A x B grid, found by binary search, cut the merge path into pieces of
equal length that don't depend on each other. Each merged end closes an overlap
of one A and one B token; an end of both closes a group, which may have begun in
an earlier piece.

Counts over the whole corpus are joined back to stretches, not to documents:
a stretch asks for each pair of tokens once.
"""

from __future__ import annotations

import os
import pickle
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.rows import pack, stretches, unpack
from tillwise.session import output_dir

#: Bytes of text aligned together, and merged ends in a piece.
STRETCH, PIECE = 1 << 22, 1 << 16
#: Words that are encoded as one text.
JOINED = 128
#: Above every id of B: a pair of tokens is one number.
PAIR = 1 << 32
#: A space that follows white space doesn't end a word.
INNER, BREAK = re.compile(r"\s "), re.compile(r"(?<=\S)(?= )")

BLOCKS = "block long, packed binary, pairs array<long>, counts array<long>"
BLOCKS_ARROW = pa.schema([("block", pa.int64()), ("packed", pa.binary()), ("pairs", pa.list_(pa.int64())),
                          ("counts", pa.list_(pa.int64()))])
ALIGNED_ARROW = pa.schema([("doc_id", pa.int64()), *((name, pa.int64()) for name in (
    "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")), ("groups", pa.string())])
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def words_of(text: str) -> list[str]:
    """The words of a space and the text, each without the space that it starts with."""
    if not text:
        return []
    if not INNER.search(f" {text}"):
        return text.split(" ")
    return [word[1:] for word in BREAK.split(f" {text}")]


def byte_letters() -> dict[str, int]:
    """The bytes that letters of a byte-level vocabulary stand for: printable ones for themselves."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(byte): byte for byte in own} | {
        chr(256 + at): byte for at, byte in enumerate(byte for byte in range(256) if byte not in own)}


class Tokenizers:
    """Both tokenizers: ids of words, and the bytes of every id."""

    def __init__(self, a_file: str, b_model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(a_file), SentencePieceProcessor(model_proto=b_model)
        self.a.encode_special_tokens = True
        letters = byte_letters()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, number in self.a.get_vocab().items():
            self.a_bytes[number] = bytes(map(letters.__getitem__, token))
        self.b_bytes = []
        for number in range(self.b.vocab_size()):
            piece = self.b.id_to_piece(number)
            if "▁" in piece.lstrip("▁"):
                raise ValueError("the sentencepiece model has pieces that go on after a space")
            self.b_bytes.append(bytes([int(piece[3:5], 16)]) if self.b.is_byte(number)
                                else piece.replace("▁", " ").encode())
        self.space = [self.b.piece_to_id("▁")]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, table))) for table in (self.a_bytes, self.b_bytes))

        # Every id as text, with what may follow it.
        self.names = {end: np.array([f"{number}{end}" for number in range(max(len(self.a_bytes), len(self.b_bytes)))],
                                    dtype=object) for end in ",|;"}

    def encode(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """A's ids of all words, their number by word, and the same of B.

        Words are encoded together, each with a space before it. Where white
        space ends a word, the next one is encoded by itself. A word has no ids
        if the bytes of a side aren't those of the word.
        """
        found, first = [], 0
        last = (at for at, word in enumerate(words) if not word or word[-1].isspace())
        for end in chain(last, [len(words) - 1]):
            for start in range(first, end + 1, JOINED):
                found += self._encode_joined(words[start:min(end + 1, start + JOINED)])
            first = end + 1
        return tuple(np.concatenate([np.empty(0, dtype=np.int64), *each]) for each in zip(*found)) if found else (
            np.empty(0, dtype=np.int64),) * 4

    def _encode_joined(self, words: list[str]) -> list[tuple[np.ndarray, ...]]:
        text = " ".join(words)
        own = f" {text}".encode()
        a = self.a.encode_batch_fast([f" {text}"], add_special_tokens=False)[0].ids
        b = self.b.encode(text, num_threads=1) if text else self.space
        if own == b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b)):
            ends = np.cumsum([len(word.encode()) + 1 for word in words])
            return [sum(((ids, np.diff(np.searchsorted(np.cumsum(sizes[ids]), ends, "right"), prepend=0))
                         for ids, sizes in ((np.array(a), self.a_sizes), (np.array(b), self.b_sizes))), ())]
        if len(words) > 1:
            return [part for word in words for part in self._encode_joined([word])]
        nothing = np.empty(0, dtype=np.int64), np.zeros(1, dtype=np.int64)
        return [nothing + nothing]


@lru_cache(maxsize=1)
def tokenizers(a_file: str, b_model: bytes) -> Tokenizers:
    return Tokenizers(a_file, b_model)


def diagonals(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the merge path of two sorted arrays has taken 0, ``piece``, 2 ``piece`` ... values.

    Returns how many come from each side; of equal values, that of ``a`` is first.
    """
    taken = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(taken - len(b), 0), np.minimum(taken, len(a))
    while (going := low < high).any():
        middle = (low + high) // 2
        # Where a[middle] comes before the last value taken from b, more of a is needed.
        more = going.copy()
        more[going] = a[middle[going]] <= b[(taken - middle)[going] - 1]
        low, high = np.where(more, middle + 1, low), np.where(going & ~more, middle, high)
    return low, taken - low


def merge(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, ...]:
    """Overlaps, as places in ``a`` and ``b``, and for both sides which ends are common.

    ``a`` and ``b`` are rising ends over the same bytes.
    """
    links, common_a, common_b = [], np.zeros(len(a), dtype=bool), np.zeros(len(b), dtype=bool)
    i, j = diagonals(a, b, piece)
    for a0, a1, b0, b1 in zip(i[:-1], i[1:], j[:-1], j[1:]):
        mine, others = np.arange(a0, a1), np.arange(b0, b1)
        over = b0 + np.searchsorted(b[b0:b1], a[a0:a1], "left")
        under = a0 + np.searchsorted(a[a0:a1], b[b0:b1], "right")
        # The equal end of the other side may be the last one of the piece before.
        both = (under > 0) & (a[under - 1] == b[b0:b1])
        common_b[b0:b1], common_a[under[both] - 1] = both, True
        links += [(mine, over), (under[~both], others[~both])]
    left, right = (np.concatenate([np.empty(0, dtype=np.int64), *side]) for side in zip(*links)) if links else (
        np.empty(0, dtype=np.int64),) * 2
    return left, right, common_a, common_b


def align(words: list[str], both: Tokenizers) -> dict[str, np.ndarray | list[str]]:
    """Numbers of tokens, groups and overlaps of each word, its groups as text, and all its pairs."""
    a, n_a, b, n_b = both.encode(words)
    left, right, common_a, common_b = merge(np.cumsum(both.a_sizes[a]), np.cumsum(both.b_sizes[b]))
    word = np.repeat(np.arange(len(words)), n_a)
    order = np.argsort(word[left], kind="stable")
    # Groups as text: a's tokens, then b's, which come after all of a's up to the group's end.
    closes_a, closes_b = np.flatnonzero(common_a) + 1, np.flatnonzero(common_b) + 1
    parts = np.empty(len(a) + len(b), dtype=object)
    parts[np.arange(len(a)) + np.append(0, closes_b)[np.cumsum(common_a) - common_a]] = np.where(
        common_a, both.names["|"][a], both.names[","][a])
    parts[np.arange(len(b)) + closes_a[np.cumsum(common_b) - common_b]] = np.where(
        common_b, both.names[";"][b], both.names[","][b])
    ends, parts = np.cumsum(n_a + n_b).tolist(), parts.tolist()
    return {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(word[common_a], minlength=len(words)),
            "n_links": np.bincount(word[left], minlength=len(words)),
            "groups": ["".join(parts[start:end]) for start, end in zip([0, *ends], ends)],
            "pairs": (a[left] * PAIR + b[right])[order]}


def totals(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive parts of ``values``, which may be empty."""
    sums, ends = np.append(0, np.cumsum(values)), np.cumsum(sizes)
    return sums[ends] - sums[ends - sizes]


def align_stretches(batches: Iterator[pa.RecordBatch], a_file: str, b_model: bytes) -> Iterator[pa.RecordBatch]:
    """A row for each stretch: its documents as numbers of aligned words, and its pairs with their counts."""
    both, blocks = tokenizers(a_file, b_model), count(TaskContext.get().partitionId() << 32)
    for batch in (part for whole in batches for part in stretches(whole, "text", STRETCH)):
        texts = [words_of(text) for text in batch["text"].to_pylist()]
        sizes = np.array([len(text) for text in texts])
        numbers = dict(zip(dict.fromkeys(chain.from_iterable(texts)), count()))
        words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int32, sizes.sum())
        del texts
        aligned = align(list(numbers), both)
        del numbers
        # A text with a word that can't be aligned has no tokens at all.
        lost = totals(aligned["n_a"][words] == 0, sizes) > 0
        words, sizes = words[np.repeat(~lost, sizes)], np.where(lost, 0, sizes)
        times = np.repeat(np.bincount(words, minlength=len(aligned["n_a"])), aligned["n_links"])
        pairs, aligned["pairs"] = np.unique(aligned["pairs"], return_inverse=True)
        counts = np.bincount(aligned["pairs"], times, len(pairs)).astype(np.int64)
        aligned["pairs"] = aligned["pairs"].astype(np.int32)
        packed = pickle.dumps((batch["doc_id"], sizes, words, aligned), protocol=5)
        yield pa.RecordBatch.from_pylist([{"block": next(blocks), "packed": pack(packed),
                                           "pairs": pairs, "counts": counts}], BLOCKS_ARROW)


def finish(block: pa.Table, counted: pa.Table) -> pa.Table:
    """The documents of a stretch, once the counts of its pairs are known."""
    rows = []
    order = np.argsort(counted["place"].to_numpy())
    n, best = (counted[name].to_numpy()[order] for name in ("n", "best"))
    for packed in block["packed"]:
        doc_id, sizes, words, aligned = pickle.loads(unpack(packed.as_buffer()))
        aligned["count_sum"], aligned["n_best"] = (totals(values[aligned["pairs"]], aligned["n_links"])
                                                   for values in (n, best.astype(np.int64)))
        texts, ends = [aligned["groups"][word] for word in words.tolist()], np.cumsum(sizes).tolist()
        columns = {name: totals(aligned[name][words], sizes) for name in ALIGNED_ARROW.names[1:-1]}
        rows.append(pa.table({"doc_id": doc_id, **columns, "groups": [
            "".join(texts[start:end])[:-1] for start, end in zip([0, *ends], ends)]}, schema=ALIGNED_ARROW))
    return pa.concat_tables(rows)


def align_tokens(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Both tokenizers' tokens of every document, grouped where they end together.

    ``a_path`` names a byte-level BPE file of the tokenizers library, ``b_path``
    a sentencepiece model; the calling process must be able to read them. A
    text is encoded with a space before it and without special tokens.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of A and of B between common
    ends. ``n_links`` counts the overlaps of an A and a B token, ``count_sum``
    adds up how often each one's pair of ids overlaps in all documents, and
    ``n_best`` counts those whose pair is the most frequent one for its B id.
    Null and empty texts have no tokens, and neither have texts that a
    tokenizer doesn't give back byte for byte. Repeated rows count each; ids
    are whole numbers, or null. Other columns are ignored.
    """
    with open(a_path, encoding="utf-8") as a, open(b_path, "rb") as b:
        a_file, b_model = a.read(), b.read()
    spark, folder = documents.sparkSession, output_dir(documents.sparkSession, "alignment")
    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
     .mapInArrow(lambda batches: align_stretches(batches, a_file, b_model), BLOCKS)
     .write.option("compression", "zstd").parquet(folder))
    blocks = spark.read.schema(BLOCKS).parquet(folder)
    pairs = (blocks.selectExpr("inline(arrays_zip(pairs, counts))").groupBy(F.col("pairs").alias("pair"))
             .agg(F.sum("counts").alias("n")))
    # B ids have at most as many pairs as A has ids.
    most = F.max("n").over(Window.partitionBy(F.col("pair") % PAIR))
    counted = (blocks.select(F.col("block").alias("of"), F.posexplode("pairs").alias("place", "pair"))
               .join(pairs.withColumn("best", F.col("n") == most), "pair").select("of", "place", "n", "best"))
    return (blocks.select("block", "packed").groupBy("block").cogroup(counted.groupBy("of"))
            .applyInArrow(finish, ALIGNED))
