r"""Token counts of whole texts by a byte-level BPE tokenizer.

A huge text is encoded in overlapping chunks. Neighbouring chunks are spliced
where both have a stable boundary, a place where white space follows another
character: the tokenizer's split pattern never matches across such a place and
never looks back, so what follows is encoded alike whatever came before. If the
overlap holds no common boundary, it is doubled.

About one word lies between two stable boundaries. The tokenizer counts each
such piece once and a Python worker remembers the count, as words repeat.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Unicode white space, as a character class.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Characters of pieces that a Python worker remembers before it starts afresh.
REMEMBERED = 1 << 24


class TokenCounter:
    """Counts tokens as the tokenizer gives them, without added begin or end tokens.

    ``tokenizer`` is the text of a tokenizer file; ``chunk`` and ``overlap``
    are in characters.
    """

    def __init__(self, tokenizer: str, chunk: int = 1 << 16, overlap: int = 1 << 9):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.chunk, self.overlap = chunk, overlap
        self.known: dict[str, int] = {}
        self.held = 0

    def encode(self, text: str) -> tuple[list[str], list[int]]:
        """The pieces of a chunk and their numbers of tokens."""
        pieces = PIECE.findall(text)
        if self.held > REMEMBERED:
            self.known, self.held = {}, 0
        if new := [piece for piece in set(pieces) if piece not in self.known]:
            encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            self.known.update(zip(new, map(len, encoded)))
            self.held += sum(map(len, new))
        return pieces, [self.known[piece] for piece in pieces]

    def offsets(self, text: str, begin: int, end: int) -> dict[int, int]:
        """Where each piece of a chunk starts in the text, with its number of tokens."""
        pieces, tokens = self.encode(text[begin:end])
        return dict(zip(itertools.accumulate(map(len, pieces), initial=begin), tokens))

    def count(self, text: str) -> int:
        if len(text) <= self.chunk:
            return sum(self.encode(text)[1])
        total, start, end, step = 0, 0, self.chunk, self.chunk
        left = self.offsets(text, start, end)
        while end < len(text):
            overlap, splice = self.overlap, None
            while splice is None:
                begin = max(start, end - overlap)
                right = self.offsets(text, begin, end + step)
                # The cut at ``begin`` is no boundary, unless the text so far was spliced there.
                common = (at for at in right if at in left and (at > begin or at == start))
                splice = next(common, None)
                overlap *= 2
            total += sum(n for at, n in left.items() if at < splice)
            left = {at: n for at, n in right.items() if at >= splice}
            # A stretch without a boundary is encoded anew from its start, in steps that double.
            start, end, step = splice, end + step, self.chunk if splice > start else 2 * step
        return total + sum(left.values())


@functools.lru_cache(maxsize=2)
def counter(tokenizer: str) -> TokenCounter:
    return TokenCounter(tokenizer)


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Tokens of every document: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer_path`` names a byte-level BPE file of the tokenizers library
    that the calling process can read. A null text counts as empty and has no
    tokens; repeated rows are counted each.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = counter(tokenizer)
        for texts in batches:
            yield pd.Series([own.count(text) for text in texts], dtype="int64")

    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        tokens(text).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)
