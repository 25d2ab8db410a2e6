"""Token alignment against a walk over single bytes, with small vocabularies' worth of made text."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from tillwise.llm import token_alignment
from tillwise.llm.token_alignment import align_tokens, merge

DOCS = "doc_id long, text string, groups int"


@pytest.fixture(scope="module")
def paths():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def slow_tokens(text, paths):
    """Id and bytes of each token of whole texts by both tokenizers; none if bytes get lost."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    letters = token_alignment.byte_letters()
    left = [(n, bytes(letters[c] for c in a.id_to_token(n)))
            for n in a.encode(f" {text}", add_special_tokens=False).ids]
    right = [(n, bytes([int(b.id_to_piece(n)[3:5], 16)]) if b.is_byte(n) else
              b.id_to_piece(n).replace("▁", " ").encode()) for n in b.encode(text)]
    whole = [b"".join(part for _, part in side) for side in (left, right)]
    return (left, right) if text and whole == [f" {text}".encode()] * 2 else ([], [])


def slow_align(texts, paths):
    found, counts = [], Counter()
    for text in texts:
        sides = slow_tokens(text or "", paths)
        owner = [[at for at, (_, part) in enumerate(side) for _ in part] for side in sides]
        links = sorted(set(zip(*owner)))
        ends = [{len(b"".join(part for _, part in side[:k + 1])): k + 1 for k in range(len(side))} for side in sides]
        cuts = [(0, 0), *((ends[0][end], ends[1][end]) for end in sorted(ends[0].keys() & ends[1].keys()))]
        groups = ";".join(",".join(str(n) for n, _ in sides[0][i:k]) + "|" + ",".join(str(n) for n, _ in sides[1][j:m])
                          for (i, j), (k, m) in zip(cuts, cuts[1:]))
        links = [(sides[0][i][0], sides[1][j][0]) for i, j in links]
        counts.update(links)
        found.append((len(sides[0]), len(sides[1]), len(cuts) - 1, links, groups))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(a, b, n, len(links), sum(counts[link] == best[link[1]] for link in links),
             sum(counts[link] for link in links), groups) for a, b, n, links, groups in found]


def test_documents_equal_whole_texts_encoded_and_walked_byte_by_byte(spark, paths, monkeypatch):
    rng = random.Random(8)
    parts = ["der", "Kühlschrank", "unbelievable", "don't", "é", "中文字", "🙂", "<|endoftext|>", "</s>", "<s>", "x1234",
             " ", "　", "\t", "\n", "\r\n", "\x00", "\x1f", "\x85", "--", "«a»", "ﬁ"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", " ", " ", "  ", "\n "]) for _ in range(rng.randint(0, 30)))
             for _ in range(120)]
    texts += [None, "", " ", "  ", "\n", "a", " a", "a ", "a  ", "a \n", "has ▁ in it", "word " * 3000, texts[0], texts[0]]
    rows = [(None if at == 3 else at, text, 1) for at, text in enumerate(texts)]
    got = {row[0]: tuple(row)[1:] for row in align_tokens(spark.createDataFrame(rows, DOCS).repartition(3), *paths).collect()}
    assert len(got) == len(texts)
    for (doc_id, text, _), want in zip(rows, slow_align(texts, paths)):
        assert got[doc_id] == want, text


@pytest.mark.parametrize("piece", [1, 2, 7, 1000])
def test_merging_in_pieces_finds_all_overlaps_and_common_ends(piece):
    rng = np.random.default_rng(piece)
    for size in (1, 2, 30, 200):
        a, b = (np.unique(np.append(rng.choice(size, rng.integers(0, size + 1)) + 1, size)) for _ in "ab")
        left, right, common_a, common_b = merge(a, b, piece)
        spans = [[range(start, end) for start, end in zip([0, *side], side)] for side in (a.tolist(), b.tolist())]
        assert sorted(zip(left.tolist(), right.tolist())) == [
            (i, j) for i, x in enumerate(spans[0]) for j, y in enumerate(spans[1]) if set(x) & set(y)]
        assert a[common_a].tolist() == b[common_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_no_documents(spark, paths):
    assert align_tokens(spark.createDataFrame([], DOCS), *paths).count() == 0
