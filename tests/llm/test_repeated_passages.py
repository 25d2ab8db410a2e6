"""Cutting repeated passages against a comparison of all windows."""

import random

import numpy as np
import pytest

from tillwise.llm.repeated_passages import WINDOW, cut_repeats, equal_rows

DOCS = "doc_id long, text string, cut int, start int"


def slow_cut(docs):
    """Kept words and number of words cut, by document."""
    words = [(-1 if doc_id is None else doc_id, (text or "").encode().split()) for doc_id, text in docs]
    first = {}
    for doc_id, text in words:
        for at in range(len(text) - WINDOW + 1):
            window = tuple(text[at:at + WINDOW])
            first[window] = min(first.get(window, (doc_id, at)), (doc_id, at))
    result = []
    for doc_id, text in words:
        gone = {place for at in range(len(text) - WINDOW + 1) if first[tuple(text[at:at + WINDOW])] < (doc_id, at)
                for place in range(at, at + WINDOW)}
        result.append((" ".join(w.decode() for k, w in enumerate(text) if k not in gone), len(gone)))
    return result


def made_texts():
    rng = random.Random(4)
    said = [" ".join(rng.choice("a b c dé e f g h".split(" ")) for _ in range(400)) for _ in range(6)]
    docs = [(n, "\n".join(" ".join(text.split(" ")[at:at + rng.randint(5, 90)])
                           for text in rng.sample(said, 3) for at in [rng.randrange(300)])) for n in range(80)]
    line = " ".join(f"common{k}" for k in range(12))
    docs += [(100 + n, f"{n} before the line {line} and {n} {n} {n} after it all {n}") for n in range(40)]
    docs += [(200, "w " * 70), (150, "w " * 30), (-5, said[0]), (201, None), (202, ""), (203, " \t\n"),
             (204, " ".join(said[0].split(" ")[:WINDOW])), (205, " ".join(said[0].split(" ")[:WINDOW - 1])),
             (None, said[1]), (206, said[1]), (207, said[5]), (207, said[5])]
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("limit", [0, 2000, 1 << 27])
def test_kept_words_equal_a_comparison_of_all_windows(spark, limit):
    docs = made_texts()
    rows = spark.createDataFrame([(*doc, 1, 7) for doc in docs], DOCS).repartition(5)
    got = [(row["doc_id"], row["cut"]["kept"], row["cut"]["n_removed"], row["start"])
           for row in cut_repeats(rows, limit=limit).collect()]
    want = [(doc_id, kept, gone, 7) for (doc_id, _), (kept, gone) in zip(docs, slow_cut(docs))]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert any(gone for _, _, gone, _ in got)


def test_windows_with_equal_hashes_are_told_apart_by_their_words():
    ids = np.array([1] * WINDOW + [2] * WINDOW + [1] * WINDOW)
    starts, hashes = np.array([0, WINDOW, 2 * WINDOW]), np.zeros(3, dtype=np.uint64)
    first, other, again = equal_rows(ids, starts, hashes)
    assert first == again != other


def test_no_documents(spark):
    assert cut_repeats(spark.createDataFrame([], DOCS)).count() == 0
