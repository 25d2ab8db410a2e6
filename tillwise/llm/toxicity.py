"""Toxicity scores from the nearest labelled examples.

A bounded sample of labelled documents becomes TF-IDF vectors over all their
words. A word also weighs by its chi-square statistic, the squared number of
standard errors between its frequencies in toxic and in other examples, so
words that tell little count little, but none is left out. A document's score
is the label average of its most similar examples, weighted by their cosine,
and the examples themselves are the evidence.

The search is exact. One matrix product covers the most common words of many
texts, an inverted index all others; the cosines of the best examples are then
summed again in double precision, so ties don't depend on rounding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.rows import materialise

#: Labelled documents to learn from, at most.
MAX_EXAMPLES = 20_000
#: Words whose weights are held as a matrix, and texts compared at once.
COMMON, TEXTS = 512, 256
#: More than the single-precision error of a cosine.
SLACK = 1e-5
NEIGHBOURS, EVIDENCE = 25, 3
#: Similarity that the overall label rate has in each vote.
PRIOR = 1.0

SCORED = "score double, evidence array<struct<doc_id: long, similarity: double, toxic: int>>"


def word_hashes(text: Column) -> Column:
    """A number for each word, repeats included. Words are lower-cased runs of letters."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+")
    return F.transform(F.filter(words, lambda word: word != ""), lambda word: F.xxhash64(word))


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions in all spans, one span after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def word_weights(having: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Inverse document frequency times chi-square, of words in ``having`` examples of each label."""
    total, (other, hits), (others, toxics) = sizes.sum(), having, np.maximum(sizes, 1)
    share = (having.sum(axis=0) + 1) / (total + 2)
    chi_square = (hits / toxics - other / others) ** 2 / (share * (1 - share) * (1 / toxics + 1 / others))
    return chi_square * (np.log((1 + total) / (1 + having.sum(axis=0))) + 1)


class Examples:
    """Labelled vectors, one after the other in ``numbers`` (of words) and ``values``."""

    def __init__(self, terms: np.ndarray, having: np.ndarray, sizes: np.ndarray,
                 examples: Iterable[tuple[int, int, int, np.ndarray]]):
        """Rising word hashes, in how many examples of each label they are, and how many those are.

        ``examples`` gives id, label (0 or 1), hash of the text and word hashes.
        """
        self.rate = float(sizes[1] / sizes.sum()) if sizes.sum() else 0.5
        weights = word_weights(having, sizes)
        # Words that tell nothing go; the others are numbered by how common they are.
        order = np.argsort(-having.sum(axis=0)[weights > 0], kind="stable")
        self.terms, self.word_weight = terms[weights > 0], weights[weights > 0][order]
        self.number = np.empty(len(order), dtype=np.int32)
        self.number[order] = np.arange(len(order), dtype=np.int32)
        numbers, values, labelled, blank = [np.empty(0, dtype=np.int32)], [np.empty(0, dtype=np.float32)], [], []
        for doc_id, toxic, text, words in examples:
            known, lengths = self.vector(words)
            if len(known):
                numbers.append(known)
                values.append(lengths.astype(np.float32))
                labelled.append((doc_id, toxic, text))
            else:
                blank.append(toxic)
        self.blank = (sum(blank) + self.rate) / (len(blank) + 1)
        self.starts = np.cumsum([0, *map(len, numbers[1:])])
        self.numbers, self.values = np.concatenate(numbers), np.concatenate(values)
        self.ids, self.toxic, self.texts = np.array(labelled, dtype=np.int64).reshape(-1, 3).T

    @cached_property
    def index(self) -> tuple[np.ndarray, ...]:
        """Matrix of the first COMMON words by example; start, place and value of all other postings.

        Built where texts are scored, so that only the vectors are sent there.
        """
        places = np.repeat(np.arange(len(self.ids), dtype=np.int32), np.diff(self.starts))
        common = self.numbers < COMMON
        matrix = np.zeros((min(COMMON, len(self.word_weight)), len(self.ids)), dtype=np.float32)
        matrix[self.numbers[common], places[common]] = self.values[common]
        order = np.argsort(self.numbers, kind="stable").astype(np.int32)[np.count_nonzero(common):]
        sizes = np.bincount(self.numbers[order], minlength=len(self.word_weight))
        return matrix, np.append(0, np.cumsum(sizes)), places[order], self.values[order]

    def vector(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the known words, and their weights of length one."""
        words, times = np.unique(words, return_counts=True)
        if not len(self.terms) or not len(words):
            return np.empty(0, dtype=np.int32), np.empty(0)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = self.terms[at] == words
        numbers = self.number[at[known]]
        values = (1 + np.log(times[known])) * self.word_weight[numbers]
        return numbers, values / np.sqrt(values @ values)

    def nearest(self, texts: list[tuple[int, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places and cosines of the nearest examples that share a word with each text; ties by place.

        Texts are given by hash and word hashes. An example with the very text
        that is asked for is left out: its label must not vote on itself.
        """
        matrix, postings, places, weights = self.index
        vectors = [self.vector(words) for _, words in texts]
        queries = np.zeros((len(texts), len(matrix)), dtype=np.float32)
        for query, (numbers, values) in zip(queries, vectors):
            common = numbers < COMMON
            query[numbers[common]] = values[common]
        for (text, _), (numbers, values), near in zip(texts, vectors, queries @ matrix):
            rare = numbers >= COMMON
            sizes = postings[numbers[rare] + 1] - postings[numbers[rare]]
            at = spans(postings[numbers[rare]], sizes)
            near += np.bincount(places[at], np.repeat(values[rare], sizes) * weights[at], len(near))
            near[self.texts == text] = 0
            yield self._best(numbers, values, near)

    def _best(self, numbers: np.ndarray, values: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        least = np.partition(near, -NEIGHBOURS)[-NEIGHBOURS] - SLACK if len(near) > NEIGHBOURS else 0
        places = np.flatnonzero((near >= least) & (near > 0))
        if not len(places):
            return places, np.empty(0)
        sizes = self.starts[places + 1] - self.starts[places]
        at = spans(self.starts[places], sizes)
        order = np.argsort(numbers)
        found = np.minimum(np.searchsorted(numbers[order], self.numbers[at]), len(numbers) - 1)
        shared = np.where(numbers[order][found] == self.numbers[at], values[order][found], 0)
        cosines = np.add.reduceat(shared * self.values[at], np.cumsum(sizes) - sizes)
        best = np.lexsort((places, -cosines.round(6)))[:NEIGHBOURS]
        return places[best], cosines[best]

    def score(self, texts: list[tuple[int, np.ndarray]]) -> Iterator[tuple[float, list[tuple[int, float, int]]]]:
        """Score and evidence of each text, given by hash and word hashes."""
        for first in range(0, len(texts), TEXTS):
            for places, cosines in self.nearest(texts[first:first + TEXTS]):
                if not len(places):
                    yield self.blank, []
                    continue
                votes = cosines @ self.toxic[places] + PRIOR * self.rate
                top = places[:EVIDENCE]
                yield float(votes / (cosines.sum() + PRIOR)), list(zip(
                    self.ids[top].tolist(), cosines[:EVIDENCE].tolist(), self.toxic[top].tolist()))


def fit_examples(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> Examples:
    """Learn from at most ``max_examples`` labelled documents, picked by a hash of their ids.

    Rows without an id or label don't count; an id labelled twice is toxic if
    either row says so. The driver keeps eight bytes for each word of these
    documents, and nothing else reaches it. Without labelled documents, every
    score is one half.
    """
    picked = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    found = materialise(documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
                        .select(F.col("doc_id").cast("long"), "toxic", F.xxhash64("text").alias("text"),
                                word_hashes(F.col("text")).alias("words")))
    sizes = np.array(found.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first())
    words = (found.select("toxic", F.explode(F.array_distinct("words")).alias("word")).groupBy("word")
             .agg(F.count_if(F.col("toxic") == 0).alias("other"), F.count_if(F.col("toxic") == 1).alias("hits")).toArrow().sort_by("word"))
    terms, *having = (words[name].to_numpy() for name in ("word", "other", "hits"))
    examples = found.orderBy("doc_id", "text").toLocalIterator()
    return Examples(terms, np.stack(having), sizes, (
        (row["doc_id"], row["toxic"], row["text"], np.array(row["words"], dtype=np.int64)) for row in examples))


def score_toxicity(documents: DataFrame, examples: Examples, into: str = "toxicity") -> DataFrame:
    """Add a struct of ``score`` (0 to 1) and ``evidence``, the nearest examples.

    An example with the same text as a document has no say in its score. Null
    and empty texts, like any text without a known word, get the toxic share of
    such examples. A column named ``into`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(examples)

    @F.pandas_udf(SCORED)
    def scores(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, words in batches:
            yield pd.DataFrame(shared.value.score(list(zip(texts, words))), columns=["score", "evidence"])

    return documents.withColumn(into, scores(F.xxhash64("text"), word_hashes(F.col("text"))))
