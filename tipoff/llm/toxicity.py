"""Toxicity from the nearest labelled examples by TF-IDF cosine.

Examples stand in an inverted index in blocks. The largest weight of a term in
each block bounds the similarity that the block can reach, so a search stops
exactly when no block left can hold a nearer example.
"""

from __future__ import annotations

import math
import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.llm.examples import EXAMPLES_PER_CLASS, labelled_sample
from tipoff.llm.shingles import shingles
from tipoff.llm.words import split_words
from tipoff.session import cut_lineage

NEIGHBOURS = 25
BLOCK = 64

# Terms whose frequency differs between the classes by this many standard
# errors are indexed, the clearest first and at most so many.
MIN_DIFFERENCE = 6.0
MAX_TERMS = 20_000

# Lengths of word starts that count as terms beside whole words: they cover
# endings that no example shows.
STARTS = (4, 5, 6)

# A term that stands in a text this often gives a further term: an insult seldom
# stands alone, and a harmless word that looks like one seldom comes again.
REPEATS = (2, 3)

REJECT_FROM = 0.7

_REMEMBERED = 500_000


def word_terms(word: bytes) -> list[bytes]:
    return [word, *(word[:n] + b"*" for n in STARTS if len(word) > n)]


def text_terms(text: bytes | None) -> list[bytes]:
    """The distinct terms of a text; one that stands there twice is also a term ``b"... 2"``."""
    counts = Counter(term for word in split_words(text) for term in word_terms(word))
    return [*counts, *(b"%s %d" % (term, least) for term, n in counts.items() for least in REPEATS if n >= least)]


class TermCounter:
    """Counts the indexed terms of texts; remembers words, as most recur."""

    def __init__(self, terms: dict[bytes, int]):
        self._numbers: dict[bytes, int] = {}
        self._levels: list[list[tuple[int, int]]] = []  # how often a term must occur, and the number of the term that gives
        for name, number in terms.items():
            term, _, least = name.partition(b" ")
            at = self._numbers.setdefault(term, len(self._levels))
            if at == len(self._levels):
                self._levels.append([])
            self._levels[at].append((int(least or 1), number))
        self._known: dict[bytes, tuple[int, ...]] = {}

    def __call__(self, text: bytes | None) -> dict[int, int]:
        words, known = split_words(text), self._known
        if len(known) > _REMEMBERED:
            known.clear()
        counts: dict[int, int] = {}
        for word in set(words):
            found = known.get(word)
            if found is None:
                found = known[word] = tuple(self._numbers[t] for t in word_terms(word) if t in self._numbers)
            if found:
                n = words.count(word)
                for term in found:
                    counts[term] = counts.get(term, 0) + n
        return {number: n for term, n in counts.items() for least, number in self._levels[term] if n >= least}


@dataclass
class ExampleIndex:
    """Exact nearest neighbours among examples (id, label, term counts)."""

    idf: np.ndarray
    ids: list[int] = field(default_factory=list)
    labels: list[int] = field(default_factory=list)

    def vector(self, counts: dict[int, int]) -> dict[int, float]:
        weights = {t: (1 + math.log(n)) * float(self.idf[t]) for t, n in counts.items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        return {t: w / norm for t, w in weights.items()} if norm else {}

    def build(self, examples: list[tuple[int, int, dict[int, int]]]) -> ExampleIndex:
        # examples with the same strongest term stand together, which tightens the bounds
        vectors = [(i, label, v) for i, label, c in examples if (v := self.vector(c))]
        vectors.sort(key=lambda x: (max(x[2], key=lambda t: (x[2][t], t)), x[0]))
        self.ids, self.labels = [v[0] for v in vectors], [v[1] for v in vectors]
        blocks = -(-len(vectors) // BLOCK)
        self.largest: dict[int, np.ndarray] = {}
        self.postings: dict[tuple[int, int], list[tuple[int, float]]] = {}
        for row, (_, _, vector) in enumerate(vectors):
            block = row // BLOCK
            for term, weight in vector.items():
                most = self.largest.setdefault(term, np.zeros(blocks))
                most[block] = max(most[block], weight)
                self.postings.setdefault((term, block), []).append((row, weight))
        return self

    def nearest(self, counts: dict[int, int], k: int = NEIGHBOURS) -> list[tuple[float, int]]:
        """The ``k`` most similar examples as (cosine, row), ties by row; none without a shared term."""
        query = {t: w for t, w in self.vector(counts).items() if t in self.largest}
        if not query:
            return []
        bounds = sum(w * self.largest[t] for t, w in query.items())
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best) == k and bounds[block] < best[-1][0] - 1e-9:
                break
            scores: dict[int, float] = {}
            for term, weight in query.items():
                for row, other in self.postings.get((term, int(block)), ()):
                    scores[row] = scores.get(row, 0.0) + weight * other
            best = sorted([*best, *((s, r) for r, s in scores.items())], key=lambda x: (-round(x[0], 9), x[1]))[:k]
        return best

    def vote(self, best: list[tuple[float, int]]) -> float:
        """Share of toxic neighbours, each weighted by its closeness."""
        total = sum(s for s, _ in best)
        return sum(s * self.labels[r] for s, r in best) / total if total else 0.0


def monotone_rates(votes: list[float], labels: list[int], weights: list[float]) -> tuple[list[float], list[float]]:
    """Rising rates of label 1 by vote (pool adjacent violators), as points to interpolate.

    Half an example of either class is added to every pool, so no rate is 0 or 1.
    """
    pools: list[list[float]] = []  # weight, positive weight, weighted votes
    for vote, label, weight in sorted(zip(votes, labels, weights)):
        pools.append([weight, weight * label, weight * vote])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return ([p[2] / p[0] for p in pools], [(p[1] + 0.5) / (p[0] + 1) for p in pools])


@dataclass
class ToxicityModel:
    terms: dict[bytes, int]
    index: ExampleIndex
    votes: list[float]
    rates: list[float]
    without_evidence: float

    def scorer(self):
        """``text -> (score, ids of the nearest examples)``; equal term counts are searched once."""
        count, known = TermCounter(self.terms), {}

        def score(text: bytes | None) -> tuple[float, list[int]]:
            counts = count(text)
            key = tuple(sorted(counts.items()))
            if key not in known:
                if len(known) > _REMEMBERED:
                    known.clear()
                best = self.index.nearest(counts)
                value = (float(np.interp(self.index.vote(best), self.votes, self.rates))
                         if best and self.votes else self.without_evidence)
                known[key] = value, [self.index.ids[r] for _, r in best[:3]]
            return known[key]

        return score


def _without_copies(sample: DataFrame) -> DataFrame:
    """One example of each label for all texts with the same least shingle.

    Copies mostly share it. A text that was copied often would otherwise make its
    chance words look like signs of its class.
    """
    def first_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = [int(found[0].view(np.int64)) if len(found := shingles(t.as_py())[0]) else None
                     for t in batch.column("text")]
            yield batch.append_column("least", pa.array(least, pa.int64()))

    return (sample.mapInArrow(first_shingle, "id long, text binary, label int, least long")
            .groupBy("label", "least").agg(F.min(F.struct("id", "text")).alias("first")).select("first.*", "label"))


def _document_frequencies(docs: DataFrame, text_col: str, terms: dict[bytes, int]) -> tuple[np.ndarray, int]:
    """In how many documents each indexed term occurs, over the whole corpus."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, found, rows = TermCounter(shared.value), np.zeros(len(shared.value) + 1, np.int64), 0
        for batch in batches:
            for text in batch.column("text"):
                found[list(counter(text.as_py()))] += 1
            rows += batch.num_rows
        found[-1] = rows
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"term": pa.array(at, pa.int64()), "n": pa.array(found[at], pa.int64())})

    rows = (docs.select(F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect())
    out = np.zeros(len(terms) + 1, np.int64)
    for row in rows:
        out[row["term"]] = row["n"]
    return out[:-1], int(out[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                 text_col: str = "text", per_class: int = EXAMPLES_PER_CLASS) -> ToxicityModel:
    """Learns from up to ``per_class`` labelled documents of either class, copies left out.

    The index holds all of them. What its votes are worth is learnt from each
    example's search among the others, weighted by how common each class is among all labels. Inverse document
    frequencies cover the whole corpus.
    """
    sample = labelled_sample(docs, labels, label_col, id_col, text_col, per_class)
    sample = cut_lineage(_without_copies(sample.select("id", "text", "label")), "toxicity-examples")
    sizes = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    known = {r["label"]: r["n"] for r in labels.groupBy(F.col(label_col).alias("label"))
             .agg(F.count("*").alias("n")).collect()}
    n1, n0 = sizes.get(1, 0), sizes.get(0, 0)

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label")):
                found = text_terms(text.as_py())
                yield pa.RecordBatch.from_pydict({"term": pa.array(sorted(found), pa.binary()),
                                                  "label": pa.repeat(label, len(found))})

    a, b = F.sum("label") / max(n1, 1), F.sum(1 - F.col("label")) / max(n0, 1)
    rate = F.count("*") / max(n1 + n0, 1)
    spread = F.sqrt(rate * (1 - rate) * (1 / max(n1, 1) + 1 / max(n0, 1)))
    chosen = (sample.select("text", "label").mapInArrow(terms_of, "term binary, label int")
              .groupBy("term").agg(F.abs(F.try_divide(a - b, spread)).alias("difference"))
              .where(F.col("difference") >= MIN_DIFFERENCE)
              .orderBy(F.desc("difference"), "term").limit(MAX_TERMS).collect()) if n1 and n0 else []
    terms = {bytes(r["term"]): i for i, r in enumerate(chosen)}
    found, total = _document_frequencies(docs, text_col, terms)
    index = ExampleIndex(np.log((1 + total) / (1 + found)) + 1)

    def counts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TermCounter(terms)
        for batch in batches:
            counts = [pickle.dumps(counter(t.as_py())) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(counts, pa.binary())],
                                             names=["id", "label", "counts"])

    examples = sorted((r["id"], r["label"], pickle.loads(r["counts"]))
                      for r in sample.mapInArrow(counts_of, "id long, label int, counts binary").collect())
    index.build(examples)
    weight = {label: known[label] / sizes[label] for label in sizes}
    votes, outcomes, weights, silent = [], [], [], [0.5, 1.0]
    searched: dict[tuple, list[tuple[float, int]]] = {}
    for own, label, counts in examples:
        # as if the example itself were not in the index
        key = tuple(sorted(counts.items()))
        if key not in searched:
            searched[key] = index.nearest(counts, NEIGHBOURS + 1)
        best = [x for x in searched[key] if index.ids[x[1]] != own][:NEIGHBOURS]
        if best:
            votes.append(index.vote(best))
            outcomes.append(label)
            weights.append(weight[label])
        else:
            silent = [silent[0] + label * weight[label], silent[1] + weight[label]]
    points, rates = monotone_rates(votes, outcomes, weights)
    return ToxicityModel(terms, index, points, rates, silent[0] / silent[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` as ``row`` with ``score`` (0 to 1) and ``evidence`` (ids of the nearest examples).

    A text without an indexed term, a null or empty one among them, has no
    evidence and gets the rate of toxic examples without any. Without labels of
    both classes every score is that rate.
    """
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).cast("binary").alias("text"))
    kinds = rows.select("row", F.lit(0.0).alias("score"), F.array().cast("array<long>").alias("evidence")).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = pickle.loads(shared.value).scorer()
        for batch in batches:
            found = [scorer(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([s for s, _ in found], pa.float64()),
                 pa.array([e for _, e in found], pa.list_(pa.int64()))], names=["row", "score", "evidence"])

    return rows.mapInArrow(score, kinds)
