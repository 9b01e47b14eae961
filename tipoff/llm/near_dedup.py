"""Groups near-duplicate texts by weighted minimum hashes of their shingles.

Consistent weighted samples of TF-IDF shingles are banded; texts that share a
band are candidates, and the weighted Jaccard similarity of the whole texts
decides. Groups are the connected components of the confirmed links.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.llm.shingles import BUCKETS, consistent_samples, shingle_weights, shingles, weighted, weighted_jaccard
from tipoff.llm.words import split_words
from tipoff.session import cut_lineage

SIMILARITY = 0.8

# Two texts at a similarity of 0.8 share one of the bands in all but 1 of 90,000 cases.
BANDS, BAND_SAMPLES = 16, 3

# Share of equal samples below which a candidate isn't compared: more than four
# standard deviations below what a similarity of 0.8 gives.
SAMPLES_ALIKE = 0.55

# Texts of a band that one task compares with each other, and their shingles in all.
BLOCK = 2048
BLOCK_SHINGLES = 1 << 21

# Partners whose whole texts are compared first, as one link settles all others of a group.
LIKELIEST = 8

# Bits of the filter that holds back texts which no other task asks for: a fixed
# size, so that it can be sent to every task.
FILTER_BITS = 1 << 24

_CHUNK = 4096


def shingle_frequencies(texts: DataFrame) -> np.ndarray:
    """Share of all texts that hold a shingle of each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for text in batch.column("text"):
                hashes, _ = shingles(text.as_py())
                buckets = np.unique((hashes & np.uint64(BUCKETS - 1)).astype(np.int64))
                found[buckets] += 1
        parts = [c.tobytes() for c in np.split(found, BUCKETS // _CHUNK)]
        yield pa.RecordBatch.from_pydict({"chunk": pa.array(range(-1, len(parts)), pa.int32()),
                                          "counts": [np.array([rows]).tobytes(), *parts]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int64) for c in rows["counts"])
        return pd.DataFrame({"chunk": rows["chunk"].iloc[:1], "counts": [total.tobytes()]})

    kinds = "chunk int, counts binary"
    rows = {r["chunk"]: np.frombuffer(bytes(r["counts"]), np.int64)
            for r in texts.select("text").mapInArrow(count, kinds).groupBy("chunk").applyInPandas(add, kinds).collect()}
    if not rows or not rows[-1][0]:
        return np.zeros(BUCKETS)
    return np.concatenate([rows[i] for i in range(BUCKETS // _CHUNK)]) / rows[-1][0]


def _features(texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """Per text: a digest of its words, its band keys, a byte of each sample and the number of its shingles."""
    shared = texts.sparkSession.sparkContext.broadcast(idf)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = consistent_samples(BANDS * BAND_SAMPLES)
        salts = np.arange(1, 2 * BAND_SAMPLES, 2, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        numbers = np.arange(BANDS, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)
        for batch in batches:
            keys, bands, signs, sizes = [], [], [], []
            for text in batch.column("text"):
                found, weights = weighted(text.as_py(), shared.value)
                sizes.append(len(found))
                if not len(found):
                    keys.append(None)
                    bands.append(None)
                    signs.append(None)
                    continue
                samples = sample(found, weights)
                joined = (samples.reshape(BANDS, -1) * salts).sum(axis=1, dtype=np.uint64) + numbers
                keys.append(md5(b" ".join(split_words(text.as_py()))).digest())
                bands.append(joined.view(np.int64))
                signs.append((samples >> np.uint64(40)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(signs, pa.binary()), pa.array(sizes, pa.int64())],
                names=["id", "words", "bands", "signs", "shingles"])

    return texts.mapInArrow(compute, "id long, words binary, bands array<long>, signs binary, shingles long")


def _spanning_links(signs: np.ndarray) -> Iterator[tuple[int, int]]:
    """A maximum spanning forest over texts by their equal samples.

    It links all that any threshold on the similarity links, with one link less
    than there are texts.
    """
    n, least = len(signs), SAMPLES_ALIKE * signs.shape[1]
    best, nearest = np.full(n, -1.0), np.zeros(n, np.int64)
    outside = np.ones(n, bool)
    at = 0
    for _ in range(n - 1):
        outside[at] = False
        alike = (signs == signs[at]).sum(axis=1)
        closer = outside & (alike > best)
        best[closer], nearest[closer] = alike[closer], at
        at = int(np.where(outside, best, -2).argmax())
        if best[at] >= least:
            yield int(nearest[at]), at


def _shared_bands(texts: DataFrame) -> DataFrame:
    """A row per text and band that other texts have too, with the band's size."""
    members = texts.select("id", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    # only texts that share a band bring their samples along
    return cut_lineage(members.join(sizes, "band").join(texts, "id"), "shared-bands")


def _texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts with these ids, moving few others.

    A bit per hash of an id tells which texts may be asked for, before the join
    makes sure. The more ids there are, the more other texts pass the filter.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    marks = (ids.select(place.alias("place")).groupBy(F.expr("place div 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")).collect())
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[[m["word"] for m in marks]] = [m["bits"] for m in marks]
    shared = texts.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def asked_for(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series((shared.value[at >> 6] >> (at & 63)) & 1 == 1)

    return texts.where(asked_for(place)).join(ids, "id", "left_semi")


def _candidates(shared: DataFrame) -> DataFrame:
    """Pairs ``a < b`` worth comparing first, a few per text however many share a band.

    In each band every text meets the one that has the most company over all its
    bands (the original of a group of edited copies), and the texts that a
    spanning forest puts next to it.
    """
    company = shared.groupBy("id").agg(F.sum("size").alias("company"))
    centres = (shared.join(company, "id").groupBy("band")
               .agg(F.max(F.struct("company", "id", "signs")).alias("centre")))
    blocks = F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / BLOCK))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        links: set[tuple[int, int]] = set()
        for _, group in groupby(rows, key=lambda r: r[:2]):
            _, _, ids, signs, centre, centre_signs = zip(*group)
            table = np.frombuffer(b"".join(signs), np.uint8).reshape(len(ids), -1)
            own = np.frombuffer(centre_signs[0], np.uint8)
            near = np.flatnonzero((table == own).mean(axis=1) >= SAMPLES_ALIKE)
            pairs = [(centre[0], ids[i]) for i in near]
            if len(ids) > 2:
                pairs += [(ids[i], ids[j]) for i, j in _spanning_links(table)]
            links.update((min(p), max(p)) for p in pairs if p[0] != p[1])
            if len(links) > 100_000:
                yield _pairs(links)
                links.clear()
        yield _pairs(links)

    return (shared.join(centres, "band")
            .select("band", blocks.alias("block"), "id", "signs", "centre.id", "centre.signs")
            .toDF("band", "block", "id", "signs", "centre", "centre_signs")
            .repartition("band", "block").sortWithinPartitions("band", "block", "id")
            .mapInArrow(link, "a long, b long").distinct())


def _between_groups(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of bands whose texts are in several groups (``root``), once per task that compares them.

    Each text outside a band's largest group (``asks``) meets every text of the
    band. Both sides are dealt into blocks, and a task has one block of each.
    """
    placed = shared.drop("size").join(groups, "id", "left").withColumn("root", F.coalesce("root", "id"))

    def blocks(count: Column, shingles: Column) -> Column:
        return F.ceil(F.greatest(count / BLOCK, shingles / BLOCK_SHINGLES, F.lit(1)))

    bands = (placed.groupBy("band", "root").agg(F.count("*").alias("count"), F.sum("shingles").alias("all"))
             .groupBy("band").agg(F.max(F.struct("count", "all", "root")).alias("main"), F.sum("count").alias("size"),
                                  F.sum("all").alias("all"))
             .where("main.count < size")
             .select("band", F.col("main.root").alias("main"), blocks(F.col("size"), F.col("all")).alias("blocks"),
                     blocks(F.col("size") - F.col("main.count"), F.col("all") - F.col("main.all")).alias("parts")))
    rows = placed.join(bands, "band").withColumn("outside", F.col("root") != F.col("main"))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    def dealt(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count))

    own = ["outside", "id", "root", "signs", "bands"]
    return (rows.where("outside").select("band", dealt("parts").alias("part"), every("blocks").alias("block"),
                                         F.lit(True).alias("asks"), *own)
            .unionAll(rows.select("band", every("parts").alias("part"), dealt("blocks").alias("block"),
                                  F.lit(False).alias("asks"), *own)))


class _Meeting:
    """The texts that one task compares in a band: those that ask, and the others as arrays."""

    def __init__(self, band: int, rows: list[tuple]):
        self.rows, self.band = rows, band
        self.asking = [i for i, r in enumerate(rows) if r[3]]
        self.asked = np.array([i for i, r in enumerate(rows) if not r[3]], np.int64)
        self.outside, self.ids, self.roots = (np.array([r[i] for r in rows]) for i in (4, 5, 6))
        self.signs = np.frombuffer(b"".join(r[7] for r in rows), np.uint8).reshape(len(rows), -1)
        self.bands = np.array([r[8] for r in rows], np.int64)

    def partners(self, i: int) -> np.ndarray:
        """Texts of other groups with samples like those of text ``i``, the most alike first.

        Each pair of texts meets once: in the first band that both have, and from one side.
        """
        others = self.asked[(self.roots[self.asked] != self.roots[i])
                            & (~self.outside[self.asked] | (self.ids[self.asked] > self.ids[i]))]
        alike = (self.signs[others] == self.signs[i]).mean(axis=1)
        others, alike = others[alike >= SAMPLES_ALIKE], alike[alike >= SAMPLES_ALIKE]
        first = (self.bands[others] == self.bands[i]).argmax(axis=1)
        here = self.bands[i][first] == self.band
        return others[here][np.argsort(-alike[here], kind="stable")]


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[_Meeting]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for (band, _, _), group in groupby(rows, key=lambda r: r[:3]):
        yield _Meeting(band, list(group))


def _together(rows: DataFrame) -> DataFrame:
    return rows.repartition("band", "part", "block").sortWithinPartitions("band", "part", "block", "id")


def _with_partners(rows: DataFrame) -> DataFrame:
    """The rows of texts that have a partner in their task, by the samples."""
    names = rows.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for meeting in _meetings(batches):
            kept = np.zeros(len(meeting.rows), bool)
            for i in meeting.asking:
                near = meeting.partners(i)
                kept[near] = True
                kept[i] = len(near) > 0
            if kept.any():
                columns = zip(*(meeting.rows[i] for i in np.flatnonzero(kept)))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return _together(rows).mapInArrow(keep, rows.schema)


class _Overlaps:
    """Weighted Jaccard similarities between the texts of one task."""

    def __init__(self, texts: list[bytes], idf: np.ndarray):
        hashes, self.weights = zip(*(weighted(t, idf) for t in texts))
        self.totals = np.array([w.sum() for w in self.weights])
        names, places = np.unique(np.concatenate(hashes), return_inverse=True)
        self.places = np.split(places, np.cumsum([len(h) for h in hashes])[:-1])
        self.own = np.zeros(len(names))

    def similar(self, i: int, others: np.ndarray) -> np.ndarray:
        self.own[self.places[i]] = self.weights[i]
        smaller = np.minimum(self.own[np.concatenate([self.places[j] for j in others])],
                             np.concatenate([self.weights[j] for j in others]))
        self.own[self.places[i]] = 0
        ends = np.cumsum([len(self.places[j]) for j in others])
        shared = np.add.reduceat(smaller, np.concatenate([[0], ends[:-1]]))
        return shared / (self.totals[i] + self.totals[others] - shared)


def _joining_links(rows: DataFrame, texts: DataFrame, idf: np.ndarray, similarity: float) -> DataFrame:
    """Links between texts of different groups; of those that join the same groups, a task returns one.

    Whole texts decide, for every pair of partners that no other link has joined.
    """
    shared = texts.sparkSession.sparkContext.broadcast(idf)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for meeting in _meetings(batches):
            overlaps, links = _Overlaps([r[-1] for r in meeting.rows], shared.value), set()
            for i in meeting.asking:
                near, some = meeting.partners(i), LIKELIEST
                while len(near):
                    alike = near[:some][overlaps.similar(i, near[:some]) >= similarity]
                    for j in alike:
                        if meeting.roots[j] != meeting.roots[i]:
                            links.add((int(meeting.ids[i]), int(meeting.ids[j])))
                            meeting.roots[meeting.roots == meeting.roots[j]] = meeting.roots[i]
                    near = near[some:]
                    near, some = near[meeting.roots[near] != meeting.roots[i]], BLOCK
            if links:
                yield _pairs(links)

    return _together(rows.join(texts, "id").select(*rows.columns, "text")).mapInArrow(link, "a long, b long")


def _pairs(links: set[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*sorted(links)) if links else ((), ())
    return pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _confirmed(pairs: DataFrame, texts: DataFrame, idf: np.ndarray, similarity: float) -> DataFrame:
    """The pairs whose whole texts reach the similarity."""
    shared = texts.sparkSession.sparkContext.broadcast(idf)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first = None, None
        for batch in batches:
            near = []
            for a, one, other in zip(batch.column("a").to_pylist(), batch.column("text_a"), batch.column("text_b")):
                if first is None or a != last:
                    last, first = a, weighted(one.as_py(), shared.value)
                near.append(weighted_jaccard(first, weighted(other.as_py(), shared.value)) >= similarity)
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    # joined by the lower id last, so its pairs come in a row
    return (pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
            .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """``id`` and the smallest id that links ``a``, ``b`` lead to (``root``), for all ids but roots.

    Alternating star steps hang every id under the smallest neighbour, first
    over larger and then over smaller neighbours, until nothing changes; each
    step aggregates and joins, so an id with many links is no one task's burden.
    """
    state, edges = None, cut_lineage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                                     .where("u > v").distinct(), "links")
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (large.join(lowest, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .unionAll(lowest.select("u", F.col("low").alias("v"))).distinct())
        edges = cut_lineage(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("root"))
        state = now


def _linked_groups(shared: DataFrame, texts: DataFrame, idf: np.ndarray, similarity: float) -> DataFrame:
    """``id`` and ``root`` of all texts that confirmed links lead to a smaller id.

    The first pairs join most groups. Where the whole texts refuse such a pair,
    another one may still join its two groups, so all texts of a band in different
    groups are compared after that.
    """
    pairs = cut_lineage(_candidates(shared), "near-duplicate-pairs")
    groups = components(_confirmed(pairs, texts, idf, similarity))
    rows = cut_lineage(_with_partners(_between_groups(shared, groups)), "open-bands")
    links = cut_lineage(_joining_links(rows, texts, idf, similarity), "near-duplicate-links")
    if links.isEmpty():
        return groups
    return components(groups.select(F.col("id").alias("a"), F.col("root").alias("b")).unionAll(links))


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: its id and ``class_id``, the smallest id of its group.

    Two texts are linked when the weighted Jaccard similarity of their five-word
    shingles reaches ``similarity``; texts of equal words always are. Words are
    split and lower-cased first. Null texts and texts without words stay alone,
    a null id has a null class, and repeated rows get equal results. Other
    columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    idf = shingle_weights(shingle_frequencies(texts))
    features = cut_lineage(_features(texts, idf), "near-duplicate-features")
    # copies are settled by their words; one text stands for them from here on
    firsts = (features.where("words is not null and id is not null").groupBy("words")
              .agg(F.min(F.struct("id", "bands", "signs", "shingles")).alias("first")))
    shared = _shared_bands(firsts.select("first.*"))
    # from here on only texts that share a band are moved
    near = cut_lineage(_texts_of(texts, shared.select("id").distinct()), "near-duplicate-texts")
    found = _linked_groups(shared, near, idf, similarity)
    return (features.select("id", "words")
            .join(firsts.select("words", F.col("first.id").alias("first")), "words", "left")
            .join(found.withColumnRenamed("id", "first"), "first", "left")
            .select(F.col("id").alias(id_col), F.coalesce("root", "first", "id").alias("class_id")))
