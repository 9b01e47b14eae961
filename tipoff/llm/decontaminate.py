"""Finds and removes passages of test items in training texts.

The test items form a generalised suffix automaton over words. A document is
streamed through it once; the automaton tracks the longest match that ends at
each word, and a match of at least a window marks its words.
"""

from __future__ import annotations

import pickle
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.llm.words import separated, split_words
from tipoff.session import cut_lineage

WINDOW = 10

# Words of test items in one automaton (some 90 MB in a Python worker). More
# items are searched in several passes, one automaton each.
BLOCK_WORDS = 500_000

# A document with a larger share of its words inside test items is removed whole.
MAX_COVERAGE = 0.5

_NEVER = (1 << 31) - 1


class ItemAutomaton:
    """Suffix automaton of all items' word sequences.

    Words and states are numbers. Nearly all states have one following word,
    which stands in flat arrays; only the others need a dictionary. ``needed[s]``
    is the shortest match length at which state ``s`` completes a window
    (``window`` consecutive words of an item, or a whole shorter item).
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.names = [name for name, _ in items]
        self.numbers: dict[bytes, int] = {}
        self.word, self.after = array("i", [-1]), array("i", [-1])
        self.more: dict[int, dict[int, int]] = {0: {}}
        self.link, self.longest = array("i", [-1]), array("i", [0])
        texts = [array("i", [self.numbers.setdefault(w, len(self.numbers)) for w in words]) for _, words in items]
        for text in texts:
            state = 0
            for word in text:
                state = self._extend(state, word)
        order = np.argsort(self.longest, kind="stable")[1:].tolist()
        # the state whose strings include the last `window` words of a state's matches
        self.at_window = array("i", [0]) * len(self.link)
        for s in order:
            full = self.longest[self.link[s]] >= window
            self.at_window[s] = self.at_window[self.link[s]] if full else s
        # items that hold a window: one in the array, further ones in sets
        self.item = array("i", [-1]) * len(self.link)
        self.more_items: dict[int, set[int]] = {}
        whole: dict[int, set[int]] = {}
        for number, text in enumerate(texts):
            state = 0
            for i, word in enumerate(text):
                state = self._next(state, word)
                if i + 1 >= window:
                    at = self.at_window[state]
                    if self.item[at] < 0:
                        self.item[at] = number
                    elif self.item[at] != number:
                        self.more_items.setdefault(at, set()).add(number)
            if 0 < len(text) < window:
                whole.setdefault(state, set()).add(number)
        # items shorter than a window, by length, that end wherever a match in this state ends
        self.short: dict[int, dict[int, set[int]]] = {}
        self.needed = array("i", [_NEVER]) * len(self.link)
        for s in order:
            ending = self.short.get(self.link[s], {})
            if s in whole:
                ending = {**ending, len(texts[min(whole[s])]): whole[s]}
            if ending:
                self.short[s] = ending
            lengths = [*ending, *([window] if self.longest[s] >= window else [])]
            self.needed[s] = min(lengths, default=_NEVER)

    def _next(self, state: int, word: int) -> int:
        """The state after ``word``; -1 where no item goes on with it."""
        if self.word[state] == word:
            return self.after[state]
        return self.more[state].get(word, -1) if state in self.more else -1

    def _lead(self, state: int, word: int, after: int) -> None:
        if self.word[state] in (-1, word) and state:
            self.word[state], self.after[state] = word, after
        else:
            self.more.setdefault(state, {})[word] = after

    def _extend(self, last: int, word: int) -> int:
        after = self._next(last, word)
        if after >= 0:
            return after if self.longest[after] == self.longest[last] + 1 else self._split(last, word)
        state = self._add(self.longest[last] + 1, 0)
        while last >= 0 and self._next(last, word) < 0:
            self._lead(last, word, state)
            last = self.link[last]
        if last >= 0:
            after = self._next(last, word)
            tight = self.longest[after] == self.longest[last] + 1
            self.link[state] = after if tight else self._split(last, word)
        return state

    def _split(self, last: int, word: int) -> int:
        """A state of its own for the shorter strings of the one after ``last``."""
        after = self._next(last, word)
        state = self._add(self.longest[last] + 1, self.link[after])
        self.word[state], self.after[state] = self.word[after], self.after[after]
        if after in self.more:
            self.more[state] = dict(self.more[after])
        self.link[after] = state
        while last >= 0 and self._next(last, word) == after:
            self._lead(last, word, state)
            last = self.link[last]
        return state

    def _add(self, longest: int, link: int) -> int:
        self.word.append(-1)
        self.after.append(-1)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.link) - 1

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges (first, end) inside windows, merged and in order, and the items hit."""
        only, after, more = self.word, self.after, self.more
        link, longest, needed = self.link, self.longest, self.needed
        nothing: dict[int, int] = {}
        ranges: list[tuple[int, int]] = []
        items: set[int] = set()
        state = length = 0
        for i, word in enumerate(map(self.numbers.get, words)):
            if word is None:
                state = length = 0
                continue
            while only[state] != word:
                to = more.get(state, nothing).get(word)
                if to is not None:
                    state = to
                    break
                state = link[state]  # the first state leads on with every known word
                length = longest[state]
            else:
                state = after[state]
            length += 1
            if length < needed[state]:
                continue
            found = [n for n in self.short.get(state, ()) if n <= length]
            for n in found:
                items |= self.short[state][n]
            if length >= self.window:
                found.append(self.window)
                at = self.at_window[state]
                items.add(self.item[at])
                items |= self.more_items.get(at, set())
            if found:
                first = i + 1 - max(found)
                while ranges and ranges[-1][1] >= first:
                    first = min(first, ranges.pop()[0])
                ranges.append((first, i + 1))
        return ranges, {self.names[n] for n in items}


def _items(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return benchmark.select(F.col(id_col).cast("string").alias("id"),
                            F.col(text_col).cast("binary").alias("text")).where("text is not null")


def _block_count(items: DataFrame, block_words: int) -> int:
    # a word and its separator take two bytes at least
    most = items.agg(F.sum(F.octet_length("text") / 2 + 1)).first()[0] or 0
    return int(most // block_words) + 1


def _automata(benchmark: DataFrame, window: int, id_col: str, text_col: str,
              block_words: int) -> Iterator[ItemAutomaton]:
    """One automaton per block of items; a block holds about ``block_words`` words."""
    items = _items(benchmark, id_col, text_col)
    blocks = _block_count(items, block_words)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        yield ItemAutomaton([(str(r["id"]), split_words(bytes(r["text"]))) for r in rows], window)


def find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document: id, ``n_words``, ``hits`` (word ranges) and ``items`` (sorted ids).

    A document word is hit when it lies inside an occurrence of a window:
    ``window`` consecutive words of an item, or all words of a shorter item.
    Null and empty texts have no words and no hits, items without words match
    nothing, repeated documents or items give the same result for each row, and
    other columns are not read. Documents are never shuffled.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<first:int,end:int>>").alias("hits"),
        F.array().cast("array<string>").alias("items"))
    kinds = rows.schema
    for number, automaton in enumerate(_automata(benchmark, window, item_id_col, item_text_col, block_words)):
        shared = spark.sparkContext.broadcast(cloudpickle.dumps(automaton))
        if number:  # one automaton in memory at a time
            rows = cut_lineage(rows, "item-overlaps")

        def search(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            automaton = pickle.loads(shared.value)
            for batch in batches:
                counts, hits, items = [], [], []
                columns = (batch.column(name) for name in ("text", "hits", "items"))
                for text, old_hits, old_items in zip(*columns):
                    words = split_words(text.as_py())
                    ranges, names = automaton.search(words)
                    counts.append(len(words))
                    hits.append(_merged(ranges, old_hits.as_py()))
                    items.append(sorted(names.union(old_items.as_py())))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("text"), pa.array(counts, pa.int64()),
                     pa.array(hits, batch.schema.field("hits").type),
                     pa.array(items, batch.schema.field("items").type)], schema=batch.schema)

        rows = rows.mapInArrow(search, kinds)
    return rows.select(F.col("id").alias(id_col), "n_words", "hits", "items")


def _merged(ranges: list[tuple[int, int]], old: list[dict]) -> list[dict]:
    out: list[dict] = []
    for first, end in sorted([*ranges, *((r["first"], r["end"]) for r in old)]):
        if out and first <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"first": first, "end": end})
    return out


def cut_overlaps(text: bytes, automaton: ItemAutomaton, max_coverage: float) -> bytes | None:
    """The text without its words inside windows; None where they cover too much of it."""
    total = 0
    while True:
        # cutting may bring words together that match again
        at = [m.span() for m in re.finditer(rb"[^ ]+", separated(text))]
        total = total or len(at)
        ranges, _ = automaton.search(split_words(text))
        if not ranges:
            return text
        text = _cut(text, at, ranges, (1 - max_coverage) * total)
        if text is None:
            return None


def _cut(text: bytes, at: list[tuple[int, int]], ranges: list[tuple[int, int]], least: float) -> bytes | None:
    """The text without the ranges of its words, which stand ``at`` these bytes; None if fewer than ``least`` stay."""
    if len(at) - sum(end - first for first, end in ranges) < least:
        return None
    for first, end in reversed(ranges):
        text = text[:at[first][0]] + text[at[end - 1][1]:]
    return text


def _remove_in_passes(docs: DataFrame, benchmark: DataFrame, window: int, max_coverage: float, text_col: str,
                      item_id_col: str, item_text_col: str, block_words: int) -> DataFrame:
    """``remove_overlaps`` for items of several blocks, with the result that one block would give.

    The hits of all blocks are collected before a text is cut, and texts that
    were cut are searched for the items of all blocks again.
    """
    open_ = docs.select(F.struct("*").alias("row"), F.col(text_col).cast("binary").alias("text"),
                        F.lit(0).cast("long").alias("total"))
    kinds = open_.schema
    settled = None

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = []
            for text, total, hits in zip(*(batch.column(c).to_pylist() for c in ("text", "total", "hits"))):
                at = [m.span() for m in re.finditer(rb"[^ ]+", separated(text))]
                new.append(_cut(text, at, [(h["first"], h["end"]) for h in hits], (1 - max_coverage) * total))
            texts = pa.array(new, pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("row"), texts, batch.column("total")],
                                             names=["row", "text", "total"]).filter(texts.is_valid())

    while True:
        found = cut_lineage(find_overlaps(open_.select(F.struct("*").alias("doc"), "text"), benchmark, window, "doc",
                                          "text", item_id_col, item_text_col, block_words), "item-overlaps")
        clean = found.where(F.size("hits") == 0).select("doc.*")
        settled = clean if settled is None else settled.unionAll(clean)
        hit = found.where(F.size("hits") > 0)
        if hit.isEmpty():
            break
        total = F.when(F.col("doc.total") > 0, F.col("doc.total")).otherwise(F.col("n_words"))
        open_ = cut_lineage(hit.select("doc.row", "doc.text", total.alias("total"), "hits").mapInArrow(cut, kinds),
                            "item-free-texts")
    return settled.select(*[F.col("text").cast("string").alias(name) if name == text_col
                            else F.col("row").getField(name).alias(name) for name in docs.columns])


def remove_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                    max_coverage: float = MAX_COVERAGE, text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text",
                    block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` without passages of test items; all columns stay as they are but the text.

    Words inside a window are cut from the text; a document that loses more than
    ``max_coverage`` of its words goes. Documents without a window, null texts
    among them, stay unchanged.
    """
    spark = docs.sparkSession
    if _block_count(_items(benchmark, item_id_col, item_text_col), block_words) > 1:
        return _remove_in_passes(docs, benchmark, window, max_coverage, text_col, item_id_col, item_text_col, block_words)
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).cast("binary").alias("text"))
    kinds = rows.schema
    (automaton,) = _automata(benchmark, window, item_id_col, item_text_col, block_words)
    shared = spark.sparkContext.broadcast(cloudpickle.dumps(automaton))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = pickle.loads(shared.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            new = [t and cut_overlaps(t, automaton, max_coverage) for t in texts]
            stays = pa.array([a is None or b is not None for a, b in zip(texts, new)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(new, batch.schema.field("text").type)],
                schema=batch.schema).filter(stays)

    rows = rows.mapInArrow(cut, kinds)
    return rows.select(*[F.col("text").cast("string").alias(name) if name == text_col
                         else F.col("row").getField(name).alias(name) for name in docs.columns])
