"""Benchmark decontamination with suffix arrays over the training text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starskew.llm.words import Words, find_words, letters_and_digits, slices

WINDOW = 10
# Benchmark text that tasks hold at a time; a larger benchmark comes in blocks.
BLOCK_BYTES = 16 << 20

MATCHES = "doc_id long, n_words long, n_hit long, item_ids array<long>, longest_words long, longest_start long"


@dataclass(frozen=True)
class BenchmarkBlock:
    """The words of some benchmark items, as places in their sorted vocabulary."""

    item_ids: pa.Array
    vocabulary: np.ndarray  # sorted word hashes
    codes: np.ndarray  # of each word, 1 for the first of the vocabulary
    suffixes: np.ndarray  # words that begin a window
    windows: np.ndarray  # words in that window: WINDOW, or all of a shorter item
    ends: np.ndarray  # where the item of that window ends
    items: np.ndarray  # the item of that window

    @classmethod
    def of(cls, items: pa.Table, window: int) -> BenchmarkBlock:
        words = find_words(items["text"].combine_chunks(), letters_and_digits())
        vocabulary, codes = np.unique(words.hashes(), return_inverse=True)
        owner, sizes = words.owner, np.diff(words.first)
        lengths, ends = np.minimum(sizes, window)[owner], words.first[1:][owner]
        begins = np.flatnonzero(np.arange(len(owner)) + lengths <= ends)
        ids = items["item_id"].combine_chunks()
        return cls(ids, vocabulary, codes + 1, begins, lengths[begins], ends[begins], owner[begins])


class SuffixArray:
    """The suffixes of training text in order, left out where no window can begin.

    ``codes`` holds 0 wherever a word is not in the benchmark or a document
    ends, so that no match runs over such a place.
    """

    def __init__(self, codes: np.ndarray, shortest: int, deepest: int):
        self.codes = np.append(codes, 0)
        breaks = np.flatnonzero(self.codes == 0)
        places = np.flatnonzero(codes)
        run_end = breaks[np.searchsorted(breaks, places)]
        run_start = np.append(-1, breaks)[np.searchsorted(breaks, places)]
        places = places[run_end - run_start > shortest]
        rank, reach, order = self.codes.astype(np.int64), 1, np.argsort(self.codes[places], kind="stable")
        while len(places):
            beyond = np.minimum(places + reach, len(codes))
            keys = rank[places] * (int(rank.max()) + 1) + rank[beyond]
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            rank = np.zeros_like(rank)
            rank[places[order]] = np.cumsum(np.append(1, keys[1:] != keys[:-1]))
            reach *= 2
            if reach >= deepest or rank.max() == len(places):
                break
        self.places = places[order]

    def _bound(self, low: np.ndarray, high: np.ndarray, depth: int, wanted: np.ndarray) -> np.ndarray:
        """In each interval, the first suffix whose word at ``depth`` is at least the wanted one."""
        low, high = low.copy(), high.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            at = np.minimum(self.places[np.minimum(middle, len(self.places) - 1)] + depth, len(self.codes) - 1)
            less = self.codes[at] < wanted
            low = np.where(open_ & less, middle + 1, low)
            high = np.where(open_ & ~less, middle, high)
        return low

    def search(self, block: BenchmarkBlock) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
        """Binary-search every benchmark suffix, one more word at a time.

        Yields (suffixes, low, high, depth): those benchmark suffixes match the
        training suffixes from low up to high in their first ``depth`` words.
        """
        alive = np.arange(len(block.suffixes))
        low, high = np.zeros(len(alive), np.int64), np.full(len(alive), len(self.places))
        depth = 0
        while len(alive) and len(self.places):
            more = block.suffixes[alive] + depth < block.ends[alive]
            alive, low, high = alive[more], low[more], high[more]
            wanted = block.codes[block.suffixes[alive] + depth]
            low, high = self._bound(low, high, depth, wanted), self._bound(low, high, depth, wanted + 1)
            depth += 1
            found = low < high
            alive, low, high = alive[found], low[found], high[found]
            yield alive, low, high, depth


def _expand(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number in the intervals, and the interval of each."""
    sizes = high - low
    interval = np.repeat(np.arange(len(low)), sizes)
    return np.arange(len(interval)) - np.repeat(np.cumsum(sizes) - sizes - low, sizes), interval


def match_words(words: Words, blocks: Iterator[BenchmarkBlock]) -> tuple[np.ndarray, list[set], np.ndarray, np.ndarray]:
    """For each text: hit words, items found, and the length and start of its longest match."""
    texts, hashes, owner = len(words.first) - 1, words.hashes(), words.owner
    slots = np.arange(len(hashes)) + owner  # a free slot ends each text
    size = len(hashes) + texts
    text_of = np.full(size + 1, texts)
    text_of[slots] = owner
    cover, items = np.zeros(size + 2, np.int64), [set() for _ in range(texts)]
    longest, longest_start = np.zeros(texts + 1, np.int64), np.full(texts + 1, -1)
    for block in blocks:
        if not len(block.suffixes):
            continue
        place = np.minimum(np.searchsorted(block.vocabulary, hashes), len(block.vocabulary) - 1)
        codes = np.zeros(size, np.int64)
        codes[slots] = np.where(block.vocabulary[place] == hashes, place + 1, 0)
        deepest = int((block.ends - block.suffixes).max())
        suffixes = SuffixArray(codes, int(block.windows.min()), deepest)
        for alive, low, high, depth in suffixes.search(block):
            whole = block.windows[alive] == depth
            # Equal windows share one interval, whose places are marked once.
            spans = np.unique(np.stack([low[whole], high[whole]]), axis=1)
            at = suffixes.places[_expand(*spans)[0]]
            np.add.at(cover, at, 1)
            np.add.at(cover, at + depth, -1)
            pairs = np.unique(np.stack([low[whole], high[whole], block.items[alive[whole]]]), axis=1)
            at, interval = _expand(pairs[0], pairs[1])
            found = np.unique(np.stack([text_of[suffixes.places[at]], pairs[2][interval]]), axis=1)
            for text, item in found.T:
                items[text].add(block.item_ids[int(item)].as_py())
            long_enough = block.windows[alive] <= depth
            spans = np.unique(np.stack([low[long_enough], high[long_enough]]), axis=1)
            at = np.sort(suffixes.places[_expand(*spans)[0]])[::-1]
            at = at[longest[text_of[at]] < depth]
            longest[text_of[at]], longest_start[text_of[at]] = depth, at - text_of[at]
    hit = np.concatenate([[0], np.cumsum(np.cumsum(cover[:size]) > 0)])
    text_slots = words.first + np.arange(texts + 1)
    return hit[text_slots[1:]] - hit[text_slots[:-1]], items, longest[:-1], longest_start[:-1] - words.first[:-1]


class Decontaminator:
    """Finds benchmark passages in documents.

    A passage is ``window`` consecutive words of a benchmark item of
    (item_id, text), or a whole shorter item; words are letters and digits, A to
    Z as a to z. An item without a word is never found, and one without an id
    marks words but is not listed. Repeated items count once.
    """

    def __init__(self, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES):
        context = benchmark.sparkSession.sparkContext
        rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
        total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        count = total // block_bytes + 1
        self.window = window
        self.blocks: list[Broadcast] = []
        for block in range(count):
            items = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).toArrow()
            self.blocks.append(context.broadcast(BenchmarkBlock.of(items, window)))

    def _match(self, texts: pa.Array) -> tuple[Words, tuple]:
        words = find_words(texts, letters_and_digits())
        return words, match_words(words, (block.value for block in self.blocks))

    def find(self, documents: DataFrame) -> DataFrame:
        """Per document of (doc_id, text): its words, the words inside benchmark passages,
        the ids of their items, and the longest match with the word it starts at.

        A null text has no words. Repeated rows are searched each; other columns
        are ignored. ``longest_start`` is null without a match.
        """

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                words, (hit, items, longest, start) = self._match(batch["text"])
                columns = [
                    batch["doc_id"],
                    pa.array(np.diff(words.first)),
                    pa.array(hit),
                    pa.array([sorted(one - {None}) for one in items], pa.list_(pa.int64())),
                    pa.array(longest),
                    pa.array(start, mask=longest == 0),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[part.split()[0] for part in MATCHES.split(", ")])

        return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, MATCHES)

    def clean(self, documents: DataFrame) -> DataFrame:
        """The documents without any benchmark passage, with all their columns."""

        @F.arrow_udf("boolean")
        def untouched(texts: pa.Array) -> pa.Array:
            column = pa.RecordBatch.from_arrays([texts.cast(pa.string())], names=["text"])
            hits = [self._match(part["text"])[1][0] for part in slices(iter([column]), "text")]
            return pa.array(np.concatenate([np.zeros(0, np.int64), *hits]) == 0)

        return documents.where(untouched(F.col("text")))
