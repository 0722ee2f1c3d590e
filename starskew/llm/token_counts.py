"""Token counts by byte-pair merging, without making the tokens."""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

# Stands for a space in the vocabulary.
_MARK = "▁"
# Distinct words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000


class PairMerger:
    """Counts the tokens of a byte-pair vocabulary with byte fallback.

    Characters start as symbols in a linked list; a heap hands out the adjacent
    pair of the lowest rank, leftmost first, until no pair is in the vocabulary.
    A character outside the vocabulary counts as its UTF-8 bytes.
    """

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._rank = {
            self._processor.id_to_piece(i): -self._processor.get_score(i)
            for i in range(self._processor.vocab_size())
            if not (self._processor.is_control(i) or self._processor.is_unknown(i) or self._processor.is_byte(i))
        }
        joins_words = any(re.search(f"[^{_MARK}]{_MARK}", piece) for piece in self._rank)
        self._words = re.compile(".+" if joins_words else f"{_MARK}*[^{_MARK}]+|{_MARK}+", re.DOTALL)
        self._known: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        """The tokens of a text; none for a null or empty one."""
        if not text:
            return 0
        known, total = self._known, 0
        for word in self._words.findall(self._processor.normalize(text)):
            tokens = known.get(word)
            if tokens is None:
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                tokens = known[word] = self._merge(word)
            total += tokens
        return total

    def _merge(self, word: str) -> int:
        rank = self._rank
        if word in rank and len(word) == 1:
            return 1
        symbols: list[str | None] = list(word)
        size = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        costs = [1 if symbol in rank else len(symbol.encode()) for symbol in word]
        heap = [(rank[pair], i, pair) for i in range(size - 1) if (pair := word[i : i + 2]) in rank]
        heapify(heap)
        total = sum(costs)
        while heap:
            _, left, merged = heappop(heap)
            right = after[left]
            if symbols[left] is None or right >= size or symbols[left] + symbols[right] != merged:
                continue  # one of the two has been merged since
            total -= costs[left] + costs[right] - 1
            symbols[left], symbols[right], costs[left] = merged, None, 1
            after[left] = following = after[right]
            if following < size:
                before[following] = left
                if (pair := merged + symbols[following]) in rank:
                    heappush(heap, (rank[pair], left, pair))
            if (previous := before[left]) >= 0 and (pair := symbols[previous] + merged) in rank:
                heappush(heap, (rank[pair], previous, pair))
        return total


@lru_cache(maxsize=1)
def _merger(model: bytes) -> PairMerger:
    return PairMerger(model)


def token_count(text: Column, model_path: str) -> Column:
    """The number of tokens that the vocabulary file makes of a text column.

    No begin, end or padding tokens are counted, and special strings inside a
    text are ordinary text. A null or empty text has no tokens.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        merger = _merger(model)
        return pa.array([merger.count(one.as_py()) for one in texts], pa.int64())

    return count(text)
