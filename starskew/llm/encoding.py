"""Token ids of whole texts, with one library call for the words that a task has not met."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starskew.llm.words import SPACE, SpanHasher, slices, text_bytes

# Places in a worker's table of parts; a part takes the place of another with the same number.
PART_PLACES = 1 << 20
# Token ids that a worker remembers before it starts afresh.
REMEMBERED_IDS = 4 << 20
OTHER, WHITE, ALPHANUMERIC, WIDE = range(4)
# Parts that are one word for byte-level BPE: Latin letters, with a space before them or not.
_ONE_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Byte-level vocabularies write each byte as a letter: itself if Latin-1 prints it, else the next from U+0100 on.
_PRINTED = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_LETTERS = {byte: 0x100 + place for place, byte in enumerate(byte for byte in range(256) if byte not in _PRINTED)}


def _kinds() -> np.ndarray:
    """For each byte value, what it is: white space, an ASCII letter or digit, part of a wider character, or else."""
    kinds = np.full(256, OTHER, np.uint8)
    kinds[list(SPACE)] = WHITE
    kinds[[byte for byte in range(128) if chr(byte).isalnum()]] = ALPHANUMERIC
    kinds[128:] = WIDE
    return kinds


def part_starts(data: np.ndarray) -> np.ndarray:
    """For each byte, whether byte-level BPE never joins it with the byte before.

    That holds where white space follows anything else, and where punctuation follows
    an ASCII letter or digit. After a wider character only those of two bytes from
    U+00C0 on are sure not to be white space themselves.
    """
    kind, start = _kinds()[data], np.zeros(len(data), bool)
    last, own = kind[:-1], kind[1:]
    start[1:] = (own == WHITE) & ((last == OTHER) | (last == ALPHANUMERIC)) | (own == OTHER) & (last == ALPHANUMERIC)
    unsure = np.flatnonzero((own == WHITE) & (last == WIDE)) + 1
    start[unsure] = (data[unsure - 2] >= 0xC3) & (data[unsure - 2] < 0xE0)
    return start


class Encoder:
    """Encodes texts as the tokenizer file says, remembering the parts it has met by their hashes.

    Special strings inside a text get their own ids, as the library does by
    default. Tokenizers that may join words across white space, and texts that
    hold a special string, go to the library whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        settings = json.loads(definition)
        split = settings.get("pre_tokenizer") or {}
        self._by_parts = (
            settings.get("normalizer") is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
        )
        self._special = [token["content"].encode() for token in settings.get("added_tokens", [])]
        self._hashes = np.zeros(PART_PLACES, np.uint64)
        self._begins, self._sizes = np.zeros((2, PART_PLACES), np.int32)
        self._ids = np.zeros(0, np.uint32)

    def _whole(self, content: bytes, bounds: np.ndarray) -> np.ndarray:
        """For each text, whether it must go to the library whole."""
        whole = np.full(len(bounds) - 1, not self._by_parts)
        for special in self._special:
            place = content.find(special)
            while place >= 0:
                text = np.searchsorted(bounds, place, side="right") - 1
                whole[text] = True
                place = content.find(special, max(place + 1, bounds[text + 1] - len(special) + 1))
        return whole

    def _encode(self, parts: list[str], whole: np.ndarray) -> list[list[int]]:
        """The ids of each part. A single word needs only the vocabulary; the others but whole texts share one call."""
        model, library = self._tokenizer.model, self._tokenizer
        found: list[list[int]] = [[] for _ in parts]
        several = []
        for place, (part, alone) in enumerate(zip(parts, whole.tolist(), strict=True)):
            if alone:
                found[place] = library.encode(part, add_special_tokens=False).ids
            elif _ONE_WORD.fullmatch(part):
                found[place] = [token.id for token in model.tokenize(part.encode().decode("latin-1").translate(_BYTE_LETTERS))]
            else:
                several.append(place)
        encoded = library.encode([parts[place] for place in several], is_pretokenized=True, add_special_tokens=False)
        for token, word in zip(encoded.ids, encoded.word_ids, strict=True):
            found[several[word]].append(token)
        return found

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text's begin; a null text has none."""
        data, bounds = text_bytes(texts)
        content = data.tobytes()
        start, whole = part_starts(data), self._whole(content, bounds)
        for text in np.flatnonzero(whole):
            start[bounds[text] : bounds[text + 1]] = False
        start[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(start)
        ends = np.append(starts[1:], len(data))[: len(starts)]

        if len(self._ids) > REMEMBERED_IDS:
            self._ids = np.zeros(0, np.uint32)
            self._sizes[:] = 0
        hashes = SpanHasher(data)(starts, ends)
        place = (hashes % np.uint64(PART_PLACES)).astype(np.int64)
        begins, sizes = self._begins[place], self._sizes[place]
        new = np.flatnonzero((self._hashes[place] != hashes) | (sizes == 0))
        if len(new):
            _, first, again = np.unique(hashes[new], return_index=True, return_inverse=True)
            first = new[first]
            alone = whole[np.searchsorted(bounds, starts[first], side="right") - 1]
            ids = self._encode([content[a:b].decode() for a, b in zip(starts[first], ends[first], strict=True)], alone)
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            found = len(self._ids) + np.cumsum(counts) - counts
            self._ids = np.append(self._ids, np.fromiter(chain.from_iterable(ids), np.uint32, counts.sum()))
            begins[new], sizes[new] = found[again], counts[again]
            self._hashes[place[first]], self._begins[place[first]], self._sizes[place[first]] = hashes[first], found, counts

        upto = np.append(0, np.cumsum(sizes))
        taken = np.arange(upto[-1]) + np.repeat(begins - upto[:-1], sizes)
        return self._ids[taken], upto[np.searchsorted(starts, bounds)]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark deals out the cores
    return Encoder(definition)


def tokenizer_definition(path: str) -> str:
    """The tokenizer file's contents, which tasks get with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_in_order(documents: DataFrame, tokenizer: str, end_id: int, as_arrays: bool = False) -> DataFrame:
    """Encode each text of (doc_id, text) and add ``end_id``, keeping the rows' order.

    ``ids`` holds little-endian unsigned 32-bit integers, or an integer array.

    ``part`` names the task's partition and ``before`` counts the ids of the rows
    ahead of this one in it, so partition totals are all that a global position
    still needs.
    """
    schema = f"doc_id long, ids {'array<int>' if as_arrays else 'binary'}, n_tokens long, part long, before long"
    definition = tokenizer_definition(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, total = _encoder(definition), TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            found, bounds = encoder(batch["text"])
            ids = np.full(len(found) + batch.num_rows, end_id, np.uint32)
            ids[np.arange(len(found)) + np.repeat(np.arange(batch.num_rows), np.diff(bounds))] = found
            bounds = bounds + np.arange(len(bounds))
            counts, before = np.diff(bounds), total + bounds[:-1]
            total += len(ids)
            if as_arrays:
                column = pa.ListArray.from_arrays(bounds.astype(np.int32), ids.view(np.int32))
            else:
                buffers = [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
                column = pa.Array.from_buffers(pa.binary(), batch.num_rows, buffers)
            columns = [batch["doc_id"], column, pa.array(counts), pa.array(np.full(len(counts), part)), pa.array(before)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "n_tokens", "part", "before"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, schema)


def with_global_start(encoded: DataFrame) -> DataFrame:
    """Replace ``part`` and ``before`` by ``start``, the ids of all rows ahead.

    The first pass sums each partition, and only those sums, one row per
    partition, are added up in order; the second adds them to each row.
    """
    totals = encoded.groupBy("part").agg(F.sum("n_tokens").alias("tokens")).sort("part").collect()
    starts, total = [], 0
    for row in totals:
        starts.append((row["part"], total))
        total += row["tokens"]
    bases = encoded.sparkSession.createDataFrame(starts, "part long, base long")
    return (
        encoded.join(F.broadcast(bases), "part")
        .withColumn("start", F.col("base") + F.col("before"))
        .drop("part", "before", "base")
    )
