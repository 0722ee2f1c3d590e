"""Near-duplicate documents: a similarity join on parity sketches of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starskew.llm.components import connected_components, with_components
from starskew.llm.words import between_spaces, find_words, mix, slices
from starskew.sinks.storage import materialize

# Set ids sent to every task at most; longer lists are joined by shuffle.
BROADCAST_IDS = 2_000_000
# Sets compared in one group at most; larger neighbourhoods are cut into tiles.
TILE = 500


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as 64-bit hashes, and where each text's begin.

    A shingle is ``size`` consecutive words, A to Z as a to z; a text of fewer
    words has one shingle, all of them, and a text without words has none.
    """
    words = find_words(texts, between_spaces())
    hashes, owner = words.hashes(), words.owner
    left = words.first[1:][owner] - np.arange(len(owner))
    shingles = np.zeros(len(hashes), np.uint64)
    for step in reversed(range(size)):
        following = np.append(hashes[step:], np.zeros(min(step, len(hashes)), np.uint64))[: len(hashes)]
        shingles = np.where(left > step, mix(shingles + following), shingles)
    short = np.diff(words.first)[owner] < size
    kept = np.flatnonzero((left >= size) | (short & (np.arange(len(owner)) == words.first[:-1][owner])))
    shingles, owner = shingles[kept], owner[kept]
    _, first = np.unique(mix(shingles ^ mix(owner.astype(np.uint64))), return_index=True)
    first.sort()
    return shingles[first], np.searchsorted(owner[first], np.arange(len(texts) + 1))


def set_ids(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One id for each set, equal for equal sets in any order."""
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64))
    sizes = np.diff(starts).astype(np.uint64)
    return mix(sums[starts[1:]] - sums[starts[:-1]] + mix(sizes)).view(np.int64)


@dataclass(frozen=True)
class SketchBands:
    """Sizes of parity sketches for sets that may reach ``percent`` similarity.

    Sets of similar size share a band. If two sets of a band are similar enough,
    they differ in a bounded number of shingles. A sketch deals a set's shingle
    hashes to blocks and keeps the XOR of each block, the parity of every bit. A
    difference changes one block, so with more blocks than differences some block
    stays equal.
    """

    percent: int

    @property
    def edges(self) -> np.ndarray:
        """The smallest set size of each band."""
        sizes = [1]
        while sizes[-1] < 1 << 40:
            sizes.append(max(sizes[-1] + 1, -(-sizes[-1] * 100 // self.percent), sizes[-1] * 3 // 2))
        return np.array(sizes)

    def most_different(self, total: np.ndarray) -> np.ndarray:
        """The largest symmetric difference of two similar sets whose sizes add up to ``total``."""
        return total * (100 - self.percent) // (100 + self.percent)

    def keys(self, shingles: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(set position, key) for each block of each set's sketches.

        A set near the next band also gets a sketch of that band's size, to meet
        larger partners. Blocks without a shingle say nothing and are left out, unless
        a set has more of them than the spare blocks make up for.
        """
        edges, sizes = self.edges, np.diff(starts)
        band = np.searchsorted(edges, sizes, side="right") - 1
        reaches = np.flatnonzero((sizes > 0) & (100 * sizes >= self.percent * edges[band + 1]))
        own = np.flatnonzero(sizes > 0)
        sets, bands = np.append(own, reaches), np.append(band[own], band[reaches] + 1)
        different = self.most_different(2 * (edges[bands + 1] - 1))
        sets, bands, different = sets[different > 0], bands[different > 0], different[different > 0]
        spare = 2 + different // 3  # about as many blocks as chance leaves blank
        blocks = different + 1 + spare

        offsets, lengths = np.append(0, np.cumsum(blocks)), sizes[sets]
        sketch = np.repeat(np.arange(len(sets)), lengths)
        taken = np.arange(len(sketch)) - np.repeat(np.cumsum(lengths) - lengths - starts[:-1][sets], lengths)
        block = mix(shingles[taken]) % blocks[sketch].astype(np.uint64)
        values = np.zeros(offsets[-1], np.uint64)
        np.bitwise_xor.at(values, offsets[sketch] + block.astype(np.int64), shingles[taken])

        of = np.repeat(np.arange(len(sets)), blocks)
        block = np.arange(len(of)) - offsets[of]
        blank = np.bincount(of[values == 0], minlength=len(sets))
        told = (values != 0) | (blank > spare)[of]
        keys = mix(values + mix((bands[of] * (1 << 40) + block).astype(np.uint64)))
        return sets[of[told]], keys[told].view(np.int64)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit for each shingle hash modulo the sketch's width, flipped by each shingle there.

    The Hamming distance of two sketches is at most the sets' symmetric
    difference. The width is a power of two of at least four bits a shingle. A
    shingle keeps its bit within a word at every width, so the XOR of a wide
    sketch's halves is the sketch of half the width.
    """
    width = 1 << int(len(shingles) * 4 // 64).bit_length()
    bits = mix(shingles) % np.uint64(64 * width)
    sketch = np.zeros(width, np.uint64)
    np.bitwise_xor.at(sketch, (bits // np.uint64(64)).astype(np.int64), np.uint64(1) << (bits % np.uint64(64)))
    return sketch.tobytes()


def link_group(group: pa.Table, percent: int) -> pa.Table:
    """Links (a, b) that connect the similar sets of one group.

    Sets of one tile are compared with those of the other, or with each other if
    there is only one tile, unless links found before connect them already. Pairs
    whose sketches differ too much are ruled out. With a column ``shingles`` the
    others are compared exactly; without it they count as similar.
    """
    ids, sizes, tiles = (group[name].to_numpy() for name in ("set_id", "n_shingles", "tile"))
    sketches = [np.frombuffer(one, np.uint64) for one in group["sketch"].to_pylist()]
    width = min(map(len, sketches))
    # A wide sketch folds into a narrower one, again by XOR.
    folded = np.stack([np.bitwise_xor.reduce(one.reshape(-1, width), axis=0) for one in sketches])
    sets = [np.frombuffer(one, np.uint64) for one in group["shingles"].to_pylist()] if "shingles" in group.column_names else None

    def similar(i: int, j: int) -> bool:
        if sets is None:
            return True
        common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        return 100 * common >= percent * (sizes[i] + sizes[j] - common)

    most, known = SketchBands(percent).most_different, np.arange(len(ids))
    links, across = [], tiles.min() != tiles.max()
    for i in range(len(ids) - 1):
        rest = np.arange(i + 1, len(ids))
        rest = rest[(known[rest] != known[i]) & (not across or tiles[rest] != tiles[i])]
        distance = np.bitwise_count(folded[rest] ^ folded[i]).sum(axis=1, dtype=np.int64)
        distance = np.maximum(distance, np.abs(sizes[rest] - sizes[i]))
        for j in rest[distance <= most(sizes[rest] + sizes[i])]:
            if known[i] != known[j] and similar(i, j):
                links.append((ids[i], ids[j]))
                known[known == known[j]] = known[i]
    found = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def _neighbourhoods(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """(leader, set_id): sets that share a sketch block with the leader, the smallest of them."""
    bands = SketchBands(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, starts = shingle_sets(batch["text"], size)
            ids = set_ids(shingles, starts)
            # Copies of a set would only repeat its keys.
            _, first = np.unique(ids, return_index=True)
            copy = np.ones(len(ids), bool)
            copy[first] = False
            kept = np.repeat(~copy, np.diff(starts))
            lengths = np.where(copy, 0, np.diff(starts))
            sets, keys = bands.keys(shingles[kept], np.append(0, np.cumsum(lengths)))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids[sets])], names=["key", "set_id"])

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, leader = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, ids = batch["key"].to_numpy(), batch["set_id"].to_numpy()
            begins = np.append(keys[0] != last_key, keys[1:] != keys[:-1])
            run = np.cumsum(begins)
            leaders = np.append(leader, ids[begins])[run]
            last_key, leader = keys[-1], leaders[-1]
            pairs = np.unique(np.stack([leaders, ids])[:, leaders != ids], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["leader", "set_id"])

    keys = documents.mapInArrow(sketch, "key long, set_id long")
    # Sorted runs are read as a stream, so a key may have any number of sets.
    return keys.repartition("key").sortWithinPartitions("key", "set_id").mapInArrow(lead, "leader long, set_id long").distinct()


def _link_members(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): links among the sets of each group of (leader, set_id).

    A large group is cut into tiles, and every two tiles meet in a task of their own.
    """
    counts = members.groupBy("leader").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    tiled = members.join(counts, "leader").withColumn("tile", F.pmod(F.xxhash64("set_id"), "tiles")).withColumn("other", others)
    tiled = tiled.withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other")).drop("tiles", "other")
    groups = tiled.join(sets, "set_id").groupBy("leader", "low", "high")
    return groups.applyInArrow(lambda group: link_group(group, percent), "a long, b long")


def _of_sets(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """One row for each wanted set_id; a short list goes to the rows, a long one meets them by shuffle."""
    short = wanted.count() <= BROADCAST_IDS
    return rows.join(F.broadcast(wanted) if short else wanted, "set_id", "left_semi").dropDuplicates(["set_id"])


def near_duplicate_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents of (doc_id, text) whose shingle sets are linked by similarity.

    Two documents link when they share at least ``percent`` of 100 of all their
    distinct shingles of ``size`` words. Returns doc_id, n_shingles and
    component_id, the smallest doc_id that links reach.

    Equal sets are one set from the start, so copies cost one comparison. A
    document without words links with nothing and is its own group. Repeated
    rows each get a row; other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, starts = shingle_sets(batch["text"], size)
            sizes = np.diff(starts)
            ids = pa.array(set_ids(shingles, starts), mask=sizes == 0)
            sketches = [parity_sketch(shingles[a:b]) for a, b in zip(starts, starts[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes), ids, pa.array(sketches, pa.binary())],
                names=["doc_id", "n_shingles", "set_id", "sketch"],
            )

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, starts = shingle_sets(batch["text"], size)
            held = [np.sort(shingles[a:b]).tobytes() for a, b in zip(starts, starts[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(set_ids(shingles, starts)), pa.array(held, pa.binary())], names=["set_id", "shingles"]
            )

    rows = materialize(documents.mapInArrow(identify, "doc_id long, n_shingles long, set_id long, sketch binary"))
    pairs = materialize(_neighbourhoods(documents, size, percent))
    members = pairs.unionByName(pairs.select("leader", F.col("leader").alias("set_id")).distinct())
    sketches = _of_sets(rows.drop("doc_id"), members.select("set_id").distinct())
    # Sketches leave few sets to compare exactly, each in one candidate group.
    candidates = connected_components(_link_members(members, sketches, percent)).toDF("set_id", "leader")
    spelled = _of_sets(documents.mapInArrow(spell_out, "set_id long, shingles binary"), candidates.select("set_id"))
    sets = _of_sets(rows.drop("doc_id"), candidates.select("set_id")).join(spelled, "set_id")
    found = with_components(rows.drop("sketch"), "set_id", _link_members(candidates, sets, percent))
    return found.select("doc_id", "n_shingles", "component_id")


def without_near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one of each near-duplicate group left, the one of the smallest doc_id.

    All columns stay. Rows are told apart by doc_id: rows that repeat an id stay
    or go together, and rows without one stay.
    """
    groups = near_duplicate_groups(documents, size, percent)
    return documents.join(groups.where("component_id != doc_id").select("doc_id"), "doc_id", "left_anti")
