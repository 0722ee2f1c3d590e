"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starskew.llm.components import with_components
from starskew.llm.words import SPACE, mix, slices
from starskew.sinks.storage import materialize

HASH_SEED = 42
# Text cut into words at once.
PIECE_BYTES = 1 << 20
# Variants compared in one group, about.
GROUP_VARIANTS = 2 << 20


def fingerprint(text: bytes, size: int) -> int:
    """The 64-bit SimHash of a text's shingles of ``size`` words, A to Z as a to z.

    A bit is set if more than half of the shingles' hashes have it, repeats
    included. Fewer words than ``size`` make one shingle; without words it is 0.
    """
    ones, total, words, start = np.zeros(64, np.int64), 0, [], 0
    while start < len(text):
        gap = re.compile(b"[%b]" % SPACE).search(text, start + PIECE_BYTES)
        end = gap.start() if gap else len(text)
        words += text[start:end].lower().split()
        shingles = zip(*(words[i:] for i in range(size)), strict=False)
        hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64)
        if end == len(text) and not total and not len(hashes) and words:
            hashes = np.array([xxh64_intdigest(b" ".join(words), HASH_SEED)], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total, words, start = total + len(hashes), words[-size + 1 :] if size > 1 else [], end
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def flips(low: int, high: int, most: int) -> list[int]:
    """Every mask that flips up to ``most`` of the bits from ``low`` up to below ``high``."""
    return [sum(1 << bit for bit in bits) for n in range(most + 1) for bits in combinations(range(low, high), n)]


def link_block(block: pa.Table, bits: int, half: int) -> pa.Table:
    """Links (a, b) that connect the fingerprints of a block that share a variant.

    A block holds the variants that agree in their lowest ``bits`` bits. Bits flipped
    to get there count towards the ``half`` that a variant may flip.
    """
    number, part, parts = (int(block[name][0].as_py()) for name in ("block", "part", "parts"))
    own = np.sort(block["fingerprint"].to_numpy().view(np.uint64))
    lowest = np.uint64((1 << bits) - 1)
    moved = own & ~lowest | np.uint64(number)
    flipped = np.bitwise_count(own ^ moved)
    variants, owners = [], []
    for left in range(half + 1):
        masks = np.array(flips(bits, 64, left), np.uint64)
        members = np.flatnonzero(flipped == half - left)
        step = max(1, GROUP_VARIANTS // len(masks))
        for some in (members[i : i + step] for i in range(0, len(members), step)):
            made, owner = (moved[some][:, None] ^ masks).ravel(), np.repeat(some, len(masks))
            if parts > 1:
                mine = mix(made) % np.uint64(parts) == part
                made, owner = made[mine], owner[mine]
            variants.append(made)
            owners.append(owner)
    variant, owner = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variant)
    variant, owner = variant[order], owner[order]
    same = np.append(variant[1:] == variant[:-1], False)
    shared = same | np.append(False, same[:-1])
    owner, starts = owner[shared], np.flatnonzero(~np.append(False, same[:-1])[shared])
    # Each fingerprint takes the smallest one that shared variants reach.
    root, before = np.arange(len(own)), None
    while len(owner) and not np.array_equal(root, before):
        before = root.copy()
        smallest = np.minimum.reduceat(root[owner], starts)
        np.minimum.at(root, owner, np.repeat(smallest, np.diff(np.append(starts, len(owner)))))
        root = root[root]
    linked = np.flatnonzero(root != np.arange(len(own)))
    return pa.table({"a": own[root[linked]].view(np.int64), "b": own[linked].view(np.int64)})


def close_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) with the same groups as all pairs of distinct fingerprints at most ``radius`` bits apart.

    Each fingerprint stands for its variants: itself with up to half of the radius
    flipped. Two fingerprints share a variant exactly if they are within the radius,
    so a shared variant proves a link. Variants go to tasks in blocks that agree in
    their lowest bits; a fingerprint travels once to each block that it reaches and
    is varied there. At most 2,081 fingerprints share a variant at radius 4, so no
    variant is hot, and a full block is dealt to several tasks by its variants.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    half = radius // 2
    varied = sum(comb(64, n) for n in range(half + 1))
    bits = min(32, max(0, fingerprints.count() * varied // GROUP_VARIANTS).bit_length())
    reached = [(mask, sum(comb(64 - bits, n) for n in range(half - mask.bit_count() + 1))) for mask in flips(0, bits, half)]
    masks = F.array(*[F.struct(F.lit(mask).cast("long").alias("mask"), F.lit(load).alias("load")) for mask, load in reached])
    lowest = F.col("fingerprint").bitwiseAND(F.lit((1 << bits) - 1).cast("long"))
    sent = fingerprints.select("fingerprint", lowest.alias("lowest"), F.explode(masks).alias("to"))
    sent = sent.select("fingerprint", F.col("lowest").bitwiseXOR(F.col("to.mask")).alias("block"), "to.load")
    loads = sent.groupBy("block").agg(F.ceil(F.sum("load") / (2 * GROUP_VARIANTS)).alias("parts"))
    sent = sent.join(loads, "block").select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    return sent.groupBy("block", "part").applyInArrow(lambda block: link_block(block, bits, half), "a long, b long")


def simhash_groups(documents: DataFrame, size: int = 5, radius: int = 4) -> DataFrame:
    """Group documents of (doc_id, text) whose fingerprints are linked by small distances.

    Returns doc_id, the fingerprint as 16 hexadecimal digits, and component_id, the
    smallest doc_id that links reach. A text without words, or null, has fingerprint
    zero and links like any other. Repeated rows each get a row; other columns are
    ignored. Equal fingerprints are one from the start, so copies cost nothing more.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [fingerprint(text or b"", size) for text in batch["text"].cast(pa.large_binary()).to_pylist()]
            values = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], values], names=["doc_id", "fingerprint"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = materialize(texts.mapInArrow(identify, "doc_id long, fingerprint long"))
    links = close_fingerprints(materialize(rows.select("fingerprint").distinct()), radius)
    found = with_components(rows, "fingerprint", links)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
