"""Language identification with hyperdimensional n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
DIMENSIONS = 512
# Slots for letters: 0 for anything else, a to z, and shared slots for other letters.
_SLOTS = 64


@lru_cache(maxsize=1)
def _slots() -> np.ndarray:
    """The slot of every Unicode character, upper and lower case alike."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(len(table)):
        letter = chr(code)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            table[code] = low - 96 if low < 128 else 27 + low * 2654435761 % 2**32 % (_SLOTS - 27)
    return table


@lru_cache(maxsize=1)
def _letter_vectors() -> tuple[np.ndarray, ...]:
    """Random vectors of -1 and 1 for the slots, permuted for each place of a trigram."""
    vectors = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (_SLOTS, DIMENSIONS))
    return np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1), vectors


def document_vector(text: str | None) -> np.ndarray | None:
    """The bundle of a text's letter trigrams, of length 1; None without any letter."""
    slots = _slots()[np.frombuffer((text or "").encode("utf-32-le"), np.uint32)]
    if not slots.any():
        return None
    slots = np.concatenate([[0], slots, [0]]).astype(np.int64)
    slots = slots[np.concatenate([[True], (slots[1:] > 0) | (slots[:-1] > 0)])]  # gaps count once
    trigrams, counts = np.unique((slots[:-2] * _SLOTS + slots[1:-1]) * _SLOTS + slots[2:], return_counts=True)
    first, second, third = _letter_vectors()
    bound = first[trigrams // _SLOTS**2] * second[trigrams // _SLOTS % _SLOTS] * third[trigrams % _SLOTS]
    bundle = counts.astype(np.float32) @ bound.astype(np.float32)
    return bundle / max(float(np.linalg.norm(bundle)), 1e-9)


@dataclass(frozen=True)
class LanguageProfiles:
    """One prototype vector for each language."""

    languages: list[str]
    prototypes: np.ndarray

    def closest(self, text: str | None) -> tuple[str, float]:
        """The language of the highest cosine, and that cosine, at least 0."""
        vector = document_vector(text)
        if vector is None or not self.languages:
            return UNKNOWN, 0.0
        cosines = self.prototypes @ vector
        best = int(cosines.argmax())
        return self.languages[best], float(np.clip(cosines[best], 0, 1))

    def predict(self, text: Column) -> Column:
        """A struct of ``language`` and ``score`` for a text column.

        A null text or one without a letter is ``und`` with score 0, and so is
        every text if no language was learned.
        """

        @F.arrow_udf("language string, score double")
        def closest(texts: pa.Array) -> pa.Array:
            found = [self.closest(one.as_py()) for one in texts]
            languages, scores = [one[0] for one in found], [one[1] for one in found]
            return pa.StructArray.from_arrays(
                [pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["language", "score"]
            )

        return closest(text)


def learn_profiles(labelled: DataFrame) -> LanguageProfiles:
    """Bundle the documents of each language of (text, lang) into its prototype.

    Each task adds up its own documents, and Spark adds up the tasks. Rows with a
    null language or without a letter teach nothing; other columns are ignored.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, language in zip(batch["text"], batch["lang"].to_pylist(), strict=True):
                if (vector := document_vector(text.as_py())) is not None:
                    sums[language] = sums.get(language, 0) + vector.astype(np.float64)
        vectors = pa.array([one.tolist() for one in sums.values()], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), vectors], names=["lang", "vector"])

    known = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).where("lang is not null")
    parts = known.mapInArrow(bundle, "lang string, vector array<double>").select("lang", F.posexplode("vector"))
    sums = parts.groupBy("lang", "pos").agg(F.sum("col").alias("value")).sort("lang", "pos").collect()
    languages = sorted({row["lang"] for row in sums})
    prototypes = np.array([row["value"] for row in sums], np.float32).reshape(len(languages), DIMENSIONS)
    return LanguageProfiles(languages, prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9))
