"""Quality rules: word statistics and language-specific perplexity bands."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starskew.llm.words import between_spaces, find_words, mix, slices, text_bytes
from starskew.sinks.storage import materialize

ORDER = 4
# Characters fall into so many classes, which bounds the model: 64 ** ORDER n-grams.
_CLASS_BITS = 6
_PUNCTUATION = ".,;:!?'\"-()"
# Stands for a null language.
NO_LANGUAGE = ""

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = "#*$%&|<>"


@F.arrow_udf(StructType([StructField(name, LongType()) for name in STATISTICS]))
def text_statistics(texts: pa.Array) -> pa.Array:
    """Counts over the words of each text; a null text has none.

    Words are runs between white space. ``word_chars`` counts their characters,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a
    word that equal an earlier line, and ``n_repeat_words`` the words in
    three-word windows that the text has more than once.
    """
    column = pa.RecordBatch.from_arrays([texts.cast(pa.string())], names=["text"])
    found = [pa.array([], pa.struct([(name, pa.int64()) for name in STATISTICS]))]
    for batch in slices(iter([column]), "text"):
        found.append(pa.StructArray.from_arrays(_statistics(batch["text"]), STATISTICS))
    return pa.concat_arrays(found)


def _statistics(texts: pa.Array) -> list[pa.Array]:
    words = find_words(texts, between_spaces(), lower=False)
    begins_char = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
    chars = np.append(0, np.cumsum(begins_char[words.ends] - begins_char[words.starts]))
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS.encode())] = True
    symbols = np.append(0, np.cumsum(symbol[words.data]))
    _, bounds = text_bytes(texts)

    lines = []
    for text in texts.to_pylist():
        full = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\f")]
        lines.append(len(full) - len(set(full)))

    hashes, owner = words.hashes(), words.owner
    count = max(len(hashes) - 2, 0)
    first = np.flatnonzero(owner[:count] == owner[2:])
    windows = mix(mix(mix(hashes[first] + owner[first].astype(np.uint64)) + hashes[first + 1]) + hashes[first + 2])
    _, place, times = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = np.zeros(len(hashes), bool)
    for step in range(3):
        repeated[first[times[place] > 1] + step] = True
    repeats = np.append(0, np.cumsum(repeated))

    by_word = [np.arange(len(hashes) + 1), chars, repeats]
    n_words, word_chars, n_repeats = (totals[words.first[1:]] - totals[words.first[:-1]] for totals in by_word)
    return [pa.array(one, pa.int64()) for one in (n_words, word_chars, symbols[bounds[1:]] - symbols[bounds[:-1]], lines, n_repeats)]


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every Unicode character: a to z, digits, marks, space, and shared ones."""
    codes = np.arange(0x110000)
    table = (43 + codes * 2654435761 % 2**32 % 21).astype(np.uint8)
    table[:128] = 42
    table[ord("a") : ord("z") + 1] = table[ord("A") : ord("Z") + 1] = np.arange(1, 27)
    table[ord("0") : ord("9") + 1] = 27
    for place, mark in enumerate(_PUNCTUATION):
        table[ord(mark)] = 28 + place
    table[[0x20, *range(0x09, 0x0E)]] = 0
    return table


def _ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that end at each character, text after text, and where each text begins."""
    padded = "".join(" " * (ORDER - 1) + (text or "") for text in texts)
    lengths = np.array([len(text or "") for text in texts], np.int64)
    symbols = _classes()[np.frombuffer(padded.encode("utf-32-le"), np.uint32)].astype(np.int64)
    grams = np.zeros(max(len(symbols) - ORDER + 1, 0), np.int64)
    for step in range(ORDER):
        grams = (grams << _CLASS_BITS) | symbols[step : step + len(grams)]
    starts = np.append(0, np.cumsum(lengths))
    kept = np.arange(starts[-1]) + np.repeat(np.arange(len(texts)) * (ORDER - 1), lengths)
    return grams[kept], starts


@dataclass(frozen=True)
class HashArray:
    """Values under 64-bit hashes in ascending order, found by binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, values: np.ndarray) -> HashArray:
        hashes = mix(grams.astype(np.uint64))
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def places(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each n-gram stands, and whether it is there."""
        wanted = mix(grams.astype(np.uint64))
        place = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        return place, self.hashes[place] == wanted

    def find(self, grams: np.ndarray, default: float) -> np.ndarray:
        """The value of each n-gram, or the default."""
        place, there = self.places(grams)
        return np.where(there, self.values[place], default)


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes off counts of 1, 2, and 3 or more."""
    n = [np.count_nonzero(counts == times) for times in range(1, 5)]
    if not all(n):
        return np.array([0.0, 0.5, 0.5, 0.5])  # too few n-grams to estimate from
    y = n[0] / (n[0] + 2 * n[1])
    found = [k + 1 - (k + 2) * y * n[k + 1] / n[k] for k in range(3)]
    return np.clip([0.0, *found], 0, [0, 0.99, 1.99, 2.99])


def _of_one_text(grams: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether all of an n-gram's occurrences in the corpus, ``counts``, are in its own text."""
    lengths, alone = np.diff(starts), np.zeros(len(grams), bool)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    rare = np.flatnonzero(counts <= lengths[owner])
    _, place, own = np.unique(owner[rare] << _CLASS_BITS * ORDER | grams[rare], return_inverse=True, return_counts=True)
    alone[rare] = own[place] >= counts[rare]
    return alone


class KneserNey:
    """A modified Kneser-Ney model of one language, built from its n-gram counts."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        levels = [(grams, counts)]
        for order in range(ORDER - 1, 0, -1):  # lower orders count the distinct characters before
            levels.append(np.unique(levels[-1][0] & ((1 << _CLASS_BITS * order) - 1), return_counts=True))
        lower = HashArray(np.zeros(1, np.uint64), np.zeros(1, np.float32))
        self.levels: list[tuple[HashArray, HashArray]] = []
        for order, (grams, counts) in enumerate(reversed(levels), 1):
            discounts = _discounts(counts)[np.minimum(counts, 3)]
            contexts, place = np.unique(grams >> _CLASS_BITS, return_inverse=True)
            totals = np.bincount(place, counts)
            freed = np.bincount(place, discounts) / totals
            if order == 1:
                below = np.full(len(grams), 1 / (1 << _CLASS_BITS))
            else:
                below = 10 ** lower.find(grams & ((1 << _CLASS_BITS * (order - 1)) - 1), 0.0)
            share = (counts - discounts) / totals[place] + freed[place] * below
            lower = HashArray.of(grams, np.log10(share))
            self.levels.append((lower, HashArray.of(contexts, np.log10(np.maximum(freed, 1e-9)))))
        self.counts = HashArray.of(grams, counts).values

    def log10(self, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The log10 probability of each n-gram's last character after the others.

        ``starts`` tells where each text's n-grams begin. An n-gram that no other text
        has counts as unknown, so that noise does not vouch for itself.
        """
        scores = np.zeros(len(grams))
        left = np.arange(len(grams))
        for order in range(ORDER, 0, -1):
            known, contexts = self.levels[order - 1]
            grams = grams & ((1 << _CLASS_BITS * order) - 1)
            place, there = known.places(grams)
            if order == ORDER:
                there &= ~_of_one_text(grams, self.counts[place], starts)
            scores[left[there]] += known.values[place[there]]
            left, grams = left[~there], grams[~there]
            scores[left] += contexts.find(grams >> _CLASS_BITS, 0.0)
        scores[left] -= np.log10(1 << _CLASS_BITS)
        return scores


def count_ngrams(documents: DataFrame) -> DataFrame:
    """(lang, gram, n): how often each language has each character n-gram."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in slices(batches, "text"):
            languages = np.array(batch["lang"].to_pylist(), object)
            texts = np.array(batch["text"].to_pylist(), object)
            for language in set(languages):
                grams, counts = np.unique(_ngrams(texts[languages == language])[0], return_counts=True)
                if language in totals:
                    known, before = totals[language]
                    both, place = np.unique(np.append(known, grams), return_inverse=True)
                    grams, counts = both, np.bincount(place, np.append(before, counts)).astype(np.int64)
                totals[language] = grams, counts
        for language, (grams, counts) in totals.items():
            names = pa.array([language] * len(grams), pa.string())
            yield pa.RecordBatch.from_arrays([names, pa.array(grams), pa.array(counts)], names=["lang", "gram", "n"])

    return documents.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class PerplexityModels:
    """One n-gram model for each language."""

    models: dict[str, KneserNey]

    def perplexity(self, text: Column, language: Column) -> Column:
        """The perplexity of each text per character under its language's model.

        It is null for a null or empty text and for a language without a model.
        """

        @F.arrow_udf("double")
        def score(texts: pa.Array, languages: pa.Array) -> pa.Array:
            both, found = pa.RecordBatch.from_arrays([texts.cast(pa.string()), languages], names=["text", "lang"]), []
            for batch in slices(iter([both]), "text"):
                own, values = np.array(batch["lang"].to_pylist(), object), np.full(batch.num_rows, np.nan)
                column = np.array(batch["text"].to_pylist(), object)
                for name in set(own) & set(self.models):
                    rows = np.flatnonzero(own == name)
                    grams, starts = _ngrams(column[rows])
                    sums = np.append(0, np.cumsum(self.models[name].log10(grams, starts)))
                    lengths = np.diff(starts)
                    means = (sums[starts[1:]] - sums[starts[:-1]]) / np.maximum(lengths, 1)
                    values[rows] = np.where(lengths > 0, 10**-means, np.nan)
                found.append(values)
            values = np.concatenate([np.zeros(0), *found])
            return pa.array(values, mask=np.isnan(values))

        return score(text, language)


def learn_models(documents: DataFrame) -> PerplexityModels:
    """Fit a model for each language of (lang, text), a null language being one of its own.

    Spark counts the n-grams of all documents. Character classes bound what comes
    to the driver, whatever the corpus holds. Other columns are ignored.
    """
    rows = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("string"))
    counts = count_ngrams(rows).toArrow()
    languages = np.array(counts["lang"].to_pylist(), object)
    grams, n = counts["gram"].to_numpy(), counts["n"].to_numpy()
    models = {}
    for language in sorted(set(languages)):
        own = np.flatnonzero(languages == language)
        own = own[np.argsort(grams[own])]
        models[language] = KneserNey(grams[own], n[own])
    return PerplexityModels(models)


def with_quality(documents: DataFrame, spreads: float = 4.0, factor: float = 2.25) -> DataFrame:
    """Measure the text of each document of (doc_id, lang, text) and judge its perplexity.

    The limits of a language lie ``spreads`` times the distance between its
    quartiles outside them, on a logarithmic scale. Text below repeats itself or a
    few symbols. Text above is hardly language; as names and passages in another
    language raise perplexity too, that limit is at least ``factor`` times the upper
    quartile, however alike the language's texts are. Texts of fewer than 50 words
    are too short to set the limits, unless a language has no others.

    Returns doc_id, lang, the columns of ``text_statistics``, perplexity and
    in_band. in_band is false without a perplexity, as for a null or empty text.
    Repeated rows are judged each; other columns are ignored.
    """
    models = learn_models(documents)
    text, lang = F.col("text").cast("string"), F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE))
    scored = documents.select("doc_id", "lang", text_statistics(text).alias("s"), models.perplexity(text, lang).alias("perplexity"))
    scored = materialize(scored.select("doc_id", "lang", "s.*", "perplexity"))
    level = F.log10("perplexity")
    quartiles = [F.percentile_approx(F.when(F.col("n_words") >= 50, level), share) for share in (0.25, 0.75)]
    fallback = [F.percentile_approx(level, share) for share in (0.25, 0.75)]
    low, high = (F.coalesce(a, b) for a, b in zip(quartiles, fallback, strict=True))
    bands = scored.groupBy(F.col("lang").alias("band")).agg(low.alias("low"), high.alias("high"))
    spread = F.greatest(F.col("high") - F.col("low"), F.lit(0.01))
    above = F.greatest(spreads * spread, F.lit(math.log10(factor)))
    inside = level.between(F.col("low") - spreads * spread, F.col("high") + above)
    judged = scored.join(bands, F.col("lang").eqNullSafe(F.col("band")), "left")
    return judged.withColumn("in_band", F.coalesce(inside, F.lit(False))).drop("band", "low", "high")
