"""Toxicity scores learned from toxic examples and unlabelled text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starskew.llm.words import SpanHasher, find_words, letters_and_digits, mix, slices

# Weights of the linear model; word features are hashed to this many.
FEATURES = 1 << 18
# Besides a whole word, its first so many bytes are features, which catch its other forms.
STEMS = (4, 5)
# Texts that a fit uses, about.
MAX_TOXIC = 6_000
MAX_UNLABELLED = 18_000


def text_features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, all or the wanted ones, and where each text's start."""
    words = find_words(texts, letters_and_digits())
    hasher, owner = SpanHasher(words.data), words.owner
    found = [hasher(words.starts, words.ends)]
    for salt, size in enumerate(STEMS, 1):
        found.append(mix(hasher(words.starts, np.minimum(words.starts + size, words.ends)) + np.uint64(salt)))
    codes = np.concatenate([owner * FEATURES + (one % np.uint64(FEATURES)).astype(np.int64) for one in found])
    codes = np.unique(codes if wanted is None else codes[wanted[codes % FEATURES]])
    return codes % FEATURES, np.searchsorted(codes, np.arange(len(texts) + 1) * FEATURES)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of each run of values between neighbouring starts; an empty run gives 0."""
    totals = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return totals[starts[1:]] - totals[starts[:-1]]


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over the distinct words of a text."""

    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """How likely a text is toxic, from 0 to 1; a null text counts as empty."""

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            column = pa.RecordBatch.from_arrays([texts.cast(pa.string())], names=["text"])
            margins = [np.zeros(0)]
            for part in slices(iter([column]), "text"):
                features, starts = text_features(part["text"], self.weights != 0)
                margins.append(self.bias + _sums(self.weights[features], starts))
            return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(margins), -500, 500))))

        return score(text)


def _features(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The features of a bounded sample of texts, in an order of their own."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            features, starts = text_features(batch["text"])
            lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(features.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([lists], names=["features"])

    lists = texts.select(F.col("text").cast("string")).mapInArrow(extract, "features array<int>").toArrow()["features"]
    lists = lists.combine_chunks()
    order = np.random.default_rng(1).permutation(len(lists))
    lists = lists.take(pa.array(order))
    return lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))


def sampled(rows: DataFrame, count: int, most: int) -> DataFrame:
    """About ``most`` of ``count`` rows, chosen by a hash of doc_id, if there is one, and text.

    With the id, copies of a text are chosen at the same rate as other rows.
    """
    share = int(min(1.0, most / max(count, 1)) * 2**20)
    told_by = [name for name in ("doc_id", "text") if name in rows.columns]
    return rows.where(F.pmod(F.xxhash64(*told_by), F.lit(2**20)) < share)


def learn_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_toxic: int = MAX_TOXIC,
    max_unlabelled: int = MAX_UNLABELLED,
    epochs: int = 25,
) -> ToxicityModel:
    """Non-negative positive-unlabelled learning from two frames with a ``text`` column.

    ``prior`` is the share of toxic texts among the unlabelled. The risk of
    calling clean text toxic is that of the unlabelled texts less the toxic
    share's part; whenever a batch makes this estimate negative, the model has
    begun to learn the sample by heart and steps back. The fit uses about
    ``max_toxic`` and ``max_unlabelled`` texts, which bounds the driver's work. A
    column ``doc_id`` keeps it so when one text is repeated very often.
    Without a toxic example, every score is 0.
    """
    n_toxic, n_unlabelled = toxic.count(), unlabelled.count()
    if not n_toxic or not n_unlabelled:
        return ToxicityModel(np.zeros(FEATURES), -500.0)
    known = _features(sampled(toxic, n_toxic, max_toxic))
    other = _features(sampled(unlabelled, n_unlabelled, max_unlabelled))
    return fit_positive_unlabelled(known, other, prior, epochs)


def fit_positive_unlabelled(
    toxic: tuple[np.ndarray, np.ndarray], unlabelled: tuple[np.ndarray, np.ndarray], prior: float, epochs: int
) -> ToxicityModel:
    """Fit the weights by Adam steps on the non-negative risk estimate."""
    # Only what several toxic texts share, and share more than other texts do, is evidence.
    shared = np.bincount(toxic[0], minlength=FEATURES)
    usual = np.bincount(unlabelled[0], minlength=FEATURES) / (len(unlabelled[1]) - 1)
    telling = (shared >= 3) & (shared / (len(toxic[1]) - 1) > 2 * usual)
    theta = np.zeros(FEATURES + 1)  # the last is the bias
    theta[-1] = np.log(prior / (1 - prior))
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    rate, decay, step = 0.05, 1e-4, 0
    batches = int(np.clip((len(toxic[1]) - 1) // 50, 1, 20))

    def part(side: tuple[np.ndarray, np.ndarray], batch: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        features, starts = side
        cut = np.linspace(0, len(starts) - 1, batches + 1).astype(int)
        own = starts[cut[batch] : cut[batch + 1] + 1]
        features = features[own[0] : own[-1]]
        margins = theta[-1] + _sums(theta[features], own - own[0])
        return features, np.diff(own), 1 / (1 + np.exp(-np.clip(margins, -50, 50)))

    def gradient(features: np.ndarray, lengths: np.ndarray, slopes: np.ndarray) -> np.ndarray:
        slopes = slopes / max(len(slopes), 1)
        return np.append(np.bincount(features, np.repeat(slopes, lengths), FEATURES) * telling, slopes.sum())

    for step in range(1, epochs * batches + 1):
        known, known_sizes, p_known = part(toxic, step % batches)
        other, other_sizes, p_other = part(unlabelled, step % batches)
        called_toxic = [-np.log1p(-np.minimum(p, 1 - 1e-12)).mean() if len(p) else 0.0 for p in (p_other, p_known)]
        of_clean = gradient(other, other_sizes, p_other) - prior * gradient(known, known_sizes, p_known)
        if called_toxic[0] - prior * called_toxic[1] >= 0:
            slope = prior * gradient(known, known_sizes, p_known - 1) + of_clean
        else:
            slope = -of_clean
        slope[:-1] += decay * theta[:-1]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(theta[:-1] * telling, float(theta[-1]))
