"""Text probabilities summed over all ways to cut words into vocabulary pieces."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starskew.llm.words import SpanHasher, Words, between_spaces, find_words
from starskew.sinks.storage import materialize

# Text in one group of documents; each group asks for the counts of its words.
CHUNK_BYTES = 8 << 20
_FILTER_BITS = 20
# Words whose sums advance together, to bound a task's memory.
_TOGETHER = 20_000


@dataclass(frozen=True)
class Pieces:
    """Vocabulary pieces as byte strings, with a unigram probability each."""

    hashes: np.ndarray  # sorted
    log10: np.ndarray
    longest: int

    @classmethod
    def of(cls, model_path: str) -> Pieces:
        """The pieces of a vocabulary file, weighted by its scores.

        Scores of this kind of file are ranks, and a piece of rank r gets a
        weight of 1 / (r + 1), as word frequencies fall in text. Single bytes,
        which spell whatever else the vocabulary lacks, rank last.
        """
        processor = SentencePieceProcessor(model_file=model_path)
        weights: dict[bytes, float] = {}
        size = processor.vocab_size()
        for i in range(size):
            if processor.is_control(i) or processor.is_unknown(i):
                continue
            name, rank = processor.id_to_piece(i), -processor.get_score(i)
            piece = bytes([int(name[3:5], 16)]) if processor.is_byte(i) else name.replace("▁", " ").encode()
            rank = size if processor.is_byte(i) else min(rank, size)
            weights[piece] = weights.get(piece, 0.0) + 1 / (rank + 1)
        data = np.frombuffer(b"".join(weights), np.uint8)
        ends = np.cumsum([len(piece) for piece in weights])
        hashes = SpanHasher(data).rough(np.append(0, ends[:-1]), ends)
        order = np.argsort(hashes)
        values = np.array(list(weights.values()))
        return cls(hashes[order], np.log10(values / values.sum())[order], max(map(len, weights)))

    def score(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The log10 probability of each span, summed over all its segmentations.

        The forward sums of many spans advance together, one byte at a time.
        """
        hasher = SpanHasher(data)
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True
        blocks = [slice(at, at + _TOGETHER) for at in range(0, len(starts), _TOGETHER)]
        return np.concatenate([np.zeros(0), *(self._forward(hasher, present, starts[one], ends[one]) for one in blocks)])

    def _forward(self, hasher: SpanHasher, present: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = ends - starts
        offset = np.append(0, np.cumsum(lengths + 1))  # one sum before each byte and one at the end
        at = np.arange(lengths.sum())
        span = np.repeat(np.arange(len(starts)), lengths)
        depth = at - np.repeat(np.cumsum(lengths) - lengths, lengths)
        place, left = starts[span] + depth, lengths[span] - depth
        sources, targets, steps, weights = [], [], [], []
        for size in range(1, self.longest + 1):
            kept = left >= size
            place, left, depth, span = place[kept], left[kept], depth[kept], span[kept]
            if not len(place):
                break
            hashes = hasher.rough(place, place + size)
            maybe = np.flatnonzero(present[hashes >> np.uint64(64 - _FILTER_BITS)])
            row = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
            real = self.hashes[row] == hashes[maybe]
            maybe, row = maybe[real], row[real]
            source = offset[span[maybe]] + depth[maybe]
            sources.append(source)
            targets.append(source + size)
            steps.append(depth[maybe] + size)
            weights.append(self.log10[row])
        sums = np.full(offset[-1], -np.inf)
        sums[offset[:-1]] = 0.0
        if sources:
            source, target, step, weight = map(np.concatenate, (sources, targets, steps, weights))
            order = np.lexsort((target, step))
            source, target, step, weight = source[order], target[order], step[order], weight[order]
            cuts = np.append(np.flatnonzero(np.append(True, step[1:] != step[:-1])), len(step))
            for low, high in zip(cuts, cuts[1:], strict=False):
                values = (sums[source[low:high]] + weight[low:high]) * np.log(10)
                own = target[low:high]
                first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                sums[own[first]] = np.logaddexp.reduceat(values, first) / np.log(10)
        return sums[offset[1:] - 1]


def _distinct(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words' hashes, a place of each, and for each word its distinct one."""
    return np.unique(words.hashes(), return_index=True, return_inverse=True)


RESPONSES = "chunk long, words array<long>, counts array<long>, known long, total long, once long"


def _word_counts(chunks: DataFrame, buckets: int) -> DataFrame:
    """For each chunk of documents, how often the training texts have its words.

    Chunks list their distinct words by bucket of the word's hash; each bucket
    adds up the chunks' counts and answers every chunk. So what is shuffled is a
    chunk's vocabulary, not its words.
    """

    def list_words(group: pa.Table) -> pa.Table:
        words = find_words(group["text"].combine_chunks(), between_spaces())
        hashes, _, place = _distinct(words)
        learns = group["learns"].to_numpy()[words.owner]
        counts = np.bincount(place, learns, len(hashes)).astype(np.int64)
        bucket = (hashes % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(one[order])) for one in (hashes.view(np.int64), counts)]
        chunk = pa.array(np.full(buckets, group["chunk"][0].as_py()))
        return pa.table([chunk, pa.array(np.arange(buckets)), *lists], names=["chunk", "bucket", "words", "counts"])

    def answer(group: pa.Table) -> pa.Table:
        lists = group["words"].combine_chunks()
        words, place = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        totals = np.bincount(place, group["counts"].combine_chunks().flatten().to_numpy(), len(words)).astype(np.int64)
        bounds = pa.array(np.append(0, np.cumsum(lists.value_lengths().to_numpy())).astype(np.int32))
        answers = pa.ListArray.from_arrays(bounds, pa.array(totals[place]))
        # The bucket's own sums stand in its first row.
        sums = [np.zeros(len(lists), np.int64) for _ in range(3)]
        for column, value in zip(sums, ((totals > 0).sum(), totals.sum(), (totals == 1).sum()), strict=True):
            column[0] = value
        return pa.table([group["chunk"], lists, answers, *map(pa.array, sums)], names=["chunk", "words", "counts", "known", "total", "once"])

    listed = chunks.groupBy("chunk").applyInArrow(list_words, "chunk long, bucket long, words array<long>, counts array<long>")
    return listed.groupBy("bucket").applyInArrow(answer, RESPONSES)


SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def lattice_scores(documents: DataFrame, learns: str, model_path: str) -> DataFrame:
    """Score every text of (doc_id, text), learning word counts where the column ``learns`` is true.

    A text is its words, A to Z as a to z, and an end. A word's probability sums
    over all its segmentations into vocabulary pieces; each word of the training
    texts is one more piece, itself, weighted by its count. How much weight the
    smaller pieces share follows from how many training words occur only once,
    which estimates how often new text has a new word.

    Returns doc_id, n_tokens (with the end), n_known (tokens that training texts
    have), train_tokens, score (the log10 probability) and base_score, the same
    from word counts alone with one added to each. A null text is empty: only the
    end is scored. Repeated rows are scored each; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long"), text.alias("text"), F.coalesce(F.col(learns), F.lit(False)).alias("learns"))
    size, ends = rows.agg(F.sum(F.octet_length("text")), F.count_if("learns")).first()
    count = int(size or 0) // CHUNK_BYTES + 1
    chunks = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)))
    answers = materialize(_word_counts(chunks, count // 4 + 1))
    known, total, once = (value or 0 for value in answers.agg(F.sum("known"), F.sum("total"), F.sum("once")).first())
    tokens, distinct = total + ends, known + (ends > 0)
    pieces = Pieces.of(model_path)
    new = (once + 1) / (tokens + 2)

    def score(documents: pa.Table, answers: pa.Table) -> pa.Table:
        words = find_words(documents["text"].combine_chunks(), between_spaces())
        hashes, first, place = _distinct(words)
        asked = answers["words"].combine_chunks().flatten().to_numpy().view(np.uint64)
        counts = answers["counts"].combine_chunks().flatten().to_numpy()[np.argsort(asked)]

        # Each word is cut with the space before it, as the vocabulary has it.
        sizes = (words.ends - words.starts)[first] + 1
        bounds = np.append(0, np.cumsum(sizes))
        taken = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - words.starts[first] + 1, sizes)
        spelled = words.data[np.maximum(taken, 0)] if len(words.data) else np.zeros(0, np.uint8)
        spelled[bounds[:-1]] = 0x20
        by_pieces = pieces.score(spelled, bounds[:-1], bounds[1:]) + np.log10(new)
        with np.errstate(divide="ignore"):
            whole = np.log10(counts / max(tokens, 1)) + np.log10(1 - new)
        full = np.logaddexp(by_pieces * np.log(10), whole * np.log(10)) / np.log(10)
        plain = np.log10((counts + 1) / (tokens + distinct + 1))
        end_plain = np.log10((ends + 1) / (tokens + distinct + 1))
        end_full = np.log10((ends + 1) / (tokens + 2))

        def per_text(values: np.ndarray) -> np.ndarray:
            sums = np.append(0, np.cumsum(values[place]))
            return sums[words.first[1:]] - sums[words.first[:-1]]

        n = len(documents)
        columns = [
            documents["doc_id"],
            np.diff(words.first) + 1,
            per_text((counts > 0).astype(np.int64)) + (ends > 0),
            np.full(n, tokens),
            per_text(plain) + end_plain,
            per_text(full) + end_full,
        ]
        return pa.table(columns, names=[part.split()[0] for part in SCORES.split(", ")])

    asked = answers.select("chunk", "words", "counts")
    return chunks.groupBy("chunk").cogroup(asked.groupBy("chunk")).applyInArrow(score, SCORES)
