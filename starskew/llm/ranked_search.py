"""Ranked lexical search: the highest-scoring documents for every item of a query set."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starskew.llm.words import find_words, letters_and_digits, slices
from starskew.sinks.storage import materialize

# Terms of items searched at once, about; a larger query set is searched in blocks.
BLOCK_TERMS = 50_000
# Numbers in a bucket's table of terms and documents, at most.
BUCKET_CELLS = 4 << 20
# Documents of the greatest length that give every item its first lower limit.
FIRST_DOCUMENTS = 4096
# Coordinates of an item that are compared before a document is scored.
FOCUS = 6
# Bounds are floating-point numbers; this keeps a tie from being ruled out.
SLACK = 1 + 1e-9


@dataclass
class Query:
    """An item's terms as positions in the block's vocabulary, and its best documents so far."""

    terms: np.ndarray
    times: np.ndarray
    best: np.ndarray = field(default_factory=lambda: np.zeros((0, 2), np.int64))  # score, doc_id
    least: int = 1  # scores below this cannot be among the best

    def add(self, scores: np.ndarray, ids: np.ndarray, top: int) -> None:
        found = np.concatenate([self.best, np.stack([scores, ids], axis=1)])
        self.best = found[np.lexsort((found[:, 1], -found[:, 0]))[:top]]
        if len(self.best) == top:
            self.least = max(self.least, int(self.best[-1, 0]))


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term, times): hashed terms of each item. Equal rows count once; rows of one id add up."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_words(batch["text"], letters_and_digits())
            held = batch["item_id"].take(pa.array(words.owner))
            yield pa.RecordBatch.from_arrays([held, pa.array(words.hashes().view(np.int64))], names=["item_id", "term"])

    rows = items.select("item_id", F.col("text").cast("string")).distinct()
    terms = rows.mapInArrow(cut, f"item_id {rows.schema['item_id'].dataType.simpleString()}, term long")
    return terms.groupBy("item_id", "term").agg(F.count("*").alias("times"))


def count_terms(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n_terms, terms, times): the length of each document, and how often it has the vocabulary's terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_words(batch["text"], letters_and_digits())
            hashes, owner = words.hashes(), words.owner
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[place] == hashes
            pairs, times = np.unique(owner[known] * len(vocabulary) + place[known], return_counts=True)
            owner, place = np.divmod(pairs, len(vocabulary))
            starts = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(np.diff(words.first)),
                    pa.ListArray.from_arrays(starts, place.astype(np.int32)),
                    pa.ListArray.from_arrays(starts, times),
                ],
                names=["doc_id", "n_terms", "terms", "times"],
            )

    columns = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, times array<long>")


def impacts(n_terms: np.ndarray, times: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What a term adds to a document's score for each unit of its weight, by BM25 in whole numbers."""
    long = 25 + 75 * n_terms * documents // all_terms
    return 1_000_000_000 * times // (1000 * times + 8 * long)


def search_bucket(queries: list[Query], weights: np.ndarray, ids: np.ndarray, lengths: np.ndarray, table: np.ndarray, top: int) -> None:
    """Give every query the documents of one bucket that may be among its best.

    ``table`` holds the impacts by term and document. A score is the dot product of
    an item's and a document's vector, whose coordinates both carry the root of the
    term's weight. So it is at most the product of their lengths. Where that does not
    rule a document out, the item's largest coordinates are multiplied, and only the
    lengths of what is left bound the rest. What remains is scored in whole numbers.
    """
    for query in queries:
        own = query.times * np.sqrt(weights[query.terms])
        length = math.sqrt((own**2).sum())
        near = np.flatnonzero(length * lengths * SLACK >= query.least)
        if not len(near):
            continue
        focus = np.argsort(-own)[:FOCUS]
        seen = table[query.terms[focus]][:, near] * np.sqrt(weights[query.terms[focus]])[:, None]
        rest = np.maximum(lengths[near] ** 2 * SLACK - (seen**2).sum(axis=0), 0)
        bound = own[focus] @ seen + np.sqrt(rest * max(length**2 * SLACK - (own[focus] ** 2).sum(), 0))
        near = near[bound * SLACK >= query.least]
        scores = (query.times * weights[query.terms]) @ table[query.terms][:, near]
        good = scores >= query.least
        if good.any():
            query.add(scores[good], ids[near[good]], top)


def search_documents(items: DataFrame, documents: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best documents of (doc_id, text) for each item of (item_id, text).

    Terms are runs of ASCII letters and digits and of all other characters outside
    ASCII. Scores are BM25 in whole numbers. Document vectors are ordered by length
    over the cluster, so tasks work on buckets of similar length and skip those that
    are too short for an item. Returns item_id, rank, doc_id and score for scores
    above 0; equal scores rank by doc_id.

    Rows of one item_id are one item, and equal rows count once. Null texts have no
    terms, and items without a match no rows. Repeated document rows each rank. Other
    columns are ignored. Only an item block's terms reach the driver.
    """
    terms = materialize(item_terms(items))
    blocks = 1 + terms.count() // BLOCK_TERMS
    found = []
    for block in range(blocks):
        held = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        rows = held.groupBy("item_id").agg(F.collect_list(F.struct("term", "times")).alias("terms")).collect()
        if rows:
            best = _search_block([[tuple(term) for term in row["terms"]] for row in rows], documents, top)
            names = items.sparkSession.createDataFrame(
                [(number, row["item_id"]) for number, row in enumerate(rows)],
                f"item int, item_id {items.schema['item_id'].dataType.simpleString()}",
            )
            found.append(best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    if not found:
        kind = items.schema["item_id"].dataType.simpleString()
        return items.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)


def _search_block(items: list[list[tuple[int, int]]], documents: DataFrame, top: int) -> DataFrame:
    """(item, rank, doc_id, score) for items given as hashed terms with their numbers."""
    vocabulary = np.unique(np.array([term for item in items for term, _ in item], np.int64).view(np.uint64))
    queries = []
    for item in items:
        term, times = np.array(item, np.int64).T
        queries.append((np.searchsorted(vocabulary, np.ascontiguousarray(term).view(np.uint64)), times))

    counted = materialize(count_terms(documents, vocabulary))
    total, all_terms = counted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * total + 2) / (2 * holders + 1)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, times = (batch[name].flatten().to_numpy() for name in ("terms", "times"))
            sizes = batch["terms"].value_lengths().to_numpy()
            owner = np.repeat(np.arange(len(sizes)), sizes)
            impact = impacts(batch["n_terms"].to_numpy()[owner], times, total, all_terms)
            length = np.sqrt(np.bincount(owner, weights[place] * impact.astype(float) ** 2, len(sizes)))
            starts = np.append(0, np.cumsum(sizes)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(starts, one.astype(np.int32)) for one in (place, impact)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(length), *lists], names=["doc_id", "length", "terms", "impacts"])

    weighed = counted.mapInArrow(weigh, "doc_id long, length double, terms array<int>, impacts array<int>").where("length > 0")
    # The hash deals documents of one length, such as copies, to several tasks.
    order = [F.desc("length"), F.xxhash64("doc_id", F.lit(1))]
    ordered = materialize(weighed.repartitionByRange(*order).sortWithinPartitions(*order))
    least = np.ones(len(queries), np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [Query(terms, times, least=int(low)) for (terms, times), low in zip(queries, least, strict=True)]
        for batch in batches:
            step = min(max(BUCKET_CELLS // len(vocabulary), 16), 4096)
            for part in (batch.slice(start, step) for start in range(0, batch.num_rows, step)):
                sizes = part["terms"].value_lengths().to_numpy()
                table = np.zeros((len(vocabulary), len(sizes)), np.int64)
                table[part["terms"].flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)] = part["impacts"].flatten().to_numpy()
                search_bucket(own, weights, part["doc_id"].to_numpy(), part["length"].to_numpy(), table, top)
        item = np.repeat(np.arange(len(own)), [len(query.best) for query in own]).astype(np.int32)
        best = np.concatenate([query.best for query in own])
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(best[:, 1]), pa.array(best[:, 0])], names=["item", "doc_id", "score"])

    # The longest documents are searched first; their results are lower limits for all the others.
    longest = ordered.orderBy(F.desc("length")).limit(FIRST_DOCUMENTS)
    first = longest.mapInArrow(search, "item int, doc_id long, score long").groupBy("item")
    for item, number, low in first.agg(F.count("*"), F.min("score")).collect():
        if number >= top:
            least[item] = low
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    best = ordered.mapInArrow(search, "item int, doc_id long, score long").withColumn("rank", place)
    return best.where(F.col("rank") <= top)
