"""Concatenate and cut: pack token streams into sequences of equal length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starskew.llm.encoding import encode_in_order, with_global_start
from starskew.sinks.storage import materialize


def concatenate_and_cut(documents: DataFrame, tokenizer: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """Lay all documents end to end as token ids and cut every ``length`` ids.

    A first pass encodes each text once, adds ``end_id`` and counts the ids of
    each partition; prefix sums of those counts give every document its place in
    the one long stream. A document that crosses a cut becomes several pieces.

    Returns one row per piece: doc_id, start (the document's ids before it),
    ids (little-endian unsigned 32-bit integers), doc_tokens, sequence_id and
    offset. Only the last sequence can be shorter than ``length``. A null or
    empty text is its end id alone; repeated rows are packed each; columns other
    than doc_id and text are ignored.
    """
    placed = with_global_start(materialize(encode_in_order(documents, tokenizer, end_id)))
    first = F.floor(F.col("start") / length)
    last = F.floor((F.col("start") + F.col("n_tokens") - 1) / length)

    def piece(sequence):
        begin = F.greatest(sequence * length, F.col("start")) - F.col("start")
        end = F.least((sequence + 1) * length - F.col("start"), F.col("n_tokens"))
        return F.struct(
            begin.alias("start"),
            F.substring(F.col("ids"), (begin * 4 + 1).cast("int"), ((end - begin) * 4).cast("int")).alias("ids"),
            sequence.alias("sequence_id"),
            (F.col("start") + begin - sequence * length).alias("offset"),
        )

    pieces = placed.select(
        "doc_id", F.col("n_tokens").alias("doc_tokens"), F.explode(F.transform(F.sequence(first, last), piece)).alias("piece")
    )
    return pieces.select("doc_id", "piece.start", "piece.ids", "doc_tokens", "piece.sequence_id", "piece.offset")
