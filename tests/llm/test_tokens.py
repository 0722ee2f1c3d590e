"""Packing, token files and token counts against the tokenizer libraries."""

import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starskew.llm import encoding
from starskew.llm.packing import concatenate_and_cut
from starskew.llm.token_counts import PairMerger, token_count
from starskew.llm.token_files import ids_crc32, read_documents, read_token_files, write_token_files

PIECES = ["a", "é", "ŵ", "×", "»", ".", "'s", "'t", " ", "  ", "\n", "\t", "\xa0", "　", "\x1c", "\x85", "<|endoftext|>", "1", "²", "日本", "😀", "_", "the", "▁", "</s>", "\x00"]


def _random_texts(count):
    draw = random.Random(4)
    return ["".join(draw.choices(PIECES, k=draw.randint(0, 30))) for _ in range(count)]


@pytest.mark.parametrize("places, ids", [(1 << 20, 4 << 20), (64, 500)])
def test_remembered_parts_give_the_library_ids(byte_bpe, monkeypatch, places, ids):
    monkeypatch.setattr(encoding, "PART_PLACES", places)  # few places, so that parts displace each other
    monkeypatch.setattr(encoding, "REMEMBERED_IDS", ids)
    texts, encoder = [*_random_texts(4000), None], encoding.Encoder(encoding.tokenizer_definition(byte_bpe))
    wanted = Tokenizer.from_file(byte_bpe).encode_batch([text or "" for text in texts], add_special_tokens=False)
    for start in range(0, len(texts), 500):
        found, bounds = encoder(pa.array(texts[start : start + 500], pa.string()))
        for own, a, b in zip(wanted[start:], bounds, bounds[1:], strict=False):
            assert found[a:b].tolist() == own.ids


def test_pair_merging_counts_like_the_library(piece_bpe):
    texts = _random_texts(4000)
    with open(piece_bpe, "rb") as file:
        merger = PairMerger(file.read())
    wanted = SentencePieceProcessor(model_file=piece_bpe).encode(texts)
    assert [merger.count(text) for text in texts] == list(map(len, wanted))


def test_counts_of_odd_rows(odd_documents, no_documents, piece_bpe):
    rows = odd_documents.select("doc_id", token_count(F.col("text"), piece_bpe).alias("n")).collect()
    assert len(rows) == 11 and [r["n"] for r in rows[:2]] == [0, 0]
    assert no_documents.select(token_count(F.col("text"), piece_bpe)).count() == 0


def test_packed_sequences_hold_every_id_once(odd_documents, no_documents, byte_bpe):
    pieces = concatenate_and_cut(odd_documents, byte_bpe, end_id=1, length=64).toPandas()
    tokenizer = Tokenizer.from_file(byte_bpe)
    for doc_id, text in {(r["doc_id"], r["text"]) for r in odd_documents.collect()}:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = pieces[pieces.doc_id == doc_id].sort_values("start", kind="stable")
        copies = 2 if doc_id == 9 else 1
        if copies == 1:
            assert np.frombuffer(b"".join(own.ids.map(bytes)), "<u4").tolist() == ids
        assert own.ids.map(len).sum() == 4 * len(ids) * copies
    ordered = pieces.sort_values(["sequence_id", "offset"])
    ends = ordered.offset + ordered.ids.map(len) // 4
    filled = ends.groupby(ordered.sequence_id).max()
    assert (filled.iloc[:-1] == 64).all()
    assert (ordered.offset.values[1:] == np.where(ends.values[:-1] == 64, 0, ends.values[:-1])).all()
    assert concatenate_and_cut(no_documents, byte_bpe).count() == 0


def test_token_files_round_trip(spark, odd_documents, byte_bpe, tmp_path):
    write_token_files(odd_documents, byte_bpe, f"{tmp_path}/ids", end_id=2)
    rows = read_token_files(spark, f"{tmp_path}/ids").withColumn("crc", ids_crc32("ids")).sort("start").collect()
    texts, start, tokenizer = {r["doc_id"]: r["text"] for r in odd_documents.collect()}, 0, Tokenizer.from_file(byte_bpe)
    assert [r["doc_id"] for r in rows] == [*range(10), 9]
    for row in rows:
        ids = [*tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert (row["start"], row["n_tokens"], row["ids"]) == (start, len(ids), ids)
        assert row["crc"] == crc32(np.array(ids, "<u4"))
        start += len(ids)


def test_single_documents_are_read_without_the_others(spark, byte_bpe, tmp_path):
    # Only even ids, so that an odd one lies within the range of a block but not in its filter.
    documents = spark.range(0, 40_000, 2).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    write_token_files(documents.coalesce(1), byte_bpe, f"{tmp_path}/ids")

    def read(*doc_ids):
        found = read_documents(spark, f"{tmp_path}/ids", doc_ids)
        rows, plan = found.collect(), found._jdf.queryExecution().executedPlan()
        return rows, plan.collectLeaves().head().metrics().apply("numOutputRows").value()

    rows, scanned = read(20_000)
    assert [r["ids"] for r in rows] == [[*Tokenizer.from_file(byte_bpe).encode("text 20000").ids, 2]]
    assert 0 < scanned <= 3_000
    rows, scanned = read(20_001)
    assert not rows and scanned <= 3_000
    assert read()[0] == []
