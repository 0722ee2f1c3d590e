"""Every stage of the corpus pipeline on a few documents, and all of them in a row."""

import random

import pytest

import corpus_pipeline as pipeline

PLAIN = ["river", "stone", "garden", "winter", "letter", "morning", "water", "yellow", "window", "forest", "silver", "market"]
CLEAN, TOXIC, COPY, PASSAGE, SIGNS, EMPTY, MISSING = range(200), range(200, 260), 300, 301, 302, 303, 304


def _text(draw, words=40):
    return " ".join(draw.choice(PLAIN) + draw.choice(["", "s"]) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of made-up tables with clean, toxic, copied, leaked and odd documents."""
    draw, folder = random.Random(9), str(tmp_path_factory.mktemp("tables"))
    texts = {i: _text(draw) for i in CLEAN}
    texts |= {i: _text(draw) + " vileword nastyword vileword" for i in TOXIC}
    item = _text(draw, 15)
    texts |= {COPY: texts[7] + " end", PASSAGE: f"{_text(draw)} {item} {_text(draw)}", SIGNS: "12 34 !!", EMPTY: "", MISSING: None}
    rows = [(i, text, "en", "web", len(text or ""), "extra") for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string").write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame([(i, 1, int(i in TOXIC)) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _dropped(spark, tables, stage):
    documents = pipeline.read_table(spark, "documents", tables)
    kept = stage(spark, documents, tables)
    assert kept.columns == documents.columns
    assert stage(spark, documents.limit(0), tables).count() == 0
    return {r["doc_id"] for r in documents.select("doc_id").collect()} - {r["doc_id"] for r in kept.select("doc_id").collect()}


@pytest.mark.parametrize(
    "stage, dropped",
    [
        (pipeline.keep_known_languages, {SIGNS, EMPTY, MISSING}),
        (pipeline.drop_toxic, set(TOXIC)),
        (pipeline.drop_near_duplicates, {COPY}),
        (pipeline.drop_benchmark_passages, {PASSAGE}),
    ],
)
def test_stage_drops_only_its_documents(spark, tables, stage, dropped):
    assert _dropped(spark, tables, stage) == dropped


def test_all_stages_pack_the_clean_documents(spark, tables):
    packed = pipeline.run(spark, tables)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(CLEAN)
