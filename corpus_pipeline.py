"""From raw documents to packed training sequences, in five written stages.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` from a
folder of tables. Every stage works on all that the stage before it kept; its
result is written to the session's shared folder and read back, so a lost
executor never sends work back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starskew.llm.decontamination import Decontaminator
from starskew.llm.jobs import tokenizer_file, toxicity_model
from starskew.llm.language_id import UNKNOWN, learn_profiles
from starskew.llm.near_duplicates import without_near_duplicates
from starskew.llm.packing import concatenate_and_cut
from starskew.sinks.storage import materialize
from starskew.sources.tables import read_table

# Below this cosine a text resembles none of the corpus's languages.
LEAST_LIKENESS = 0.1
SEQUENCE_TOKENS = 2048


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike every language that the corpus names."""
    found = learn_profiles(docs).predict(F.col("text"))
    return docs.where((found.getField("language") != UNKNOWN) & (found.getField("score") >= LEAST_LIKENESS))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity_model(docs, read_table(spark, "labels", sf_dir))
    return docs.where(model.score(F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return without_near_duplicates(docs).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words or more of a benchmark item."""
    return Decontaminator(read_table(spark, "benchmark", sf_dir)).clean(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all that is left into sequences of 2,048 token ids."""
    return concatenate_and_cut(docs, tokenizer_file("byte_bpe_50k.json"), length=SEQUENCE_TOKENS)


STAGES = [
    ("language identification", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, "documents", sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
