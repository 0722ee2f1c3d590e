"""The operators run over a folder of tables: each function takes (spark, tables_dir)."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StringType, StructType

from starskew.llm.centroids import cluster_vectors
from starskew.llm.chat_format import format_conversations, read_turns, unescape
from starskew.llm.decontamination import Decontaminator
from starskew.llm.language_id import learn_profiles
from starskew.llm.lattice_scores import lattice_scores
from starskew.llm.near_duplicates import near_duplicate_groups
from starskew.llm.packing import concatenate_and_cut
from starskew.llm.perplexity import with_quality
from starskew.llm.ranked_search import search_documents
from starskew.llm.simhash import simhash_groups
from starskew.llm.token_counts import token_count
from starskew.llm.token_files import ids_crc32, read_token_files, write_token_files
from starskew.llm.toxicity import MAX_TOXIC, ToxicityModel, learn_toxicity, sampled
from starskew.sinks.storage import materialize, run_id, work_path
from starskew.sources.tables import read_table

CONTEXT_TOKENS = 4096


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column, folds: int) -> Column:
    """A stable number from 0 to ``folds`` - 1 for a document id; 0 for a null one."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)), F.lit(0))


DIGESTS = StructType().add("turns_sha256", StringType()).add("loss_chars", LongType()).add("loss_sha256", StringType())


@F.arrow_udf(DIGESTS)
def _chat_digests(formatted: pa.Array, spans: pa.Array) -> pa.Array:
    """What a reader of formatted conversations gets back, as checksums."""
    rows = []
    for text, trained in zip(formatted.to_pylist(), spans.to_pylist(), strict=True):
        written = text.encode()
        turns = "".join(f"{role}\n{said}\n" for role, said in read_turns(text))
        loss = "".join(unescape(written[one["start"] : one["start"] + one["length"]].decode()) for one in trained)
        turns_digest, loss_digest = (hashlib.sha256(one.encode()).hexdigest() for one in (turns, loss))
        rows.append({"turns_sha256": turns_digest, "loss_chars": len(loss), "loss_sha256": loss_digest})
    return pa.array(rows, to_arrow_type(DIGESTS))


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format conversations, read the result back, and report checksums of turns and loss text."""
    formatted = format_conversations(conversations)
    digests = _chat_digests("formatted", "loss_spans").alias("found")
    return formatted.select("conv_id", "n_turns", digests, F.length("formatted").cast("long").alias("formatted_chars")).select(
        "conv_id", "n_turns", "found.*", "formatted_chars"
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics, perplexity and a verdict for every document.

    A document fails outright with under 50 words, or when more than half of
    them stand in repeated three-word windows.
    """
    measured = with_quality(read_table(spark, "documents", tables_dir))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("in_band")).alias("kept"), "perplexity",
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies when all are packed into 2,048-token sequences."""
    pieces = concatenate_and_cut(read_table(spark, "documents", tables_dir), tokenizer_file("byte_bpe_50k.json"))
    length, checksum = (F.octet_length("ids") / 4).cast("long"), F.crc32("ids")
    return pieces.select("doc_id", "start", length.alias("length"), checksum.alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn toxicity from the labels of four fifths of the documents.

    Confirmed toxic documents are the examples, the other documents count as
    unlabelled, and the labels tell how common toxic documents are.
    """
    learn = fold(F.col("doc_id"), 5) != 0
    marks = labels.where(learn & F.col("toxic").isNotNull()).select("doc_id", "toxic").distinct()
    total, toxic = marks.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
    texts = documents.where(learn).select("doc_id", "text")
    prior = min(max(toxic / max(total, 1), 0.001), 0.5)
    # As few ids as the fit uses go to the texts, so no text is shuffled.
    examples = F.broadcast(sampled(marks.where("toxic = 1").select("doc_id"), toxic, MAX_TOXIC))
    return learn_toxicity(texts.join(examples, "doc_id", "left_semi"), texts, prior)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; ``held_out`` marks those whose labels were not used."""
    documents = read_table(spark, "documents", tables_dir)
    model = toxicity_model(documents, read_table(spark, "labels", tables_dir))
    scored = documents.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document, learned from six sevenths of them."""
    documents = read_table(spark, "documents", tables_dir)
    learns = documents.select("doc_id", "text", (fold(F.col("doc_id"), 7) != 2).alias("learns"))
    scored = lattice_scores(learns, "learns", tokenizer_file("piece_bpe_32k.model"))
    held_out = (fold(F.col("doc_id"), 7) == 2).alias("held_out")
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = Decontaminator(read_table(spark, "benchmark", tables_dir)).find(read_table(spark, "documents", tables_dir))
    listed = F.array_join(F.array_sort(F.transform("item_ids", lambda one: one.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "longest_words", "longest_start",
    )


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids as ORC and report what the files hold."""
    path = work_path(spark, "token-files", run_id())
    write_token_files(read_table(spark, "documents", tables_dir), tokenizer_file("byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bytes and tokens of every document, and whether it exceeds 4,096 tokens."""
    text = F.coalesce("text", F.lit(""))
    counted = read_table(spark, "documents", tables_dir).select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, tokenizer_file("piece_bpe_32k.model")).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of each document whose four-word shingles are at least 85% the same."""
    return near_duplicate_groups(read_table(spark, "documents", tables_dir), size=4, percent=85)


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, "documents", tables_dir)
    held_out = fold(F.col("doc_id"), 5) == 0
    found = learn_profiles(documents.where(~held_out)).predict(F.col("text"))
    scored = documents.select("doc_id", held_out.alias("held_out"), found.alias("found"))
    return scored.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search_documents(read_table(spark, "benchmark", tables_dir), read_table(spark, "documents", tables_dir))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster, its distance, and what the clustering adds up to.

    A sum of distances that does not fit 64 bits is null.
    """
    found = cluster_vectors(read_table(spark, "embeddings", tables_dir))
    assigned = materialize(found.assigned)
    sums = dict(assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38)"))).collect())
    fits = lambda total: int(total) if total < 1 << 63 else None
    rows = []
    for number, centroid in enumerate(found.centroids.tolist()):
        digest = hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        rows.append((number, fits(sums.get(number, 0)), fits(sum(sums.values())), digest))
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def close_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of each document whose fingerprints of four-word shingles differ in at most four bits."""
    return simhash_groups(read_table(spark, "documents", tables_dir), size=4, radius=4)
