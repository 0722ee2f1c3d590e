"""Token ids as ORC files that readers can split by stripe and prune by document."""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starskew.llm.encoding import encode_in_order, with_global_start

# A row-group index entry each so many documents; stripes of about so many bytes.
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(16 << 20),
    "compression": "zstd",
}


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> None:
    """Encode every text, add ``end_id`` and write the ids as ORC in doc_id order.

    Each file holds a range of document ids, sorted, and later files hold larger
    ids. The columns are doc_id, ids (an integer array, run-length encoded by
    ORC), n_tokens, and part and before, which place the ids in the whole
    stream. A null or empty text is its end id alone. Repeated ids stay, ordered
    by text; a null id comes first; other columns are ignored.
    """
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encode_in_order(ordered, tokenizer, end_id, as_arrays=True).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written documents: doc_id, ids, n_tokens and start, the ids of all documents before."""
    return with_global_start(spark.read.orc(path))


def read_documents(spark: SparkSession, path: str, doc_ids: Sequence[int]) -> DataFrame:
    """The written rows of a few documents: doc_id, ids and n_tokens.

    The ids reach the ORC reader, which skips stripes and blocks of rows whose
    ranges or Bloom filters rule them out. Unknown ids have no row.
    """
    return spark.read.orc(path).where(F.col("doc_id").isin(list(doc_ids))).select("doc_id", "ids", "n_tokens")


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """The checksum of each id array as little-endian unsigned 32-bit integers."""
    flat = ids.flatten().to_numpy().astype("<u4")
    ends = np.cumsum(ids.value_lengths().to_numpy())
    starts = ends - ids.value_lengths().to_numpy()
    return pa.array([crc32(flat[a:b]) for a, b in zip(starts, ends, strict=True)], pa.int64())
