"""Chat formatting: conversations assembled as bytes, column by column."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starskew.llm.words import text_bytes

HEADER, CLOSE = "### ", "</turn>\n"
# Written into texts so that neither a header nor a closing mark can occur there.
ESCAPES = (("\\", "\\\\"), ("##", "#\\#"), ("</", "<\\/"))

FORMATTED = "conv_id long, n_turns long, formatted string, loss_spans array<struct<start:long,length:long>>"


def escape(texts: pa.Array) -> pa.Array:
    """The texts with every control string broken up by a backslash."""
    for plain, written in ESCAPES:
        texts = pc.replace_substring(texts, plain, written)
    return texts


def unescape(text: str) -> str:
    """The text as it was before ``escape``; a role's line breaks come back too."""
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], text, flags=re.DOTALL)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    turns = []
    for turn in formatted.split(CLOSE)[:-1]:
        role, _, text = turn.removeprefix(HEADER).partition("\n")
        turns.append((unescape(role), unescape(text)))
    return turns


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows again, cut only between conversations."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch["conv_id"]
        last = ids[-1]
        same = ids.is_null() if not last.is_valid else pc.fill_null(pc.equal(ids, last), False)
        begins = batch.num_rows - pc.sum(same).as_py()
        carried = held and held[0]["conv_id"][0] == last or held and not last.is_valid and not held[0]["conv_id"][0].is_valid
        if begins or (held and not carried):
            yield pa.Table.from_batches([*held, batch.slice(0, begins)])
            held = []
        held.append(batch.slice(begins))
    if held:
        yield pa.Table.from_batches(held)


def _assemble(turns: pa.Table, trained_role: str) -> pa.RecordBatch:
    """Copy headers, roles and texts of whole conversations into one buffer."""
    turns = turns.combine_chunks()
    ids = turns["conv_id"].combine_chunks()
    roles = pc.fill_null(turns["role"].combine_chunks(), "")
    parts = [pc.replace_substring(escape(roles), "\n", "\\n"), escape(pc.fill_null(turns["text"].combine_chunks(), ""))]
    (role_data, role_at), (text_data, text_at) = map(text_bytes, parts)
    fixed = [np.frombuffer(mark.encode(), np.uint8) for mark in (HEADER, "\n", CLOSE)]
    source = np.concatenate([*fixed, role_data, text_data])
    mark_at = np.cumsum([0, *map(len, fixed)])

    rows = len(ids)
    begins, lengths = np.empty((rows, 5), np.int64), np.empty((rows, 5), np.int64)
    for column, mark in ((0, 0), (2, 1), (4, 2)):
        begins[:, column], lengths[:, column] = mark_at[mark], len(fixed[mark])
    begins[:, 1], lengths[:, 1] = mark_at[3] + role_at[:-1], np.diff(role_at)
    begins[:, 3], lengths[:, 3] = mark_at[3] + len(role_data) + text_at[:-1], np.diff(text_at)

    ends = np.cumsum(lengths)
    target = np.arange(ends[-1])
    written = source[target + np.repeat(begins.ravel() - (ends - lengths.ravel()), lengths.ravel())]

    number = pc.fill_null(ids, 0).to_numpy(zero_copy_only=False)
    empty = ids.is_null().to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.concatenate([[True], (number[1:] != number[:-1]) | (empty[1:] != empty[:-1])]))
    after = np.append(first[1:], rows)
    turn_ends = ends.reshape(rows, 5)
    bounds = np.append(0, turn_ends[after - 1, 4])
    trained = np.flatnonzero(pc.equal(roles, trained_role).to_numpy(zero_copy_only=False))
    starts = turn_ends[trained, 2] - bounds[np.searchsorted(after, trained, side="right")]
    spans = pa.StructArray.from_arrays([pa.array(starts), pa.array(lengths[trained, 3])], ["start", "length"])
    span_bounds = np.append(0, np.searchsorted(trained, after)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            ids.take(pa.array(first)),
            pa.array(after - first),
            pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(written)).cast(pa.string()),
            pa.ListArray.from_arrays(pa.array(span_bounds), spans),
        ],
        names=["conv_id", "n_turns", "formatted", "loss_spans"],
    )


def format_conversations(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    r"""One marked-up text for each conversation of (conv_id, turn, role, text).

    A turn is written as ``### role``, a line break, the text and ``</turn>``.
    Control strings inside texts are broken up by backslashes, which
    ``read_turns`` takes out again. ``loss_spans`` holds, in bytes of the UTF-8
    result, where the texts of ``trained_role`` lie; a loss mask covers those.

    Turns are ordered by number, null first, and equal numbers by role and text;
    repeated rows are repeated turns. A null role or text is empty. Rows without
    conv_id form one conversation. Other columns are ignored.
    """
    rows = conversations.select(F.col("conv_id").cast("long"), "turn", F.col("role").cast("string"), F.col("text").cast("string"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turns in _whole_conversations(batches):
            if turns.num_rows:
                yield _assemble(turns, trained_role)

    return ordered.mapInArrow(assemble, FORMATTED)
