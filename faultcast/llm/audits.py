"""Checksums of formatted conversations, for comparing two runs without transferring their text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from faultcast.llm.arrays import rows_to_batches, batches_to_rows
from faultcast.llm.chat import ChatTemplate

_AUDIT_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_conversations`` and compute counts and checksums for each conversation.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the loss mask. Hashing is sequential, so the pieces
    of a conversation are streamed through a single task, which keeps only a few in memory at a time.
    """
    return (
        formatted_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "block", "piece")
        .select("conv_id", "text", "loss_spans.start", "loss_spans.end")
        .mapInArrow(partial(_audit_partition, template=template), _AUDIT_SCHEMA)
    )


def _audit_partition(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    def iter_audit_rows() -> Iterator[tuple]:
        for conv_id, pieces in groupby(batches_to_rows(batches), itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            n_chars = 0
            for _, formatted, starts, ends in pieces:
                parsed_turns = [
                    f"{role}\n{text}\n" for role, text in template.parse(formatted)
                ]
                loss_text = "".join(
                    template.unescape(formatted[start:end])
                    for start, end in zip(starts, ends)
                )
                turns_hash.update("".join(parsed_turns).encode())
                loss_hash.update(loss_text.encode())
                n_turns += len(parsed_turns)
                loss_chars += len(loss_text)
                n_chars += len(formatted)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars

    fields = (field.split() for field in _AUDIT_SCHEMA.split(","))
    return rows_to_batches(
        iter_audit_rows(),
        pa.struct({name: dtype.replace("bigint", "int64") for name, dtype in fields}),
    )
