"""Checksums of formatted conversations, used to verify that formatting preserves their content."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema


def digest_chats(chats: DataFrame) -> DataFrame:
    """Compute size metrics and two SHA-256 digests for each conversation from ``decode_chats``.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline, and
    ``loss_sha256`` covers the text included in the loss. Partial digests cannot be combined, so
    a multi-part conversation is streamed through one task in order, without buffering all parts.
    """
    parts = chats.selectExpr(
        "conv_id",
        "part",
        "n_parts",
        "bigint(size(turns)) AS n_turns",
        r"array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), '') AS transcript",
        "loss_text",
        "bigint(length(formatted)) AS formatted_chars",
    )
    single_part_digests = parts.filter("n_parts = 1").selectExpr(
        "conv_id",
        "n_turns",
        "sha2(transcript, 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "formatted_chars",
    )
    schema = to_arrow_schema(single_part_digests.schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for part in conv_parts:
                turns_hash.update(part["transcript"].encode())
                loss_hash.update(part["loss_text"].encode())
                n_turns += part["n_turns"]
                loss_chars += len(part["loss_text"])
                formatted_chars += part["formatted_chars"]
            row = (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
            )
            yield pa.record_batch([[value] for value in row], schema=schema)

    multi_part_df = parts.filter("n_parts > 1")
    if multi_part_df.select("part").isEmpty():
        return single_part_digests
    sorted_df = multi_part_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return single_part_digests.unionByName(
        sorted_df.mapInArrow(digest_partition, single_part_digests.schema)
    )
