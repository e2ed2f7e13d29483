"""Format conversations as training sequences by applying a chat template at the token level.

Roles and texts are encoded separately, and control tokens are inserted around them:

    <turn> role <text> text </turn>

Control token ids lie outside the vocabulary, so content can never produce one, and no token
crosses a loss mask boundary. Control strings in the content are also escaped, which keeps a
sequence unambiguous when it is printed or re-encoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.sql import named_columns
from plumbline.llm.batches import (
    to_list_array,
    to_struct_array,
    list_offsets,
    sizes_to_offsets,
    concat_ranges,
    slices_by_size,
    segment_sums,
)
from plumbline.llm.documents import sanitize_text
from plumbline.llm.narrow_tables import build_lookup
from plumbline.llm.tokenizer import TextEncoder
from plumbline.operators.frames import with_columns
from plumbline.operators.ranking import number_rows
from plumbline.session import cut_lineage

TURNS_PER_CHUNK = 1024
ASSEMBLE_BYTES = 2 << 20
READ_TOKENS = 1 << 18

TOKENS_SCHEMA = "ids array<int>, loss_mask array<boolean>"
DECODED_SCHEMA = "turns array<struct<role: string, text: string>>, loss_text string, formatted string"


@dataclass(frozen=True)
class ChatTemplate:
    """The three control token strings and the loss mask settings.

    Loss is computed on the text of ``learned_roles``; ``loss_on_close`` adds their closing token.
    """

    controls: tuple[str, str, str] = ("<turn>", "<text>", "</turn>")
    learned_roles: tuple[str, ...] = ("assistant",)
    loss_on_close: bool = False

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string has two or more characters and no backslash."
            )


def escape(texts: Iterable[str], controls: Iterable[str]) -> list[str]:
    """Double each backslash and insert one after the first character of each control string."""
    prefix_patterns = (
        f"{re.escape(control[0])}(?={re.escape(control[1:])})" for control in controls
    )
    pattern = re.compile("|".join([r"\\", *prefix_patterns]))
    return [pattern.sub(r"\g<0>\\", text) for text in texts]


def unescape(text: str) -> str:
    """Remove the backslashes added by ``escape``."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


def format_chats(
    turns: DataFrame,
    encoder: TextEncoder,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Build a token sequence per conversation from ``conv_id``, ``turn``, ``role`` and ``text``.

    ``tokens`` holds the ``ids`` and a ``loss_mask`` of the same length. A conversation with more
    than ``turns_per_part`` turns is split, without truncation, into ``n_parts`` rows that are
    built by separate tasks and numbered from 0 by ``part``. Texts are shuffled once.

    A null role or text is treated as empty, and long texts are not truncated. Turns are ordered
    by number (nulls last), role and text; duplicates are preserved. Rows with a null ``conv_id``
    form one conversation. Empty input yields no rows, and other columns are ignored.
    """
    first_control_id = encoder.first_free_id
    special_strings = [
        text for text in encoder.special_strings if len(text) > 1 and "\\" not in text
    ]

    def encode(contents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        escaped = escape(contents.to_pylist(), [*template.controls, *special_strings])
        encoded = encoder.encode(pa.array(escaped, pa.string()))
        return encoded.flatten().to_numpy(), np.diff(list_offsets(encoded))

    def apply_template(chats: pa.ListArray) -> pa.StructArray:
        roles, texts = chats.flatten().flatten()
        (role_ids, role_sizes), (text_ids, text_sizes) = encode(roles), encode(texts)
        offsets = sizes_to_offsets(role_sizes + text_sizes + len(template.controls))
        turn_starts = offsets[:-1]
        turn_ends = offsets[1:] - 1
        text_starts = turn_ends - text_sizes
        ids = np.empty(offsets[-1], np.int32)
        ids[turn_starts], ids[text_starts - 1], ids[turn_ends] = range(
            first_control_id, first_control_id + 3
        )
        ids[concat_ranges(turn_starts + 1, role_sizes)] = role_ids
        ids[concat_ranges(text_starts, text_sizes)] = text_ids

        has_loss = np.array(
            [role in template.learned_roles for role in roles.to_pylist()]
        )
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        mask_deltas[text_starts[has_loss]] += 1
        mask_deltas[turn_ends[has_loss] + template.loss_on_close] -= 1
        mask = np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0
        chat_offsets = offsets[list_offsets(chats)]
        return to_struct_array(
            ids=to_list_array(ids, chat_offsets),
            loss_mask=to_list_array(mask, chat_offsets),
        )

    def format_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chats in batches:
            sizes = pc.binary_length(chats.flatten().field("text")).to_numpy() + 1
            for rows in slices_by_size(
                segment_sums(sizes, list_offsets(chats)), ASSEMBLE_BYTES
            ):
                yield apply_template(chats[rows])

    rows = turns.select(
        "conv_id",
        F.struct(
            F.col("turn").isNull().alias("unnumbered"),
            "turn",
            F.struct(
                sanitize_text("role").alias("role"), sanitize_text().alias("text")
            ).alias("said"),
        ).alias("turn"),
    )
    chats = (
        _assign_chunks(rows, turns_per_part)
        .groupBy("conv_id", "part", "n_parts")
        .agg(*named_columns(turns="sort_array(collect_list(turn)).said"))
    )
    tokens = F.arrow_udf(format_batches, TOKENS_SCHEMA)("turns")
    return chats.select("conv_id", "part", "n_parts", tokens.alias("tokens"))


def decode_chats(
    sequences: DataFrame, encoder: TextEncoder, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Replace the ``tokens`` column from ``format_chats`` with its decoded content.

    ``turns`` holds the roles and texts, and ``loss_text`` the text included in the loss, both
    unescaped. ``formatted`` is the full sequence as a string. Decoding is lossless with a
    byte-level vocabulary.
    """
    first_control_id = encoder.first_free_id

    def decode_tokens(tokens: pa.StructArray) -> pa.StructArray:
        ids, mask = (np.asarray(field.flatten()) for field in tokens.flatten())
        is_content = ids < first_control_id
        control_positions = np.flatnonzero(~is_content)
        chat_offsets = control_positions.searchsorted(list_offsets(tokens.field("ids")))

        def decode_segments(selected: np.ndarray) -> list[str]:
            return encoder.decode(
                ids[selected],
                sizes_to_offsets(selected)[np.append(control_positions, len(ids))],
            )

        def concat_per_chat(segments: Iterable[str]) -> pa.Array:
            return pc.binary_join(
                to_list_array(pa.array(segments, pa.string()), chat_offsets), ""
            )

        segments = decode_segments(is_content)
        controls = (
            template.controls[index]
            for index in ids[control_positions] - first_control_id
        )
        roles, texts = (
            pa.array(map(unescape, segments[n::3]), pa.string()) for n in (0, 1)
        )
        return to_struct_array(
            turns=to_list_array(
                to_struct_array(role=roles, text=texts), chat_offsets // 3
            ),
            loss_text=concat_per_chat(
                map(unescape, decode_segments(is_content & mask))
            ),
            formatted=concat_per_chat(map(str.__add__, controls, segments)),
        )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tokens in batches:
            for rows in slices_by_size(
                np.diff(list_offsets(tokens.field("ids"))), READ_TOKENS
            ):
                yield decode_tokens(tokens[rows])

    key_cols = ("conv_id", "part", "n_parts")
    content = F.arrow_udf(decode_batches, DECODED_SCHEMA)("tokens")
    return sequences.select(*key_cols, content.alias("content")).select(
        *key_cols, "content.*"
    )


def _assign_chunks(turns: DataFrame, chunk_size: int) -> DataFrame:
    """Add ``part`` and ``n_parts``. Only multi-part conversations are range-sorted and numbered."""
    part_counts = turns.groupBy("conv_id").agg(
        *named_columns(n_parts=f"(count(*) - 1) div {chunk_size} + 1")
    )
    multi_part_lookup = build_lookup(part_counts.filter("n_parts > 1"), "conv_id")
    if not multi_part_lookup.size_in_bytes:
        return with_columns(turns, part="0L", n_parts="1L")
    joined_df = multi_part_lookup.attach(turns, "turn")
    # A unique id avoids skew from duplicate rows; materializing it keeps it stable across retries.
    with_id_df = with_columns(
        joined_df.filter("n_parts > 1"), serial="monotonically_increasing_id()"
    )
    numbered_df = number_rows(
        cut_lineage(with_id_df), ["conv_id", "turn", "serial"], "number"
    )
    offset_lookup = build_lookup(
        numbered_df.groupBy("conv_id").agg(*named_columns(first="min(number)")),
        "conv_id",
    )
    multi_part_df = offset_lookup.attach(numbered_df, "number").selectExpr(
        "conv_id", "turn", f"(number - first) div {chunk_size} AS part", "n_parts"
    )
    single_part_df = with_columns(
        joined_df.filter("n_parts IS NULL"), part="0L", n_parts="1L"
    )
    return single_part_df.unionByName(multi_part_df)
