"""Store a corpus as a single stream of token ids in patched frame-of-reference (PFOR) files.

Each file holds consecutive documents. All integers are little-endian:

    blocks | block offsets | document ids | document offsets | footer

See ``pfor`` for the block format. The three indexes are arrays of 64-bit integers: each block's
word offset, each document's id, and each document's token offset. Both offset arrays include the
end offset. This allows reading any token range without scanning the whole file.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm.batches import (
    to_list_array,
    from_byte_buffer,
    list_offsets,
    sizes_to_offsets,
    slices_by_size,
    text_slices,
)
from plumbline.llm.documents import text_hash, sanitize_text
from plumbline.llm.file_sets import (
    commit_manifest,
    create_file,
    new_file_name,
    open_file,
    read_manifest,
    count_read_tasks,
)
from plumbline.llm.pfor import BLOCK, WORD, decode_blocks, encode_blocks
from plumbline.llm.tokenizer import TextEncoder
from plumbline.sources.files import get_qualified_uri

MAGIC = b"PFORIDS1"
INDEX_DTYPE = np.dtype("<i8")

# Block count, document count, count of leading documents with a null id, and magic bytes.
FOOTER_FORMAT = "<3q8s"
FOOTER_BYTES = struct.calcsize(FOOTER_FORMAT)

DOCS_PER_FILE = 20_000
MAX_FILES = 200_000
ENCODE_BYTES = 4 << 20
READ_TOKENS = 1 << 20

_Encoded = tuple[pa.Array, np.ndarray, np.ndarray]
"""A batch of encoded documents: document ids, token counts and concatenated token ids."""


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    end_id: int,
    percentile: float = 90,
    docs_per_file: int = DOCS_PER_FILE,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and write the results in ascending ``doc_id`` order.

    A single shuffle range-partitions the texts into about ``docs_per_file`` rows per partition, or
    more if the file count would exceed ``MAX_FILES``. Each partition is tokenized and compressed
    as it streams to its file. Returns the manifest, with one row per file.

    Null or empty text yields only the end id, and long text is not truncated. Every row is
    written, including duplicates. Null ids sort first, and ties are broken by text hash. Empty
    input produces no files. Other columns are ignored.
    """
    if not 0 <= percentile <= 100:
        raise ValueError("The percentile must lie between 0 and 100.")
    spark = docs.sparkSession
    uri = get_qualified_uri(spark, folder)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[_Encoded]:
        for batch in batches:
            for rows in text_slices(batch["text"], ENCODE_BYTES):
                encoded = encoder.encode(batch["text"][rows].cast(pa.string()))
                offsets = list_offsets(encoded)
                token_ids = np.insert(
                    encoded.flatten().to_numpy().view(WORD), offsets[1:], end_id
                )
                yield batch["doc_id"][rows], np.diff(offsets) + 1, token_ids

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            name = new_file_name(".pfor")
            with create_file(f"{uri}/{name}") as stream:
                stats = _write_file(
                    stream, encode_batches(chain([first], batches)), percentile
                )
            yield pa.RecordBatch.from_pylist([{"name": name, **stats}])

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    n_files = max(spark.sparkContext.defaultParallelism, docs.count() // docs_per_file)
    keys = ["doc_id", text_hash()]
    sorted_df = texts.repartitionByRange(
        min(n_files, MAX_FILES), *keys
    ).sortWithinPartitions(*keys)
    file_stats = sorted_df.mapInArrow(
        write_partition, "name string, n_docs long, n_tokens long, size long"
    )
    return commit_manifest(file_stats, folder)


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each stored document.

    ``start`` is the document's token offset in the corpus. Token ids are returned as an array or,
    with ``as_bytes``, packed as little-endian unsigned 32-bit integers.
    """
    uri = get_qualified_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{uri}/{entry['name']}") as stream:
                yield from TokenFile(stream).documents(entry["start"], as_bytes)

    manifest = read_manifest(spark, folder)
    # The unpartitioned window processes only one row per file, not one per document.
    files = manifest.selectExpr(
        "name", "sum(n_tokens) OVER (ORDER BY name) - n_tokens AS start"
    )
    ids_type = "binary" if as_bytes else "array<long>"
    schema = f"doc_id long, start long, n_tokens long, ids {ids_type}"
    return files.repartition(count_read_tasks(manifest)).mapInArrow(
        read_partition, schema
    )


class TokenFile:
    """Random-access reader for an open token file."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        footer_start = stream.size() - FOOTER_BYTES
        footer = (
            stream.read_at(FOOTER_BYTES, footer_start) if footer_start >= 0 else b""
        )
        if not footer.endswith(MAGIC):
            raise ValueError("This is not a complete token file.")
        n_blocks, n_docs, n_null_ids, _ = struct.unpack(FOOTER_FORMAT, footer)
        index_size = INDEX_DTYPE.itemsize * (n_blocks + 2 * n_docs + 2)
        index = np.frombuffer(
            stream.read_at(index_size, footer_start - index_size), INDEX_DTYPE
        )
        self._starts, doc_ids, self.offsets = np.split(
            index, [n_blocks + 1, n_blocks + 1 + n_docs]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in ``[start, stop)``, fetching only the blocks that contain them."""
        starts = self._starts[start // BLOCK : -(-stop // BLOCK) + 1]
        start_byte, end_byte = (
            WORD.itemsize * int(offset) for offset in starts[[0, -1]]
        )
        words = np.frombuffer(
            self._stream.read_at(end_byte - start_byte, start_byte), WORD
        )
        return decode_blocks(words, starts[:-1] - starts[0])[start % BLOCK :][
            : stop - start
        ]

    def documents(self, base_offset: int, as_bytes: bool) -> Iterator[pa.RecordBatch]:
        """Yield all documents in batches. ``base_offset`` is the file's corpus token offset."""
        sizes = np.diff(self.offsets)
        for rows in slices_by_size(sizes, READ_TOKENS):
            offsets = self.offsets[rows.start : rows.stop + 1]
            values = self.read(offsets[0], offsets[-1])
            rel_offsets = offsets - offsets[0]
            if as_bytes:
                ids = from_byte_buffer(
                    values.view(np.uint8), WORD.itemsize * rel_offsets, pa.binary()
                )
            else:
                ids = to_list_array(values.astype(np.int64), rel_offsets)
            columns = [self.doc_ids[rows], base_offset + offsets[:-1], sizes[rows], ids]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def _write_file(
    stream: pa.NativeFile, encoded_batches: Iterable[_Encoded], percentile: float
) -> dict[str, int]:
    block_sizes, doc_ids, doc_sizes = [], [], []

    def write_blocks(values: np.ndarray) -> None:
        words, sizes = encode_blocks(values, percentile)
        stream.write(words.tobytes())
        block_sizes.append(sizes)

    buffer = np.empty(0, WORD)
    for ids, sizes, tokens in encoded_batches:
        # Copy the ids, because a slice would keep the whole batch's texts in memory.
        doc_ids.append(pa.concat_arrays([ids]))
        doc_sizes.append(sizes)
        buffer = np.concatenate((buffer, tokens))
        full_blocks, buffer = np.split(buffer, [len(buffer) // BLOCK * BLOCK])
        write_blocks(full_blocks)
    write_blocks(buffer)

    starts = sizes_to_offsets(np.concatenate(block_sizes))
    offsets = sizes_to_offsets(np.concatenate(doc_sizes))
    ids = pa.concat_arrays(doc_ids)
    index = np.concatenate((starts, ids.fill_null(0).to_numpy(), offsets))
    stream.write(index.astype(INDEX_DTYPE).tobytes())
    stream.write(
        struct.pack(FOOTER_FORMAT, len(starts) - 1, len(ids), ids.null_count, MAGIC)
    )
    return {"n_docs": len(ids), "n_tokens": int(offsets[-1]), "size": stream.tell()}
