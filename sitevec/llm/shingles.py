"""Word shingling and prefix filtering, with shingles ordered from rarest to most frequent.

Shingles are counted across the corpus without being exploded into rows. Distinct texts are
hash-partitioned into blocks. Each block pre-aggregates its shingle counts and shuffles them as
packed arrays to hash buckets, so even a shingle found in every text is sent only once per block.
Each bucket sums the counts and returns a one-byte log frequency per shingle.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType
from xxhash import xxh3_64_intdigest

from sitevec.llm.frames import text_digest
from sitevec.llm.texts import iter_text_chunks, iter_utf8_values
from sitevec.operators.batches import Batches, map_batches
from sitevec.schemas import LONG, make_struct
from sitevec.session import get_shuffle_partitions

# Target text size per block. Each bucket holds the shingles of about the same amount of text.
BLOCK_BYTES = 4 << 20

PREFIX_SCHEMA = make_struct(
    digest=BinaryType(), size=LONG, prefix=ArrayType(LONG), shared=BinaryType()
)

# The 64-bit golden ratio constant, an odd multiplier with good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the text's distinct word shingles as sorted 64-bit hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_size`` words forms a single shingle.
    """
    chunk_hashes = (
        map(xxh3_64_intdigest, chunk.lower().split())
        for chunk in iter_text_chunks(text or b" ")
    )
    tokens = np.concatenate(
        [np.fromiter(word_hashes, np.uint64) for word_hashes in chunk_hashes]
    )
    length = min(shingle_size, len(tokens))
    hashes = tokens[: len(tokens) - length + 1]
    for offset in range(1, length):
        hashes = (hashes ^ hashes >> 29) * _HASH_MULTIPLIER + tokens[offset:][
            : len(hashes)
        ]
    return _value_counts(hashes)[0]


def compute_rare_first_prefixes(
    texts_df: DataFrame, total_bytes: int, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return ``digest, size, prefix, shared`` for each distinct value of ``text``.

    Two sets can reach the similarity threshold only if their first
    ``size - ceil(threshold * size) + 1`` shingles, in a common global order, overlap. Shingles
    unique to one text sort first and cannot match, so ``prefix`` omits them and is empty for most
    texts. When it is non-empty, ``shared`` packs all shingles that may also occur in another text.

    ``total_bytes`` is the total size of the texts, used to choose the number of blocks.
    """
    n_blocks = max(
        get_shuffle_partitions(texts_df.sparkSession),
        math.ceil(total_bytes / BLOCK_BYTES),
    )
    bucket_bits = min(max(1, (n_blocks - 1).bit_length()), 32)
    # Shingles are counted by their leading bits. An occasional collision only inflates a frequency.
    unused_bits = 32 - bucket_bits
    blocks_df = texts_df.groupBy(
        F.pmod(F.xxhash64("text"), F.lit(n_blocks)).alias("block")
    ).agg(F.collect_set("text").alias("texts"))

    def count_shingles(
        block_texts: pa.Array,
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        shingle_sets = [
            shingle_set(text, shingle_size) for text in iter_utf8_values(block_texts)
        ]
        return shingle_sets, *_value_counts(
            np.concatenate([np.empty(0, np.uint64), *shingle_sets]) >> unused_bits
        )

    def emit_partial_counts(batches: Batches) -> Batches:
        for batch in batches:
            for block, block_texts in zip(*batch.columns):
                _, keys, counts = count_shingles(block_texts.values)
                buckets, sizes = _value_counts(keys >> 32)
                yield pa.record_batch(
                    {
                        "sender": pa.repeat(block, len(buckets)),
                        "bucket": buckets.astype(np.int64),
                        "keys": _pack_arrays(keys.astype(np.uint32), sizes),
                        "counts": _pack_arrays(counts.astype(np.uint32), sizes),
                    }
                )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        keys, sizes = unpack_arrays(bucket["keys"], np.uint32)
        key_indices = np.unique(keys, return_inverse=True)[1]
        totals = np.bincount(key_indices, unpack_arrays(bucket["counts"], np.uint32)[0])
        log_freqs = _pack_arrays(np.log2(totals).astype(np.uint8)[key_indices], sizes)
        return bucket.select(["sender", "bucket"]).append_column("levels", log_freqs)

    def build_prefixes(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        shingle_sets, keys, _ = count_shingles(block["texts"][0].values)
        block_log_freqs = unpack_arrays(
            frequencies.sort_by("bucket")["levels"], np.uint8
        )[0]
        prefixes, shared = [], []
        for shingles in shingle_sets:
            log_freqs = block_log_freqs[np.searchsorted(keys, shingles >> unused_bits)]
            prefix_length = len(shingles) - math.ceil(threshold * len(shingles)) + 1
            rarest = np.argsort(log_freqs, kind="stable")[:prefix_length]
            prefixes.append(shingles[rarest[log_freqs[rarest] > 0]].view(np.int64))
            shared.append(
                shingles[log_freqs > 0].tobytes() if len(prefixes[-1]) else None
            )
        columns = [
            block["digests"][0].values,
            list(map(len, shingle_sets)),
            prefixes,
            shared,
        ]
        return pa.table(columns, schema=to_arrow_schema(PREFIX_SCHEMA))

    key_schema = "sender bigint, bucket bigint"
    partial_counts_df = map_batches(
        blocks_df, emit_partial_counts, f"{key_schema}, keys binary, counts binary"
    )
    frequencies_df = partial_counts_df.groupBy("bucket").applyInArrow(
        merge_counts, f"{key_schema}, levels binary"
    )
    grouped_blocks = blocks_df.withColumn(
        "digests", F.transform("texts", text_digest)
    ).groupBy("block")
    return grouped_blocks.cogroup(frequencies_df.groupBy("sender")).applyInArrow(
        build_prefixes, PREFIX_SCHEMA
    )


def _value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(values, return_counts=True)


def _pack_arrays(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack consecutive slices of ``values``, of the given sizes, into one binary value each."""
    offsets = (np.cumulative_sum(sizes, include_initial=True) * values.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def unpack_arrays(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into its concatenated values and the number of values per row."""
    packed = column.to_numpy()
    values = np.frombuffer(b"".join(packed), dtype)
    return values, np.fromiter(map(len, packed), np.int64) // values.itemsize
