"""Partition-based signatures of shingle sets (Deng, Li, Wen and Feng, 2015), and a prefilter.

Sets whose sizes have the same bit length form a band, and each band hash-partitions the shingle
universe into its own number of segments. A set has a primary assignment (``at_home``) to its own
band, and a secondary assignment (``as_guest``) to the next if it could have a match there. Two
similar sets differ in few shingles, so by the pigeonhole principle their subsets are equal, or one
deletion apart, in most segments of the larger set's primary band.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    MAX_CHUNK_ROWS,
    chunk_texts,
    hash_strings,
    mix64,
    lengths_to_offsets,
    offsets_to_run_ids,
    split_words,
    run_start_mask,
)
from tickloom.llm.corpus import text_key
from tickloom.runtime.scratch import staged

_TEXT_BYTES_PER_BUCKET = 16 << 20

# A source ID is twice the row index in the chunk, plus one for a secondary assignment. This
# sentinel marks a signature with several sources in the chunk.
_MULTIPLE_SOURCES = 2 * MAX_CHUNK_ROWS

_PREFILTER_SCHEMA = (
    "chunk long, parcel struct<bucket: long, signatures: binary, visits: binary>, "
    "document struct<doc_id: long, text_key: binary, n_shingles: long, row: long, "
    "lacks_at_home: long, lacks_as_guest: long>"
)


class BandAssignments(NamedTuple):
    """Sets assigned to bands and split into segments: primary assignments first, then secondary."""

    row: np.ndarray
    size: np.ndarray
    band: np.ndarray
    at_home: np.ndarray
    # One element for each segment of each assignment.
    segment_visit: np.ndarray
    segment_size: np.ndarray
    segment_signature: np.ndarray
    # One element for each shingle of each assignment.
    shingle_segment: np.ndarray
    shingle: np.ndarray


@dataclass(frozen=True)
class ShingleSimilarity:
    """A Jaccard similarity threshold, in ``percent``, on sets of ``width``-word shingles."""

    percent: int = 75
    width: int = 5

    def __post_init__(self):
        if not 50 <= self.percent <= 100 or self.width < 1:
            raise ValueError(
                "percent must lie between 50 and 100, and width must be positive"
            )

    def max_distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference of two similar sets."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * 100 // self.percent

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes, concatenated, and the set sizes."""
        words = split_words(pc.ascii_lower(texts))
        n_words = np.diff(words.offsets)
        row = offsets_to_run_ids(words.offsets)
        # Each text is zero-padded, so the first shingle of a short text is just its words.
        position = np.arange(len(row)) + row * self.width
        padded = np.zeros(len(row) + (len(texts) + 1) * self.width, np.uint64)
        padded[position] = hash_strings(words.distinct)[words.codes]
        sums = np.zeros(len(padded) - self.width, np.uint64)
        for lag, factor in enumerate(
            mix64(np.arange(1, self.width + 1, dtype=np.uint64)) | 1
        ):
            sums += padded[lag : lag + len(sums)] * factor

        n_starts = np.maximum(n_words - self.width + 1, np.minimum(n_words, 1))
        is_start = np.arange(len(row)) < (words.offsets[:-1] + n_starts)[row]
        shingles = mix64(sums[position[is_start]])
        row = row[is_start]
        for start, stop in pairwise(lengths_to_offsets(n_starts).tolist()):
            shingles[start:stop].sort()
        is_first = run_start_mask(shingles) | run_start_mask(row)
        return shingles[is_first], np.bincount(row[is_first], minlength=len(texts))

    def visits(
        self, texts: pa.Array, allow_secondary: np.ndarray | bool = True
    ) -> BandAssignments:
        """Assign each text's shingle set to its bands and compute the segment signatures.

        A subset's signature is the sum of its hashes, so deleting a shingle is a subtraction.
        """
        shingles, sizes = self.hashed_sets(texts)
        bands = np.frexp(sizes)[1].astype(np.int64)
        has_secondary = allow_secondary & (self.largest_partner(sizes) >= 1 << bands)
        row = np.concatenate([np.arange(len(sizes)), np.flatnonzero(has_secondary)])
        is_primary = np.arange(len(row)) < len(sizes)
        size, band = sizes[row], bands[row] + ~is_primary
        shingles = np.concatenate([shingles, shingles[np.repeat(has_secondary, sizes)]])

        # Use more segments than the maximum distance, so that frequent subsets can be skipped.
        n_segments = self.max_distance(1 << band, 1 << band) * 7 // 5 + 32
        segment_offsets = lengths_to_offsets(n_segments)
        segment = (shingles >> 33).view(np.int64) * np.repeat(n_segments, size) >> 31
        segment += np.repeat(segment_offsets[:-1], size)
        signature = np.repeat(band_signature(band), n_segments)
        np.add.at(signature, segment, shingles)
        segment_size = np.bincount(segment, minlength=len(signature))
        segment_assignment = offsets_to_run_ids(segment_offsets)
        return BandAssignments(
            row,
            size,
            band,
            is_primary,
            segment_assignment,
            segment_size,
            signature,
            segment,
            shingles,
        )


def band_signature(band: np.ndarray) -> np.ndarray:
    return mix64(band.astype(np.uint64))


def prefilter_documents(
    docs: DataFrame, likeness: ShingleSimilarity, save: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``doc_id, text_key, n_shingles``, a unique ``node`` and two flags per document.

    A set with more unshared subsets than its maximum distance has a zero-cost allocation, and so no
    match in that band. Only the other sets are flagged as candidates, in ``suspect_at_home`` or
    ``suspect_as_guest``. As this pass covers the whole corpus, each signature is shuffled as six
    bytes, in one block (``parcel``) per text chunk and bucket. Truncating signatures can only cause
    false positives.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    pack = partial(_pack, likeness, n_bytes // _TEXT_BYTES_PER_BUCKET + 1)
    keyed = docs.select(
        F.col("doc_id").cast("long"), text_key("text").alias("text_key"), "text"
    )
    with staged(keyed.mapInArrow(pack, _PREFILTER_SCHEMA)) as packed:
        signature_blocks = packed.where(F.col("parcel").isNotNull()).select(
            "chunk", "parcel.*"
        )
        shared_counts = (
            signature_blocks.groupBy("bucket")
            .applyInArrow(_find_shared_signatures, "chunk long, visits binary")
            .groupBy("chunk")
            .applyInArrow(
                _count_shared_signatures,
                "chunk long, row long, at_home long, as_guest long",
            )
        )
        doc_stats = packed.select("chunk", "document.*").where(F.col("row").isNotNull())
        is_primary_candidate = (F.zeroifnull("at_home") >= F.col("lacks_at_home")) & (
            F.col("n_shingles") > 0
        )
        return save(
            doc_stats.join(shared_counts, ["chunk", "row"], "left").select(
                "doc_id",
                "text_key",
                "n_shingles",
                (F.shiftleft("chunk", 16) + F.col("row")).alias("node"),
                is_primary_candidate.alias("suspect_at_home"),
                (F.zeroifnull("as_guest") >= F.col("lacks_as_guest")).alias(
                    "suspect_as_guest"
                ),
            )
        )


def _pack(
    likeness: ShingleSimilarity, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's signature blocks and document statistics.

    The statistics include how many more shared subsets each text needs to become a candidate.
    """
    chunk_ids = count(TaskContext.get().partitionId() << 20)
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            rows, chunk_id = batch[chunk], next(chunk_ids)
            assignments = likeness.visits(rows["text"])
            non_empty = np.flatnonzero(assignments.segment_size)
            non_empty = non_empty[np.argsort(assignments.segment_signature[non_empty])]
            signature = assignments.segment_signature[non_empty]
            assignment_idx = assignments.segment_visit[non_empty]
            is_first = run_start_mask(signature)
            is_unique = is_first & np.roll(is_first, -1)

            max_match_size = np.minimum(
                likeness.largest_partner(assignments.size), (1 << assignments.band) - 1
            )
            n_unique = np.bincount(
                assignment_idx[is_unique], minlength=len(assignments.row)
            )
            assignment_source_ids = 2 * assignments.row + ~assignments.at_home
            n_shared_needed = np.full(2 * len(rows), np.iinfo(np.int64).max)
            n_shared_needed[assignment_source_ids] = n_unique - likeness.max_distance(
                assignments.size, max_match_size
            )
            doc_stats = pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "text_key": rows["text_key"],
                    "n_shingles": assignments.size[assignments.at_home],
                    "row": assignments.row[assignments.at_home],
                    "lacks_at_home": n_shared_needed[0::2],
                    "lacks_as_guest": n_shared_needed[1::2],
                }
            ).to_struct_array()
            source_ids = np.where(
                is_unique, assignment_source_ids[assignment_idx], _MULTIPLE_SOURCES
            )
            signature_blocks = _bucket_signatures(
                signature[is_first], source_ids[is_first], n_buckets
            )
            null_blocks = pa.nulls(len(doc_stats), signature_blocks.type)
            null_doc_stats = pa.nulls(len(signature_blocks), doc_stats.type)
            yield pa.record_batch(
                {
                    "chunk": np.full(len(signature_blocks) + len(doc_stats), chunk_id),
                    "parcel": pa.concat_arrays([signature_blocks, null_blocks]),
                    "document": pa.concat_arrays([null_doc_stats, doc_stats]),
                }
            )


def _bucket_signatures(
    signatures: np.ndarray, source_ids: np.ndarray, n_buckets: int
) -> pa.StructArray:
    """Bucket sorted signatures by their high bits, and keep only the low 32 bits."""
    bucket = (signatures >> 33).view(np.int64) * n_buckets >> 31
    starts = np.flatnonzero(run_start_mask(bucket))
    return pa.record_batch(
        {
            "bucket": bucket[starts],
            "signatures": _split_to_binary(starts, signatures.astype("<u4")),
            "visits": _split_to_binary(starts, source_ids.astype("<u2")),
        }
    ).to_struct_array()


def _split_to_binary(starts: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.array(
        [part.tobytes() for part in np.split(values, starts)[1:]], pa.binary()
    )


def _concat_from_binary(parts: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(parts.to_pylist()), dtype)


def _find_shared_signatures(parcels: pa.Table) -> pa.Table:
    """Return the source IDs of the shared signatures in each block of one bucket.

    Signatures shared only between secondary assignments are ignored.
    """
    signature = _concat_from_binary(parcels["signatures"], "<u4")
    source_ids = _concat_from_binary(parcels["visits"], "<u2")
    order = np.argsort(signature)
    is_first = run_start_mask(signature[order])
    is_duplicate = ~(is_first & np.roll(is_first, -1))
    order = order[is_duplicate]
    run_ids = np.cumsum(is_first[is_duplicate])
    has_primary = np.bincount(run_ids, source_ids[order] % 2 == 0) > 0
    shared_idx = np.sort(order[has_primary[run_ids]])
    shared_idx = shared_idx[source_ids[shared_idx] != _MULTIPLE_SOURCES]
    block_ends = np.cumsum(pc.binary_length(parcels["visits"]).to_numpy() // 2)
    block_idx = np.searchsorted(block_ends, shared_idx, side="right")
    starts = np.flatnonzero(run_start_mask(block_idx))
    chunk_ids = parcels["chunk"].take(block_idx[starts])
    return pa.table(
        {"chunk": chunk_ids, "visits": _split_to_binary(starts, source_ids[shared_idx])}
    )


def _count_shared_signatures(answers: pa.Table) -> pa.Table:
    """For each text in one chunk, count its signatures that also occur elsewhere."""
    source_ids = _concat_from_binary(answers["visits"], "<u2")
    counts = np.bincount(source_ids, minlength=(int(source_ids.max()) | 1) + 1).reshape(
        -1, 2
    )
    row = np.flatnonzero(counts.any(axis=1))
    n_primary, n_secondary = counts[row].T
    chunk_ids = np.full(len(row), answers["chunk"][0].as_py())
    return pa.table(
        {"chunk": chunk_ids, "row": row, "at_home": n_primary, "as_guest": n_secondary}
    )
