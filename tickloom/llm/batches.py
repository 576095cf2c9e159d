"""Array helpers for processing Arrow batches of text on executors."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MAX_CHUNK_ROWS = 1 << 14


class Words(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def chunk_texts(texts: pa.Array, max_bytes: int = 2 << 20) -> Iterator[slice]:
    """Slice a batch into chunks of whole texts, small enough to split into words in memory."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices totalling at most ``max_size``. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + MAX_CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text produces no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    return _drop_empty_words(
        encoded.dictionary, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
    )


def split_terms(texts: pa.Array) -> Words:
    """Extract lowercase runs of letters, marks and digits, splitting each distinct word once."""
    words = split_words(texts)
    term_lists = pc.split_pattern_regex(pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+")
    encoded = term_lists.flatten().dictionary_encode()
    term_codes = pa.ListArray.from_arrays(term_lists.offsets, encoded.indices).take(
        words.codes
    )
    offsets = term_codes.offsets.to_numpy()[words.offsets]
    return _drop_empty_words(
        encoded.dictionary, term_codes.flatten().to_numpy(), offsets
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element in the flattened array described by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    mask[1:] = sorted_values[1:] != sorted_values[:-1]
    return mask


def _drop_empty_words(
    distinct: pa.Array, codes: np.ndarray, offsets: np.ndarray
) -> Words:
    empty_indices = np.flatnonzero(codes == pc.index(distinct, "").as_py())
    return Words(
        distinct,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )
