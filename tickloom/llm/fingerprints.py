"""Column expressions for compact MinHash fingerprints that estimate Jaccard similarity of texts.

Uses one permutation hashing: each shingle is hashed once and assigned to a bin, and each bin keeps
its minimum hash (Li, Owen and Zhang, 2012). An empty bin follows its own probe sequence until it
finds a non-empty bin (optimal densification; Shrivastava, 2017). Only the lowest bits of each bin
are stored, and the estimate corrects for the resulting random collisions (b-bit MinHash; Li and
König, 2010).
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName
from tickloom.llm.corpus import let, null_to_empty

_WORD_BITS = 32
_WORD_DIGITS = _WORD_BITS // 4
_DIRECT_PROBES = 12


@dataclass(frozen=True)
class MinHash:
    """MinHash with ``n_bins`` bins of ``bits`` bits each, over shingles of ``width`` words."""

    n_bins: int = 256
    bits: int = 4
    width: int = 5

    def __post_init__(self):
        if self.n_bins < _WORD_BITS or self.n_bins.bit_count() != 1:
            raise ValueError(
                f"n_bins must be a power of two, and {_WORD_BITS} at least"
            )
        if self.bits not in (1, 2, 4, 8, 16):
            raise ValueError("bits must be 1, 2, 4, 8 or 16")

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return the fingerprint of the full text as a non-null hex string.

        The text is lowercased and split on whitespace. A text with fewer than ``width`` words forms
        a single shingle, so null, empty and blank texts all get the same fingerprint.
        """
        words = F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(r"\S+"), 0)
        word_hashes = F.transform(words, lambda word: F.xxhash64(word))
        steps = (self._sorted_shingles, self._minima, self._densify, self._pack)
        return reduce(let, steps, word_hashes)

    def likeness(self, fingerprint: ColumnOrName, other: ColumnOrName) -> Column:
        """Estimate the Jaccard similarity in [0, 1]; return null if either fingerprint is null."""
        low_bit_mask = sum(1 << shift for shift in range(0, _WORD_BITS, self.bits))

        def parse_hex_words(hex_string: ColumnOrName) -> Column:
            chunks = F.regexp_extract_all(hex_string, F.lit("." * _WORD_DIGITS), 0)
            return F.transform(chunks, lambda chunk: F.conv(chunk, 16, 10).cast("long"))

        def count_mismatched_bins(xor_word: Column) -> Column:
            shifted = (F.shiftright(xor_word, shift) for shift in range(self.bits))
            mismatch_bits = reduce(lambda acc, x: acc.bitwiseOR(x), shifted)
            return F.bit_count(mismatch_bits.bitwiseAND(low_bit_mask))

        xor_words = F.zip_with(
            parse_hex_words(fingerprint),
            parse_hex_words(other),
            lambda a, b: a.bitwiseXOR(b),
        )
        n_mismatches = F.aggregate(
            F.transform(xor_words, count_mismatched_bins), F.lit(0), operator.add
        )
        estimate = 1 - n_mismatches / (self.n_bins * (1 - 0.5**self.bits))
        return let(estimate, lambda value: F.when(value < 0, 0.0).otherwise(value))

    @property
    def _bits_within_bin(self) -> int:
        return 65 - self.n_bins.bit_length()

    def _sorted_shingles(self, word_hashes: Column) -> Column:
        """Return the sorted shingle hashes, including each bin's upper bound as a sentinel."""
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(word_hashes) - (self.width - 1), F.lit(1))
        )
        shingles = F.transform(
            starts, lambda start: F.xxhash64(F.slice(word_hashes, start, self.width))
        )
        bin_size = 1 << self._bits_within_bin
        sentinels = ", ".join(
            f"{bin_max}L"
            for bin_max in range(-(1 << 63) + bin_size - 1, 1 << 63, bin_size)
        )
        return F.sort_array(F.concat(shingles, F.expr(f"array({sentinels})")))

    def _minima(self, sorted_hashes: Column) -> Column:
        """Return the minimum hash of each bin, or null if the bin holds only its sentinel."""
        shift = self._bits_within_bin
        offset_mask = (1 << shift) - 1

        def is_first_in_bin(value: Column, idx: Column) -> Column:
            prev_bin = F.shiftright(F.get(sorted_hashes, idx - 1), shift)
            return ~F.shiftright(value, shift).eqNullSafe(prev_bin)

        minima = F.filter(sorted_hashes, is_first_in_bin)
        return F.transform(
            minima,
            lambda value: F.when(value.bitwiseAND(offset_mask) != offset_mask, value),
        )

    def _densify(self, minima: Column) -> Column:
        """Fill each empty bin by probing, falling back to its top-ranked non-empty bin."""

        def fill_bin(non_empty_bins: Column, value: Column, idx: Column) -> Column:
            probes = (
                F.get(minima, F.hash(idx, F.lit(attempt)).bitwiseAND(self.n_bins - 1))
                for attempt in range(_DIRECT_PROBES)
            )
            ranked_bins = F.transform(
                non_empty_bins,
                lambda other: F.xxhash64(idx, other).bitwiseAND(-self.n_bins) + other,
            )
            fallback_bin = (
                F.array_min(ranked_bins).bitwiseAND(self.n_bins - 1).cast("int")
            )
            return F.coalesce(value, *probes, F.get(minima, fallback_bin))

        bin_indices = F.transform(
            minima, lambda value, idx: F.when(value.isNotNull(), idx)
        )
        return let(
            F.array_compact(bin_indices),
            lambda non_empty_bins: F.transform(
                minima, lambda value, idx: fill_bin(non_empty_bins, value, idx)
            ),
        )

    def _pack(self, bins: Column) -> Column:
        """Pack ``bits`` bits per bin into a hex string.

        Each value is first rehashed with its bin index; otherwise, values copied during
        densification would all collide together.
        """
        bins_per_word = _WORD_BITS // self.bits

        def append_bin(word: Column, idx: Column) -> Column:
            low_bits = F.xxhash64(F.get(bins, idx), idx).bitwiseAND(
                (1 << self.bits) - 1
            )
            return F.shiftleft(word, self.bits) + low_bits

        def encode_hex_word(word_idx: Column) -> Column:
            bin_indices = F.sequence(
                word_idx * bins_per_word, word_idx * bins_per_word + (bins_per_word - 1)
            )
            word = F.aggregate(bin_indices, F.lit(0).cast("long"), append_bin)
            return F.lpad(F.hex(word), _WORD_DIGITS, "0")

        word_indices = F.sequence(F.lit(0), F.lit(self.n_bins // bins_per_word - 1))
        return F.lower(F.array_join(F.transform(word_indices, encode_hex_word), ""))
