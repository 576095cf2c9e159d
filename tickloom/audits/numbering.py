"""Audits of record sequence numbers, which are assigned per symbol, exchange and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.ordered import next_value, scan
from tickloom.runtime.scratch import checkpoint
from tickloom.schemas import VENUE_DAY_KEY

_WORD_BITS = 64


def find_missing_sequence_numbers(records: DataFrame) -> DataFrame:
    """Find the ranges of missing numbers in each sequence. Trades and quotes share a sequence."""
    range_end = F.col("last_nb")
    next_start = F.col("next_nb")
    ranges = checkpoint(get_sequence_ranges(records))
    return (
        scan(ranges, VENUE_DAY_KEY, ["first_nb"], next_nb=next_value("first_nb"))
        .where(next_start - 1 > range_end)
        .select(
            *VENUE_DAY_KEY,
            (range_end + 1).alias("first_missing"),
            (next_start - 1).alias("last_missing"),
            (next_start - 1 - range_end).alias("n_missing"),
        )
    )


def get_sequence_ranges(records: DataFrame) -> DataFrame:
    """Return received sequence numbers as ranges ``[first_nb, last_nb]``, which may be adjacent.

    Each block of 64 numbers is packed into a bitmap before the shuffle, so far fewer rows are
    shuffled than there are records, and a heavily reused number causes no skew.
    """
    bit_index = F.pmod("event_seq_nb", F.lit(_WORD_BITS)).cast("int")
    bits = F.col("bits")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmaps = records.groupBy(
        *VENUE_DAY_KEY, (F.col("event_seq_nb") - bit_index).alias("base")
    ).agg(F.bit_or(bit_mask).alias("bits"))

    def get_range_bounds(shifted_bits: Column) -> Column:
        boundary_bits = bits.bitwiseAND(F.bitwise_not(shifted_bits))
        offsets = F.sequence(F.lit(0), F.lit(_WORD_BITS - 1))
        boundary_offsets = F.filter(
            offsets, lambda offset: F.getbit(boundary_bits, offset) == 1
        )
        return F.transform(boundary_offsets, lambda offset: F.col("base") + offset)

    ranges = F.arrays_zip(
        get_range_bounds(F.shiftleft(bits, 1)),
        get_range_bounds(F.shiftrightunsigned(bits, 1)),
    )
    return bitmaps.select(*VENUE_DAY_KEY, F.inline(ranges).alias("first_nb", "last_nb"))


def find_reused_sequence_numbers(records: DataFrame) -> DataFrame:
    """Find sequences that reused a number at different event times, as happens after a reset.

    A retransmission request for such a number is ambiguous. ``reused_from`` is the earliest of the
    reused numbers' last event times, which indicates when a single reset occurred.
    """
    usage_times = records.groupBy(*VENUE_DAY_KEY, "event_seq_nb").agg(
        F.min("event_tm").alias("first_tm"), F.max("event_tm").alias("last_tm")
    )
    return (
        usage_times.where(F.col("first_tm") < F.col("last_tm"))
        .groupBy(*VENUE_DAY_KEY)
        .agg(
            F.count("*").alias("n_reused"),
            F.min("event_seq_nb").alias("first_reused"),
            F.max("event_seq_nb").alias("last_reused"),
            F.min("last_tm").alias("reused_from"),
        )
    )
