"""Price-move bars, which close when the relative move from the open exceeds a threshold.

Each bar boundary depends on the previous one. Window functions cannot express this, so tasks scan
their trades sequentially with NumPy. A symbol-day that is too large for one task is split into
chunks. This works because a bar carried into a chunk can only close at one of the chunk's running
highs or lows. Each chunk precomputes its outcome for those few candidates, and a sequential pass
over the outcomes then resolves the entry state of every chunk.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import TOLERANCE, is_valid_price
from tickloom.operators.joins import broadcast_if_small
from tickloom.operators.ordered import WindowFrame, count, scan
from tickloom.schemas import SYMBOL_DAY_KEY, TAPE_ORDER
from tickloom.settings import MAX_TASK_CELLS

_CHUNK_KEY = (*SYMBOL_DAY_KEY, "piece")
_BARS_SCHEMA = (
    "trade_dt date, symbol string, bar_nb bigint, start_tm timestamp_ntz, end_tm timestamp_ntz, "
    "open_pr double, close_pr double, n_trades bigint, complete boolean"
)
_CHUNK_OUTCOMES_SCHEMA = (
    "trade_dt date, symbol string, piece bigint, "
    "extremes array<double>, bars_ended array<bigint>, last_open array<double>"
)
_ENTRY_STATE_SCHEMA = (
    "trade_dt date, symbol string, piece bigint, bars_before bigint, entry_open double"
)

# Sentinel open price used when no bar is in progress.
_NO_BAR = math.nan
_INITIAL_LOOKAHEAD = 256


def build_move_bars(trades: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Split each symbol-day into bars that close once the move from open exceeds ``threshold``."""
    scanner = _MoveBarScanner(threshold + TOLERANCE)
    valid_trades = trades.where(is_valid_price()).select(
        *SYMBOL_DAY_KEY, *TAPE_ORDER, "trade_pr"
    )
    chunk_size = max(
        1, MAX_TASK_CELLS.get(trades.sparkSession) // len(valid_trades.columns)
    )
    numbered = scan(
        valid_trades,
        SYMBOL_DAY_KEY,
        TAPE_ORDER,
        piece=count(),
        last_piece=count(WindowFrame.ALL),
    )
    chunks = numbered.withColumns(
        {
            name: F.floor((F.col(name) - 1) / chunk_size)
            for name in ("piece", "last_piece")
        }
    )
    entry_states = (
        chunks.where(F.col("piece") < F.col("last_piece"))
        .groupBy(*_CHUNK_KEY)
        .applyInArrow(lambda chunk: scanner.outcomes(chunk), _CHUNK_OUTCOMES_SCHEMA)
        .repartition(*SYMBOL_DAY_KEY)
        .sortWithinPartitions(*_CHUNK_KEY)
        .mapInArrow(lambda outcomes: scanner.entries(outcomes), _ENTRY_STATE_SCHEMA)
    )
    return (
        chunks.join(broadcast_if_small(entry_states), list(_CHUNK_KEY), "left")
        .drop("last_piece")
        .groupBy(*_CHUNK_KEY)
        .applyInArrow(
            lambda chunk: scanner.bar_parts(chunk), f"{_BARS_SCHEMA}, piece bigint"
        )
        .groupBy(*SYMBOL_DAY_KEY, "bar_nb")
        .agg(
            F.min("start_tm").alias("start_tm"),
            F.max("end_tm").alias("end_tm"),
            F.min_by("open_pr", "piece").alias("open_pr"),
            F.max_by("close_pr", "piece").alias("close_pr"),
            F.sum("n_trades").alias("n_trades"),
            F.bool_or("complete").alias("complete"),
        )
    )


@dataclass(frozen=True)
class _MoveBarScanner:
    """Executor-side logic for building bars that close on a relative move above ``limit``."""

    limit: float

    def bar_end(self, prices: np.ndarray, start: int, open_pr: float) -> int | None:
        """Return the first index from ``start`` that closes a bar opened at ``open_pr``, if any."""
        lookahead = _INITIAL_LOOKAHEAD
        while start < len(prices):
            exceeds_limit = (
                np.abs(prices[start : start + lookahead] / open_pr - 1) > self.limit
            )
            if exceeds_limit.any():
                return start + int(exceeds_limit.argmax())
            start = start + lookahead
            lookahead = 2 * lookahead
        return None

    def bars(self, trades: pa.Table, bars_before: int, open_pr: float) -> pa.Table:
        """Build bars from consecutive trades, resuming the bar opened at ``open_pr``, if any."""
        trades = _sort_by_tape_order(trades)
        prices = trades["trade_pr"].to_numpy()
        starts, ends, complete = [], [], []
        start = 0
        while start < len(prices):
            end = self.bar_end(
                prices, start, prices[start] if math.isnan(open_pr) else open_pr
            )
            starts.append(start)
            ends.append(len(prices) - 1 if end is None else end)
            complete.append(end is not None)
            start, open_pr = ends[-1] + 1, _NO_BAR
        first_trades = trades.take(starts)
        last_trades = trades.take(ends)
        return pa.table(
            {
                "trade_dt": first_trades["trade_dt"],
                "symbol": first_trades["symbol"],
                "bar_nb": bars_before + 1 + np.arange(len(starts)),
                "start_tm": first_trades["event_tm"],
                "end_tm": last_trades["event_tm"],
                "open_pr": first_trades["trade_pr"],
                "close_pr": last_trades["trade_pr"],
                "n_trades": np.subtract(ends, starts) + 1,
                "complete": complete,
            }
        )

    def bar_parts(self, chunk: pa.Table) -> pa.Table:
        """Build the partial bars for one chunk, using the entry state stored in its rows."""
        [row] = chunk.slice(0, 1).to_pylist()
        partial_bars = self.bars(
            chunk, row["bars_before"] or 0, row["entry_open"] or _NO_BAR
        )
        return partial_bars.append_column("piece", chunk["piece"][: len(partial_bars)])

    def outcomes(self, chunk: pa.Table) -> pa.Table:
        """Compute a chunk's end state for a bar opening at its start or just after each extreme."""
        prices = _sort_by_tape_order(chunk)["trade_pr"].to_numpy()
        is_high = np.diff(np.maximum.accumulate(prices), prepend=0) > 0
        is_low = np.diff(np.minimum.accumulate(prices), prepend=math.inf) < 0
        extremes = np.flatnonzero(is_high | is_low)
        # Prune extremes: any incoming bar has closed once the range exceeds the maximum bar width.
        highs, lows = (
            ufunc.accumulate(prices[extremes]) for ufunc in (np.maximum, np.minimum)
        )
        max_move = self.limit + TOLERANCE
        extremes = extremes[
            : np.count_nonzero(highs * (1 - max_move) <= lows * (1 + max_move)) + 1
        ]

        # Memoize by bar start index: (bars closed from there on, open price of the unfinished bar).
        memo = {len(prices): (0, _NO_BAR)}
        starts = [0, *(extremes + 1).tolist()]
        for start in starts:
            pending_starts = []
            while start not in memo:
                end = self.bar_end(prices, start, prices[start])
                if end is None:
                    memo[start] = (0, prices[start])
                else:
                    pending_starts.append(start)
                    start = end + 1
            bars_ended, last_open = memo[start]
            for extra_bars, prev_start in enumerate(reversed(pending_starts), start=1):
                memo[prev_start] = (bars_ended + extra_bars, last_open)
        return pa.table(
            {
                **{name: chunk[name][:1] for name in _CHUNK_KEY},
                "extremes": [prices[extremes]],
                "bars_ended": [[memo[start][0] for start in starts]],
                "last_open": [[memo[start][1] for start in starts]],
            }
        )

    def entries(self, outcomes: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the next chunk's entry state for each outcome. Input must be in chunk order."""
        n_bars, open_pr = 0, _NO_BAR
        for row in (row for batch in outcomes for row in batch.to_pylist()):
            if row["piece"] == 0:
                n_bars, open_pr = 0, _NO_BAR
            if math.isnan(open_pr):
                n_bars = n_bars + row["bars_ended"][0]
                open_pr = row["last_open"][0]
            elif (
                end := self.bar_end(np.array(row["extremes"]), 0, open_pr)
            ) is not None:
                n_bars = n_bars + 1 + row["bars_ended"][end + 1]
                open_pr = row["last_open"][end + 1]
            state = {
                "piece": row["piece"] + 1,
                "bars_before": n_bars,
                "entry_open": open_pr,
            }
            yield pa.RecordBatch.from_pylist(
                [{name: row[name] for name in SYMBOL_DAY_KEY} | state]
            )


def _sort_by_tape_order(trades: pa.Table) -> pa.Table:
    return trades.sort_by([(name, "ascending") for name in TAPE_ORDER])
