"""Enrich a quote stream with the last price and moving average from an independent trade stream.

A quote can be emitted only once the trade watermark has passed it. Stream-stream joins do not
support as-of matching, and per-symbol state would skew a busy symbol onto one task. Instead, each
micro-batch runs the batch operators on its new rows plus a small amount of state: pending quotes,
trades still needed for moving averages and, for only the dates involved, one carry-forward row per
symbol that summarizes older trades.
"""

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import duration_to_micros, to_micros
from tickloom.operators.joins import union_by_name
from tickloom.operators.ordered import latest
from tickloom.plans.enrichment import (
    MOVING_AVERAGE_SPAN,
    with_last_trade,
    with_moving_average,
)
from tickloom.runtime.files import HadoopFileSystem
from tickloom.runtime.scratch import cached, staged
from tickloom.schemas import (
    IDENTITY_COLUMNS,
    QUOTE,
    QUOTE_VALUE_COLUMNS,
    SYMBOL_DAY_KEY,
    TAPE_ORDER,
    TRADE,
    VALUE_COLUMNS,
    build_schema,
)
from tickloom.sources.store import create_empty_df
from tickloom.streaming.heartbeats import Heartbeats
from tickloom.streaming.job import StreamJob
from tickloom.streaming.sinks import BatchLog

_HEARTBEAT = "heartbeat"
_BUFFER_SCHEMA = build_schema("rec_type", *IDENTITY_COLUMNS, *VALUE_COLUMNS)
_CARRY_FORWARD_SCHEMA = build_schema(
    *SYMBOL_DAY_KEY, "event_tm", "trade_pr", "mov_avg_pr"
)
_OUTPUT_SCHEMA = build_schema(
    *IDENTITY_COLUMNS, *QUOTE_VALUE_COLUMNS, "last_trade_pr", "last_mov_avg_pr"
)
_MIN_TIMESTAMP_MICROS = -(2**62)


def create_enrichment_job(
    trades: DataFrame, quotes: DataFrame, heartbeats: Heartbeats, folder: str
) -> StreamJob:
    """Write enriched quotes by trade date. Each stream's batches must be in ``event_tm`` order."""
    enricher = _QuoteEnricher(trades.sparkSession, folder)
    events = heartbeats.stream().withColumn("rec_type", F.lit(_HEARTBEAT))
    for rec_type, stream in ((TRADE, trades), (QUOTE, quotes)):
        tagged = stream.withColumn("rec_type", F.lit(rec_type))
        events = events.unionByName(tagged, allowMissingColumns=True)
    writer = events.writeStream.foreachBatch(enricher.process)
    return StreamJob(enricher.spark, folder, writer, enricher.output.read)


@dataclass(frozen=True)
class _WatermarkState:
    """Per-stream watermarks, in microseconds, before which all records have arrived.

    ``turns`` maps each date to the slot (0 or 1) that holds its current carry-forward rows.
    """

    trades: int = _MIN_TIMESTAMP_MICROS
    quotes: int = _MIN_TIMESTAMP_MICROS
    turns: dict[str, int] = field(default_factory=dict)

    @property
    def settled(self) -> int:
        """The global watermark: every quote before this time has been written."""
        return min(self.trades, self.quotes)


def _build_carry_forward_rows(trades_with_avg: DataFrame) -> DataFrame:
    """Return the latest price and moving average per symbol and day, for enriching later quotes."""
    return trades_with_avg.groupBy(*SYMBOL_DAY_KEY).agg(
        F.max("event_tm").alias("event_tm"),
        latest("trade_pr").of_slice(TAPE_ORDER).alias("trade_pr"),
        latest("mov_avg_pr").of_slice(TAPE_ORDER).alias("mov_avg_pr"),
    )


class _QuoteEnricher:
    """Enriches micro-batches. State is double-buffered so a retry can reread the previous state."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.output = BatchLog(spark, f"{folder}/table", _OUTPUT_SCHEMA)
        self._folder = folder
        self._carries = f"{folder}/carries"
        self._files = HadoopFileSystem(spark, folder)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows, prev_state = self._with_held_rows(batch, batch_id)
        # Filters are not pushed down to a batch's files, so cache to avoid rereading both streams.
        with cached(rows):
            self._enrich(rows, prev_state, self._advance(prev_state, rows), batch_id)

    def _enrich(
        self,
        rows: DataFrame,
        prev_state: _WatermarkState,
        state: _WatermarkState,
        batch_id: int,
    ) -> None:
        rec_type = F.col("rec_type")
        event_us = to_micros("event_tm")

        trades = rows.where(
            (rec_type == TRADE) & (event_us < state.trades) & (event_us <= state.quotes)
        )
        # Older trades are buffered only as moving average input; carry-forward rows cover them.
        trades_with_avg = with_moving_average(trades).where(
            event_us >= prev_state.settled
        )
        ready_quotes = rows.where((rec_type == QUOTE) & (event_us < state.trades))
        rows_to_buffer = rows.where(
            (
                (rec_type == TRADE)
                & (event_us >= state.settled - duration_to_micros(MOVING_AVERAGE_SPAN))
            )
            | ((rec_type == QUOTE) & (event_us >= state.trades))
        )
        updated_slots = dict(state.turns.items() - prev_state.turns.items())
        prev_carry_forward = self._read_carries(
            dict(prev_state.turns.items() - state.turns.items())
        )
        with staged(
            union_by_name([trades_with_avg, prev_carry_forward])
        ) as trade_lookup:
            self.output.write(with_last_trade(ready_quotes, trade_lookup), batch_id)
            self._write_carries(
                _build_carry_forward_rows(trade_lookup.where(event_us < state.settled)),
                updated_slots,
            )
            self._hold(rows_to_buffer, state, batch_id)

    def _advance(self, prev_state: _WatermarkState, rows: DataFrame) -> _WatermarkState:
        def compute_watermark(rec_type: str, prev_watermark: int) -> Column:
            event_time = F.when(
                F.col("rec_type").isin(rec_type, _HEARTBEAT), F.col("event_tm")
            )
            return F.greatest(to_micros(F.max(event_time)), F.lit(prev_watermark))

        dates = F.collect_set("trade_dt").cast("array<string>")
        stats = rows.agg(
            compute_watermark(TRADE, prev_state.trades),
            compute_watermark(QUOTE, prev_state.quotes),
            dates,
        )
        *watermarks, days = stats.first()
        return _WatermarkState(
            *watermarks,
            prev_state.turns | {day: 1 - prev_state.turns.get(day, 1) for day in days},
        )

    def _read_carries(self, slots: dict[str, int]) -> DataFrame:
        paths = (
            f"{self._carries}/trade_dt={day}/turn={slot}" for day, slot in slots.items()
        )
        if not (existing_paths := list(filter(self._files.exists, paths))):
            return create_empty_df(self.spark, _CARRY_FORWARD_SCHEMA)
        reader = self.spark.read.schema(_CARRY_FORWARD_SCHEMA).option(
            "basePath", self._carries
        )
        return reader.parquet(*existing_paths).select(*_CARRY_FORWARD_SCHEMA.names)

    def _write_carries(self, carry_forward: DataFrame, slots: dict[str, int]) -> None:
        uses_second_slot = (
            F.col("trade_dt").cast("string").isin([day for day in slots if slots[day]])
        )
        writer = carry_forward.withColumn(
            "turn", uses_second_slot.cast("int")
        ).write.mode("overwrite")
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            "trade_dt", "turn"
        )
        writer.parquet(self._carries)

    def _with_held_rows(
        self, batch: DataFrame, batch_id: int
    ) -> tuple[DataFrame, _WatermarkState]:
        rows = batch.to(_BUFFER_SCHEMA)
        if batch_id == 0:
            return rows, _WatermarkState()
        path = self._held_path(batch_id - 1)
        state = _WatermarkState(
            **json.loads(self._files.read_text(f"{path}/_progress.json"))
        )
        return (
            rows.unionByName(self.spark.read.schema(_BUFFER_SCHEMA).parquet(path)),
            state,
        )

    def _hold(self, rows: DataFrame, state: _WatermarkState, batch_id: int) -> None:
        path = self._held_path(batch_id)
        rows.write.mode("overwrite").parquet(path)
        self._files.write_text(f"{path}/_progress.json", json.dumps(asdict(state)))

    def _held_path(self, batch_id: int) -> str:
        return f"{self._folder}/held/{batch_id % 2}"
