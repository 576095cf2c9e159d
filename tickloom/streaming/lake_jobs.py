"""Streaming jobs that write to or consume the event lake.

Their results do not depend on row order or batching. None uses a watermark, because a correction
may arrive days after the original record and must still be applied.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.clock_bars import build_price_bars
from tickloom.functions.clock import FIVE_MINUTES, HOUR, interval_start, micros_between
from tickloom.functions.columns import any_null
from tickloom.operators.calendar import trade_dates
from tickloom.operators.joins import broadcast_if_small, union_by_name
from tickloom.operators.versions import (
    is_trade_or_quote,
    get_latest_versions,
    select_loadable_versions,
)
from tickloom.plans.merge import merge_events
from tickloom.schemas import (
    IDENTITY_COLUMNS,
    QUOTE,
    QUOTE_VALUE_COLUMNS,
    RECORD_SCHEMA,
    SYMBOL_DAY_KEY,
    TRADE,
    TRADE_SCHEMA,
    VENUE_ORDER,
    build_schema,
)
from tickloom.sources.archive import open_lake
from tickloom.sources.feeds import FEEDS, to_events
from tickloom.sources.landing import Landing
from tickloom.sources.store import DatePartitionedTable, MarketStore, create_empty_df
from tickloom.streaming.job import StreamJob
from tickloom.streaming.sinks import BatchLog, create_snapshot_job, upsert_batch

_CONTENT_SCHEMA = build_schema(
    *(name for name in RECORD_SCHEMA.names if name != "arrival_tm")
)


def create_ingestion_job(
    landing: Landing, folder: str, files_per_batch: int = 10_000
) -> StreamJob:
    """Append the events of both feeds to the lake in ``folder`` as files land, exactly once."""
    lake = open_lake(landing.spark, folder)
    event_streams = (
        to_events(landing.stream(feed, maxFilesPerTrigger=str(files_per_batch)), [feed])
        for feed in FEEDS
    )
    writer = reduce(DataFrame.unionByName, event_streams).writeStream.format("parquet")
    writer = writer.partitionBy("partition").option("path", lake.root)
    return StreamJob(lake.spark, folder, writer, lake.read)


def corrections_job(events: DataFrame, folder: str) -> StreamJob:
    """Apply corrections by merging each batch of lake events into the store in ``folder``."""
    store = MarketStore(events.sparkSession, folder)
    writer = events.writeStream.foreachBatch(
        lambda batch, _: merge_events(batch, store)
    )
    return StreamJob(store.spark, folder, writer, store.records)


def distinct_contents_job(events: DataFrame, folder: str) -> StreamJob:
    """Deduplicate trades and quotes by content, dropping exact duplicates and unchanged resends.

    Each batch is checked against the output partitions for its trade dates. Stateful deduplication
    without a watermark would instead keep a second copy of all history on the executors.
    """
    output = BatchLog(events.sparkSession, f"{folder}/table", _CONTENT_SCHEMA)

    def deduplicate_batch(batch: DataFrame, batch_id: int) -> None:
        days = [day for (day,) in batch.select("trade_dt").distinct().collect()]
        existing = output.read(days, before_batch=batch_id)
        # Semi-join on the key hash first to keep unrelated existing rows out of the shuffle.
        key_hash = F.xxhash64(*IDENTITY_COLUMNS)
        batch_hashes = broadcast_if_small(batch.select(key_hash.alias("identity")))
        matches = existing.join(
            batch_hashes, key_hash == F.col("identity"), "left_semi"
        )
        combined = union_by_name([batch, matches.withColumn("was_seen", F.lit(True))])
        seen_counts = combined.groupBy(*_CONTENT_SCHEMA.names).agg(
            F.count("was_seen").alias("n_seen")
        )
        output.write(seen_counts.where(F.col("n_seen") == 0), batch_id)

    records = events.where(is_trade_or_quote()).withColumn(
        "rec_type", F.col("partition")
    )
    writer = records.select(*_CONTENT_SCHEMA.names).writeStream.foreachBatch(
        deduplicate_batch
    )
    return StreamJob(output.spark, folder, writer, output.read)


def corrected_bars_job(
    events: DataFrame, folder: str, length: timedelta = FIVE_MINUTES
) -> StreamJob:
    """Maintain price bars built from the latest version of each trade.

    A superseded price cannot be retracted from a high or low, so all versions are stored. Each bar
    affected by a batch is recomputed from them, or deleted if it has no valid price left.
    """
    spark = events.sparkSession
    key = [*SYMBOL_DAY_KEY, "bar_start"]
    bar_start = interval_start("event_tm", length).alias("bar_start")

    def build_bars(trades: DataFrame) -> DataFrame:
        return build_price_bars(trades, length).drop("avg_pr")

    version_log = BatchLog(spark, f"{folder}/versions", TRADE_SCHEMA)
    bar_schema = build_bars(create_empty_df(spark, TRADE_SCHEMA)).schema
    bar_table = DatePartitionedTable(
        spark, f"{folder}/table", bar_schema, file_order=["symbol", "bar_start"]
    )

    def recompute_bars(batch: DataFrame, batch_id: int) -> None:
        version_log.write(batch, batch_id)
        affected_keys = batch.select(*SYMBOL_DAY_KEY, bar_start).distinct()
        history = version_log.read(trade_dates(batch)).select("*", bar_start)
        affected_versions = history.join(
            broadcast_if_small(affected_keys), key, "left_semi"
        )
        new_bars = build_bars(get_latest_versions(affected_versions.drop("bar_start")))
        upsert_batch(
            bar_table,
            affected_keys.join(new_bars, key, "left"),
            key,
            delete_if=F.isnull("n_trades"),
        )

    trades = select_loadable_versions(events.where(F.col("partition") == TRADE))
    return StreamJob(
        spark, folder, trades.writeStream.foreachBatch(recompute_bars), bar_table.read
    )


def top_of_book_job(events: DataFrame, folder: str) -> StreamJob:
    """Maintain the latest version of the most recent quote per symbol and exchange."""
    sort_key = F.struct("trade_dt", *VENUE_ORDER, "arrival_tm", *QUOTE_VALUE_COLUMNS)
    latest_quotes = (
        select_loadable_versions(events.where(F.col("partition") == QUOTE))
        .groupBy("symbol", "exchange")
        .agg(F.max(sort_key).alias("quote"))
    )
    return create_snapshot_job(
        latest_quotes.select("symbol", "exchange", "quote.*"), folder
    )


def feed_health_job(events: DataFrame, folder: str) -> StreamJob:
    """Maintain hourly record counts and maximum delivery latency per exchange."""
    metrics = (
        events.where(is_trade_or_quote())
        .dropna(subset=["exchange", "arrival_tm"])
        .groupBy("exchange", interval_start("arrival_tm", HOUR).alias("hour_start"))
        .agg(
            F.count_if(F.col("partition") == TRADE).alias("n_trades"),
            F.count_if(F.col("partition") == QUOTE).alias("n_quotes"),
            F.count_if(any_null(IDENTITY_COLUMNS)).alias("n_incomplete"),
            F.count_if(F.col("trade_dt") < F.col("arrival_tm").cast("date")).alias(
                "n_backdated"
            ),
            F.max(micros_between("event_tm", "arrival_tm")).alias("max_delay_us"),
        )
    )
    return create_snapshot_job(metrics, folder)
