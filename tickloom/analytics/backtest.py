"""Backtest trading signals, reporting P&L net of spread costs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import is_two_sided, spread
from tickloom.operators.asof import aggregate_as_of
from tickloom.operators.ordered import next_value, latest, previous_non_null
from tickloom.runtime.scratch import checkpoint
from tickloom.schemas import IDENTITY_COLUMNS, SYMBOL_DAY_KEY, TAPE_ORDER


def backtest_signals(signals_df: DataFrame, quotes_df: DataFrame) -> DataFrame:
    """Compute daily P&L per symbol, holding one share long after ``up`` and short after ``down``.

    A signal is filled at the next two-sided quote, unless a later signal supersedes it first.
    Each day starts flat and the position is closed at its last quote. Days without fills are omitted.
    """
    targets_df = signals_df.select(
        *SYMBOL_DAY_KEY,
        "event_tm",
        F.lit(0).cast("long").alias("event_seq_nb"),
        F.lit("").alias("exchange"),
        F.when(F.col("direction") == "up", 1).otherwise(-1).alias("target"),
    )
    two_sided_df = quotes_df.where(is_two_sided()).select(
        *IDENTITY_COLUMNS, "bid_pr", "ask_pr"
    )
    positions = aggregate_as_of(
        two_sided_df,
        checkpoint(targets_df),
        SYMBOL_DAY_KEY,
        TAPE_ORDER,
        strict=True,
        position=latest("target"),
    ).scan(held_before=previous_non_null("position"), next_tm=next_value("event_tm"))

    position = F.col("position")
    signed_qty = F.col("bought")
    closing_qty = F.when(F.isnull("next_tm"), -position)
    position_changes = F.array(position - F.zeroifnull("held_before"), closing_qty)
    fill_pr = F.when(signed_qty > 0, F.col("ask_pr")).otherwise(F.col("bid_pr"))
    cumulative_window = Window.partitionBy("symbol").orderBy("trade_dt")
    return (
        positions.rows.withColumn("bought", F.explode(position_changes))
        .where(signed_qty != 0)
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(
            F.count("*").alias("n_fills"),
            F.sum(F.abs(signed_qty)).alias("shares_traded"),
            F.sum(-signed_qty * fill_pr).alias("net_pnl"),
            F.sum(F.abs(signed_qty) * spread() / 2).alias("spread_cost"),
        )
        .withColumn("cumulative_pnl", F.sum("net_pnl").over(cumulative_window))
    )
