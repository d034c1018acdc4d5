"""Query plans remain scalable, and code paths for large inputs produce the same results."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lit, spark_partition_id, when

from ebbline.operators import backtest, curves, settlement, trades
from ebbline.operators.joins import MAX_ROWS_PER_KEY_CONF, join_lookup
from ebbline.operators.scans import BLOCK_COLUMN, BlockedSeries
from ebbline.plans import (
    backtests,
    equity_archive,
    market,
    research,
    strategies,
    trade_archive,
)
from ebbline.session import BROADCAST_ROWS_SETTING
from ebbline.settings import DEFAULT_STRATEGY
from ebbline.sources.bars import load_bars
from ebbline.sources.tables import read_table
from tests.support import assert_results_equal, definitions, get_physical_plan


def long_trades(spark, data_dir):
    return trades.long_trades(
        strategies.uptrend_steps(spark, data_dir, DEFAULT_STRATEGY)
    )


@pytest.mark.parametrize(
    "job",
    [
        market.bar_zscores,
        strategies.signal_gates,
        long_trades,
        research.threshold_sweep,
    ],
)
def test_bars_are_scanned_shuffled_and_sorted_once_in_jvm(spark, awkward, job):
    plan = get_physical_plan(job(spark, awkward))
    assert plan.count("FileScan") == 1
    assert (
        len(re.findall(r"Exchange hashpartitioning\(symbol#\d+, trade_date#", plan))
        == 1
    )
    assert len(re.findall(r"Sort \[symbol.*row_id", plan)) == 1
    assert not re.search(
        "SinglePartition|Python|Pandas|Arrow|NestedLoop|Cartesian", plan
    )


def test_daily_aggregates_prune_columns_and_skip_bar_indexing(spark, awkward):
    plan = get_physical_plan(market.liquid_symbols(spark, awkward))
    assert "Window" not in plan and "partial_sum(volume" in plan
    assert not re.search(r"\b(open|high|low|close|row_id)#", plan)


def test_filters_are_pushed_down_to_scan(spark, awkward):
    plan = get_physical_plan(equity_archive.daily_returns(spark, awkward))
    assert re.search(r"PushedFilters: \[.*GreaterThan\(equity,0.0\)", plan)


def test_first_trades_applies_window_group_limit_before_shuffle(spark, awkward):
    plan = get_physical_plan(trade_archive.first_trades(spark, awkward))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_first_passage_search_runs_once_without_rejoining_bars(spark, awkward):
    plan = get_physical_plan(strategies.candidate_exits(spark, awkward))
    assert plan.count("ArrowEvalPython") == plan.count("FileScan") == 1


def test_backtest_scans_source_once_for_file_selection_and_once_for_bars(
    spark, awkward, configure, monkeypatch, tmp_path
):
    def capture_plans(action):
        def wrapper(df, *args):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
            return action(df, *args)

        return wrapper

    configure(BROADCAST_ROWS_SETTING, 0)
    plans, df_class = [], type(spark.range(1))
    monkeypatch.setattr(df_class, "checkpoint", capture_plans(df_class.checkpoint))
    monkeypatch.setattr(backtests, "save_table", capture_plans(backtests.save_table))
    backtests.backtest_run(spark, awkward, tmp_path)
    assert sum(plan.count("Relation [row_id#") for plan in plans) == 2


def test_sequential_settlement_excludes_timestamps_and_exit_search(spark, awkward):
    run = backtest.Backtest(
        load_bars(spark, awkward), read_table(spark, awkward, "universe")
    )
    offers_df = run.accounts.offers.withColumn("opening_cash", lit(1e6))
    plan = get_physical_plan(
        settlement.settle(offers_df, run.strategies, compounding=True)
    )
    sequential_plan, _, parallel_plan = plan.partition(
        "Exchange hashpartitioning(run_id"
    )
    assert "ArrowEvalPython" in parallel_plan and "times#" not in sequential_plan


def test_marks_are_broadcast_joined_after_holdings_shuffle(spark, awkward):
    plan = get_physical_plan(trade_archive.exposure_marks(spark, awkward))
    assert plan.index("BroadcastHashJoin") < plan.index("REBALANCE")


def test_exported_reports_are_partitioned_by_bucket_and_splittable(
    spark, awkward, configure, tmp_path
):
    report_df = trade_archive.trade_report_export(spark, awkward, tmp_path)
    configure("spark.sql.files.maxPartitionBytes", 5000)
    partition_dirs = {path.name for path in tmp_path.glob("trade_reports/*=*")}
    assert partition_dirs == {f"bucket={run_id % 16}" for run_id in (1, 2, 3, -4, 5, 6)}
    assert report_df.rdd.getNumPartitions() > len(report_df.inputFiles())


def test_lookups_above_broadcast_threshold_use_shuffle_join(spark, awkward, configure):
    configure(BROADCAST_ROWS_SETTING, 10)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    trades_df = long_trades(spark, awkward)
    assert "Broadcast" not in get_physical_plan(trades_df)
    assert_results_equal(trades_df, definitions(awkward).rows("independent_trades"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salts_hot_key_when_lookup_is_too_large_to_broadcast(spark, configure, how):
    configure(BROADCAST_ROWS_SETTING, 10)
    configure(MAX_ROWS_PER_KEY_CONF, 50)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_key = when(col("id") % 2 == 0, 7).otherwise(col("id") % 999)
    df = spark.range(10_000).withColumn("key", skewed_key)
    lookup_df = spark.range(900).select(
        col("id").alias("key"), F.hash("id").alias("value")
    )
    joined_df = join_lookup(df, lookup_df, ["key"], how)
    assert_results_equal(joined_df, df.join(lookup_df, "key", how))
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2000
    )


@pytest.mark.parametrize(
    "job",
    [
        trade_archive.pnl_histogram,
        trade_archive.exposure_marks,
        trade_archive.tick_fill_slippage,
        trade_archive.rolling_sharpe_allocation,
    ],
)
def test_salting_preserves_results(spark, awkward, configure, job):
    configure(BROADCAST_ROWS_SETTING, 0)
    configure(MAX_ROWS_PER_KEY_CONF, 2)
    assert_results_equal(job(spark, awkward), definitions(awkward).rows(job.__name__))


def test_skewed_series_is_split_evenly_and_matches_window_functions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(8000).select(
        when(col("id") % 4 > 0, -1).otherwise(col("id") % 100).alias("key"),
        col("id").alias("at"),
        when(~col("id").between(2000, 5000), F.hash("id") % 1000).alias("value"),
    )
    series = BlockedSeries(["key"], ["at"])
    blocked_df = series.with_even_blocks(df)
    assert (
        blocked_df.groupBy(BLOCK_COLUMN).count().agg(F.max("count")).first()[0] < 1500
    )
    blocked_df = series.with_total(blocked_df, "value", "total")
    blocked_df = series.with_previous(
        series.with_peak(blocked_df, "value", "peak"), "value", "previous"
    )
    cumulative_window = Window.partitionBy("key").orderBy("at")
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    expected = df.withColumns(
        {
            "total": F.sum("value").over(cumulative_window),
            "peak": F.max("value").over(cumulative_window),
            "previous": last("value", ignorenulls=True).over(preceding_window),
        }
    )
    assert_results_equal(blocked_df.drop(BLOCK_COLUMN), expected)


def test_small_block_size_preserves_equity_file_summaries(spark, awkward):
    summaries_df = curves.file_summaries(
        read_table(spark, awkward, "equity_curves"), block_lines=4
    )
    assert_results_equal(summaries_df, definitions(awkward).rows("analysis_summary"))
