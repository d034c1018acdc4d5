"""Build offers: one row per run and session, holding that session's candidate entries.

An offer contains the signals that pass the entry filters and the session's fill price series. Whether
a signal is traded depends on available cash and is decided in :mod:`ebbline.operators.admission`.

Bars are shuffled once for all runs. Indicators are computed once per distinct window configuration.
All other settings are columns, so runs that differ only in those need no extra window computation.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exists,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    size,
    when,
    zeroifnull,
)

from ebbline.functions import clock, rules
from ebbline.functions.numbers import sum_or_zero
from ebbline.operators import daily
from ebbline.operators.sessions import BAR_ORDER, SESSION_KEY
from ebbline.operators.tapes import CHUNK_SCHEMA, TAPE_SCHEMA, fold_sessions, pack_bars
from ebbline.session import broadcast_if_within_limit
from ebbline.settings import INTEGER_PARAMETERS, REAL_PARAMETERS, Strategy
from ebbline.sources.tables import OHLCV

RUN_DAY_KEY = ["run_id", "trade_date"]
OFFER_KEY = [*RUN_DAY_KEY, "symbol"]

_RUN_SCHEMA = pa.schema(
    [("run_id", pa.int64()), ("start_date", pa.date32()), ("end_date", pa.date32())]
    + [(name, pa.int32()) for name in (*INTEGER_PARAMETERS, "windows_no")]
    + [(name, pa.float64()) for name in (*REAL_PARAMETERS, "cost_rate")]
)


class _WindowConfig(NamedTuple):
    """Settings that define window frame bounds and therefore cannot be columns."""

    lookback: int
    atr: int
    confirm: int

    @classmethod
    def of(cls, strategy: Strategy) -> _WindowConfig:
        return cls(
            strategy.intraday_lookback,
            strategy.atr_window,
            max(strategy.confirm_bars, 1),
        )


def build_run_table(
    spark: SparkSession, strategies: Mapping[int, Strategy]
) -> DataFrame:
    """Return one row per ``run_id`` with its date range and settings."""
    window_configs = list(_min_entry_thresholds(strategies))
    rows = [
        {
            "run_id": run_id,
            "start_date": strategy.period.start,
            "end_date": strategy.period.end,
            "windows_no": window_configs.index(_WindowConfig.of(strategy)),
            "cost_rate": strategy.cost_rate,
            **strategy.parameters(),
        }
        for run_id, strategy in strategies.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _RUN_SCHEMA))


def with_settings(rows: DataFrame, strategies: Mapping[int, Strategy]) -> DataFrame:
    """Join each row to its run's settings on ``run_id``."""
    runs = build_run_table(rows.sparkSession, strategies)
    return rows.join(broadcast_if_within_limit(runs, len(strategies)), "run_id")


def explode_run_days(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per weekday, with a zero-based ``day_no``."""
    weekdays = clock.weekdays_between("start_date", "end_date")
    return runs.select("*", posexplode(weekdays).alias("day_no", "trade_date"))


def build_session_tapes(
    bars: DataFrame, strategies: Mapping[int, Strategy]
) -> DataFrame:
    """Aggregate bars into one row per session with the data that all runs need.

    Each row includes ``bars``, ``daily_close`` and ``median_volume``. The ``prices`` and ``times``
    arrays hold each step's fill, indexed by ``bar_idx``. Steps without a valid fill have a null price
    and are listed in ``unpriced``. For each window configuration, ``dips`` lists the steps whose
    z-score meets the entry threshold of at least one run.
    """
    dip_rules = [
        (*config, threshold)
        for config, threshold in _min_entry_thresholds(strategies).items()
    ]
    return (
        bars.select(*SESSION_KEY, *BAR_ORDER, *OHLCV)
        .mapInArrow(pack_bars, CHUNK_SCHEMA)
        .repartition(*SESSION_KEY)
        .sortWithinPartitions(*SESSION_KEY)
        .mapInArrow(partial(fold_sessions, dip_rules), TAPE_SCHEMA)
    )


def build_offers(
    tapes: DataFrame, sessions: DataFrame, strategies: Mapping[int, Strategy]
) -> DataFrame:
    """Build an offer for each :func:`uptrend_sessions` row with a signal that passes the entry filters.

    ``signals`` lists the passing signals in order. ``prices`` and ``times`` end at the day's last step.
    """

    def passes_entry_filters(dip: Column) -> Column:
        return (
            dip["bar_idx"].between(col("skip_first_minutes"), col("last_step"))
            & rules.is_dip(dip["weakest_z"], "z_threshold")
            & rules.has_sufficient_volume(
                dip["vol15"], "median_volume", "volume_min_factor"
            )
        )

    dips = get("dips", "windows_no")
    fill_arrays = [
        F.slice(name, 1, col("last_step") + 1).alias(name)
        for name in ("prices", "times")
    ]
    return (
        with_settings(tapes.join(sessions, SESSION_KEY), strategies)
        .filter(exists(dips, passes_entry_filters))
        .withColumn("signals", F.filter(dips, passes_entry_filters))
        .select(
            *OFFER_KEY, "list_pos", "last_step", "daily_close", "signals", *fill_arrays
        )
    )


def count_filter_failures(tapes: DataFrame) -> DataFrame:
    """Count entry filter failures across all sessions, returning rows of ``reason`` and ``n``.

    ``tapes`` must include one run's settings, ``trend_up``, ``last_step`` and ``entry_idx`` (null if
    no position was opened). From the entry step onward, only invalid prices are counted.
    """
    first_step = col("skip_first_minutes")
    last_step = col("last_step")
    last_evaluated = least(last_step, col("entry_idx") - 1)

    def count_unpriced(end_step: Column) -> Column:
        return size(
            F.filter("unpriced", lambda step: step.between(first_step, end_step))
        )

    step_count = greatest(
        least(last_evaluated, col("bars") - 2) - first_step + 1, lit(0)
    )
    evaluated_count = step_count - count_unpriced(last_evaluated)
    sessions = tapes.withColumns(
        {"unusable": count_unpriced(last_step), "asked": evaluated_count}
    )
    # Explode dips: Spark uses codegen for row expressions but interprets higher-order array functions.
    dips = sessions.select(
        "*", posexplode_outer(get("dips", "windows_no")).alias("no", "dip")
    )
    dip = col("dip")
    is_first_row = zeroifnull("no") == 0
    is_dip = dip["bar_idx"].between(first_step, last_evaluated) & rules.is_dip(
        dip["z"], "z_threshold"
    )
    has_volume = rules.has_sufficient_volume(
        dip["vol15"], "median_volume", "volume_min_factor"
    )
    is_uptrend = col("trend_up")
    is_confirmed = rules.is_dip(dip["weakest_z"], "z_threshold")
    counts = {
        "price_fail": sum_or_zero(when(is_first_row, col("unusable"))),
        "z_fail": sum_or_zero(when(is_first_row, col("asked"))) - count_if(is_dip),
        "vol_fail": count_if(is_dip & ~has_volume),
        "trend_fail": count_if(is_dip & has_volume & ~is_uptrend),
        "confirm_fail": count_if(is_dip & has_volume & is_uptrend & ~is_confirmed),
    }
    totals = dips.agg(*[count.alias(reason) for reason, count in counts.items()])
    return totals.unpivot([], list(counts), "reason", "n")


def uptrend_sessions(
    closes: DataFrame, universe: DataFrame, strategies: Mapping[int, Strategy]
) -> DataFrame:
    """Return the sessions that pass each run's trend filter.

    A run must not use closes from before its start date. Runs can still share a moving average,
    because each skips its warm-up days until the window falls entirely within its date range.
    """
    window_lengths = sorted(
        {strategy.daily_trend_window for strategy in strategies.values()}
    )
    uptrend_windows = [
        when(rules.is_uptrend("daily_close", daily.moving_average(n)), n)
        for n in window_lengths
    ]
    run_days = (
        explode_run_days(build_run_table(closes.sparkSession, strategies))
        .filter(col("day_no") >= col("daily_trend_window") - 1)
        .join(daily.max_bars_per_day(closes), "trade_date")
        .withColumn("last_step", rules.last_step("longest", "skip_last_minutes"))
        .filter(col("last_step") >= col("skip_first_minutes"))
    )
    return (
        closes.withColumn("rising", array(*uptrend_windows))
        .withColumn("daily_trend_window", explode("rising"))
        .join(run_days, ["trade_date", "daily_trend_window"])
        .join(universe, "symbol")
        .select(*OFFER_KEY, "list_pos", "last_step")
    )


def _min_entry_thresholds(
    strategies: Mapping[int, Strategy],
) -> dict[_WindowConfig, float]:
    """Return the minimum entry threshold for each window configuration in use."""
    min_thresholds: dict[_WindowConfig, float] = {}
    for strategy in sorted(
        strategies.values(), key=lambda s: (_WindowConfig.of(s), s.z_threshold)
    ):
        min_thresholds.setdefault(_WindowConfig.of(strategy), strategy.z_threshold)
    return min_thresholds
