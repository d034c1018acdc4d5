"""Session tapes match the indicator columns exactly, without using sliding window frames."""

import random
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, get, inline, when

from ebbline.functions import rules
from ebbline.functions.numbers import is_positive, positive_or_null
from ebbline.operators import indicators, offers
from ebbline.operators.sessions import BAR_KEY, SESSION_KEY, with_bar_index
from ebbline.session import batches_by_row_count, materialize
from ebbline.settings import DEFAULT_STRATEGY
from ebbline.sources.tables import OHLCV_SCHEMA
from tests.support import (
    assert_results_equal,
    create_df,
    get_physical_plan,
    collect_rows,
)


@pytest.fixture
def bars(spark):
    rng, rows = random.Random(5), []
    for symbol, num_bars in enumerate([1, 2, 3, 16, 40, 90] * 4):
        invalid_values = [None, 0.0, -1.0] * (symbol // 6) ** 2
        for row_id in range(num_bars):
            ohlcv = rng.choices([*invalid_values, *[10.0] * 9, 9.9, 10.07, 10.3], k=5)
            ts = datetime(2024, 3, 11, 10) + timedelta(minutes=row_id // 2)
            rows.append((str(symbol), date(2024, 3, 11), ts, row_id, *ohlcv))
    schema = f"symbol string, trade_date date, ts timestamp_ntz, row_id bigint, {OHLCV_SCHEMA}"
    return with_bar_index(create_df(spark, rows, schema))


@pytest.mark.parametrize(
    "lookback, atr, confirm, batch", [(15, 14, 1, 10_000), (3, 200, 2, 7)]
)
def test_tapes_match_indicator_columns(bars, configure, lookback, atr, confirm, batch):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    strategy = replace(
        DEFAULT_STRATEGY,
        intraday_lookback=lookback,
        atr_window=atr,
        confirm_bars=confirm,
    )
    tapes_df = offers.build_session_tapes(bars, {0: strategy})
    assert "stddev_pop" not in get_physical_plan(tapes_df)

    indicators_df = indicators.with_volatility(
        indicators.with_zscore(bars, lookback), atr
    )
    indicators_df = indicators.with_fill(indicators.with_recent_volume(indicators_df))
    dips_df = indicators_df.select(
        indicators.median_volume().alias("median_volume"),
        *BAR_KEY,
        "fill_price",
        "vol15",
        "z",
        indicators.rolling_max_zscore("z", confirm).alias("weakest_z"),
        rules.risk_per_share("fill_price", "atr", "volatility").alias("risk_per_share"),
    ).filter(is_positive("fill_price") & rules.is_dip("z", strategy.z_threshold))
    assert_results_equal(
        tapes_df.select("median_volume", *SESSION_KEY, inline(get("dips", 0))),
        dips_df,
        0,
    )

    fills_df = indicators_df.filter("fill_time IS NOT NULL").select(
        *SESSION_KEY,
        col("fill_time").alias("times"),
        positive_or_null("fill_price").alias("prices"),
    )
    assert_results_equal(
        tapes_df.select(*SESSION_KEY, inline(arrays_zip("times", "prices"))),
        fills_df,
        0,
    )


def test_tapes_pack_bars_before_shuffle_and_ignore_input_order(bars, configure):
    expected = collect_rows(offers.build_session_tapes(bars, {0: DEFAULT_STRATEGY}))
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    unordered_df = materialize(
        bars.repartition(5, "row_id").sortWithinPartitions(F.hash("ts"))
    )
    tapes_df = offers.build_session_tapes(unordered_df, {0: DEFAULT_STRATEGY})
    after_shuffle, shuffle, _ = get_physical_plan(tapes_df).partition(
        "Exchange hashpartitioning(symbol"
    )
    assert shuffle and "row_id#" not in after_shuffle
    assert_results_equal(tapes_df, expected, 0)


def test_null_row_id_sorts_first_within_timestamp(bars):
    def build_tapes(replacement_id):
        row_id_col = when(col("row_id") % 2 == 1, replacement_id).otherwise(
            col("row_id")
        )
        return offers.build_session_tapes(
            bars.withColumn("row_id", row_id_col), {0: DEFAULT_STRATEGY}
        )

    assert_results_equal(build_tapes(None), build_tapes(-1), 0)


@pytest.mark.parametrize(
    "rows, chosen, meanwhile",
    [(100, None, str(2**31 - 1)), (100, "1m", "1m"), (0, None, None)],
)
def test_byte_limit_temporarily_raised_only_if_unset_and_rows_capped(
    spark, configure, rows, chosen, meanwhile
):
    max_bytes_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    if chosen:
        configure(max_bytes_key, chosen)
    with pytest.raises(InterruptedError), batches_by_row_count(spark):
        assert spark.conf.get(max_bytes_key, None) == meanwhile
        raise InterruptedError
    assert spark.conf.get(max_bytes_key, None) == chosen
