"""Entry filter failures are counted without iterating over each session's prices."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from ebbline import Strategy
from ebbline.operators import offers
from ebbline.sources.tables import OHLCV_SCHEMA
from tests.support import create_df


@pytest.mark.parametrize(
    "entry_idx, last_step, counts",
    [
        (None, 20, (2, 1, 5)),
        (5, 20, (2, 1, 2)),
        (None, 6, (1, 1, 4)),
        (None, -3, (0, 0, 0)),
    ],
)
def test_counts_filter_failures_without_price_arrays(
    spark, entry_idx, last_step, counts
):
    trade_date = date(2024, 3, 11)
    start_ts = datetime(2024, 3, 11, 10)
    rows = [
        (
            symbol,
            trade_date,
            start_ts + timedelta(minutes=n),
            n,
            float(n % 4),
            30.0,
            1.0,
            20.0 - n,
            5.0,
        )
        for symbol, bar_count in (("FALLING", 10), ("LONE", 1))
        for n in range(bar_count)
    ]
    schema = f"symbol string, trade_date date, ts timestamp_ntz, row_id bigint, {OHLCV_SCHEMA}"
    strategies = {0: Strategy(intraday_lookback=3, skip_first_minutes=1)}
    literals = {"run_id": 0, "entry_idx": entry_idx, "last_step": last_step}
    sessions_df = (
        offers.build_session_tapes(create_df(spark, rows, schema), strategies)
        .withColumns({name: lit(value).cast("int") for name, value in literals.items()})
        .withColumn("trend_up", lit(False))
        .drop("prices", "times")
    )
    expected = dict(
        zip(("price_fail", "z_fail", "trend_fail"), counts), vol_fail=0, confirm_fail=0
    )
    assert (
        dict(
            offers.count_filter_failures(
                offers.with_settings(sessions_df, strategies)
            ).collect()
        )
        == expected
    )
