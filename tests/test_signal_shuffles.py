"""The signal stream shuffles scored bars once and rereads only those that can affect the result."""

import re

from ebbline.sources.tables import SCHEMAS
from ebbline.streaming.signals import DipSignals
from tests.support import create_df


def test_late_record_retracts_dip_signal_with_one_shuffle(
    spark, written_plans, tmp_path
):
    job = DipSignals(create_df(spark, [("A", 0)], SCHEMAS["universe"]), str(tmp_path))
    file_metadata = {"symbol": "A", "file_name": "20240108.csv", "bar_date": "20240108"}

    def process_batch(batch_id, closes):
        rows = [
            file_metadata | {"row_id": m, "ms_of_day": m * 60_000, "close": closes[m]}
            for m in closes
        ]
        job.fold(job.prepare(create_df(spark, rows, SCHEMAS["minute_bars"])), batch_id)
        return [row.bar_idx for row in job.signals().collect()]

    assert process_batch(0, dict.fromkeys(range(600, 630, 2), 10.0) | {630: 9.9}) == [
        15
    ]
    assert process_batch(1, {611: 1.0}) == []
    plans = [plan for path, plan in written_plans.items() if "/scored_bars/" in path]
    assert len(plans) == 2 and not any("REBALANCE" in plan for plan in plans)
    assert [len(re.findall("Exchange range", plan)) for plan in plans] == [1, 1]
