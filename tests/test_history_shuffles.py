"""A rebuilt equity history is shuffled by day, never by minute."""

import re

from ebbline.plans import trade_archive
from tests.support import assert_results_equal, definitions


def test_report_shuffles_equity_history_by_day_not_minute(
    spark, awkward, written_plans, tmp_path
):
    report_df = trade_archive.archived_run_report(spark, awkward, tmp_path)
    plan = written_plans[f"{tmp_path}/run_reports/summary"]
    shuffle_keys = set(
        re.findall(r"Exchange hashpartitioning\(run_id#\w+, (\w+)#", plan)
    )
    assert shuffle_keys == {"day"}
    assert_results_equal(report_df, definitions(awkward).rows("archived_run_report"))
