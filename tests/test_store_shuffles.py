"""Jobs that store bars shuffle them at most once."""

import re

from ebbline.plans import market


def count_shuffles(plans, path_fragment):
    return [
        len(re.findall(r"\bExchange ", plan))
        for path, plan in plans.items()
        if path_fragment in path
    ]


def test_indicators_are_written_without_extra_shuffle(
    spark, awkward, written_plans, tmp_path
):
    market.indicator_store(spark, awkward, tmp_path)
    assert count_shuffles(written_plans, "/indicators/data/") == [1]
