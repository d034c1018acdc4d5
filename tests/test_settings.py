"""Tests for strategy settings, saved configurations and the shared directory."""

from datetime import date
from types import SimpleNamespace

import pytest

from ebbline import RUN_MODES, Period, Strategy
from ebbline.session import output_dir, shared_dir
from ebbline.settings import DEFAULT_STRATEGY, FULL_YEAR
from tests.awkward_data import CONFIGS


def test_full_year_has_261_weekdays_including_holidays():
    assert len(FULL_YEAR.weekdays()) == 261
    assert date(2024, 7, 4) in FULL_YEAR.weekdays()
    assert Period(date(2024, 1, 6), date(2024, 1, 7)).weekdays() == []


def test_missing_null_and_unknown_keys_preserve_defaults():
    document = '{"z_threshold": null, "ATR_WINDOW": 1, "run_mode": "feb"}'
    assert Strategy.from_json(document) == DEFAULT_STRATEGY


def test_coerces_integers_for_float_settings():
    strategy = Strategy.from_json('{"run_mode": "FEB", "z_threshold": 2}')
    assert strategy == Strategy(RUN_MODES["FEB"], z_threshold=2.0)
    assert isinstance(strategy.z_threshold, float)


@pytest.mark.parametrize(
    "document", [text for key, text in CONFIGS.items() if key >= 100]
)
def test_rejects_invalid_settings(document):
    with pytest.raises(ValueError):
        Strategy.from_json(document)


def test_default_output_dir_is_unique_and_under_shared_dir(spark):
    first_dir, second_dir = (output_dir(spark, None, "job") for _ in range(2))
    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
