"""Parse saved JSON run configs into typed, validated rows and serialize them back to JSON."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbline.session import ship_modules_with_tasks
from ebbline.settings import (
    INTEGER_PARAMETERS,
    PARAMETERS,
    REAL_PARAMETERS,
    RUN_MODES,
    Period,
    Strategy,
)

ship_modules_with_tasks(__name__)

_SCHEMA = ", ".join(
    ["config_id bigint", "valid boolean", "problem string", "run_mode string"]
    + ["start_date date", "end_date date"]
    + [f"{name} int" for name in INTEGER_PARAMETERS]
    + [f"{name} double" for name in REAL_PARAMETERS]
)
_MODE_BY_PERIOD = {period: name for name, period in RUN_MODES.items()}


def resolve_configs(configs: DataFrame) -> DataFrame:
    """Parse each ``config_json``, filling in defaults and dates or reporting errors in ``problem``.

    Parsing uses :meth:`Strategy.from_json`, as it does for config files passed on the command line.
    Spark's ``from_json`` would accept quoted numbers and trailing text.
    """
    schema = StructType.fromDDL(_SCHEMA)
    return configs.mapInArrow(
        partial(_resolve_batches, to_arrow_schema(schema)), schema
    )


def save_configs(resolved_configs: DataFrame, path: str) -> None:
    """Write the valid configs, with all their parameters, as JSON Lines."""
    resolved_configs.where("valid").select(
        "config_id", "run_mode", *PARAMETERS
    ).write.json(path)


def load_saved_configs(spark: SparkSession, path: str) -> DataFrame:
    """Load and resolve the configs written by :func:`save_configs`."""
    config_id = get_json_object("value", "$.config_id").cast("bigint")
    raw_configs = spark.read.text(path).select(
        config_id.alias("config_id"), col("value").alias("config_json")
    )
    return resolve_configs(raw_configs)


def strategy_batches(
    resolved_configs: DataFrame, batch_size: int
) -> Iterator[dict[int, Strategy]]:
    """Yield batches of up to ``batch_size`` valid strategies, keyed by ``config_id``."""
    rows = resolved_configs.where("valid").toLocalIterator()
    while batch := list(islice(rows, batch_size)):
        yield {
            row.config_id: Strategy(
                Period(row.start_date, row.end_date),
                **{name: row[name] for name in PARAMETERS},
            )
            for row in batch
        }


def _resolve_batches(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [row | _resolve(row["config_json"]) for row in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _resolve(config_json: str | None) -> dict:
    try:
        strategy = Strategy.from_json(config_json)
    except ValueError as error:
        return {"valid": False, "problem": str(error)}
    return {
        "valid": True,
        "run_mode": _MODE_BY_PERIOD[strategy.period],
        "start_date": strategy.period.start,
        "end_date": strategy.period.end,
        **strategy.parameters(),
    }
