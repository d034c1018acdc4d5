"""Streaming jobs match their batch results regardless of micro-batch boundaries and restarts."""

from datetime import date, datetime, timedelta
from itertools import count

import pytest
from pyarrow import parquet
from pyspark.errors import StreamingQueryException

from ebbline.plans import streams
from ebbline.sources import files, store
from ebbline.sources.tables import SCHEMAS
from ebbline.streaming.corrections import BarCorrections
from ebbline.streaming.drawdowns import DrawdownMonitor
from ebbline.streaming.signals import DipSignals
from ebbline.streaming.tick_bars import TickBars
from tests.awkward_data import write_tables
from tests.support import arrow_table, assert_results_equal, definitions, create_df


class StreamHarness:
    """A file-based test stream that restarts the job for each batch of input rows."""

    def __init__(self, spark, input_dir, schema):
        input_dir.mkdir()
        self.folder = input_dir
        self.schema = schema
        self.numbers = count()
        self.stream = spark.readStream.schema(schema).parquet(str(input_dir))

    def deliver(self, rows, job):
        path = self.folder / f"{next(self.numbers)}.parquet"
        parquet.write_table(arrow_table(rows, self.schema), path)
        job.start(self.stream).awaitTermination()


def crash_and_resume(job, spark, data_dir, out_dir, monkeypatch, commit):
    """Crash a job between a table commit and Spark's checkpoint, then rerun and verify it."""
    write_json = files.write_json
    commit_counter = count(1)

    def write_then_crash(spark, path, document):
        write_json(spark, path, document)
        if "/commits/" in path and next(commit_counter) == commit:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "write_json", write_then_crash)
        job(spark, data_dir, out_dir)
    assert_results_equal(
        job(spark, data_dir, out_dir), definitions(data_dir).rows(job.__name__)
    )


def test_tick_bars_and_late_tick_count_recover_after_crash(
    spark, awkward, tmp_path, monkeypatch
):
    crash_and_resume(
        streams.stream_tick_bars, spark, awkward, tmp_path, monkeypatch, commit=2
    )
    ticks = definitions(awkward).rows("ticks")
    max_delay = timedelta(minutes=2)
    late_ids = {
        tick["tick_id"]
        for tick in ticks
        if tick["received_at"] - tick["ts"] > max_delay
    }
    assert TickBars(spark, str(tmp_path)).late_ticks() == len(late_ids) > 0


@pytest.mark.parametrize("commit", [3, 4])
def test_corrections_apply_exactly_once_after_crash(
    spark, awkward, tmp_path, monkeypatch, commit
):
    crash_and_resume(
        streams.stream_bar_corrections, spark, awkward, tmp_path, monkeypatch, commit
    )
    quarantine_df = BarCorrections(spark, str(tmp_path)).quarantine.read()
    assert quarantine_df.count() == quarantine_df.distinct().count() > 0


def test_drawdowns_recover_after_crash_between_table_commits(
    spark, awkward, tmp_path, monkeypatch
):
    crash_and_resume(
        streams.stream_drawdown_monitor, spark, awkward, tmp_path, monkeypatch, 3
    )


def test_signals_update_on_late_rows_and_replacement_files(spark, tmp_path):
    row_ids = count()

    def make_rows(file_name, closes):
        return [
            {
                "row_id": next(row_ids),
                "symbol": "A",
                "file_name": file_name,
                "close": close,
            }
            | {"bar_date": "20240108", "ms_of_day": minute * 60_000}
            for minute, close in closes.items()
        ]

    def ingest_and_get_signals(rows):
        harness.deliver(rows, job)
        return [(row.bar_idx, row.ts) for row in job.signals().collect()]

    harness = StreamHarness(spark, tmp_path / "feed", SCHEMAS["minute_bars"])
    job = DipSignals(create_df(spark, [("A", 0)], SCHEMAS["universe"]), str(tmp_path))
    dip_closes = dict.fromkeys(range(600, 615), 10.0) | {615: 9.0}
    dip_ts = datetime(2024, 1, 8, 10, 15)
    assert ingest_and_get_signals(make_rows("20240108.csv", dip_closes)) == [
        (15, dip_ts)
    ]
    assert ingest_and_get_signals(make_rows("20240108.csv", {580: 10.0})) == [
        (16, dip_ts)
    ]
    assert ingest_and_get_signals(make_rows("20240108.parquet", {60: 10.0})) == []
    assert ingest_and_get_signals(make_rows("20240108.parq", dip_closes)) == []


def make_minute_batch(table, minute):
    """Yield one minute of synthetic rows for five symbols or runs."""
    ts = datetime(2024, 1, 8, 10, minute)
    price = 10.0 + minute % 3
    for key in range(5):
        record_id, symbol = 5 * minute + key, f"S{key}"
        yield {
            "ticks": (record_id, symbol, ts, price, 1, ts),
            "bar_drops": (
                record_id,
                f"{symbol}/fix.csv",
                ts,
                f"timestamp,close\n{ts},{price}",
            ),
            "minute_bars": (
                record_id,
                symbol,
                "20240108.csv",
                None,
                None,
                str(ts),
                *[price] * 5,
            ),
            "run_snapshots": (record_id, 0, ts, price),
        }[table]


@pytest.mark.parametrize(
    "table", ["ticks", "bar_drops", "minute_bars", "run_snapshots"]
)
def test_micro_batches_write_incrementally(spark, tmp_path, monkeypatch, table):
    monkeypatch.setattr(store, "LOADS_PER_MERGE", 4)
    root, num_batches = str(tmp_path), 7
    universe_df = create_df(
        spark, [(f"S{key}", key) for key in range(5)], SCHEMAS["universe"]
    )
    job = {
        "ticks": TickBars(spark, root, width=1),
        "bar_drops": BarCorrections(spark, root),
        "minute_bars": DipSignals(universe_df, root),
        "run_snapshots": DrawdownMonitor(spark, root),
    }[table]
    harness = StreamHarness(spark, tmp_path / "feed", SCHEMAS[table])
    for minute in range(num_batches):
        harness.deliver(make_minute_batch(table, minute), job)
    rows_written = spark.read.parquet(f"{job.table.root}/data").count()
    assert job.table.read().count() == 5 * num_batches and rows_written <= 5 * (
        num_batches + 4
    )


def test_restarted_replay_ingests_new_rows_and_rejects_changed_rows(spark, tmp_path):
    def run_monitor(snapshots):
        data_dir = write_tables(tmp_path, {"run_snapshots": snapshots})
        (run,) = streams.stream_drawdown_monitor(
            spark, data_dir, tmp_path / "out"
        ).collect()
        return run.snapshots, run.max_drawdown

    first = (1, 5, datetime(2024, 1, 8, 11), 50.0)
    late = (1, 2, datetime(2024, 1, 8, 10), 100.0)
    assert run_monitor([first]) == (1, 0.0)
    assert run_monitor([first, late, first]) == (2, -0.5)
    with pytest.raises(ValueError, match="changed or gone"):
        run_monitor([late])


def test_restarted_replay_rejects_rows_behind_watermark(spark, tmp_path):
    def replay_and_count_ticks(*minutes):
        ticks = [
            tick for minute in minutes for tick in make_minute_batch("ticks", minute)
        ]
        data_dir = write_tables(tmp_path, {"ticks": ticks})
        bars_df = streams.stream_tick_bars(spark, data_dir, tmp_path / "out")
        return sum(bar.prints for bar in bars_df.collect())

    assert (replay_and_count_ticks(30), replay_and_count_ticks(30, 31)) == (5, 10)
    with pytest.raises(ValueError, match="later received_at"):
        replay_and_count_ticks(30, 31, 1)
