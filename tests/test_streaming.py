"""Tests for streaming restarts, batch replay and out-of-order input."""

import os
import random
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, raise_error, when

from roadlake import dataset
from roadlake.schema import SILVER_SCHEMA, STANDARD_FIELDS
from roadlake.sources.tables import read_table
from roadlake.streaming import bursts, messages, monitors, records
from roadlake.streaming.ingest import ingest_stream
from roadlake.streaming.sinks import MESSAGE_PARTITION, read_totals
from tests import awkward
from tests.compare import assert_same_table, sorted_rows
from tests.samples import (
    create_arrow_table,
    list_data_files,
    delete,
    record,
    create_silver_df,
    upsert,
    write_csv,
)


class FileStreamRunner:
    """Run a streaming job on one input file at a time, stopping the query after each."""

    def __init__(self, spark, base_dir: Path, name: str, job, *static_inputs):
        self.table = str(base_dir / "table")
        self._checkpoint = base_dir / "checkpoint"
        self._inbox = base_dir / f"{name}.parquet"
        self._schema = dataset.TABLE_SCHEMAS[name]
        self._inbox.mkdir()
        self._job = job
        self._inputs = (
            dataset.read_table_stream(spark, str(base_dir), name),
            *static_inputs,
        )

    def deliver(self, rows: list[dict]) -> None:
        file_index = len(list(self._inbox.iterdir()))
        pq.write_table(
            create_arrow_table(rows, self._schema),
            self._inbox / f"{file_index}.parquet",
        )
        self._job(*self._inputs, self.table, str(self._checkpoint)).awaitTermination()

    def forget_last_commit(self) -> None:
        """Simulate a crash between writing a batch and committing it to the checkpoint."""
        delete_last_commit(self._checkpoint)


def delete_last_commit(checkpoint_dir: Path) -> None:
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def read_messages(spark, path: str):
    return read_table(spark, path).drop(MESSAGE_PARTITION)


JOBS = {
    "stream_daily_state_totals": (
        "accidents_raw",
        monitors.track_daily_totals,
        read_totals,
    ),
    "stream_road_bursts": ("accidents_raw", bursts.track_bursts, bursts.read_bursts),
    "stream_quality_monitor": (
        "accident_updates",
        monitors.track_feed_quality,
        read_totals,
    ),
    "stream_drop_redeliveries": (
        "accident_updates",
        messages.store_messages_once,
        read_messages,
    ),
    "stream_death_toll_alerts": (
        "accident_updates",
        messages.raise_death_toll_alerts,
        read_messages,
    ),
    "stream_current_records": (
        "accident_updates",
        records.track_current_records,
        records.read_current_records,
    ),
}


def test_stale_upsert_does_not_restore_deleted_record(spark, tmp_path):
    runner = FileStreamRunner(
        spark, tmp_path, "accident_updates", records.track_current_records
    )
    runner.deliver([upsert(1, id=1), upsert(2, id=2), upsert(3, id=2**30)])
    untouched_files = {
        path
        for path in list_data_files(runner.table)
        if path.parent.name != "id_block=0"
    }
    runner.deliver([delete(8, 1), upsert(9, id=2, uf="")])
    runner.deliver([upsert(5, id=1), upsert(6, id=2), upsert(7, id=3)])
    current_df = records.read_current_records(spark, runner.table)
    assert sorted_rows(current_df.select("id", "update_id")) == [(3, 7), (2**30, 3)]
    assert untouched_files and untouched_files <= list_data_files(runner.table)


def test_late_event_merges_bursts_across_year_boundary(spark, tmp_path):
    def create_event(accident_id: int, day: str, time: str) -> dict:
        return record(id=accident_id, data_inversa=day, horario=time)

    def collect_bursts() -> list[tuple]:
        return sorted_rows(
            bursts.read_bursts(spark, runner.table).drop("uf", "br", "section_km")
        )

    runner = FileStreamRunner(spark, tmp_path, "accidents_raw", bursts.track_bursts)
    runner.deliver(
        [
            create_event(1, "31/12/2022", "22:30:00"),
            create_event(2, "31/12/2022", "23:00:00"),
        ]
    )
    runner.deliver(
        [
            create_event(1, "01/01/2023", "01:00:00"),
            create_event(3, "01/01/2023", "02:00:01"),
        ]
    )
    assert collect_bursts() == [
        (datetime(2022, 12, 31, 22, 30), datetime(2022, 12, 31, 23), 2, 2)
    ]
    runner.deliver([create_event(2, "01/01/2023", "00:00:00")])
    assert collect_bursts() == [
        (datetime(2022, 12, 31, 22, 30), datetime(2023, 1, 1, 1), 2, 4)
    ]


def test_partition_is_compacted_only_after_max_appends(spark, tmp_path):
    job = partial(records.track_current_records, max_appends=2)
    runner = FileStreamRunner(spark, tmp_path, "accident_updates", job)
    runner.deliver([upsert(1, id=1), upsert(2, id=2)])
    initial_files = list_data_files(runner.table)
    runner.deliver([delete(5, 1)])
    assert initial_files < list_data_files(runner.table)
    runner.deliver([upsert(6, id=2)])
    assert (
        len(list_data_files(runner.table)) == 1
        and read_table(spark, runner.table).count() == 2
    )
    runner.deliver([upsert(4, id=1)])
    current_df = records.read_current_records(spark, runner.table)
    assert sorted_rows(current_df.select("id", "update_id")) == [(2, 6)]


@pytest.mark.parametrize("job", [bursts.track_bursts, monitors.track_daily_totals])
def test_placeholder_date_does_not_rewrite_other_years(spark, tmp_path, job):
    runner = FileStreamRunner(spark, tmp_path, "accidents_raw", job)
    runner.deliver([record(id=1), record(id=2)])
    initial_files = list_data_files(runner.table)
    runner.deliver([record(data_inversa="01/01/1970")])
    assert initial_files < list_data_files(runner.table)


def test_totals_stay_readable_after_failed_batch(spark, tmp_path):
    def start_failing_job(df, *paths):
        state = when(col("uf") == "XX", raise_error("lost")).otherwise(col("uf"))
        return monitors.track_daily_totals(df.withColumn("uf", state), *paths)

    runner = FileStreamRunner(spark, tmp_path, "accidents_raw", start_failing_job)
    runner.deliver([record()])
    with pytest.raises(StreamingQueryException):
        runner.deliver([record(), record(uf="XX")])
    assert sorted_rows(read_totals(spark, runner.table).select("uf", "accidents")) == [
        ("SP", 1)
    ]


@pytest.fixture
def ingest(spark, tmp_path):
    def start_query(**options):
        paths = (str(tmp_path / name) for name in ("landing", "silver", "checkpoint"))
        return ingest_stream(spark, *paths, **options)

    return start_query


def read_ingested_silver(spark, tmp_path: Path):
    return read_table(spark, str(tmp_path / "silver"), SILVER_SCHEMA).select(
        SILVER_SCHEMA.names
    )


def test_landing_files_are_ingested_exactly_once(spark, tmp_path, ingest):
    rows = awkward.tables()["accidents_raw"]
    write_csv(tmp_path / "landing" / "a.csv", rows[:500])
    ingest().awaitTermination()
    initial_files = list_data_files(tmp_path / "silver")
    ingest().awaitTermination()
    assert list_data_files(tmp_path / "silver") == initial_files

    delete_last_commit(tmp_path / "checkpoint")
    write_csv(tmp_path / "landing" / "b.csv", rows[500:900])
    os.utime(write_csv(tmp_path / "landing" / "old.csv", rows[900:]), (1, 1))
    ingest(max_files_per_batch=1).awaitTermination()
    assert_same_table(
        read_ingested_silver(spark, tmp_path), create_silver_df(spark, rows)
    )


def test_polling_continues_after_existing_files_are_processed(spark, tmp_path, ingest):
    write_csv(tmp_path / "landing" / "a.csv", [record()])
    query = ingest(available_now=False)
    try:
        while query.lastProgress is None:
            assert not query.awaitTermination(1)
    finally:
        query.stop()
    assert read_ingested_silver(spark, tmp_path).count() == 1


@pytest.mark.parametrize(
    "names",
    [STANDARD_FIELDS[::-1], STANDARD_FIELDS[:-1], (*STANDARD_FIELDS, "sentido")],
)
def test_header_mismatch_fails_ingestion_until_corrected(
    spark, tmp_path, ingest, names
):
    write_csv(tmp_path / "landing" / "wrong.csv", [record()], names)
    with pytest.raises(StreamingQueryException, match="wrong.csv"):
        ingest().awaitTermination()
    assert read_ingested_silver(spark, tmp_path).count() == 0

    write_csv(tmp_path / "landing" / "wrong.csv", [record()])
    ingest().awaitTermination()
    assert read_ingested_silver(spark, tmp_path).count() == 1
