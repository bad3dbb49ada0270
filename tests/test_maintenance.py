"""Tests for in-place table maintenance jobs, including recovery from interrupted runs."""

import itertools
import shutil
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from roadlake.operators.layers import to_bronze
from roadlake.plans import compaction
from roadlake.plans.backfill import backfill_years
from roadlake.plans.compaction import compact_bronze_table
from roadlake.plans.lake import write_bronze, write_by_year, read_bronze, read_silver
from roadlake.plans.merge import merge_updates, read_merged_silver
from roadlake.plans.totals import refresh_monthly_totals, store_monthly_totals
from roadlake.schema import ARCHIVE_SCHEMA, BRONZE_PARTITIONS
from roadlake.sources import tables
from roadlake.sources.archives import LEGACY_ENCODING, read_archives
from roadlake.sources.storage import ManagedFolder
from tests.compare import sorted_rows
from tests.samples import (
    HEADER,
    list_data_files,
    delete,
    create_feed_df,
    create_df,
    line,
    record,
    create_silver_df,
    upsert,
)


def date_field_for_year(year: int) -> dict:
    return {"data_inversa": f"05/03/{year}"}


EXISTING_RECORDS = [
    record(id=1, **date_field_for_year(2020)),
    record(id=2, **date_field_for_year(2021), mortos=1),
    record(id=2, **date_field_for_year(2021), mortos=1),
    record(id=3, **date_field_for_year(2021)),
    record(id=4, **date_field_for_year(2021)),
    record(id="NA", **date_field_for_year(2021)),
    record(id=5, **date_field_for_year(2022)),
]
FEED_MESSAGES = [
    upsert(11, "2024-01-01T00:00:00", id=" 1", **date_field_for_year(2023), mortos=3),
    upsert(10, "2024-06-01T00:00:00", id="1", **date_field_for_year(2019)),
    delete(12, "2.0"),
    upsert(13, id=3, relato=""),
    delete(14, 99),
    upsert(15, id="NA"),
]
EXPECTED_MERGED_ROWS = [
    (None, 2021, None),
    (1, 2023, 11),
    (4, 2021, None),
    (5, 2022, None),
]


@pytest.fixture
def table(tmp_path) -> str:
    return str(tmp_path / "table")


@pytest.fixture
def silver(spark, table) -> str:
    write_by_year(create_silver_df(spark, EXISTING_RECORDS), table)
    return table


@contextmanager
def stopped_while_replacing(table: str, partition: str):
    """Interrupt a job between deleting a partition's old files and publishing its new ones."""

    def interrupt_publish(*_):
        shutil.rmtree(Path(table, partition))
        raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(tables, "_publish", interrupt_publish)
        yield


def list_partition_files(table: str, partition: str) -> set[Path]:
    return {path for path in list_data_files(table) if str(path.parent) == partition}


def read_merged_rows(spark, path: str) -> list[tuple]:
    return sorted_rows(read_merged_silver(spark, path).select("id", "ano", "update_id"))


def test_merge_rewrites_only_affected_partitions(spark, silver):
    unaffected_files = list_partition_files(silver, "ano=2022")
    assert merge_updates(create_feed_df(spark, FEED_MESSAGES * 2), silver) == [
        2020,
        2021,
        2023,
    ]
    assert read_merged_rows(spark, silver) == EXPECTED_MERGED_ROWS
    assert list_partition_files(silver, "ano=2022") == unaffected_files
    assert not any(Path(silver, "_rewrites").iterdir())


def test_merge_ignores_replayed_and_stale_messages(spark, silver):
    merge_updates(create_feed_df(spark, FEED_MESSAGES), silver)
    files = list_data_files(silver)
    assert merge_updates(create_feed_df(spark, FEED_MESSAGES), silver) == []
    assert merge_updates(create_feed_df(spark, FEED_MESSAGES[1:2]), silver) == []
    assert list_data_files(silver) == files


def test_results_are_independent_of_feed_batching_order_and_replay(
    spark, silver, tmp_path
):
    feed = [*FEED_MESSAGES, upsert(5, id=2), upsert(6, id=3), upsert(7, id=99)]
    snapshot_df = create_silver_df(spark, EXISTING_RECORDS)
    incremental_path = f"{tmp_path}/a"
    single_batch_path = f"{tmp_path}/b"
    for path in (incremental_path, single_batch_path):
        store_monthly_totals(snapshot_df, path)
    refresh_monthly_totals(snapshot_df, create_feed_df(spark, feed), single_batch_path)
    for batch in (feed[5:] + feed[:1], feed[1:5], feed[5:]):
        merge_updates(create_feed_df(spark, batch), silver)
        refresh_monthly_totals(
            snapshot_df, create_feed_df(spark, batch), incremental_path
        )
    assert read_merged_rows(spark, silver) == EXPECTED_MERGED_ROWS
    assert sorted_rows(spark.read.parquet(incremental_path)) == sorted_rows(
        spark.read.parquet(single_batch_path)
    )


def test_merge_preserves_column_missing_from_some_partitions(spark, table):
    extended_df = create_silver_df(spark, EXISTING_RECORDS).withColumn(
        "sentido", lit("norte")
    )
    write_by_year(extended_df, table)
    backfill_years(create_df(spark, [record(id=7, **date_field_for_year(2018))]), table)
    merge_updates(
        create_feed_df(spark, [upsert(1, id=3, **date_field_for_year(2021))]), table
    )
    merged_df = (
        read_silver(spark, table).filter("id IN (3, 4, 7)").select("id", "sentido")
    )
    assert sorted_rows(merged_df) == [(3, None), (4, "norte"), (7, None)]


def test_interrupted_rewrite_recovers_by_moving_remaining_staged_files(spark, table):
    def create_range_df(start: int):
        return spark.range(start, start + 60, 1, 4).selectExpr(
            "id", "if(id % 2 = 0, '07', '/') k"
        )

    def fail_on_fourth_rename(*args):
        if next(call_counter) == 3:
            raise KeyboardInterrupt
        original_rename(*args)

    tables.write_table(create_range_df(0), table, ["k"])
    original_rename = tables.storage.rename
    call_counter = itertools.count()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(tables.storage, "rename", fail_on_fourth_rename)
        tables.rewrite_partitions(create_range_df(100), table, ["k"])
    (staged_suffix,) = {
        path.name[11:] for path in Path(table, "_rewrites").rglob("*.parquet")
    }
    tables.recover_pending_rewrites(spark, table, ["k"])
    assert sorted_rows(tables.read_table(spark, table)) == sorted_rows(
        create_range_df(100)
    )
    assert (
        sum(path.name.endswith(staged_suffix) for path in list_data_files(table)) == 6
    )


def test_interrupted_merge_is_recovered_exactly_once_by_next_merge(spark, silver):
    with stopped_while_replacing(silver, "ano=2021"):
        merge_updates(create_feed_df(spark, FEED_MESSAGES), silver)
    merge_updates(create_feed_df(spark, FEED_MESSAGES), silver)
    assert read_merged_rows(spark, silver) == EXPECTED_MERGED_ROWS

    for _ in range(2):
        merge_updates(create_feed_df(spark, [delete(20, 4)]), silver)
    merge_updates(create_feed_df(spark, []), silver)
    assert read_merged_rows(spark, silver) == [
        row for row in EXPECTED_MERGED_ROWS if row[0] != 4
    ]


def test_partially_deleted_staging_directory_is_not_republished(
    spark, silver, monkeypatch
):
    def remove_all_but_ready_marker(folder):
        for path in Path(folder.path).iterdir():
            if path.name != "_READY":
                shutil.rmtree(path) if path.is_dir() else path.unlink()

    monkeypatch.setattr(ManagedFolder, "remove", remove_all_but_ready_marker)
    for _ in range(2):
        merge_updates(create_feed_df(spark, FEED_MESSAGES), silver)
    assert read_merged_rows(spark, silver) == EXPECTED_MERGED_ROWS


def test_backfill_replaces_only_years_with_valid_rows(spark, silver):
    archived_records = [
        record(id=7, **date_field_for_year(2019)),
        record(id=8, **date_field_for_year(2021), municipio="Poço"),
        record(id=9, **date_field_for_year(2022), uf=None),
    ]
    content = "\r\n".join([HEADER, *map(line, archived_records)]).encode("latin-1")
    archives_df = create_df(
        spark, [{"archive_id": 1, "file_bytes": content}], ARCHIVE_SCHEMA
    )
    unaffected_files = list_partition_files(silver, "ano=2020") | list_partition_files(
        silver, "ano=2022"
    )
    for _ in range(2):
        backfill_years(read_archives(archives_df, LEGACY_ENCODING), silver)
    assert sorted_rows(read_silver(spark, silver).select("ano", "id", "municipio")) == [
        (2019, 7, "Vila Alta"),
        (2020, 1, "Vila Alta"),
        (2021, 8, "Poço"),
        (2022, 5, "Vila Alta"),
    ]
    assert unaffected_files <= list_data_files(silver)


def test_monthly_totals_apply_corrections_and_recover_from_interruption(spark, table):
    silver_df = create_silver_df(spark, EXISTING_RECORDS)
    feed_df = create_feed_df(spark, FEED_MESSAGES)
    store_monthly_totals(silver_df, table)
    with stopped_while_replacing(table, "ano=2021"):
        refresh_monthly_totals(
            silver_df, create_feed_df(spark, FEED_MESSAGES[1:2]), table
        )
    for _ in range(2):
        refresh_monthly_totals(silver_df, feed_df, table)
        assert sorted_rows(spark.read.parquet(table).drop("uf", "ano")) == [
            (date(2020, 3, 1), 1, 0, 0, 0, True),
            (date(2021, 3, 1), 5, 2, 2, 0, True),
            (date(2022, 3, 1), 1, 1, 0, 0, False),
            (date(2023, 3, 1), 0, 1, 0, 3, True),
        ]


@pytest.fixture
def fragmented(spark, table) -> str:
    """Create a bronze table with one file for state BA and four each for SP and the null state."""
    write_bronze(to_bronze(create_df(spark, [record(uf="BA")])), table)
    df = to_bronze(create_df(spark, [record()] * 200 + [record(uf=None)])).coalesce(1)
    for _ in range(4):
        tables.append_table(df, table, BRONZE_PARTITIONS)
    return table


def test_compaction_leaves_one_file_per_small_partition(spark, fragmented):
    expected_rows = sorted_rows(read_bronze(spark, fragmented))
    unaffected_files = list_partition_files(fragmented, "ano=2023/uf=BA")
    assert sorted_rows(compact_bronze_table(spark, fragmented)) == [
        (2023, None, 4, 4, 1),
        (2023, "BA", 1, 1, 1),
        (2023, "SP", 800, 4, 1),
    ]
    files = list_data_files(fragmented)
    assert len(files) == 3 and unaffected_files <= files
    assert sorted_rows(read_bronze(spark, fragmented)) == expected_rows
    compact_bronze_table(spark, fragmented)
    assert list_data_files(fragmented) == files


def test_compaction_evenly_splits_large_partition_of_duplicate_rows(spark, table):
    df = to_bronze(create_df(spark, [record()] * 1_200)).repartition(12)
    tables.append_table(df, table, BRONZE_PARTITIONS)
    total_bytes = sum((table / name).stat().st_size for name in list_data_files(table))
    report_df = compact_bronze_table(spark, table, total_bytes // 3)
    assert sorted_rows(report_df) == [(2023, "SP", 1_200, 12, 3)]
    rows_per_file = (
        spark.read.parquet(table).groupBy("_metadata.file_name").count().collect()
    )
    assert all(300 < row["count"] < 500 for row in rows_per_file)


def test_compaction_uses_one_task_per_output_file(spark, table, monkeypatch):
    states = [f"S{index}" for index in range(spark.sparkContext.defaultParallelism + 4)]
    df = to_bronze(
        create_df(spark, [record(uf=state) for state in [*states, None]])
    ).coalesce(1)
    for _ in range(2):
        tables.append_table(df, table, BRONZE_PARTITIONS)
    rows_per_task = []

    def rewrite_spy(repartitioned_df, *args):
        tasks_df = repartitioned_df.select(spark_partition_id().alias("task"))
        rows_per_task.extend(tasks_df.groupBy("task").count().collect())
        tables.rewrite_partitions(repartitioned_df, *args)

    monkeypatch.setattr(compaction, "rewrite_partitions", rewrite_spy)
    assert {row[2:] for row in sorted_rows(compact_bronze_table(spark, table))} == {
        (2, 2, 1)
    }
    assert [row["count"] for row in rows_per_task] == [2] * (len(states) + 1)


def test_interrupted_compaction_followed_by_append_loses_no_rows(spark, fragmented):
    with stopped_while_replacing(fragmented, "ano=2023/uf=SP"):
        compact_bronze_table(spark, fragmented)
    tables.append_table(
        to_bronze(create_df(spark, [record()])), fragmented, BRONZE_PARTITIONS
    )
    report_df = compact_bronze_table(spark, fragmented).select(
        "uf", "row_count", "files_after"
    )
    assert sorted_rows(report_df) == [(None, 4, 1), ("BA", 1, 1), ("SP", 801, 1)]


def test_compaction_merges_schemas_across_appends(spark, table):
    for name in ("a", "b"):
        df = to_bronze(create_df(spark, [record()])).withColumn(name, lit(name))
        tables.append_table(df, table, BRONZE_PARTITIONS)
    assert sorted_rows(compact_bronze_table(spark, table)) == [(2023, "SP", 2, 2, 1)]
    assert sorted_rows(read_bronze(spark, table).select("a", "b")) == [
        (None, "b"),
        ("a", None),
    ]


def test_compaction_handles_empty_table(spark, table):
    write_bronze(to_bronze(create_df(spark, [])), table)
    assert compact_bronze_table(spark, table).collect() == []


def test_append_does_not_commit_orphaned_files_from_failed_append(spark, table):
    spark.range(5).write.parquet(
        f"{table}/_temporary/0/task_202401010000_0001_m_000000"
    )
    tables.append_table(spark.range(2), table)
    assert sorted_rows(spark.read.parquet(table)) == [(0,), (1,)]
