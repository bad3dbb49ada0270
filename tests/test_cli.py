"""Test the CLI end to end, from source file ingestion to lake maintenance."""

import pyarrow.parquet as pq
import pytest

from roadlake.cli import main
from roadlake.plans.lake import Lake, read_silver
from roadlake.schema import FEED_SCHEMA
from tests.compare import sorted_rows
from tests.samples import (
    create_arrow_table,
    delete,
    create_feed_df,
    record,
    upsert,
    write_csv,
)


@pytest.fixture
def roadlake(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_builds_backfills_merges_and_compacts_lake(spark, roadlake, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    new_records = [record(id=1, km="7,5"), record(id=2)]
    backfill_records = [record(id=3, data_inversa="01/01/2019")]
    source_path = write_csv(tmp_path / "new.csv", new_records, encoding="latin-1")
    write_csv(tmp_path / "old" / "a.csv", backfill_records, encoding="latin-1")
    pq.write_table(
        create_arrow_table([delete(1, 2)], FEED_SCHEMA), tmp_path / "feed.parquet"
    )

    roadlake(
        "run", source_path, lake.root, "--encoding", "ISO-8859-1", "--km-decimal-comma"
    )
    roadlake("backfill", tmp_path / "old", lake.silver)
    roadlake("merge", tmp_path / "feed.parquet", lake.silver)
    roadlake("compact", lake.bronze)
    silver_df = read_silver(spark, lake.silver).select(
        "id", "km", "classificacao_acidente"
    )
    assert sorted_rows(silver_df) == [(1, 7.5, "Sem Vítimas"), (3, 12.5, "Sem Vítimas")]


def test_all_ingestion_commands_produce_same_silver_rows(spark, roadlake, tmp_path):
    source_path = write_csv(
        tmp_path / "landing" / "a.csv", [record(id=1), record(id=2, uf=None)]
    )
    batch_lake, explore_lake, quarantine_lake, streaming_lake = (
        Lake(str(tmp_path / name)) for name in "abcd"
    )
    roadlake("bronze", source_path, batch_lake.bronze)
    roadlake("silver", batch_lake.bronze, batch_lake.silver)
    roadlake("explore", source_path, explore_lake.root)
    roadlake("quarantine", source_path, quarantine_lake.root)
    roadlake(
        "ingest",
        tmp_path / "landing",
        streaming_lake.silver,
        tmp_path / "checkpoint",
        "--once",
    )
    for lake in (batch_lake, explore_lake, quarantine_lake, streaming_lake):
        assert sorted_rows(read_silver(spark, lake.silver).select("id")) == [(1,)]


def test_track_and_alert_deduplicate_feed_messages(spark, roadlake, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    feed_dir = tmp_path / "feed"
    roadlake("run", write_csv(tmp_path / "a.csv", [record(id=1)]), lake.root)
    create_feed_df(spark, [upsert(7, id=1, mortos=2)] * 2).write.parquet(str(feed_dir))

    roadlake(
        "track",
        feed_dir,
        tmp_path / "messages",
        tmp_path / "c1",
        "--what",
        "messages",
        "--once",
    )
    roadlake(
        "alert", feed_dir, lake.silver, tmp_path / "alerts", tmp_path / "c2", "--once"
    )
    for table in ("messages", "alerts"):
        assert sorted_rows(
            spark.read.parquet(str(tmp_path / table)).select("update_id")
        ) == [(7,)]


def test_named_query_prints_or_writes_result(
    spark, roadlake, awkward_dir, tmp_path, capsys
):
    roadlake("query", "count_matching", awkward_dir)
    assert "bronze_rows" in capsys.readouterr().out
    roadlake("query", "preview", awkward_dir, "--output", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5
    with pytest.raises(SystemExit):
        roadlake("query", "no_such_query", awkward_dir)


def test_creates_clusters_diffs_and_publishes_snapshot(spark, roadlake, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    feed_dir = tmp_path / "feed"
    snapshot_dir = tmp_path / "then"
    roadlake(
        "run", write_csv(tmp_path / "a.csv", [record(id=1), record(id=2)]), lake.root
    )
    create_feed_df(
        spark, [delete(1, 1), delete(2, 2, "2024-01-01T00:00:01")]
    ).write.parquet(str(feed_dir))

    roadlake("snapshot", lake.silver, feed_dir, snapshot_dir, "--as-of", "2024-01-01")
    roadlake("cluster", snapshot_dir, "--blocks", 4)
    roadlake("diff", lake.silver, snapshot_dir, tmp_path / "diff")
    roadlake("gold", snapshot_dir, lake.gold)
    assert sorted_rows(spark.read.parquet(str(tmp_path / "diff"))) == [
        (1, "removed", 1, 0, None)
    ]
    assert sorted_rows(
        spark.read.parquet(f"{lake.gold}/fact_accident").select("id")
    ) == [(2,)]
