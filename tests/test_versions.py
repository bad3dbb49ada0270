"""Tests for silver table snapshots, version diffs, clustering and the gold layer."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import lit
from roadlake.plans.clustering import cluster_by_position
from roadlake.plans.gold import build_gold, read_star
from roadlake.plans.lake import write_by_year, read_silver
from roadlake.plans.snapshots import compare_versions, write_snapshot
from tests.compare import assert_same_table, select, sorted_rows
from tests.samples import (
    list_data_files,
    delete,
    create_feed_df,
    record,
    create_silver_df,
    upsert,
)
from tests.test_maintenance import stopped_while_replacing


def test_snapshot_applies_only_updates_received_by_cutoff(spark, tmp_path):
    silver = create_silver_df(
        spark, [record(id=1), record(id=2), record(id=2), record(id="NA")]
    )
    feed = [
        upsert(5, "2024-07-01T00:00:00", id=1),
        delete(9, 1, "2024-07-01T00:00:01"),
        delete(1, 2, "2024-07-01T00:00:01"),
        upsert(7, "2024-01-01T00:00:00", id=3),
        upsert(6, "2024-02-01T00:00:00", id=3),
    ]
    write_snapshot(
        silver, create_feed_df(spark, feed * 2), datetime(2024, 7, 1), str(tmp_path)
    )
    snapshot_df = read_silver(spark, str(tmp_path)).select("id", "update_id")
    assert sorted_rows(snapshot_df) == [
        (None, None),
        (1, 5),
        (2, None),
        (2, None),
        (3, 7),
    ]


def test_version_diff_compares_rows_as_multisets_and_column_values_as_sets(spark):
    before = [
        record(id=1, km=0),
        record(id=2),
        record(id=4),
        record(id=5, mortos=0, ilesos="NA"),
    ]
    after = [record(id=1, km="-0"), record(id=3), record(id=4), record(id=4)]
    after += [record(id=5, mortos="NA", ilesos=0), record(id="x", uf="sp")]
    before += [record(id="NA"), record(id=6, br=1, km=1), record(id=6, br=2, km=2)]
    after += [record(id=6, br=1, km=2), record(id=6, br=2, km=1)]
    diff_df = compare_versions(
        create_silver_df(spark, before), create_silver_df(spark, after)
    )
    assert sorted_rows(diff_df) == [
        (None, "changed", 1, 1, "uf"),
        (2, "removed", 1, 0, None),
        (3, "added", 0, 1, None),
        (4, "changed", 1, 2, None),
        (5, "changed", 1, 1, "mortos,ilesos,percentual_fatalidades"),
        (6, "changed", 2, 2, None),
    ]


def test_clustering_preserves_columns_splits_skewed_block_and_recovers_from_crash(
    spark, tmp_path
):
    records = [record(latitude=f"-{n}", longitude=f"-4{n % 7}") for n in range(1, 30)]
    silver = create_silver_df(spark, records + [record(latitude="NA")] * 90)
    path = str(tmp_path)
    write_by_year(silver.withColumn("sentido", lit("norte")), path)
    before = read_silver(spark, path).toArrow()
    with stopped_while_replacing(path, "ano=2023"):
        cluster_by_position(spark, path, blocks=9)
    cluster_by_position(spark, path, blocks=5, file_rows=30)

    assert_same_table(read_silver(spark, path).drop("block_no"), before)
    block_files = set(
        read_silver(spark, path).select("block_no", "_metadata.file_name").collect()
    )
    assert len(block_files) == len(list_data_files(path))
    assert Counter(block for block, _ in block_files) == {0: 3, 1: 1, 2: 1, 3: 1, 4: 1}


def test_dimension_surrogate_keys_are_stable_when_silver_changes(spark, tmp_path):
    def build_road_keys(*highways) -> dict:
        build_gold(
            create_silver_df(spark, [record(br=br) for br in highways]), str(tmp_path)
        )
        return dict(read_star(spark, str(tmp_path)).select("br", "road_key").collect())

    old_keys = build_road_keys(1, 2, "NA", "NA")
    new_keys = build_road_keys(3, "NA", 2)
    assert new_keys == {2: old_keys[2], None: old_keys[None], 3: new_keys[3]}
    assert new_keys[3] not in old_keys.values()
    assert spark.read.parquet(str(tmp_path / "dim_road")).count() == 4
