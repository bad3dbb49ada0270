"""Tests for physical plan properties that affect job scalability."""

import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from roadlake import dataset, workspace
from roadlake.inspection.queries import (
    csv_scan_latin1,
    filter_equals,
    filter_is_null,
    filter_not_null,
    type_accidents,
)
from roadlake.operators.joins import join_lookup
from roadlake.operators.layers import raw_to_silver, to_silver
from roadlake.plans.lake import write_bronze, read_bronze, read_bronze_partition
from roadlake.quality.queries import (
    conversion_loss_audit,
    landing_file_audit,
    recovered_records,
)
from roadlake.reports import queries as reports
from roadlake.sources.tables import (
    rebalance_partitions,
    replace_partitions,
    rewrite_partitions,
    write_table,
)
from roadlake.spatial.queries import double_report_groups, fill_missing_highway
from tests.samples import list_data_files

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_HUGE_METHOD_LIMIT = 8_000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def bronze_path(spark, awkward_dir, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("bronze"))
    write_bronze(dataset.bronze(spark, awkward_dir), path)
    return path


def test_silver_pushes_down_filters_without_shuffle_or_udfs(
    spark, data_dir, bronze_path, explain
):
    for silver_df in (
        dataset.silver(spark, data_dir),
        to_silver(read_bronze(spark, bronze_path)),
    ):
        plan = explain(silver_df)
        assert re.search(r"PushedFilters: .*IsNotNull\(relato\)", plan)
        assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize("query", [filter_equals, filter_is_null, filter_not_null])
def test_single_filters_are_pushed_down(spark, data_dir, explain, query):
    assert re.search(
        r"PushedFilters: .*EqualTo\(\w+_acidente,", explain(query(spark, data_dir))
    )


def test_partition_read_prunes_other_years_and_states(spark, bronze_path, explain):
    plan = explain(read_bronze_partition(spark, bronze_path, 2023, "MG"))
    assert re.search(r"PartitionFilters: .*\(ano#\d+ = 2023\), \(uf#\d+ = MG\)", plan)


def test_wide_conversion_codegen_stays_below_jit_limit(
    spark, data_dir, set_conf, explain
):
    set_conf("spark.sql.adaptive.enabled", False)
    archive_silver_df = raw_to_silver(csv_scan_latin1(spark, data_dir))
    queries = (dataset.silver, type_accidents, conversion_loss_audit, recovered_records)
    for df in (archive_silver_df, *(query(spark, data_dir) for query in queries)):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert 0 < max(map(int, method_sizes)) < JIT_HUGE_METHOD_LIMIT


def test_line_is_split_once_when_filtering_on_many_fields(spark, data_dir, explain):
    plan = explain(raw_to_silver(csv_scan_latin1(spark, data_dir)))
    assert len(re.findall(r"split\(line_text#", plan)) == 1


def test_skewed_key_is_split_when_joined_to_its_own_aggregate(
    spark, set_conf, many_tasks
):
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(0, 200_000, 1, 16).selectExpr("if(id % 4 > 0, 0, id) AS key", "id")
    aggregated_df = df.groupBy("key").agg(F.max("id").alias("last"))
    joined_df = join_lookup(df, aggregated_df, ["key"]).filter("id <= last")
    rows_per_task = (
        joined_df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in rows_per_task) < 30_000


def test_rebalance_splits_only_skewed_partitions_into_multiple_files(
    spark, set_conf, tmp_path
):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    df = spark.range(0, 400_000, 1, 16).selectExpr(
        "if(id % 100 > 0, 'hot', 'cold') AS uf", "id"
    )
    write_table(rebalance_partitions(df, ["uf"]), str(tmp_path), ["uf"])
    partition_dirs = [path.parent.name for path in list_data_files(tmp_path)]
    assert partition_dirs.count("uf=cold") == 1 and partition_dirs.count("uf=hot") > 4


@pytest.mark.parametrize("write", [write_table, replace_partitions, rewrite_partitions])
def test_task_starts_writing_before_consuming_all_input(spark, tmp_path, write):
    def add_file_count(batches):
        for batch in batches:
            file_count = len([*tmp_path.rglob("*.parquet")])
            yield batch.append_column("files", pa.repeat(file_count, len(batch)))

    df = spark.range(0, 3_000_000, 1, 1).selectExpr("2020 + id % 5 AS ano")
    write(df.mapInArrow(add_file_count, "ano long, files long"), str(tmp_path), ["ano"])
    stats_df = spark.read.parquet(str(tmp_path)).agg(count("*"), F.max("files"))
    assert tuple(stats_df.first()) == (3_000_000, 5)


def test_task_spanning_many_years_writes_one_file_per_partition(spark, tmp_path):
    df = spark.range(0, 3_000, 1, 1).selectExpr("id", "int(2000 + id % 30) AS ano")
    write_table(df, str(tmp_path), ["ano"])
    assert len(list_data_files(tmp_path)) == 30
    assert sorted(spark.read.parquet(str(tmp_path)).collect()) == df.collect()


@pytest.mark.parametrize(
    "query",
    [
        reports.state_year_rollup,
        reports.fatal_factor_combinations,
        reports.worst_accidents_per_state,
        reports.approx_distinct_counts,
        reports.frequent_road_posts,
        reports.review_sample,
    ],
)
def test_reports_that_reuse_aggregates_scan_once(
    spark, data_dir, set_conf, explain, query
):
    set_conf("spark.sql.adaptive.enabled", False)
    plan = explain(query(spark, data_dir))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == 1
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_review_sample_prunes_rows_before_shuffle(spark, data_dir, explain):
    plan = explain(reports.review_sample(spark, data_dir), "simple")
    assert len(re.findall("Exchange", plan)) == 1
    assert re.search(
        r"Exchange hashpartitioning\(ano#\d+, uf#\d+, \d+\).*\n.*MapInArrow", plan
    )


def test_file_audit_result_does_not_rescan_landing_lines(spark, data_dir, explain):
    assert "landing_lines" not in explain(landing_file_audit(spark, data_dir))


@pytest.mark.parametrize(
    ("query", "kept"), [(double_report_groups, 1), (fill_missing_highway, 2)]
)
def test_iterative_queries_clean_up_unused_scratch_tables(
    spark, awkward_dir, query, kept
):
    shared_dir = Path(workspace.get_shared_folder(spark).removeprefix("file:"))
    existing_paths = set(shared_dir.iterdir())
    query(spark, awkward_dir)
    assert len(set(shared_dir.iterdir()) - existing_paths) == kept


def create_mock_session(master: str, **settings: str) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_tables_are_written_to_shared_folder(spark):
    files = workspace.materialize(spark.range(3), "test").inputFiles()
    shared_dir = workspace.get_shared_folder(spark).removeprefix("file:")
    assert files and all(shared_dir in name for name in files)
    cluster_session = create_mock_session(
        "yarn", **{workspace.CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert workspace.get_shared_folder(cluster_session) == "hdfs:///shared"


def test_cluster_session_does_not_fall_back_to_local_folder():
    assert workspace.get_shared_folder(create_mock_session("local[2]"))
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_shared_folder(create_mock_session("yarn"))
