"""End-to-end pipeline tests, from source file to output tables."""

import threading
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roadlake import dataset
from roadlake.plans import lake as jobs
from roadlake.plans.exploration import run_exploration
from roadlake.plans.lake import CleaningReport, Lake, read_bronze, read_silver, run_lake
from roadlake.plans.landing import load_landing
from roadlake.plans.quarantine import write_with_quarantine
from roadlake.schema import (
    BRONZE_SCHEMA,
    REQUIRED_FIELDS,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
    STANDARD_FIELDS,
)
from tests.compare import assert_same_table, sorted_rows
from tests.samples import (
    list_data_files,
    create_df,
    record,
    create_silver_df,
    write_csv,
)

RECORDS = [
    record(id=1, classificacao_acidente="NA", feridos_leves="0.5", relato='a; "b" \\'),
    record(id=2, data_inversa="01/01/2024", uf="sp ", km="7,5"),
    record(id=2, data_inversa="01/01/2024", uf="sp ", km="7,5"),
    record(id=3, data_inversa="31/02/2023"),
    record(id=4, uf=None),
]


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake(str(tmp_path / "lake"))


@pytest.fixture
def source(tmp_path) -> str:
    return write_csv(tmp_path / "accidents.csv", RECORDS)


def list_partition_dirs(table_path: str) -> set[str]:
    return {str(path.parent) for path in list_data_files(table_path)}


def test_run_writes_bronze_and_silver_tables(spark, source, lake):
    assert run_lake(spark, source, lake.root) == CleaningReport(
        rows=3, remaining_na_labels=0
    )

    assert list_partition_dirs(lake.bronze) == {
        "ano=2023/uf=SP",
        "ano=2024/uf=sp ",
        "ano=__HIVE_DEFAULT_PARTITION__/uf=SP",
        "ano=2023/uf=__HIVE_DEFAULT_PARTITION__",
    }
    assert sorted_rows(read_bronze(spark, lake.bronze).select("id", "ano", "uf")) == [
        ("1", 2023, "SP"),
        ("2", 2024, "sp "),
        ("2", 2024, "sp "),
        ("3", None, "SP"),
        ("4", 2023, None),
    ]
    assert list_partition_dirs(lake.silver) == {"ano=2023", "ano=2024"}
    for name in list_data_files(lake.silver):
        assert (
            pq.read_metadata(lake.silver / name).row_group(0).column(0).compression
            == "SNAPPY"
        )
    silver_df = read_silver(spark, lake.silver).select(*SILVER_COLUMNS)
    assert_same_table(silver_df, create_silver_df(spark, RECORDS))


def test_rerun_replaces_all_partitions_even_in_dynamic_overwrite_mode(
    spark, set_conf, source, lake, tmp_path
):
    set_conf("spark.sql.sources.partitionOverwriteMode", "dynamic")
    run_lake(spark, source, lake.root)
    # Simulate a truncated file left by an interrupted write.
    Path(lake.silver, "ano=2023", "part-broken.parquet").write_bytes(b"PAR1")
    run_lake(spark, write_csv(tmp_path / "next.csv", RECORDS[:1]), lake.root)
    assert (list_partition_dirs(lake.bronze), list_partition_dirs(lake.silver)) == (
        {"ano=2023/uf=SP"},
        {"ano=2023"},
    )
    assert read_silver(spark, lake.silver).count() == 1


def test_non_table_directory_is_not_overwritten(spark, source, tmp_path):
    with pytest.raises(FileExistsError, match="accidents.csv"):
        jobs.build_bronze(spark, source, str(tmp_path))
    assert Path(source).exists()


def test_run_waits_for_source_file(spark, source, lake, tmp_path):
    late_source = tmp_path / "late.csv"
    with pytest.raises(TimeoutError):
        run_lake(
            spark, str(late_source), lake.root, poll_seconds=0.01, timeout_seconds=0.05
        )
    assert not Path(lake.root).exists()

    threading.Timer(0.3, late_source.hardlink_to, [source]).start()
    assert (
        run_lake(
            spark, str(late_source), lake.root, poll_seconds=0.05, timeout_seconds=30
        ).rows
        == 3
    )


def test_columns_resolve_by_name_and_extra_columns_pass_through(spark, lake, tmp_path):
    columns = ["via.sentido", *(name.upper() for name in reversed(STANDARD_FIELDS))]
    records = [record(id=1) | {"via.sentido": "N"}, record(id=2)]
    run_lake(spark, write_csv(tmp_path / "wide.csv", records, columns), lake.root)
    assert read_bronze(spark, lake.bronze).count() == 2
    (row,) = read_silver(spark, lake.silver).collect()
    assert (row["id"], row["via.sentido"], row["latitude"]) == (1, "N", -23.5)


def test_header_validation_checks_only_required_fields(spark, lake, tmp_path):
    assert run_lake(
        spark, write_csv(tmp_path / "a.csv", RECORDS, REQUIRED_FIELDS), lake.root
    ).rows
    files = list_data_files(lake.root)
    with pytest.raises(ValueError, match="lacks longitude"):
        run_lake(
            spark,
            write_csv(tmp_path / "b.csv", RECORDS, REQUIRED_FIELDS[:-1]),
            lake.root,
        )
    (tmp_path / "empty.csv").touch()
    with pytest.raises(ValueError, match="lacks data_inversa"):
        run_lake(spark, str(tmp_path / "empty.csv"), lake.root)
    assert list_data_files(lake.root) == files


def test_header_only_file_produces_empty_readable_tables(spark, lake, tmp_path):
    assert run_lake(spark, write_csv(tmp_path / "none.csv", []), lake.root).rows == 0
    assert set(read_bronze(spark, lake.bronze).schema) == set(BRONZE_SCHEMA)
    assert set(read_silver(spark, lake.silver).schema) == set(SILVER_SCHEMA)
    assert (
        spark.read.parquet(lake.bronze).count()
        == spark.read.parquet(lake.silver).count()
        == 0
    )


def test_numeric_state_partition_value_is_read_as_string(spark, lake, tmp_path):
    jobs.build_bronze(
        spark, write_csv(tmp_path / "a.csv", [record(uf="007")]), lake.bronze
    )
    assert (
        jobs.read_bronze_partition(spark, lake.bronze, 2023, "007").first().uf == "007"
    )


def test_partition_read_does_not_open_other_partitions(spark, lake, tmp_path):
    records = [*RECORDS, record(id=5, uf="a/b%")]
    jobs.build_bronze(spark, write_csv(tmp_path / "a.csv", records), lake.bronze)
    assert jobs.read_bronze_partition(spark, lake.bronze, 1999, "SP").collect() == []
    for name in list_data_files(lake.bronze):
        if not name.parent.name.startswith("uf=a"):
            # Corrupt the file so that any attempt to read it fails.
            (lake.bronze / name).write_bytes(b"not Parquet")
    partition_df = jobs.read_bronze_partition(spark, lake.bronze, 2023, "a/b%")
    assert sorted_rows(partition_df.select("id", "ano", "uf")) == [("5", 2023, "a/b%")]


def test_silver_is_rebuilt_without_modifying_bronze(spark, source, lake):
    jobs.build_bronze(spark, source, lake.bronze)
    bronze_files = list_data_files(lake.bronze)
    jobs.build_silver(spark, lake.bronze, lake.silver, km_decimal_comma=True)
    assert list_data_files(lake.bronze) == bronze_files
    assert sorted_rows(read_silver(spark, lake.silver).select("km")) == [
        (7.5,),
        (7.5,),
        (12.5,),
    ]


def test_exploration_repairs_labels_from_integer_counts(spark, source, lake):
    report = run_exploration(spark, source, lake.root)
    assert (report.null_types_after_filter, report.na_labels_before_repair) == (0, 1)
    assert sorted_rows(report.labels_after_repair) == [
        ("Sem Vitimas",),
        ("Sem Vítimas",),
    ]
    non_label_columns = [
        name for name in SILVER_COLUMNS if name != "classificacao_acidente"
    ]
    actual_df = read_silver(spark, lake.silver).select(non_label_columns)
    assert_same_table(
        actual_df, create_silver_df(spark, RECORDS).select(non_label_columns)
    )


def test_every_record_is_written_to_silver_or_quarantine(spark, lake):
    for _ in range(2):
        report = write_with_quarantine(
            create_df(spark, [*RECORDS, record(id="", km="")]), lake.root
        )
    quarantined_df = spark.read.parquet(lake.quarantine).select(
        "id", "missing_columns", "bad_date"
    )
    assert sorted_rows(quarantined_df) == [
        (None, "id,km", False),
        ("3", None, True),
        ("4", "uf", False),
    ]
    assert report.rows == read_silver(spark, lake.silver).count() == 3


def test_landing_load_records_reasons_for_skipped_files(spark, awkward_dir, lake):
    reports = [
        load_landing(*dataset.landing(spark, awkward_dir), lake.root) for _ in range(2)
    ]
    assert reports[0].rows == reports[1].rows == read_silver(spark, lake.silver).count()
    skipped_df = spark.read.parquet(lake.deliveries).filter("status != 'accepted'")
    assert sorted_rows(skipped_df.select("file_id", "status", "reason")) == [
        (1, "superseded", "sent again as file 11"),
        (2, "superseded", "sent again as file 12"),
        (6, "rejected", "header lacks id"),
        (9, "rejected", "no header"),
        (10, "rejected", "no header"),
    ]


def test_run_accepts_glob_pattern(spark, tmp_path):
    for index, name in enumerate(["ok1", "ok2", "other"]):
        write_csv(tmp_path / f"{name}.csv", [record(id=index)])
    report = run_lake(
        spark, str(tmp_path / "ok*.csv"), str(tmp_path / "lake"), timeout_seconds=0
    )
    assert report.rows == 2
