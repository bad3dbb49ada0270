"""Backfill the silver table from archived exports."""

from pyspark.sql import DataFrame

from roadlake.operators.layers import raw_to_silver
from roadlake.schema import SILVER_PARTITIONS
from roadlake.sources.tables import replace_partitions


def backfill_years(archived_records: DataFrame, silver_path: str) -> None:
    """Overwrite each silver year partition that has archived records left after cleaning.

    Archived and existing rows are never mixed within a year, and other partitions are untouched.
    The new rows depend only on the archives, so an interrupted backfill is safe to rerun.
    """
    replace_partitions(
        raw_to_silver(archived_records.drop("archive_id")),
        silver_path,
        SILVER_PARTITIONS,
    )
