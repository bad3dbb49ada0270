"""Quarantine the records that cleaning drops, so that they can be followed up with the source."""

from pyspark.sql import DataFrame

from roadlake.functions.columns import as_column, concat_matching_names
from roadlake.operators.layers import (
    has_bad_date,
    is_complete_record,
    normalise_records,
    raw_to_silver,
)
from roadlake.plans.lake import CleaningReport, Lake, write_by_year
from roadlake.sources.tables import write_table


def get_rejected_records(raw: DataFrame) -> DataFrame:
    """Return records excluded from silver, as strings, with `missing_columns` and `bad_date`."""
    rejected = normalise_records(raw.filter(~is_complete_record(raw.columns)))
    missing = concat_matching_names(
        {name: as_column(name).isNull() for name in rejected.columns}
    )
    return rejected.withColumns(
        {"missing_columns": missing, "bad_date": has_bad_date()}
    )


def write_with_quarantine(raw: DataFrame, lake_dir: str) -> CleaningReport:
    """Overwrite the silver and quarantine tables, routing each record to exactly one of them."""
    lake = Lake(lake_dir)
    # Rebalance to avoid small files: rejects are only a few per cent of each input split.
    write_table(get_rejected_records(raw).hint("rebalance"), lake.quarantine)
    return write_by_year(raw_to_silver(raw), lake.silver)
