"""Data quality queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roadlake import dataset
from roadlake.operators.rows import drop_incomplete
from roadlake.quality import (
    cleaning,
    deliveries,
    profile,
    recovery,
    stability,
    versions,
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column: null, placeholder and distinct counts, max length and mode."""
    return profile.profile_columns(dataset.load_raw_extract(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each severity label, accident type, cause and town to its canonical spelling."""
    return profile.build_spelling_map(dataset.silver(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and deaths retained in silver or dropped, by year and state."""
    return cleaning.reconcile_layers(dataset.bronze(spark, data_dir))


def conversion_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values silently cast to null in silver, by year and column."""
    return cleaning.count_cast_failures(dataset.load_complete_bronze(spark, data_dir))


def severity_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source severity labels with the labels implied by casualty counts."""
    return cleaning.audit_labels(dataset.load_complete_bronze(spark, data_dir))


def head_count_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver rows with inconsistent person counts."""
    return cleaning.find_inconsistent_counts(dataset.silver(spark, data_dir))


def repeated_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate accident ids in the extract and where their rows conflict."""
    return versions.repeated_ids(dataset.load_raw_extract(spark, data_dir))


def one_row_per_accident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate silver by accident id, keeping the most severe row."""
    return versions.deduplicate_by_severity(dataset.silver(spark, data_dir))


def accident_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accident's version history from the update feed, with changes per version."""
    return versions.build_version_history(dataset.feed(spark, data_dir))


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check landing files for header changes, ragged rows, row count mismatches and duplicates."""
    return deliveries.audit_files(*dataset.landing(spark, data_dir))


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each column in the landing files was seen and how many rows populate it."""
    return deliveries.report_schema_drift(*dataset.landing(spark, data_dir))


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise reporting delays by state for accidents missing from the extract."""
    feed = dataset.feed(spark, data_dir)
    extract = dataset.load_raw_extract(spark, data_dir)
    return deliveries.compute_reporting_delays(feed, extract)


def recovered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose malformed but unambiguous dates, times or numbers were repaired."""
    records = recovery.recover_values(dataset.load_raw_extract(spark, data_dir))
    return drop_incomplete(records, ["recovered_columns"])


def swapped_day_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid dates whose day and month were probably swapped."""
    return recovery.find_month_first_dates(dataset.silver(spark, data_dir))


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year distribution drift in states, types, labels, causes and weather."""
    return stability.compute_yearly_drift(dataset.silver(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest reporting gap per state and year, and flag improbable ones."""
    return stability.find_longest_gaps(dataset.bronze(spark, data_dir))
