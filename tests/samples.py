"""Builders for small test datasets. All accident records are synthetic."""

from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadlake.dataset import TABLE_SCHEMAS
from roadlake.operators.layers import raw_to_silver
from roadlake.schema import FEED_SCHEMA, RAW_SCHEMA, STANDARD_FIELDS
from tests.compare import utc

HEADER = ";".join(STANDARD_FIELDS)

_DEFAULT_CSV_ROW = (
    "1;05/03/2023;08:05:00;SP;116;12.5;Batida;Sem Vítimas;2;0;0;0;2;0;0;1;-23,5;-46,25;"
    "Vila Alta;Sono;Chuva;Sem testemunhas."
)


def record(**overrides: object) -> dict:
    """Build a complete source record from the defaults and the given field overrides."""
    string_overrides = {
        name: None if value is None else str(value) for name, value in overrides.items()
    }
    return dict(zip(STANDARD_FIELDS, _DEFAULT_CSV_ROW.split(";"))) | string_overrides


def upsert(
    update_id: int, received_at: str = "2024-01-01T00:00:00", **overrides: object
) -> dict:
    """Build a change feed upsert message with `record(**overrides)` as its payload."""
    envelope = {
        "update_id": update_id,
        "received_at": utc(received_at),
        "change_kind": "upsert",
    }
    return envelope | record(**overrides)


def delete(
    update_id: int, accident_id: object, received_at: str = "2024-01-01T00:00:00"
) -> dict:
    """Build a change feed delete message for an accident."""
    fields = dict.fromkeys(STANDARD_FIELDS) | {"id": accident_id}
    return upsert(update_id, received_at, **fields) | {"change_kind": "delete"}


def line(values: dict, names: Sequence[str] = STANDARD_FIELDS) -> str:
    """Format a record as a semicolon-delimited CSV line."""
    fields = (values.get(name.lower()) or "" for name in names)
    return ";".join(
        '"' + f.replace('"', '""') + '"' if {";", '"'} & set(f) else f for f in fields
    )


def write_csv(
    path: Path,
    records: Iterable[dict],
    names: Sequence[str] = STANDARD_FIELDS,
    encoding="utf-8",
) -> str:
    """Write records to a semicolon-delimited CSV file with a header."""
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [";".join(names), *(line(values, names) for values in records)]
    path.write_text("\n".join(lines) + "\n", encoding=encoding)
    return str(path)


def create_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = RAW_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_feed_df(spark: SparkSession, messages: Iterable[dict]) -> DataFrame:
    return create_df(spark, messages, FEED_SCHEMA)


def create_silver_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return raw_to_silver(create_df(spark, records))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each dataset table to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def list_data_files(table_path: str | Path) -> set[Path]:
    """Return the Parquet files visible to readers, as paths relative to `table_path`."""
    files = (
        path.relative_to(table_path) for path in Path(table_path).rglob("*.parquet")
    )
    return {path for path in files if not any(part[0] in "_." for part in path.parts)}
