"""Column names and types of the source, the update feed and the bronze and silver layers."""

from datetime import date

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The columns of a source accident file, in file order.
STANDARD_FIELDS = (
    "id",
    "data_inversa",
    "horario",
    "uf",
    "br",
    "km",
    "tipo_acidente",
    "classificacao_acidente",
    "pessoas",
    "mortos",
    "feridos_leves",
    "feridos_graves",
    "ilesos",
    "ignorados",
    "feridos",
    "veiculos",
    "latitude",
    "longitude",
    "municipio",
    "causa_acidente",
    "condicao_tempo",
    "relato",
)
DETAIL_FIELDS = tuple(name for name in STANDARD_FIELDS if name != "id")

# People, deaths, minor injuries, serious injuries, uninjured, unknown, total injured, vehicles.
COUNT_FIELDS = (
    "pessoas",
    "mortos",
    "feridos_leves",
    "feridos_graves",
    "ilesos",
    "ignorados",
    "feridos",
    "veiculos",
)
INTEGER_FIELDS = ("id", "br", *COUNT_FIELDS)
COORDINATE_FIELDS = ("latitude", "longitude")

# The fields required to build bronze and silver. All others are optional.
REQUIRED_FIELDS = (
    "data_inversa",
    "horario",
    "uf",
    "km",
    "classificacao_acidente",
    *INTEGER_FIELDS,
    *COORDINATE_FIELDS,
)

# The source's sentinel for an unknown value. It is a literal string, not a null.
PLACEHOLDER = "NA"
# The source's sentinel for an unknown date. It parses as a valid date.
PLACEHOLDER_DATE = date(1970, 1, 1)

BRONZE_COLUMNS = (*STANDARD_FIELDS, "ano")
SILVER_COLUMNS = (*BRONZE_COLUMNS, "data_horario", "percentual_fatalidades")
BRONZE_PARTITIONS = ("ano", "uf")
SILVER_PARTITIONS = ("ano",)

_BRONZE_TYPES = {"data_inversa": DateType(), "ano": IntegerType()}
_SILVER_TYPES = {
    **_BRONZE_TYPES,
    **dict.fromkeys(INTEGER_FIELDS, IntegerType()),
    **dict.fromkeys(COORDINATE_FIELDS, DoubleType()),
    "km": FloatType(),
    "data_horario": TimestampType(),
    "percentual_fatalidades": DoubleType(),
}


def _schema(names: tuple[str, ...], **types: DataType) -> StructType:
    """Build a schema of nullable columns, typed as strings unless overridden in `types`."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


RAW_SCHEMA = _schema(STANDARD_FIELDS)
BRONZE_SCHEMA = _schema(BRONZE_COLUMNS, **_BRONZE_TYPES)
SILVER_SCHEMA = _schema(SILVER_COLUMNS, **_SILVER_TYPES)

FEED_SCHEMA = _schema(
    ("update_id", "received_at", "change_kind", *STANDARD_FIELDS),
    update_id=LongType(),
    received_at=TimestampType(),
)
LANDING_FILES_SCHEMA = _schema(
    ("file_id", "file_name", "arrived_at", "declared_rows"),
    file_id=LongType(),
    arrived_at=TimestampType(),
    declared_rows=LongType(),
)
LANDING_LINES_SCHEMA = _schema(
    ("file_id", "line_no", "line_text"), file_id=LongType(), line_no=LongType()
)
ARCHIVE_SCHEMA = _schema(
    ("archive_id", "file_name", "file_bytes"),
    archive_id=LongType(),
    file_bytes=BinaryType(),
)
