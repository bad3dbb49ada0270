"""Read and write WARC archives, deduplicating payloads with revisit records."""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha1,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadlake.functions.columns import as_column
from roadlake.llm import arrays
from roadlake.llm.warc_records import empty_gzip_member, format_record, parse_records
from roadlake.operators.joins import join_lookup
from roadlake.sources import storage
from roadlake.workspace import materialized

SUFFIX = ".warc.gz"

_RECORD_SCHEMA = (
    "file string, offset long, length long, record_type string, page_id long, url string,"
    "date string, payload_bytes long, payload_digest string, refers_to long"
)
_RECORDS_PER_BATCH = 512


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    time_column: str | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 2**24,
    level: int = 3,
) -> None:
    """Append one record per page to the directory `path`, in archives of about `archive_bytes`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    integer id is written as a response and the rest as revisits of it. Rows that share that id,
    and all other pages, are written as responses. Null ids sort lowest.

    Null payloads and URLs are written as empty, and missing timestamps default to the Unix epoch.
    Characters that are invalid in a URI are percent-encoded.
    """
    payload = coalesce(as_column(payload_column).cast("binary"), lit(b""))
    epoch_seconds = unix_seconds(as_column(time_column)) if time_column else lit(None)
    records = pages.select(
        as_column(id_column).cast("long").alias("id"),
        as_column(url_column).cast("binary").alias("url"),
        coalesce(epoch_seconds, lit(0)).alias("time"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    )
    duplicate_digests = (
        records.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("id", "url", "time")).alias("original"),
            count("*").alias("pages"),
        )
        .where(col("pages") > 1)
        .drop("pages")
    )

    def encode_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.text_slices(
                batch["payload"], archive_bytes // 16 + 1
            ):
                members = [
                    format_record(page, level) for page in batch[row_slice].to_pylist()
                ]
                yield pa.record_batch({"member": members})

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in arrays.coalesce_batches(encode_records(batches), archive_bytes):
            content = arrays.flatten_bytes(archive["member"])[0].tobytes()
            zero_terminated = (
                content if content.endswith(b"\0") else content + empty_gzip_member()
            )
            yield pa.record_batch({"value": [zero_terminated[:-1]]})

    spark = pages.sparkSession
    existing_files = set(storage.list_names(spark, path))
    with materialized(duplicate_digests, "responses") as originals:
        is_revisit = ~col("original.id").eqNullSafe(col("id"))
        df = join_lookup(records, originals, ["digest"], "left")
        df = df.withColumn("original", when(is_revisit, col("original")))
        # The text sink writes raw bytes to any file system and is safe under task retries.
        # It always appends a line separator, so use that as each archive's trailing zero byte.
        output = df.mapInArrow(build_archives, "value binary").select(
            col("value").cast("string")
        )
        output.write.mode("append").option("maxRecordsPerFile", 1).text(
            path, "none", "\0"
        )
    for name in set(storage.list_names(spark, path)) - existing_files:
        if name.startswith("part-") and name.endswith(".txt"):
            archive_name = name.removesuffix(".txt") + SUFFIX
            storage.rename(spark, f"{path}/{name}", f"{path}/{archive_name}")


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read response and revisit records from a directory of WARC archives.

    `file`, `offset` and `length` locate each record. `payload_bytes` and `payload_digest` (hex
    SHA-1) describe the full payload, even for revisits. A revisit has a null `payload`, and its
    `refers_to` is the `page_id` of the original response.

    Each task loads one archive at a time. A corrupt archive fails the job.
    """
    spark_schema = StructType.fromDDL(
        _RECORD_SCHEMA + (", payload binary" if payloads else "")
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(batch["file"].to_pylist(), batch["content"]):
                parsed = parse_records(memoryview(content.as_buffer()))
                records = (record | {"file": file_name} for record in parsed)
                while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    files = spark.read.load(path, "binaryFile", pathGlobFilter=f"*{SUFFIX}")
    archives = files.select(col("_metadata.file_name").alias("file"), "content")
    return archives.mapInArrow(parse_archives, spark_schema)
