"""Tests for reading delimited files, raw line tables and archives."""

import pytest
from pyspark.sql.types import StructType

from roadlake.schema import ARCHIVE_SCHEMA, LANDING_LINES_SCHEMA, STANDARD_FIELDS
from roadlake.sources.archives import read_archive_folder, read_archives
from roadlake.sources.delimited import read_csv, write_csv
from roadlake.sources.lines import read_lines
from tests.compare import assert_same_table, sorted_rows
from tests.samples import create_df, record


@pytest.fixture
def read_text(spark, tmp_path):
    def parse_csv(content: bytes, **options) -> list[tuple]:
        (tmp_path / "file.csv").write_bytes(content)
        df = read_csv(spark, str(tmp_path / "file.csv"), **options)
        return [tuple(row) for row in df.collect()]

    return parse_csv


def test_only_empty_fields_are_null_and_types_are_not_inferred(read_text):
    assert read_text(b'a;b;c;d;e\n;""; ;NA;007\n') == [(None, None, " ", "NA", "007")]


def test_ragged_rows_are_padded_or_truncated(read_text):
    assert read_text(b"a;b\n1\n\n1;2;3\r\n") == [("1", None), ("1", "2")]


def test_encoding_defaults_to_utf8(read_text):
    content = "a\ncafé\n".encode("latin-1")
    assert read_text(content) == [("caf�",)]
    assert read_text(content, encoding="ISO-8859-1") == [("café",)]


def test_supports_custom_delimiter_and_escape_character(read_text):
    assert read_text(b'a,b\n"x\\"y,z",1;2\n', sep=",", escape="\\") == [
        ('x"y,z', "1;2")
    ]


def test_explicit_schema_rejects_reordered_header(read_text):
    with pytest.raises(Exception, match="header does not conform"):
        read_text(b"b;a\n1;2\n", schema=StructType.fromDDL("a string, b string"))


def test_header_allows_empty_and_duplicate_column_names(read_text):
    assert read_text(b"a;a;\n1;2;\n") == [("1", "2", None)]


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a;b\n1;2\n")
    (tmp_path / "2.csv").write_text("b;a\n2;1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("other_header", ["b;a;", "a;b;;c"])
def test_header_validation_is_independent_of_file_count(spark, tmp_path, other_header):
    for file_count in (1, 2):
        (tmp_path / f"{file_count}.csv").write_text("a;b;\n1;2;\n")
        assert (
            sorted_rows(read_csv(spark, str(tmp_path)))
            == [("1", "2", None)] * file_count
        )
    (tmp_path / "3.csv").write_text(f"{other_header}\n2;1;\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_csv_round_trip_preserves_special_characters_and_long_values(spark, tmp_path):
    values = [
        '"',
        '""',
        'a"',
        '"a" b',
        "\\",
        'a\\"',
        ";",
        '";"',
        " a ",
        "\t",
        "#a",
        "\x00",
        "🚧",
    ]
    records = [dict.fromkeys(STANDARD_FIELDS, value) for value in [*values, None]]
    records.append(record(relato="x;" * 50_000))
    write_csv(create_df(spark, records), str(tmp_path / "out"))
    assert_same_table(read_csv(spark, str(tmp_path / "out")), create_df(spark, records))


def test_read_lines_parses_each_file_with_its_own_header(spark, many_tasks):
    lines_by_file = {
        1: ["  ", "id;uf;relato", '1;SP;"a; ""b"""', "2", '3;"";NA;surplus', "", "2"],
        2: ['"RELATO";other;"ID"', " x ;y;4", ';;"5"'],
        3: ["id;uf"],
    }
    line_records = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    parsed_df = read_lines(create_df(spark, line_records[::-1], LANDING_LINES_SCHEMA))
    assert sorted_rows(parsed_df.select("file_id", "id", "uf", "relato")) == [
        (1, "1", "SP", 'a; "b"'),
        (1, "2", None, None),
        (1, "2", None, None),
        (1, "3", None, "NA"),
        (2, "4", None, " x "),
        (2, "5", None, None),
    ]


@pytest.mark.parametrize("options", [{}, {"encoding": "ISO-8859-1"}])
def test_read_archives_preserves_accents_and_strips_line_endings(spark, options):
    content = "\nid;relato\r\n1;Vítimas\r\n \n2;a\x85b\n3;last".encode(**options)
    archives = create_df(
        spark, [{"archive_id": 9, "file_bytes": content}], ARCHIVE_SCHEMA
    )
    assert sorted_rows(
        read_archives(archives, **options).select("archive_id", "id", "relato")
    ) == [
        (9, "1", "Vítimas"),
        (9, "2", "a\x85b"),
        (9, "3", "last"),
    ]


def test_large_archive_is_decoded_across_partitions(
    spark, many_tasks, set_conf, tmp_path
):
    expected = [(str(i), "í" * (i % 50 + 1)) for i in range(300)]
    expected.insert(150, ("long", "ÿ" * 70_000))
    lines = [
        *[" "] * 400,
        "relato;id",
        *(f"{text};{record_id}" for record_id, text in expected),
    ]
    content = "\r\n".join(lines).encode("latin-1")
    (tmp_path / "export.csv").write_bytes(content)
    (tmp_path / "other.csv").write_bytes(b"id;relato\n")
    set_conf("spark.sql.files.maxPartitionBytes", 5_000)

    rows = [
        {"archive_id": 1, "file_bytes": content},
        {"archive_id": 2, "file_bytes": b""},
    ]
    chunked_df = read_archives(
        create_df(spark, rows, ARCHIVE_SCHEMA), "ISO-8859-1", piece_bytes=500
    )
    for df in (chunked_df, read_archive_folder(spark, str(tmp_path), "ISO-8859-1")):
        actual = sorted_rows(df.selectExpr("id", "relato", "spark_partition_id()"))
        assert [row[:2] for row in actual] == sorted(expected)
        assert df is not chunked_df or len({row[2] for row in actual}) > 3
