"""Tests for CSV round trips, raw order line parsing and reject reasons."""

import csv
import io
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, spark_partition_id, transform

from martwright.errors import SchemaError
from martwright.functions.csv_text import field_value, split_fields
from martwright.operators.frames import create_small_dataframe
from martwright.operators.order_lines import REQUIRED_COLUMNS, parse_order_lines
from martwright.plans.intake import ACCEPTED, QUARANTINE, ingest_order_lines
from martwright.queries.warehouse import order_csv_ingest
from martwright.sources.csv_files import read_csv, write_csv
from martwright.sources.folders import TableFolder
from martwright.sources.schemas import ORDER_LINES, ORDERS, TIME, to_ddl
from martwright.sources.text_files import read_lines
from tests.support import assert_same_rows, fetch_sql_rows
from tests.support import settings as session_settings

HEADER = "order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at"
TIME_FORMATS = ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S")

few_large_examples = settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def special_char_text(alphabet):
    return st.text(alphabet + ',"\\ \t#aé🙂', max_size=6)


def create_lines_df(spark, *lines, first_line=1):
    rows = [
        ("orders.csv", line_no, text)
        for line_no, text in enumerate(lines, start=first_line)
    ]
    return create_small_dataframe(spark, rows, to_ddl(ORDER_LINES))


@few_large_examples
@given(
    st.lists(
        st.tuples(*[st.none() | special_char_text("\r\n\0")] * 2),
        min_size=150,
        max_size=200,
    )
)
def test_round_trip_preserves_special_characters(spark, tmp_path_factory, pairs):
    columns = {"left": "string", "right": "string"}
    path = str(tmp_path_factory.mktemp("text") / "rows")
    write_csv(create_small_dataframe(spark, pairs, to_ddl(columns)), path)
    assert_same_rows(
        read_csv(spark, path, columns, keep_empty_text=True).collect(), pairs
    )
    empty_as_null = [(left or None, right or None) for left, right in pairs]
    assert_same_rows(read_csv(spark, path, columns).collect(), empty_as_null)


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    path = tmp_path / "rows.csv"
    path.write_bytes(b"note,at,zip\r\nx,2018-01-02,00123\r\ny,2018-01-02T03:04:05,\r\n")
    rows = read_csv(spark, str(path), {"zip": "string", "at": TIME}).collect()
    assert rows == [
        ("00123", datetime(2018, 1, 2)),
        (None, datetime(2018, 1, 2, 3, 4, 5)),
    ]
    with pytest.raises(SchemaError, match="price"):
        read_csv(spark, str(path), {"zip": "string", "price": "double"})
    with pytest.raises((PySparkException, Py4JJavaError), match="rows.csv"):
        read_csv(spark, str(path), {"note": "bigint"}).collect()


def test_directory_read_resolves_headers_per_file(spark, tmp_path):
    files = {
        "plain.csv": b"a,b\n1,x\n",
        "turned [2] 100%.csv": b'\xef\xbb\xbfb,"a"\r\ny,2',
        "indexed.csv": b',a,more,b\n0,3,,"two\nlines"\n',
        "empty.csv": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    df = read_csv(spark, str(tmp_path), {"a": "bigint", "b": "string"})
    assert sorted(df.collect()) == [(1, "x"), (2, "y"), (3, "two\nlines")]


@pytest.mark.parametrize(
    ("city", "is_split"), [('"Old", East', True), ("two\nlines", False)]
)
def test_large_file_is_split_into_partitions_unless_multiline(
    spark, tmp_path, city, is_split
):
    records = [(f"c{index}", city) for index in range(5000)]
    path = tmp_path / "customers.csv"
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([("id", "city"), *records])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        df = read_csv(spark, str(path), {"id": "string", "city": "string"})
        assert_same_rows(df.collect(), records)
        assert (df.select(spark_partition_id()).distinct().count() > 4) == is_split


def test_integer_columns_accept_zero_fractional_part(spark, tmp_path):
    path = tmp_path / "rows.csv"
    path.write_text(f"grams,ratio\n330.0,1\n,2.5\n{2**63 - 1},3\n")
    df = read_csv(spark, str(path), {"grams": "bigint"})
    assert df.dtypes == [("grams", "bigint")]
    assert [row.grams for row in df.collect()] == [330, None, 2**63 - 1]
    with pytest.raises(PySparkException, match="ratio is not a whole number: 2.5"):
        read_csv(spark, str(path), {"ratio": "bigint"}).collect()


@few_large_examples
@given(
    st.lists(
        st.lists(special_char_text(""), min_size=2, max_size=4),
        min_size=80,
        max_size=100,
    )
)
def test_split_fields_parses_python_csv_writer_output(spark, records):
    def to_csv_row(record):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(record)
        return (buffer.getvalue(),)

    lines_df = create_small_dataframe(spark, map(to_csv_row, records), "line string")
    parsed_rows = lines_df.select(
        transform(split_fields(col("line")), field_value)
    ).collect()
    assert [row[0] for row in parsed_rows] == [
        [field or None for field in row] for row in records
    ]


def test_rejects_lines_with_first_matching_reason(spark):
    # Synthetic lines, most of them intentionally invalid.
    cases = {
        "o,c,shipped,2016-02-29,": None,
        '"o,""1""",c\\, Shipped ,2018-01-02T03:04:05,""': None,
        f'"{"long, " * 100_000}",c,shipped,2018-01-02,': None,
        "o,c,shipped,2018-01-02": "malformed",
        "o,c,shipped,2018-01-02,,": "malformed",
        'o,c"c,shipped,2018-01-02,': "malformed",
        '"o"x,,shipped,2018-01-02,': "malformed",
        'o,c,shipped,2018-01-02,"': "malformed",
        " ": "malformed",
        'o,"",shipped,yesterday,': "missing_value",
        "o,c,shipped,2018-02-29,": "bad_time",
        "o,c,shipped,2018-1-2,": "bad_time",
        "o,c,shipped,2018-01-02 ,": "bad_time",
        "o,c,shipped,2018-01-02,2018-01-02 24:00:00": "bad_time",
        "o,c,shipped,2018-01-02,2018-01-02 23:59:60": "bad_time",
        "o,c,shipped,2018-01-02,2018-01-02T03:04:05Z": "bad_time",
        HEADER: "bad_time",
    }
    rows = (
        parse_order_lines(create_lines_df(spark, HEADER, "", *cases))
        .orderBy("line_no")
        .collect()
    )
    assert [row.reject_reason for row in rows] == list(cases.values())
    assert rows[1][3:7] == ('o,"1"', "c\\", " Shipped ", datetime(2018, 1, 2, 3, 4, 5))
    assert {row[name] for row in rows if row.reject_reason for name in ORDERS} == {None}


def test_handles_missing_header_and_missing_or_duplicate_columns(spark):
    def parse_first_row(*lines, first_line=1):
        row = parse_order_lines(
            create_lines_df(spark, *lines, first_line=first_line)
        ).first()
        return row.order_id, row.reject_reason

    assert parse_first_row("o,c,shipped,2018-01-02,", first_line=2) == (
        None,
        "malformed",
    )
    assert parse_first_row("order_id,customer_id", "o,c") == (None, "missing_value")
    assert parse_first_row(
        f"{HEADER},,order_id", "first,c,shipped,2018-01-02,,,second"
    ) == ("first", None)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": [f"line {n}" * (n % 4) for n in range(500)],
        "short.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        rows = read_lines(spark, str(tmp_path)).collect()
    expected = [
        (name, *line) for name in files for line in enumerate(files[name], start=1)
    ]
    assert_same_rows([(row[0].rpartition("/")[2], *row[1:]) for row in rows], expected)


def test_ingest_is_idempotent(spark, tmp_path):
    output = TableFolder(spark, str(tmp_path))
    valid_line = "o,c,shipped,2018-01-02,"
    for _ in range(2):
        ingest_order_lines(
            create_lines_df(spark, HEADER, valid_line, valid_line, "cut,off"), output
        )
    assert spark.read.parquet(output.path(ACCEPTED)).count() == 2
    quarantined = spark.read.parquet(output.path(QUARANTINE)).collect()
    assert quarantined == [("orders.csv", 4, "cut,off", "malformed")]


def parse_in_python(header, text):
    def parse_timestamp(value):
        for time_format in TIME_FORMATS:
            try:
                return datetime.strptime(value, time_format)
            except ValueError:
                continue
        return None

    try:
        names, fields = csv.reader([header, text], strict=True)
        record = dict(zip(names, fields, strict=True))
    except (csv.Error, ValueError):
        return [None] * len(ORDERS), "malformed"
    if not all(record.get(name) for name in REQUIRED_COLUMNS):
        return [None] * len(ORDERS), "missing_value"
    raw_values = {name: record[name] for name in ORDERS if record.get(name)}
    parsed_values = {
        name: (
            parse_timestamp(raw_values[name])
            if ORDERS[name] == TIME
            else raw_values[name]
        )
        for name in raw_values
    }
    if None in parsed_values.values():
        return [None] * len(ORDERS), "bad_time"
    return [parsed_values.get(name) for name in ORDERS], None


def test_order_csv_ingest_matches_python_reference_parser(spark, data_dir):
    lines = [
        tuple(row.values()) for row in fetch_sql_rows(data_dir, "FROM order_csv_lines")
    ]
    headers = {file: text for file, line_no, text in lines if line_no == 1}
    expected = []
    for file, line_no, text in lines:
        if line_no > 1 and text:
            values, reason = parse_in_python(headers[file], text)
            expected.append((file, line_no, *values, reason))
    assert_same_rows(order_csv_ingest(spark, data_dir).collect(), expected)
