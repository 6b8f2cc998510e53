from __future__ import annotations

import bz2
import gzip

import pytest

from gatelag.operators.cleaning import get_usable_file_records
from gatelag.operators.split import with_split
from gatelag.plans.ingest import store_encoded_records, store_training_sets
from gatelag.schema import HEADER_NAMES, RECORD_FIELDS
from gatelag.sources.audit import audit_folder
from gatelag.sources.year_files import read_csv, read_years
from gatelag.sources.years import parse_year_selection
from tests.support import (
    USABLE_RECORD,
    record,
    collect_sorted_rows,
    session_setting,
    write_csv,
)


@pytest.mark.parametrize(
    ("choice", "years"),
    [
        ("1991-1993,1999", (1991, 1992, 1993, 1999)),
        ("1980-1988", (1987, 1988)),
        (" 2008 , 1999,1999", (1999, 2008)),
        ([2001, 1995], (1995, 2001)),
    ],
)
def test_year_selection_is_deduplicated_and_within_bounds(choice, years):
    assert parse_year_selection(choice) == years


def test_out_of_range_year_is_logged_and_bounds_are_configurable(caplog):
    assert parse_year_selection("2008,2012") == (2008,)
    assert "2012" in caplog.text
    assert parse_year_selection("2008,2012", range(1987, 2030)) == (2008, 2012)


@pytest.mark.parametrize(
    "choice", ["2012", "2003-2001", "", "1999-", "1-2-3", "soon", []]
)
def test_rejects_selection_without_valid_years(choice):
    with pytest.raises(ValueError, match="year"):
        parse_year_selection(choice)


def test_read_csv_handles_ragged_blank_and_quoted_lines(spark, tmp_path):
    lines = [
        '\N{BYTE ORDER MARK}"a",b,c',
        'NA,,""',
        "1",
        "1,2,3,4",
        "",
        " \t",
        '"a",b,c',
        ' 1 ,"x,y","z\\"',
        "#,0,0",
    ]
    (tmp_path / "file.csv").write_text("\r\n".join(lines))
    df = read_csv(spark, tmp_path / "file.csv")
    assert df.columns == ["a", "b", "c"]
    assert collect_sorted_rows(df) == [
        (" 1 ", "x,y", "z\\"),
        ("#", "0", "0"),
        ("1", None, None),
        ("1", "2", "3"),
        ("NA", None, None),
        ("a", "b", "c"),
    ]


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    write_csv(tmp_path / "1999.csv", [USABLE_RECORD])
    write_csv(tmp_path / "2000.csv", [USABLE_RECORD], RECORD_FIELDS[::-1])
    write_csv(tmp_path / "2001.csv" / "a.txt", [USABLE_RECORD], sorted(RECORD_FIELDS))
    write_csv(
        tmp_path / "2001.csv" / "deeper" / "b.txt",
        [USABLE_RECORD],
        sorted(RECORD_FIELDS),
    )
    (tmp_path / "2002.csv").write_text("never opened")

    expected_values = tuple(map(USABLE_RECORD.get, RECORD_FIELDS))
    records_df = read_years(spark, tmp_path, "1999-2001").drop("line_id")
    assert collect_sorted_rows(records_df) == [
        (year, *expected_values) for year in (1999, 2000, 2001, 2001)
    ]


def test_split_without_flight_id_is_stable_across_year_selection_and_partitioning(
    spark, tmp_path, capsys
):
    for year in (2000, 2007):
        write_csv(
            tmp_path / f"{year}.csv",
            [record(0, flight_num=str(i % 1500)) for i in range(year)],
        )
    single_year_df = store_training_sets(
        spark, tmp_path, "2000", tmp_path / "sets"
    ).select("flight_num", "is_train", "fold")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "20000"):
        multi_year_df = with_split(
            get_usable_file_records(read_years(spark, tmp_path, "2000,2007")), "line_id"
        )
        assert multi_year_df.selectExpr("spark_partition_id()").distinct().count() > 4
        assert collect_sorted_rows(
            multi_year_df.where("file_year = 2000").select(single_year_df.columns)
        ) == collect_sorted_rows(single_year_df)
    assert (single_year_df.count(), single_year_df.distinct().count()) == (2000, 1500)
    assert single_year_df.where("is_train").count() == pytest.approx(1400, abs=80)
    multi_year_df.explain("formatted")
    assert (
        "(Cancelled,0)"
        in capsys.readouterr().out.partition("PushedFilters")[2].splitlines()[0]
    )


@pytest.mark.parametrize(
    ("suffix", "compress"), [("gz", gzip.compress), ("bz2", bz2.compress)]
)
def test_reads_compressed_part_files_and_reports_path_on_corruption(
    spark, tmp_path, suffix, compress
):
    write_csv(
        tmp_path / "2008.csv" / "m.csv",
        [record(0, flight_num=str(i)) for i in range(500)],
    )
    compressed_bytes = compress((tmp_path / "2008.csv" / "m.csv").read_bytes())
    for name in "az":
        (tmp_path / "2008.csv" / f"{name}.csv.{suffix}").write_bytes(compressed_bytes)
    assert (
        read_years(spark, tmp_path, "2008").count()
        == audit_folder(spark, tmp_path).first().records
        == 1500
    )

    # Simulate corruption with a truncated part file and one that is not a valid archive.
    for name in "za":
        for corrupt_bytes in (compressed_bytes[:-40], b"no archive at all"):
            (tmp_path / "2008.csv" / f"{name}.csv.{suffix}").write_bytes(corrupt_bytes)
            with pytest.raises(Exception, match="2008.csv"):
                read_years(spark, tmp_path, "2008").collect()


def test_encodes_unknown_columns_as_categorical_and_ignores_missing_optional_columns(
    spark, tmp_path
):
    base_fields = [
        name
        for name in RECORD_FIELDS
        if name not in ("air_time", "cancellation_code", "tail_num")
    ]
    for year, stands in {2007: ["b", "a", None], 2008: ["b"]}.items():
        csv_path = tmp_path / "in" / f"{year}.csv"
        fields = base_fields[:: 1 if year % 2 else -1]
        write_csv(csv_path, [record(0, taxi_in=stand) for stand in stands], fields)
        csv_path.write_text(csv_path.read_text().replace("TaxiIn", "Stand `no`."))

    records_df, codes_df = store_encoded_records(
        spark, tmp_path / "in", "2007-2008", tmp_path / "out"
    )
    assert set(codes_df.toPandas().field_name) == {
        "UniqueCarrier",
        "FlightNum",
        "Origin",
        "Dest",
        "Stand `no`.",
    }
    assert collect_sorted_rows(
        codes_df.where("field_name LIKE 'Stand%'").drop("field_name")
    ) == [("a", 1, 2, 1), ("b", 0, 2, 2)]
    encoded_rows = sorted(
        (row.extra_1_stand__no__, list(row.extra_1_stand__no___vec.toArray()))
        for row in records_df.collect()
    )
    assert encoded_rows == [("a", [0, 1]), ("b", [1, 0]), ("b", [1, 0])]


def test_missing_file_error_includes_filename(spark, tmp_path):
    write_csv(tmp_path / "1999.csv", [])
    with pytest.raises(FileNotFoundError, match="2000.csv"):
        read_years(spark, tmp_path, "1999-2000")


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        ("TaxiIn", "Gate", r"1998.csv and .*1999.csv differ in \['Gate', 'TaxiIn'\]"),
        ("TaxiOut", "Gate", r"1999.csv.*missing \['TaxiOut'\]"),
        ("TaxiIn", "year", r"1999.csv.*repeated \['Year', 'year'\]"),
    ],
)
def test_schema_mismatch_error_includes_filename_and_columns(
    spark, tmp_path, old, new, complaint
):
    write_csv(tmp_path / "1998.csv", [])
    (tmp_path / "1999.csv").write_text(
        ",".join(HEADER_NAMES.values()).replace(old, new)
    )
    with pytest.raises(ValueError, match=complaint):
        read_years(spark, tmp_path, "1998-1999")


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    write_csv(tmp_path / "1999.csv" / "a", [USABLE_RECORD])
    write_csv(tmp_path / "1999.csv" / "b", [USABLE_RECORD], RECORD_FIELDS[::-1])
    with pytest.raises(Exception, match="header does not conform"):
        read_years(spark, tmp_path, "1999").collect()


def test_audit_folder_excludes_headers_from_record_counts(spark, tmp_path):
    write_csv(tmp_path / "2008.csv" / "a", [record(1), record(2)])
    write_csv(tmp_path / "2008.csv" / "b", [record(3)])
    (tmp_path / "odd one.csv").write_text("Year,Gate\n1\n\n1,2,3\nYear,Gate\n")
    (tmp_path / "1990.csv").write_text("")
    assert collect_sorted_rows(audit_folder(spark, tmp_path)) == [
        ("1990.csv", True, 29, 1, False, 0, 0, 0, 0, 0),
        ("2008.csv", True, 0, 0, True, 3, 0, 0, 0, 0),
        ("odd one.csv", False, 28, 1, False, 3, 1, 1, 1, 1),
    ]
