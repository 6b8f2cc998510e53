from __future__ import annotations

from gatelag.operators import cleaning
from gatelag.schema import KEPT_FIELDS
from tests.support import (
    make_dataframe,
    record,
    make_report,
    collect_sorted_rows,
    make_takeoff,
)


def collect_flight_ids(df) -> list[int]:
    return sorted(row.flight_id for row in df.collect())


def test_filter_flown_requires_cancelled_flag_of_exactly_zero(spark):
    records = [
        record(i, cancelled=flag)
        for i, flag in enumerate(["0", "1", "0.0", "00", " 0", None])
    ]
    assert collect_flight_ids(
        cleaning.filter_flown(make_dataframe(spark, "flights", records))
    ) == [0]


def test_only_nulls_in_kept_fields_drop_rows(spark):
    records = [
        record(1, cancellation_code=None, diverted="1"),
        record(2, tail_num=None),
        record(3, arr_delay="NA"),
    ]
    cleaned = cleaning.clean_records(
        make_dataframe(spark, "flights", records).drop("air_time")
    )
    assert collect_flight_ids(cleaned) == [1, 3]
    assert cleaned.columns == ["flight_id", *KEPT_FIELDS]


def test_drops_rows_with_unparseable_numbers_but_keeps_unusual_categories(spark):
    records = [
        record(1, tail_num="NA", origin=""),
        record(2, dep_time="9:35"),
        record(3, day_of_week="NA"),
    ]
    assert collect_flight_ids(
        cleaning.get_usable_flights(make_dataframe(spark, "flights", records))
    ) == [1]


def test_keeps_messages_with_null_timestamps(spark):
    assert collect_flight_ids(
        cleaning.get_usable_flights(
            make_dataframe(spark, "flight_reports", [make_report(1, 5, None)])
        )
    ) == [5]
    assert collect_flight_ids(
        cleaning.get_usable_takeoffs(
            make_dataframe(spark, "takeoffs", [make_takeoff(5, None)] * 3)
        )
    ) == [5]


def test_rejected_records_report_first_failing_check_and_field(spark):
    records = [
        record(0),
        record(1, cancelled=None, dest=None),
        record(2, flight_year="x", dest=None, taxi_out=None),
        record(3, flight_year="x", crs_arr_time="11:00"),
        record(4, distance="far", taxi_out=""),
    ]
    rejected = cleaning.get_rejected_records(make_dataframe(spark, "flights", records))
    assert collect_sorted_rows(
        rejected.select("flight_id", "reason", "field_name", "raw_value", "origin")
    ) == [
        (1, "not_flown", "cancelled", None, "AAA"),
        (2, "null_field", "dest", None, "AAA"),
        (3, "bad_clock", "crs_arr_time", "11:00", "AAA"),
        (4, "bad_integer", "distance", "far", "AAA"),
    ]
