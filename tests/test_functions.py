import datetime as dt

import pytest
from pyspark.sql.functions import col, lit, struct

from panelworks.functions import sql, text, times
from panelworks.functions.transforms import inverse_softplus, softplus


def evaluate(spark, column_fn, values, data_type="string"):
    return [
        row[0]
        for row in sql.create_small_table(
            spark, [[value] for value in values], {"x": data_type}
        )
        .select(column_fn("x"))
        .collect()
    ]


def test_parse_ymd_accepts_only_valid_dates(spark):
    date_strings = [
        "20240229",
        "20230229",
        "2024-02-28",
        "2024022",
        "20240228 ",
        "00000101",
        "",
        None,
    ]
    assert (
        evaluate(spark, times.parse_ymd, date_strings)
        == [dt.date(2024, 2, 29)] + [None] * 7
    )


def test_timestamps_do_not_shift_in_session_time_zone_dst_gap(spark):
    dst_gap_time = dt.datetime(2024, 3, 10, 2)
    assert evaluate(
        spark, lambda x: times.compose_time(times.parse_ymd(x), lit(2)), ["20240310"]
    ) == [dst_gap_time]
    steps = evaluate(
        spark,
        lambda x: times.hour_step(times.parse_time(x)),
        ["2024-03-10 02:59:59", "1969-12-31 23:30:00"],
    )
    assert steps == [times.step_of(dst_gap_time), -1]
    assert evaluate(spark, times.step_time, steps[:1], "bigint") == [dst_gap_time]


def test_elapsed_hours_are_truncated_toward_zero_and_days_are_floored(spark):
    def build_features(time_col):
        return struct(
            *times.elapsed_features(time_col, times.step_of(dt.datetime(2023, 5, 1))),
            *times.calendar_features(time_col),
        )

    actual = evaluate(
        spark,
        build_features,
        ["2023-05-02 03:00:00", "2023-04-30 22:30:00"],
        "timestamp_ntz",
    )
    assert actual == [(27, 1, 3, 2, 1, 5), (-1, -1, 22, 30, 6, 4)]


def test_date_functions_use_calendar_months(spark):
    months = ["2024-02-10", "2023-02-01", "2024-04-30"]
    assert [
        len(days) for days in evaluate(spark, times.calendar_days, months, "date")
    ] == [29, 28, 30]
    month_ends = evaluate(spark, times.last_n_days, months, "date")
    assert [(days[0].day, days[-1].day) for days in month_ends] == [
        (16, 29),
        (15, 28),
        (17, 30),
    ]
    assert evaluate(
        spark,
        lambda x: times.month_index(x, 2013),
        ["2013-01-01", "2023-12-01"],
        "date",
    ) == [1, 132]
    assert evaluate(spark, times.epoch_seconds, ["1970-01-02"], "date") == [86400]


def test_dataset_and_file_name_helpers(spark):
    assert evaluate(spark, text.first_digits, ["PEOPLE_0202305.zip 7", "３", None]) == [
        "0202305",
        None,
        None,
    ]
    assert (
        evaluate(spark, text.dataset_name, ["202305", "20230517"])
        == ["local-202305"] * 2
    )
    names = ["local-202305", "local-202305.zip", "Local-202305"]
    assert evaluate(spark, text.dataset_month, names) == ["202305", "", ""]
    assert evaluate(spark, text.file_stem, ["a/b/c.csv", "d.csv.csv", "e.txt"]) == [
        "c",
        "d.csv",
        "e.txt",
    ]
    assert evaluate(spark, text.file_folder, ["a/b/c.csv", "d.csv"]) == ["a/b", ""]


def test_escapes_special_characters_in_sql_literals_and_identifiers(spark):
    special_chars = 'it\'s \\n `a` "b" ${spark.app.name} {x} \n'
    assert spark.range(1).selectExpr(
        f"{sql.literal(special_chars)} AS {sql.quoted('a`.b')}"
    ).first().asDict() == {"a`.b": special_chars}


def test_softplus_and_inverse_round_trip(spark):
    assert evaluate(
        spark, lambda x: inverse_softplus(col(x)), [1.0, 25.0, None], "double"
    ) == [
        pytest.approx(0.541325),
        25,
        None,
    ]
    restored = evaluate(
        spark,
        lambda x: softplus(inverse_softplus(col(x))),
        [-3.0, 0.0, 0.5, 20.0, 1e9],
        "double",
    )
    assert restored == pytest.approx([1e-6, 1e-6, 0.5, 20.0, 1e9])
