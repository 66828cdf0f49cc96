"""Tests that issued forecasts are joined to actuals without shuffling the panel's earlier hours."""

import datetime as dt

from panelworks.plans import forecasts

ROWS_SCHEMA = "ymd string, hour_of_day int, adm_id string, census_id string, received_at timestamp_ntz, xpop_total double"


def test_filters_actuals_to_stored_forecast_hours_before_join(
    spark, monkeypatch, tmp_path
):
    rows = [
        ("19700101", hour, "d", "b", dt.datetime(1970, 1, 2), 100.0 + hour)
        for hour in range(24)
    ]
    stored_df = spark.range(20, 26, numPartitions=1).selectExpr(
        "'b' AS census_id",
        "19L AS origin",
        "id AS step",
        "int(id - 19) AS horizon",
        "1L AS code",
    )
    stored_df = stored_df.selectExpr(
        "*", *(f"0D AS {name}" for name in forecasts.QUANTILES)
    )
    captured_actuals = []
    original_join = forecasts.with_known_actuals
    monkeypatch.setattr(
        forecasts,
        "read_table",
        lambda *_: spark.createDataFrame(rows, ROWS_SCHEMA).coalesce(1),
    )
    monkeypatch.setattr(forecasts, "issue_forecasts", lambda *_: stored_df)
    monkeypatch.setattr(
        forecasts,
        "with_known_actuals",
        lambda *args: captured_actuals.append(args[1]) or original_join(*args),
    )
    issued_df = forecasts.saved_model_daily_forecasts(
        spark, "tables", str(tmp_path), "model", days=1
    )
    assert [row.actual for row in issued_df.orderBy("horizon").collect()] == [
        120,
        121,
        122,
        123,
        None,
        None,
    ]
    assert sorted(row.step for row in captured_actuals[0].collect()) == [20, 21, 22, 23]
