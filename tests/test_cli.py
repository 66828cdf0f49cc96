import pytest

from panelworks.cli import build_parser, main
from panelworks.forecasting.model import ModelLoadError
from panelworks.operators.gaps import MissingStepsError
from tests.builders import pop_row, write_tables
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("restore_log_level")


def test_cli_options_match_query_parameters():
    args = build_parser().parse_args(
        [
            "archive_extract_months",
            "in",
            "--months",
            "202301",
            "202302",
            "--work-dir",
            "w",
        ]
    )
    assert (args.tables, args.months, args.work_dir) == (
        "in",
        ["202301", "202302"],
        "w",
    )


def test_strict_mode_fails_on_missing_steps(spark, awkward_tables):
    with pytest.raises(MissingStepsError):
        main(["missing_step_report", awkward_tables, "--strict"])


def test_logs_requested_days_without_data(spark, tmp_path, caplog):
    tables_dir = write_tables(
        tmp_path, pop_rows=[pop_row("a", 0, 1.0), pop_row("a", 50, 1.0)]
    )
    main(["month_end_days_read", tables_dir])
    assert "lacks 1 of the wanted days: 2024-02-29" in caplog.text


def test_scores_model_saved_by_previous_run(spark, small_tables, tmp_path):
    main(["population_forecast", small_tables, "--work-dir", f"{tmp_path}/run"])
    main(
        [
            "score_population_model",
            small_tables,
            "--model",
            f"{tmp_path}/run/model",
            "--out",
            f"{tmp_path}/scores",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/scores"),
        spark.read.parquet(f"{tmp_path}/run/errors_by_series"),
    )
    with pytest.raises(FileExistsError):
        main(["population_forecast", small_tables, "--work-dir", f"{tmp_path}/run"])
    with pytest.raises(ModelLoadError):
        main(["score_population_model", small_tables, "--model", f"{tmp_path}/nowhere"])
