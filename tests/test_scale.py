"""Scalability tests for large and skewed data: query plans, hot keys and sketches."""

import contextlib
import datetime as dt
import io
import re
import zipfile
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from panelworks import PanelSpec
from panelworks.functions.quantiles import QUANTILES
from panelworks.jobs.ingest import backfill_months, ingest_daily, read_days
from panelworks.operators import partitions
from panelworks.operators.gaps import complete_grid, handle_missing_steps
from panelworks.operators.joins import lookup_join
from panelworks.operators.series import StepRange
from panelworks.operators.sketches import approx_distinct
from panelworks.plans import forecasts, ingest, population, quality, scoring, traffic
from panelworks.plans.shared_sql import POPULATION_CTES, SCORING_CTES
from panelworks.sources.archives import get_csv_members, find_archives
from panelworks.sources.deliveries import filter_by_folders
from panelworks.sources.population_csv import scan_deliveries
from panelworks.sources.tables import (
    CATALOG_PAGES,
    POP_ARCHIVES,
    POP_FILES,
    STORED_OBJECTS,
    read_table,
)
from tests.builders import write_file
from tests.compare import assert_same_rows, run_sql


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_partition_sizes(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_threshold_matches_plain_join(spark, settings, how):
    df = spark.range(0, 900, 1, 9).selectExpr(
        "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN nullif(id % 2, 0) ELSE id END AS key"
    )
    lookup_df = spark.range(0, 600, 2).selectExpr("id AS key", "-id AS value")
    expected = df.join(lookup_df, "key", how).collect()
    assert "SortMergeJoin" not in get_query_plan(
        lookup_join(df, lookup_df, ["key"], how)
    )
    settings("spark.sql.autoBroadcastJoinThreshold", "1k")
    salted_df = lookup_join(df, lookup_df, ["key"], how, least_piece=40)
    assert "SortMergeJoin" in get_query_plan(salted_df)
    assert_same_rows(salted_df, expected)


def test_lookup_join_splits_duplicate_hot_key_rows_across_tasks(
    spark, settings, many_partitions
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(0, 3200, 1, 32).selectExpr("IF(id % 10 = 0, id, 0) AS key")
    joined_df = lookup_join(df, spark.range(3200).toDF("key"), ["key"], least_piece=90)
    assert (
        sum(get_partition_sizes(joined_df)) == 3200
        and max(get_partition_sizes(joined_df)) < 1000
    )


def test_lookup_join_salts_single_partition_hot_key_by_column(
    spark, settings, many_partitions
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(0, 3200, 1, 1).selectExpr("id", "0L AS key")
    sizes = get_partition_sizes(
        lookup_join(
            df, spark.range(9).toDF("key"), ["key"], split_by=["id"], least_piece=90
        )
    )
    assert sum(sizes) == 3200 and max(sizes) < 1000


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of every Parquet write during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return plans


@pytest.mark.parametrize(
    "split_bytes", [partitions.SPLIT_BYTES, 2_000], ids=["small table", "large table"]
)
def test_large_file_is_parsed_by_multiple_tasks(
    spark, awkward_tables, settings, monkeypatch, split_bytes
):
    settings("spark.sql.files.maxPartitionBytes", "128k")
    monkeypatch.setattr(partitions, "SPLIT_BYTES", split_bytes)
    large_file_df = read_table(spark, awkward_tables, POP_FILES).where(
        "endswith(file_path, 'big.csv')"
    )
    assert (
        len(
            get_partition_sizes(
                scan_deliveries(large_file_df).where("line IS NOT NULL")
            )
        )
        > 1
    )


def test_month_folder_filter_is_pushed_down(spark, small_tables):
    plan = get_query_plan(
        filter_by_folders(read_table(spark, small_tables, POP_FILES), ["local-202401"])
    )
    assert re.search(
        r"PushedFilters: .*StringStartsWith\(file_path,local-202401/\)", plan
    )


def test_recent_forecast_pushes_down_date_range_filter(
    spark, small_tables, written_plans
):
    forecasts.population_forecast_recent(spark, small_tables)
    (plan,) = (plan for plan in written_plans if "xpop_total" in plan)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ymd,[0-9]{8}\), LessThanOrEqual\(ymd",
        plan,
    )


def test_find_archives_scans_only_files_with_requested_archives(spark, tmp_path):
    for seq_no in "123":
        write_file(
            tmp_path / "pop_archives.parquet" / f"{seq_no}.parquet",
            "pop_archives",
            [("feed", seq_no, b"zip")],
        )
    requested_df = spark.createDataFrame(
        [("feed", "2"), ("feed", "9")], "inf_seq string, seq_no string"
    )
    result_df = find_archives(
        requested_df, read_table(spark, str(tmp_path), POP_ARCHIVES)
    )
    assert_same_rows(
        result_df.selectExpr("seq_no", "length(zip_bytes)"), [("2", 3), ("9", None)]
    )
    assert set(re.findall(r"/(\d)\.parquet", get_query_plan(result_df))) == {"2"}


@pytest.mark.parametrize(
    ("kept_bytes", "unpacked"), [(6, "ab"), (5, "abb"), (0, "abab")]
)
def test_only_uncached_zip_members_are_decompressed_twice(
    monkeypatch, kept_bytes, unpacked
):
    files = {"a.csv": b"one", "b.csv": b"two"}
    buffer = io.BytesIO()
    opened = []
    original_open = zipfile.ZipFile.open
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in files.items():
            archive.writestr(name, content)

    def spy_open(archive, entry, *args):
        opened.append(entry.filename[0])
        return original_open(archive, entry, *args)

    monkeypatch.setattr(zipfile.ZipFile, "open", spy_open)
    monkeypatch.setattr("panelworks.sources.archives.KEPT_BYTES", kept_bytes)
    assert {
        name: read() for name, read in get_csv_members(buffer.getvalue())[1].items()
    } == files
    assert "".join(opened) == unpacked


def test_long_gap_is_filled_by_multiple_tasks(spark):
    spec = PanelSpec(series=["id"], target="value")
    end = 400_000
    panel = spark.sql(
        f"SELECT * FROM VALUES ('a', 0L, 1D), ('a', {end}L, 2D) AS panel(id, step, value)"
    )
    grid_df = complete_grid(panel, spec, StepRange(0, end))
    filled_df = handle_missing_steps(panel, spec)
    for df, total in ((grid_df, 3), (filled_df, end + 2)):
        assert df.selectExpr(
            "count(*)", "count(DISTINCT step)", "sum(value)"
        ).first() == (end + 1, end + 1, total)
        assert max(get_partition_sizes(df)) < 0.7 * end


def test_backfill_prunes_archive_partitions_per_load(
    spark, awkward_tables, tmp_path, written_plans
):
    inputs = [
        read_table(spark, awkward_tables, table)
        for table in (CATALOG_PAGES, STORED_OBJECTS, POP_ARCHIVES)
    ]
    backfill_months(*inputs, str(tmp_path), months_per_load=4)
    _, *load_plans = (plan for plan in written_plans if "zip_bytes" in plan)
    assert len(load_plans) > 1
    assert all(
        "pop_archives" not in plan and re.search(r"PartitionFilters: \[.*month", plan)
        for plan in load_plans
    )


@pytest.mark.parametrize(
    "query",
    [
        population.population_panel_build,
        population.population_training_windows,
        population.block_codes_and_scales,
        population.population_baseline_forecast,
        quality.block_history_lookup,
        quality.block_sample_split,
        scoring.forecast_vs_actual,
        scoring.forecast_gain_over_baseline,
        traffic.traffic_training_windows,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_unpartitioned_windows(
    spark, small_tables, query
):
    plan = get_query_plan(query(spark, small_tables))
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|BroadcastNestedLoopJoin", plan
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* ASC)", plan
    )


def test_plans_prune_columns_push_down_filters_and_avoid_shuffles(spark, small_tables):
    plan = get_query_plan(population.block_mean_population(spark, small_tables))
    assert "xpop_m" not in plan and re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(hour_of_day,0\)", plan
    )
    assert "m2012" not in get_query_plan(
        traffic.traffic_training_scaling(spark, small_tables)
    )
    assert "Exchange" not in get_query_plan(ingest.age_band_rollup(spark, small_tables))


def test_read_days_prunes_date_partitions(spark, awkward_tables, tmp_path):
    ingest_daily(read_table(spark, awkward_tables, POP_FILES), str(tmp_path))
    day_df = read_days(spark, str(tmp_path), [dt.date(2024, 1, 29)])
    assert re.search(r"PartitionFilters: \[.*2024-01-29", get_query_plan(day_df))
    with pytest.raises(FileNotFoundError, match="2024-01-28"):
        read_days(
            spark,
            str(tmp_path),
            [dt.date(2024, 1, 28), dt.date(2024, 1, 29)],
            strict=True,
        )


def test_small_distinct_counts_are_exact(spark, any_tables):
    counts = "count(*), count(DISTINCT census_id), count(DISTINCT (census_id, time))"
    sql = f"{POPULATION_CTES} SELECT adm_id, dt, {counts} FROM valid GROUP BY ALL"
    assert_same_rows(
        quality.approx_distinct_blocks(spark, any_tables), run_sql(any_tables, sql)[1]
    )


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates_and_partitioning(
    spark,
):
    ids_df = spark.range(0, 200_000, 1, 1)
    estimates = {
        approx_distinct(df, [], {"n": ["id"]}).first().n
        for df in (ids_df, ids_df.union(ids_df).repartition(5))
    }
    assert list(estimates) == [pytest.approx(200_000, rel=0.04)]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (
            quality.approx_population_quantiles,
            f"{POPULATION_CTES} SELECT adm_id, hour_of_day, list(xpop) FROM valid GROUP BY ALL",
        ),
        (
            scoring.approx_error_quantiles,
            f"{SCORING_CTES} SELECT model_name, horizon, list(actual - q50) FROM scored GROUP BY ALL",
        ),
    ],
    ids=["population", "errors"],
)
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, any_tables, query, sql
):
    groups = {row[:2]: sorted(row[2]) for row in run_sql(any_tables, sql)[1]}
    rows = query(spark, any_tables).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(values)) for key, values in groups.items()],
    )
    for row in rows:
        values = groups[row[:2]]
        for name, level in QUANTILES.items():
            below = bisect_left(values, row[name])
            at_or_below = bisect_right(values, row[name])
            assert below < at_or_below
            assert (
                below <= (level + 0.01) * len(values) + 1
                and at_or_below >= (level - 0.01) * len(values) - 1
            )


def test_sample_split_covers_eligible_blocks(spark, tables):
    eligible = run_sql(tables, f"{POPULATION_CTES} FROM eligible")[1]
    rows = quality.block_sample_split(spark, tables, test_fraction=0.25).collect()
    assert_same_rows([row[:1] for row in rows], eligible)
    sizes = round(len(eligible) / 20), round(len(eligible) / 4)
    assert {row[2:] for row in rows} == {sizes}
    assert (
        tuple(sum(row.role == role for row in rows) for role in ("train", "test"))
        == sizes
    )
