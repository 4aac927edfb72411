"""Check query plan properties that matter at scale: column pruning, shuffles, and avoiding Python execution."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from feedloom.catalog import jobs
from feedloom.plans.feeds import read_cinemas
from feedloom.plans.reports.cinemas import summarize_cinemas
from feedloom.plans.reports.counts import count_indicators
from feedloom.sources.tables import read_table
from tests.support import get_query_plan


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.fixture
def plans_of_steps(spark, monkeypatch):
    """Return a job runner that captures the plan of each checkpoint and Parquet write, with auto-broadcast disabled."""
    session, plans = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df_class = type(session.range(0))
    checkpoint = df_class.checkpoint
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_query_plan(df)) or checkpoint(df),
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(get_query_plan(writer._df))
        or write_parquet(writer, path),
    )

    def run_job(name, folder):
        jobs()[name](session, folder)
        return plans

    return run_job


def test_indicators_read_two_columns_and_shuffle_once(spark, data_dir):
    plan = get_query_plan(
        count_indicators(read_table(spark, data_dir, "stored_venues"))
    )
    assert "ReadSchema: struct<categoria:string,provincia:string>" in plan
    assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Exchange")) == (
        1,
        1,
    )


def test_cinema_summary_reads_four_columns_and_shuffles_once(spark, data_dir):
    plan = get_query_plan(summarize_cinemas(read_cinemas(spark, data_dir)))
    assert (
        "ReadSchema: struct<provincia:string,pantallas:string,butacas:string,espacio_incaa:string>"
        in plan
    )
    assert count_plan_nodes(plan, "Exchange") == 1


def test_files_are_parsed_once_in_jvm(spark, data_dir):
    plan = get_query_plan(jobs()["file_load_gate"](spark, data_dir))
    assert plan.count("(?s:.*)") == 1
    assert not re.search("Python|Arrow|Pandas|Aggregate|Join", plan)


def test_latest_snapshot_files_prunes_body_column(spark, data_dir):
    plan = get_query_plan(jobs()["latest_snapshot_files"](spark, data_dir))
    assert "ReadSchema: struct<file_path:string,mtime:double>" in plan


def test_audit_sample_applies_group_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"row_number\(\), 5, Partial",
        get_query_plan(jobs()["audit_sample"](spark, data_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "venue_ids",
        "ordered_report",
        "fetch_outages",
        "top_towns",
        "similar_venue_names",
    ],
)
def test_plan_avoids_single_partition_and_cartesian_or_nested_loop_joins(
    spark, data_dir, name
):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop",
        get_query_plan(jobs()[name](spark, data_dir)),
    )
