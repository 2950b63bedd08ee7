"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from gasboard.analytics.availability import daily_series
from gasboard.analytics.history import current_capacity
from gasboard.analytics.utilization import tightest_points
from gasboard.operators.column_types import infer_column_types
from gasboard.operators.outcomes import read_outcomes
from gasboard.operators.replies import call_outcomes, parse_delimited
from gasboard.plans.loading import read_archive
from gasboard.quality.figures import audit_sample
from gasboard.sinks.loaded_tables import PER_RUN, PER_SITE_DAY
from gasboard.sinks.run_files import file_path, write_report_files
from gasboard.sources.tables import read_table


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def find_plan_nodes(plan, node_name):
    return re.findall(rf"^\(\d+\) {node_name}\b.*?\n\n", plan, re.MULTILINE | re.DOTALL)


@pytest.fixture
def no_broadcasts(spark):
    """Return a session with automatic broadcast joins and AQE disabled.

    This mimics planning for large tables and makes exchange reuse visible in the plan.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def test_call_outcomes_scans_once_and_prunes_body_column(spark, small_dir, capsys):
    (scan,) = find_plan_nodes(
        get_query_plan(call_outcomes(spark, small_dir), capsys), "Scan parquet"
    )
    assert "body" not in scan


def test_parse_delimited_pushes_down_filters_and_avoids_python_udfs(
    spark, small_dir, capsys
):
    plan = get_query_plan(parse_delimited(spark, small_dir), capsys)
    assert "In(body_kind, [csv,tsv])" in plan and "IsNull(transport_error)" in plan
    assert "Python" not in plan


def test_filtering_outcomes_does_not_reparse_documents(spark, small_dir, capsys):
    outcomes_df = read_outcomes(*read_archive(spark, small_dir))
    plan = get_query_plan(
        outcomes_df.filter("error_code IS NULL AND n_rows > 0"), capsys
    )
    assert len(find_plan_nodes(plan, "ArrowEvalPython")) == 2
    assert not any(
        "regexp_extract_all" in node for node in find_plan_nodes(plan, "Filter")
    )


def test_queries_avoid_redundant_shuffles(spark, small_dir, capsys):
    assert (
        len(
            find_plan_nodes(
                get_query_plan(infer_column_types(spark, small_dir), capsys), "Exchange"
            )
        )
        == 0
    )
    assert (
        len(
            find_plan_nodes(
                get_query_plan(current_capacity(spark, small_dir), capsys), "Exchange"
            )
        )
        == 1
    )
    assert (
        len(
            find_plan_nodes(
                get_query_plan(daily_series(spark, small_dir), capsys), "Exchange"
            )
        )
        == 2
    )


@pytest.mark.parametrize("per", [PER_RUN, PER_SITE_DAY])
def test_file_names_and_headers_share_one_shuffle(
    spark, small_dir, tmp_path, capsys, per
):
    metadata_exprs = (
        "batch_id run_id",
        "endpoint_id site_id",
        "'a' site_name",
        "fetched_at started_at",
    )
    reports_df = read_table(spark, small_dir, "parsed_reports").selectExpr(
        "*", *metadata_exprs
    )
    with_paths_df = reports_df.withColumn("relative_path", file_path(per))
    plan = get_query_plan(
        write_report_files(with_paths_df, per, str(tmp_path)).select(*per, "n_bytes"),
        capsys,
    )
    assert len(find_plan_nodes(plan, "Exchange")) == 1 and "Join" not in plan


def test_rankings_apply_partial_limit_before_shuffle(spark, small_dir, capsys):
    for query in (tightest_points, audit_sample):
        limit_nodes = find_plan_nodes(
            get_query_plan(query(spark, small_dir), capsys), "WindowGroupLimit"
        )
        assert any("Partial" in node for node in limit_nodes)
