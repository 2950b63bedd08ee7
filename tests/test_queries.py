"""Check each exact query against its SQL or brute-force reference implementation."""

import pytest

from gasboard.analytics import (
    availability,
    balances,
    history,
    identity,
    networks,
    utilization,
)
from gasboard.operators import (
    column_types,
    planning,
    replies,
    reports,
    sessions,
    sheets,
    stacking,
)
from gasboard.plans import (
    backfill,
    capacity_tables,
    file_loads,
    history_feed,
    loading,
    migration,
    reply_archive,
    typed_tables,
)
from gasboard.quality import calls, documents, figures, layouts, reruns, sites
from tests import expected
from tests.builders import assert_matches_sql, assert_same_rows

SQL_QUERIES = [
    planning.endpoint_catalog,
    planning.request_plan,
    planning.request_steps,
    planning.request_forms,
    replies.call_outcomes,
    sheets.sheet_info,
    reports.missing_values,
    reports.normalize_nulls,
    reports.non_null_counts,
    reports.unnamed_column_loss,
    stacking.union_reports,
    column_types.infer_column_types,
    typed_tables.typed_report_tables,
    reply_archive.compact_reply_archive,
    backfill.backfill_gaps,
    capacity_tables.harmonize_reports,
    capacity_tables.merge_capacity_history,
    history.current_capacity,
    history.point_versions,
    history.capacity_revisions,
    history.capacity_as_known,
    history.cycle_changes,
    availability.daily_series,
    availability.full_spells,
    availability.capacity_cuts,
    balances.receipt_delivery_balance,
    balances.interconnect_mismatch,
    utilization.utilization_rollup,
    utilization.tightest_points,
    identity.point_identity,
    networks.interconnect_networks,
    networks.spare_capacity_routes,
    calls.outage_spells,
    calls.host_peak_load,
    layouts.layout_drift,
    layouts.layout_families,
    documents.wrong_day_reports,
    documents.sheet_footer_check,
    figures.capacity_rule_check,
    figures.short_reports,
    sites.catalog_check,
]
PYTHON_QUERIES = [
    replies.decode_replies,
    replies.parse_delimited,
    replies.workbook_cells,
    sheets.flatten_sheets,
    sessions.fetch_sessions,
    loading.tsv_form_reports,
    loading.csv_session_reports,
    loading.csv_index_reports,
    loading.xlsx_postback_reports,
    loading.custom_source_reports,
    loading.load_all_sources,
    loading.save_run_files,
    backfill.backfill_reports,
    backfill.backfill_files,
    backfill.retry_queue,
    migration.migrate_saved_files,
    sites.site_scorecard,
    capacity_tables.refresh_capacity_table,
    history_feed.archive_readings,
    file_loads.compact_saved_files,
    calls.unexpected_bodies,
    reruns.rerun_differences,
    reruns.near_duplicate_files,
]


def name_of(query):
    return query.__name__


@pytest.mark.parametrize("query", SQL_QUERIES, ids=name_of)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(spark, query, data_dir)


@pytest.mark.parametrize("query", PYTHON_QUERIES, ids=name_of)
def test_query_matches_brute_force(spark, data_dir, query):
    assert_same_rows(
        query(spark, data_dir), getattr(expected, query.__name__)(data_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        loading.save_run_files,
        backfill.backfill_reports,
        capacity_tables.merge_capacity_history,
        networks.spare_capacity_routes,
        identity.point_identity,
        calls.outage_spells,
    ],
    ids=name_of,
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
