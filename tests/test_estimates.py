"""Tests that compare approximate aggregates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean

from gasboard.analytics.utilization import approx_utilization_quantiles
from gasboard.quality.figures import audit_sample
from gasboard.quality.profiles import approx_column_profile, approx_frequent_values
from tests import plain
from tests.builders import assert_same_rows, write_tables


def compute_exact_profiles(data_dir):
    value_counts = defaultdict(Counter)
    endpoint_ids = defaultdict(set)
    for report in plain.table(data_dir, "parsed_reports"):
        for col_index, label in enumerate(report["col_names"]):
            key = label.strip(" ").lower()
            cells = (
                plain.value(plain.get_cell(row, col_index))
                for row in report["data_rows"]
            )
            value_counts[key].update(filter(None, cells))
            endpoint_ids[key].add(report["endpoint_id"])
    return value_counts, endpoint_ids


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    value_counts, endpoint_ids = compute_exact_profiles(data_dir)
    profiles = approx_column_profile(spark, data_dir).collect()
    assert sorted(profile.label_key for profile in profiles) == sorted(value_counts)
    for key, n_values, max_length, *estimates in profiles:
        assert n_values == value_counts[key].total()
        assert max_length == max(map(len, value_counts[key]), default=None)
        for estimate, exact in zip(
            estimates, (len(value_counts[key]), len(endpoint_ids[key])), strict=True
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_frequent_values_found(spark, data_dir):
    value_counts, _ = compute_exact_profiles(data_dir)
    frequent_values = approx_frequent_values(spark, data_dir).collect()
    for key, cell, n_values, approx_count in frequent_values:
        assert n_values == value_counts[key].total()
        assert value_counts[key][cell] >= 0.04 * n_values
        assert abs(approx_count - value_counts[key][cell]) <= 0.01 * n_values
    totals = {key: counts.total() for key, counts in value_counts.items()}
    assert {row[:2] for row in frequent_values} >= {
        (key, cell)
        for key in value_counts
        for cell, n in value_counts[key].items()
        if 20 * n >= totals[key]
    }


def test_finds_frequent_values(spark, data_dir):
    assert_frequent_values_found(spark, data_dir)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_size(spark, tmp_path):
    cells = (
        ["five percent"] * 3000
        + ["under four"] * 2399
        + [str(i) for i in range(54_601)]
    )
    report = {"col_names": ["Loc"], "data_rows": [[cell] for cell in cells]}
    assert_frequent_values_found(spark, write_tables(tmp_path, parsed_reports=[report]))


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    observed = defaultdict(list)
    for reading in plain.daily_readings(data_dir):
        if (reading["operating_cap"] or 0) > 0 and reading["scheduled_qty"] is not None:
            observed[reading["endpoint_id"]].append(
                reading["scheduled_qty"] / reading["operating_cap"]
            )
    rows = approx_utilization_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(key, len(values)) for key, values in observed.items()],
    )
    for endpoint_id, n, *estimates in rows:
        sorted_values = sorted(observed[endpoint_id])
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            ranks = range(
                bisect_left(sorted_values, estimate) + 1,
                bisect_right(sorted_values, estimate) + 1,
            )
            assert any(abs(rank - quantile * n) <= n / 100 + 1 for rank in ranks)


def test_audit_sample_is_uniform_weighted_and_deterministic(spark, data_dir, tmp_path):
    history = plain.table(data_dir, "capacity_history")
    readings = defaultdict(set)
    for row in history:
        columns = "reading_id endpoint_id post_date loc available_cap"
        readings[row["endpoint_id"]].add(plain.select_fields(row, columns))
    readings = {endpoint_id: sorted(rows) for endpoint_id, rows in readings.items()}
    sample = audit_sample(spark, data_dir).collect()

    sample_sizes = {
        endpoint_id: min(20, len(rows)) for endpoint_id, rows in readings.items()
    }
    assert Counter(row.endpoint_id for row in set(sample)) == sample_sizes
    relative_ranks = []
    for row in sample:
        stratum = readings[row.endpoint_id]
        assert row.weight == len(stratum) / sample_sizes[row.endpoint_id]
        relative_ranks.append((stratum.index(row[:5]) + 0.5) / len(stratum))
    assert abs(mean(relative_ranks) - 0.5) <= 1.5 / len(relative_ranks) ** 0.5

    reordered_dir = write_tables(
        tmp_path, capacity_history=[*reversed(history), *history[:500]]
    )
    assert_same_rows(audit_sample(spark, reordered_dir), sample)
