from bisect import bisect_left, bisect_right
from collections import defaultdict

from catalogflow.columns import ATTRIBUTE_COLUMNS
from catalogflow.functions.months import month_before
from catalogflow.plans import estimates
from tests.support.tables import load


def assert_close_counts(result_df, exact_counts):
    approx_counts = {
        (month, name): estimate for month, name, estimate in result_df.collect()
    }
    assert approx_counts.keys() == exact_counts.keys()
    for key, count in exact_counts.items():
        assert abs(approx_counts[key] - count) <= (
            max(2, 0.05 * count) if count else 0
        ), key


def named_rankings(data_dir):
    for row in sorted(load(data_dir, "ranking_rows"), key=lambda row: row["row_id"]):
        if key := " ".join((row["dbms"] or "").split()):
            labels = {
                item.strip() for item in (row["database_model"] or "").split(",")
            } - {""}
            yield row["snapshot_month"], key, labels, row["score"]


def test_attribute_cardinality_is_within_five_percent(spark, data_dir):
    distinct_values = defaultdict(set)
    for record in load(data_dir, "info_records"):
        for name in ATTRIBUTE_COLUMNS:
            distinct_values[record["snapshot_month"], name].add(record[name])
            distinct_values["all", name].add(record[name])
    exact_counts = {
        key: len(values - {None}) for key, values in distinct_values.items()
    }
    assert_close_counts(
        estimates.approx_attribute_cardinality(spark, data_dir), exact_counts
    )


def test_systems_seen_is_within_five_percent(spark, data_dir):
    systems = defaultdict(set)
    for month, key, labels, _ in named_rankings(data_dir):
        for label in labels:
            systems[month, label].add(key)
    exact_counts = {
        (month, label): len(
            set().union(
                *(
                    systems.get((month_before(month, lag), label), ())
                    for lag in range(12)
                )
            )
        )
        for month, label in systems
    }
    assert_close_counts(estimates.approx_systems_seen(spark, data_dir), exact_counts)


def test_score_quantiles_are_observed_scores_within_one_percent_rank_error(
    spark, data_dir
):
    latest_rankings = {
        (month, key): (labels, score)
        for month, key, labels, score in named_rankings(data_dir)
    }
    scores_by_group = defaultdict(list)
    for (month, _), (labels, score) in latest_rankings.items():
        for label in labels if score is not None else ():
            scores_by_group[month, label].append(score)
    result = {
        (row[0], row[1]): row
        for row in estimates.approx_score_quantiles(spark, data_dir).collect()
    }
    assert result.keys() == scores_by_group.keys()
    for key, scores in scores_by_group.items():
        row, group_size = result[key], len(scores)
        scores.sort()
        assert row.system_count == group_size and row.p50 <= row.p90 <= row.p99
        for name, quantile in estimates.QUANTILES.items():
            ranks = range(
                bisect_left(scores, row[name]) + 1, bisect_right(scores, row[name]) + 1
            )
            assert any(
                abs(rank - quantile * group_size) <= 0.01 * group_size + 1
                for rank in ranks
            )
