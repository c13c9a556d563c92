from collections import Counter, defaultdict

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from catalogflow.columns import FEATURE_COLUMNS
from catalogflow.plans.suggestions import (
    feature_clusters,
    suggest_category,
    suggest_repo_flag,
)
from catalogflow.sources.manifests import read_output
from tests.support.compare import assert_rows
from tests.support.tables import load, write_tables


def latest_by_name(rows, name_col, id_col):
    sorted_rows = sorted(rows, key=lambda row: (row["snapshot_month"], row[id_col]))
    return {
        key: row
        for row in sorted_rows
        if (key := " ".join((row[name_col] or "").split()))
    }


@pytest.mark.parametrize(
    ("job", "folder", "label", "margin"),
    [
        (suggest_repo_flag, "repo_flag", "has_github_repo", 0.15),
        (suggest_category, "category", "category_label", 0.1),
    ],
)
def test_held_out_accuracy_beats_majority_class_baseline(
    spark, sample_dir, out_dir, job, folder, label, margin
):
    systems = latest_by_name(
        load(sample_dir, "info_records"), "system_name", "record_id"
    )
    catalogue = latest_by_name(
        load(sample_dir, "labelled_catalogue"), "dbms", "entry_id"
    )
    labels = {key: row[label] for key, row in catalogue.items()}
    valid_labels = {"Y", "N"}
    if job is suggest_category:
        systems = [
            key for key, record in systems.items() if record["description"] is not None
        ]
        valid_labels = {
            row["category_label"] for row in load(sample_dir, "category_labels")
        }

    result_df = job(spark, sample_dir, out_dir)
    expected_labels = [
        (key, labels[key] if labels.get(key) in valid_labels else None)
        for key in systems
    ]
    assert_rows(result_df.select("system_name", "known_label"), expected_labels)
    rows = result_df.toDF(
        *(name.replace("confidence", "probability") for name in result_df.columns)
    ).collect()
    assert all(
        row.suggestion in valid_labels and 0 <= row.probability <= 1 for row in rows
    )

    labelled_rows = [row for row in rows if row.known_label]
    accuracy = sum(row.suggestion == row.known_label for row in labelled_rows) / len(
        labelled_rows
    )
    baseline_accuracy = max(
        Counter(row.known_label for row in labelled_rows).values()
    ) / len(labelled_rows)
    assert accuracy >= baseline_accuracy + margin
    assert_rows(
        read_output(spark, f"{out_dir}/{folder}/accuracy"),
        [(len(labelled_rows), accuracy, baseline_accuracy)],
    )

    unseen_df = spark.sql("SELECT array('data', 'license=commercial') AS terms")
    assert (
        PipelineModel.load(f"{out_dir}/{folder}/model")
        .transform(unseen_df)
        .first()
        .suggestion
        in valid_labels
    )


def test_model_converges_with_default_tolerance(spark, tiny_dir):
    default_probs, strict_probs = (
        dict(
            suggest_repo_flag(spark, tiny_dir, **options)
            .select("system_name", "probability")
            .collect()
        )
        for options in ({}, {"tolerance": 1e-9})
    )
    assert default_probs == pytest.approx(strict_probs, abs=0.02)


def write_sample_systems(data_dir, repo_flags):
    names = [f"System {i}" for i in range(len(repo_flags))]
    categories = {"Y": "Mesh", "N": "Grid", None: None}
    return write_tables(
        data_dir,
        info_records=[
            dict(
                record_id=i, snapshot_month="202606", system_name=name, description=name
            )
            for i, name in enumerate(names)
        ],
        labelled_catalogue=[
            dict(
                entry_id=i,
                snapshot_month="202605",
                dbms=name,
                has_github_repo=flag,
                category_label=categories[flag],
            )
            for i, (name, flag) in enumerate(zip(names, repo_flags))
        ],
        category_labels=[
            dict(category_label="Mesh", line_no=1),
            dict(category_label="Grid", line_no=2),
        ],
    )


@pytest.mark.parametrize("job", [suggest_repo_flag, suggest_category])
def test_own_label_does_not_leak_into_prediction(spark, tmp_path, job):
    other_flags = ["Y", "N", "N", "Y", "N", None]
    positive_df, negative_df = (
        job(spark, write_sample_systems(tmp_path / flag, [flag, *other_flags]))
        .filter("system_name = 'System 0'")
        .drop("known_label")
        for flag in "YN"
    )
    assert_rows(positive_df, negative_df.collect())


def test_suggestions_handle_single_labelled_system(spark, tmp_path):
    data_dir = write_sample_systems(tmp_path, ["Y", None])
    assert_rows(
        suggest_repo_flag(spark, data_dir),
        [("System 0", "Y", 0.5, "Y"), ("System 1", None, 1.0, "Y")],
    )
    assert_rows(
        suggest_category(spark, data_dir),
        [("System 0", "Mesh", None, None), ("System 1", None, "Mesh", 1.0)],
    )


def test_training_succeeds_in_session_with_observed_metrics(spark, tmp_path):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert (
        suggest_repo_flag(
            spark, write_sample_systems(tmp_path, ["Y", "N", "N"])
        ).count()
        == 3
    )


def disagreeing_cells(systems):
    return sum(len(systems) - max(Counter(column).values()) for column in zip(*systems))


def test_clusters_are_more_homogeneous_than_full_dataset(spark, sample_dir, out_dir):
    records = sorted(
        load(sample_dir, "info_records"),
        key=lambda row: (row["snapshot_month"], row["record_id"]),
    )
    latest_records = {record["system_name"]: record for record in records}
    result_df = feature_clusters(spark, sample_dir, out_dir)
    assert_rows(
        result_df.drop("cluster_no"),
        [(name, record["record_id"]) for name, record in latest_records.items()],
    )

    cluster_members = defaultdict(list)
    for name, _, cluster in result_df.collect():
        cluster_members[cluster].append(
            tuple(latest_records[name][column] for column in FEATURE_COLUMNS)
        )
    feature_vectors = [
        features for group in cluster_members.values() for features in group
    ]
    assert cluster_members.keys() <= set(range(8))
    assert sum(len(set(group)) for group in cluster_members.values()) == len(
        set(feature_vectors)
    )
    cost = sum(map(disagreeing_cells, cluster_members.values()))
    assert cost <= 0.85 * disagreeing_cells(feature_vectors)

    profiles = read_output(spark, f"{out_dir}/cluster_profiles").collect()
    expected_sizes = {
        (cluster, len(group)) for cluster, group in cluster_members.items()
    }
    assert {(row.cluster_no, row.cluster_size) for row in profiles} == expected_sizes
    assert sum(row.cluster_size - row.systems_with_it for row in profiles) == cost
