"""Test the ML jobs against simple baselines, held-out labels and synthetic cases."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from rollcall.census import FLAGS, TABLE_NAMES
from rollcall.models.closure import closure_risk
from rollcall.models.header_aliases import suggest_header_aliases
from rollcall.models.internet import impute_internet_flag
from rollcall.models.profiles import cluster_school_profiles, weighted_k_means
from rollcall.models.suspect_loads import score_suspect_loads
from rollcall.plans.promotion_sql import WITH_LOADS
from rollcall.plans.schools_sql import ACTIVE, schools_by
from tests.helpers import (
    count_rows,
    pupils,
    raw,
    read_rows,
    run_sql,
    school,
    write_dataset,
)

KEY_COLUMNS = ["nu_ano_censo", "co_entidade"]


def area_under_curve(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def get_school_outcomes(folder):
    query = f"""
        SELECT s.*, NOT EXISTS (
            FROM {ACTIVE} n
            WHERE n.co_entidade = s.co_entidade AND n.nu_ano_censo = s.nu_ano_censo + 1
        ) AS closed FROM {schools_by()} s"""
    return run_sql(folder, query).to_pandas()


def test_closure_risk_beats_baseline_and_is_calibrated_on_holdout_year(
    spark, sample_dir
):
    outcomes = get_school_outcomes(sample_dir)
    predictions = closure_risk(spark, sample_dir).toArrow().to_pandas()
    holdout = outcomes[outcomes.nu_ano_censo == 2023].merge(
        predictions, on=["co_entidade", "closed"]
    )
    assert len(holdout) == len(predictions) == (outcomes.nu_ano_censo == 2023).sum()
    baseline_auc = area_under_curve(-holdout.pupils.fillna(0), holdout.closed)
    assert area_under_curve(holdout.risk, holdout.closed) > baseline_auc
    historical_rate = outcomes[outcomes.nu_ano_censo < 2023].closed.mean()
    assert holdout.risk.mean() == pytest.approx(historical_rate, abs=0.02)


def test_closure_risk_does_not_leak_future_data(spark, awkward_dir, tmp_path):
    truncated_tables = {
        table: [
            row
            for row in read_rows(awkward_dir, table)
            if (row["nu_ano_censo"] or 0) <= 2023
        ]
        for table in ("escolas", "turmas", "matriculas")
    }
    full_risks, truncated_risks = (
        {row.co_entidade: row.risk for row in closure_risk(spark, folder).collect()}
        for folder in (awkward_dir, write_dataset(tmp_path, **truncated_tables))
    )
    assert full_risks and all(0 <= risk <= 1 for risk in full_risks.values())
    assert truncated_risks == pytest.approx(full_risks, abs=1e-9)


@pytest.mark.parametrize("years, risk", [([2023], 0.5), ([2022, 2023], 0.0)])
def test_closure_risk_with_insufficient_training_data(spark, tmp_path, years, risk):
    folder = write_dataset(tmp_path, escolas=[school(year, 1) for year in years])
    assert count_rows(closure_risk(spark, folder)) == {(1, True, risk): 1}


def test_internet_imputation_beats_rural_baseline_on_observed_and_masked_labels(
    spark, sample_dir, tmp_path
):
    labels = run_sql(
        sample_dir,
        f"""SELECT nu_ano_censo, co_entidade, coalesce(bool_or(tp_localizacao = 2), false) AS rural,
                   max(in_internet) FILTER (WHERE in_internet IN (0, 1)) AS answer
            FROM {ACTIVE} GROUP BY ALL""",
    ).to_pandas()
    school_ids = labels.co_entidade.drop_duplicates().sort_values()
    masked_ids = set(school_ids.sample(frac=0.3, random_state=0))
    escolas = [
        {**row, "in_internet": None} if row["co_entidade"] in masked_ids else row
        for row in read_rows(sample_dir, "escolas")
    ]
    matriculas = read_rows(sample_dir, "matriculas")
    folder = write_dataset(tmp_path, escolas=escolas, matriculas=matriculas)
    predictions = (
        impute_internet_flag(spark, folder)
        .toArrow()
        .to_pandas()
        .merge(labels, on=KEY_COLUMNS)
    )
    assert (
        len(predictions) == len(labels) and predictions.probability.between(0, 1).all()
    )

    is_observed = predictions.observed.notna()
    assert (predictions.observed == predictions.answer)[is_observed].all()
    baseline = predictions.groupby("rural")["observed"].transform("mean")
    for subset in (is_observed, ~is_observed):
        model_error = (
            (predictions.probability - predictions.answer)[subset] ** 2
        ).mean()
        assert model_error < ((baseline - predictions.answer)[subset] ** 2).mean()


def test_internet_imputation_returns_probability_without_labels(spark, tmp_path):
    folder = write_dataset(
        tmp_path, escolas=[school(2024, 1, in_internet=9), school(2024, 1)]
    )
    assert count_rows(impute_internet_flag(spark, folder)) == {(2024, 1, None, 0.5): 1}


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_profile_clusters_beat_best_single_flag_baseline(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    clusters_df = cluster_school_profiles(spark, folder)
    profile_expr = " || ".join(f"if(bool_or({flag} = 1), '1', '0')" for flag in FLAGS)
    query = (
        f"SELECT nu_ano_censo, co_entidade, {profile_expr} FROM {ACTIVE} GROUP BY ALL"
    )
    expected = Counter(
        tuple(row.values()) for row in run_sql(folder, query).to_pylist()
    )
    assert count_rows(clusters_df, *KEY_COLUMNS, "profile") == expected

    assignments = clusters_df.toArrow().to_pandas()
    points = np.array([list(profile) for profile in assignments.profile], dtype=float)

    def compute_squared_distances(labels):
        centroids = {
            label: points[labels == label].mean(axis=0) for label in set(labels)
        }
        return np.square(points - [centroids[label] for label in labels]).sum(axis=1)

    assert set(assignments.cluster) == set(range(5))
    assert assignments.groupby("profile").cluster.nunique().max() == 1
    assert np.allclose(
        assignments.distance, compute_squared_distances(assignments.cluster.to_numpy())
    )
    assert assignments.distance.sum() < min(
        compute_squared_distances(flag).sum() for flag in points.T
    )


def test_k_means_assigns_distinct_clusters_when_k_exceeds_profile_count():
    assert sorted(weighted_k_means(np.eye(3), np.array([5, 1, 1]), clusters=5)) == [
        0,
        1,
        2,
    ]


def test_only_injected_anomalous_loads_are_flagged(spark, tmp_path):
    rng = Random(7)
    sizes = {school_id: rng.randrange(50, 500) for school_id in range(600)}

    def make_load(load_id, transform, num_schools=15):
        sampled_ids = rng.sample(sorted(sizes), num_schools)
        return [
            raw(load_id, pupils(2024, key, transform(sizes[key])))
            for key in sampled_ids
        ]

    def add_noise(size):
        return size * 3 if rng.random() < 0.03 else size + rng.randrange(-5, 6)

    rows = [row for load_id in range(40) for row in make_load(load_id, add_noise)]
    rows += make_load(100, lambda size: size * 10) + make_load(101, lambda size: 0)
    rows += make_load(102, lambda size: size * 10, num_schools=1) + make_load(
        103, lambda size: "1.0"
    )
    history = [pupils(2024, school_id, size) for school_id, size in sizes.items()]
    folder = write_dataset(tmp_path, matriculas=history, raw_matriculas=rows)

    scored_loads = score_suspect_loads(spark, folder).orderBy("rank").collect()
    assert {(row.load_id, row.signal) for row in scored_loads[:2]} == {
        (100, "matriculas.correction.doubled"),
        (101, "matriculas.correction.emptied"),
    }
    assert [row.suspect for row in scored_loads] == [True] * 2 + [False] * 41


def test_every_accepted_load_gets_one_finite_score(spark, awkward_dir, as_if_large):
    union_query = " UNION ".join(
        f"SELECT load_id FROM accepted_{table}" for table in TABLE_NAMES
    )
    accepted_ids = run_sql(awkward_dir, WITH_LOADS + union_query)["load_id"].to_pylist()
    scored_loads = score_suspect_loads(spark, awkward_dir).collect()
    assert sorted(row.load_id for row in scored_loads) == sorted(accepted_ids)
    assert all(0 <= row.score < 1000 for row in scored_loads)


def test_header_aliases_use_values_to_break_name_similarity_ties(spark, tmp_path):
    history = [
        pupils(2024, n, 500, qt_mat_med=300 + n, qt_mat_eja=0) for n in range(30)
    ]
    known_headers = (
        "nu_ano_censo;co_entidade;qt_mat_bas;qt_mat_inf;qt_mat_fund;qt_mat_prof"
    )
    lines = [f"{known_headers};qt_mat_xxx;qt_mat_yyy;observacao;co_matricula"]
    lines += [f"2025;{n};500;0;0;0;0;{310 + n};texto;{n}" for n in range(30)]
    file = {"file_id": 1, "delivery_id": 1, "table_name": "matriculas"}
    files = [{**file, "content": "\n".join(lines).encode()}, {**file, "file_id": 2}]
    folder = write_dataset(tmp_path, matriculas=history, csv_files=files)
    aliases_df = suggest_header_aliases(spark, folder)
    assert count_rows(aliases_df.where("suggested"), "header_name", "column_name") == {
        ("qt_mat_xxx", "qt_mat_eja"): 1,
        ("qt_mat_yyy", "qt_mat_med"): 1,
    }


def test_extra_columns_are_not_suggested_as_aliases(spark, awkward_dir):
    assert set(count_rows(suggest_header_aliases(spark, awkward_dir), "suggested")) == {
        (False,)
    }
