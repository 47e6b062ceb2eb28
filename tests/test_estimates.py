"""Validate sketch estimates and stratified samples against exact counts."""

import math
from collections import Counter, defaultdict

import pytest

from rollcall.census import COUNT_SUFFIXES
from rollcall.plans import estimates
from tests.helpers import (
    add_parquet_file,
    count_rows,
    classes,
    pupils,
    read_rows,
    school,
    write_dataset,
)


@pytest.fixture(scope="module")
def beyond_sketch_size_dir(tmp_path_factory):
    """Write data whose cardinality exceeds every sketch size, with keys at both heavy-hitter thresholds."""
    school_ids = [*range(10, 39_411), *[1] * 400, *[2] * 199]
    return write_dataset(
        tmp_path_factory.mktemp("many"),
        files=4,
        escolas=[
            school(2023 + year_offset, n + 20_000 * year_offset)
            for year_offset in (0, 1)
            for n in range(40_000)
        ],
        turmas=[classes(2024, school_id, 1) for school_id in school_ids],
        matriculas=[
            pupils(2024, school_id, n * 7919 % 40_009)
            for n, school_id in enumerate(school_ids)
        ],
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "beyond_sketch_size_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def get_active_ids(data_dir):
    active_ids = defaultdict(set)
    for row in read_rows(data_dir, "escolas"):
        if row["tp_situacao_funcionamento"] == 1:
            active_ids[row["sg_uf"], row["nu_ano_censo"]].add(row["co_entidade"])
    return active_ids


def test_distinct_school_estimates_are_within_five_percent(spark, folder):
    active_ids = get_active_ids(folder)
    rows = estimates.approx_distinct_schools(spark, folder).collect()
    assert Counter(row[:2] for row in rows) == Counter(active_ids.keys())
    for state, year, yearly_estimate, cumulative_estimate in rows:
        cumulative_ids = set().union(
            *(active_ids[s, y] for s, y in active_ids if s == state and y <= year)
        )
        assert yearly_estimate == pytest.approx(len(active_ids[state, year]), rel=0.05)
        assert cumulative_estimate == pytest.approx(len(cumulative_ids), rel=0.05)


def test_duplicates_do_not_affect_distinct_estimates(
    spark, beyond_sketch_size_dir, tmp_path
):
    rows = read_rows(beyond_sketch_size_dir, "escolas")
    add_parquet_file(tmp_path, "escolas", rows[::-1] + rows[:9000])
    baseline_df = estimates.approx_distinct_schools(spark, beyond_sketch_size_dir)
    assert count_rows(estimates.approx_distinct_schools(spark, tmp_path)) == count_rows(
        baseline_df
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    groups = defaultdict(list)
    for row in read_rows(folder, "matriculas"):
        for stage in COUNT_SUFFIXES:
            if (value := row[f"qt_mat_{stage}"] or 0) > 0:
                groups[row["nu_ano_censo"], stage].append(value)
    rows = estimates.approx_enrolment_quantiles(spark, folder).collect()
    assert Counter(row[:3] for row in rows) == {
        (*group, len(v)): 1 for group, v in groups.items()
    }
    for year, stage, n, *quantiles in rows:
        values = groups[year, stage]
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in values
            assert sum(value < estimate for value in values) / n <= q + 0.005
            assert sum(value <= estimate for value in values) / n >= q - 0.005


def test_heavy_hitters_include_frequent_keys_and_exclude_rare_keys(spark, folder):
    rows = estimates.approx_heavy_keys(spark, folder).collect()
    for source in (
        "escolas.co_municipio",
        "turmas.co_entidade",
        "matriculas.co_entidade",
    ):
        table, column = source.split(".")
        exact_counts = Counter(
            row[column] for row in read_rows(folder, table) if row[column] is not None
        )
        n, approx_counts = exact_counts.total(), {
            row.value: row.n_rows for row in rows if row.source == source
        }
        assert approx_counts.keys() >= {
            value for value, count in exact_counts.items() if count >= n / 100
        }
        for value, estimate in approx_counts.items():
            assert exact_counts[value] >= n / 200 >= abs(estimate - exact_counts[value])


def test_audit_sample_selects_two_percent_of_each_stratum(spark, folder):
    active_ids = get_active_ids(folder)
    samples = defaultdict(list)
    for year, state, school_id, stratum_size, weight in estimates.audit_sample(
        spark, folder
    ).collect():
        assert school_id in active_ids[state, year] and stratum_size == len(
            active_ids[state, year]
        )
        samples[state, year].append((school_id, weight))
    for stratum, school_ids in active_ids.items():
        assert (
            len(samples[stratum])
            == len(set(samples[stratum]))
            == math.ceil(len(school_ids) / 50)
        )
        assert sum(weight for _, weight in samples[stratum]) == pytest.approx(
            len(school_ids)
        )
