"""URL filtering and trust propagation tests. All hosts and pages are synthetic test data."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from rollcall.llm import jobs
from rollcall.llm.host_graph import HostGraph
from rollcall.llm.urls import UrlRule, classify_urls, propagate_trust
from tests.helpers import count_rows, get_physical_plan
from tests.llm.corpus import CONFLICTING_COLUMNS

URL_RULE_CASES = {
    "https://A.com/x?q=/#f": ("a.com", "/x", "com/", "allow"),
    "http://com/": ("com", "/", "com/", "allow"),
    "http://m.Example.com/en/1": ("m.example.com", "/en/1", "example.com/en/", "block"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "x://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://b.net/es/\n://c#d": ("b.net", "/es/\n://c", "net/es/", "block"),
    "http://b.net/es": ("b.net", "/es", None, "allow"),
    "http://É.com?x=/y": ("É.com", "", None, "allow"),
    "http://a.com:80/": ("a.com:80", "/", None, "allow"),
    "http://big-casino.test/": ("big-casino.test", "/", None, "block"),
    "http://roads.test/": ("roads.test", "/", None, "allow"),
    "a.com/x": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def pages(spark, urls, html=None, page_ids=None):
    columns = {
        "page_id": pa.array(
            range(len(urls)) if page_ids is None else page_ids, pa.int64()
        ),
        "url": pa.array(urls, pa.string()),
        "html": pa.array(html or [None] * len(urls), pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit(1))
    )


def test_longest_matching_rule_takes_precedence(spark, stored):
    verdicts_df = jobs.url_verdicts(
        spark, stored(pages=pages(spark, list(URL_RULE_CASES)))
    )
    assert [row[1:5] for row in verdicts_df.orderBy("page_id").collect()] == list(
        URL_RULE_CASES.values()
    )


def test_blocks_hosts_linking_to_blocked_hosts_unless_linked_from_trusted_host(spark):
    make_link = '<A class=x HREF="https://{}.test/page">x</a>'.format
    sites = {
        "good": (make_link("vouched"), "allow"),
        "bad": (make_link("victim"), "block"),
        "feeder": ("<p>-" * 100_000 + make_link("BAD"), "block"),
        "second-hand": (make_link("feeder") * 3, "block"),
        "vouched": (make_link("bad"), "allow"),
        "victim": (make_link("victim"), "allow"),
        "careful": (
            f"<!-- {make_link('bad')} --><a rel=nofollow href=//bad.test>",
            "allow",
        ),
    }
    pages_df = pages(
        spark,
        [f"http://{name}.test/" for name in sites],
        [s[0] for s in sites.values()],
    )
    rules = [UrlRule("allow", "good.test", "/"), UrlRule("block", "bad.test", "/")]
    rows = classify_urls(pages_df, rules).orderBy("page_id").collect()
    assert [row.verdict for row in rows] == [verdict for _, verdict in sites.values()]


def test_unrelated_seeds_do_not_affect_verdicts(spark):
    urls = [f"http://{name}.test/" for name in ("bad", "feeder", "second-hand")]
    html = [None, *(f'<a href="{url}">' for url in urls[:2])]
    unrelated_urls = [
        f"http://{name}-{n}.com/" for name in ("shop", "casino") for n in range(2000)
    ]
    rules = [UrlRule("allow", "com", "/"), UrlRule("block", "bad.test", "/")]
    baseline_df = classify_urls(pages(spark, urls, html), rules)
    combined_df = classify_urls(
        pages(spark, urls + unrelated_urls, html + [None] * len(unrelated_urls)), rules
    )
    assert count_rows(baseline_df, "verdict") == {("block",): 3}
    assert count_rows(combined_df.filter("page_id < 3")) == count_rows(baseline_df)


def test_small_trust_contributions_accumulate_at_shared_target(spark):
    edges_df = spark.range(2, 5002).selectExpr(
        "stack(2, 0L, id, id, 1L) AS (source, target)"
    )
    seeds_df = spark.range(-2000, 1).selectExpr(
        "id AS host", "1D AS trust", "0D AS distrust"
    )
    (target_row,) = propagate_trust(seeds_df, edges_df).filter("host = 1").collect()
    assert target_row.trust == pytest.approx(0.15 * 0.85**2)


def test_scores_match_exact_pagerank_on_graph_with_hub(spark, as_if_large):
    rng, damping, n = Random(3), 0.3, 12
    edges = [(rng.randrange(n), rng.choice([0, rng.randrange(n)])) for _ in range(50)]
    edges_df = spark.createDataFrame(
        pa.table(dict(zip(("source", "target"), zip(*edges))))
    )
    seeds_df = spark.sql(
        "VALUES (1L, 1D, 0D), (0L, 0D, 1D) AS seeds(host, trust, distrust)"
    )
    scores = {
        row.host: row[1:]
        for row in propagate_trust(seeds_df, edges_df, damping, 0.01).collect()
    }

    adjacency = np.zeros((n, n))
    adjacency[tuple(zip(*edges))] = 1
    np.fill_diagonal(adjacency, 0)
    for score_index, (matrix, seed_host) in enumerate(
        [(adjacency, 1), (adjacency.T, 0)]
    ):
        transition = (matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)).T
        expected = np.linalg.solve(
            np.eye(n) - damping * transition, (1 - damping) * np.eye(n)[seed_host]
        )
        actual = [scores.get(host, (0, 0))[score_index] for host in range(n)]
        assert actual == pytest.approx(expected, abs=3e-3)


def test_propagation_avoids_edge_shuffle_and_salts_hub_across_buckets(
    spark, as_if_large
):
    star_edges_df = spark.range(1, 401).selectExpr("0L AS source", "id AS target")
    frontier_df = spark.range(1).selectExpr(
        "id = 0 AS forward", "id AS host", "800D AS mass"
    )
    existing_tables = {table.name for table in spark.catalog.listTables()}
    with HostGraph(star_edges_df) as graph:
        inflow_df = graph.inflow(frontier_df, damping=0.5)
        join_subplan = get_physical_plan(inflow_df).partition("SortMergeJoin")[2]
        assert "Bucketed: true" in join_subplan.partition("Exchange")[0]
        assert count_rows(inflow_df, "forward", "mass") == {(True, 1.0): 400}
        (edge_table,) = {
            table.name for table in spark.catalog.listTables()
        } - existing_tables
        assert (
            max(count_rows(spark.table(edge_table).filter("forward"), "lane").values())
            < 200
        )
    assert not spark.catalog.tableExists(edge_table)


def test_handles_null_ids_duplicates_empty_rules_and_empty_input(spark):
    duplicates_df = pages(spark, ["http://a.org/"] * 2, ["", ""], [None, None])
    assert count_rows(classify_urls(duplicates_df, [], []), "page_id", "verdict") == {
        (None, "allow"): 2
    }
    assert classify_urls(pages(spark, []), jobs.URL_RULES).collect() == []
