"""Compare graph operators with in-memory reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest

from storepulse.operators.graphs import connected_components, page_rank
from storepulse.queries import pages, pages_sql
from tests.support import run_duckdb_query, make_df, collect_rows


def compute_reference_components(edges) -> Counter:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return Counter((node, min(component)) for node, component in components.items())


def compute_stationary_scores(nodes, edges, damping: float = 0.85) -> dict:
    index = {node: position for position, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[index[source], index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport),
            strict=True,
        )
    )


def test_connected_components_with_long_chain_star_and_random_edges(spark):
    rng = random.Random(4)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1500, leaf) for leaf in range(1000, 1100)),
        *((rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(110)),
        (9000, 9000),
    ]
    components_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges * 2)
    )
    assert collect_rows(components_df) == compute_reference_components(edges)


def test_page_rank_with_rank_sink_and_dangling_and_isolated_nodes(spark):
    nodes = list("abcdef")
    edges = [("a", "b", 3), ("b", "a", 1), ("c", "a", 1), ("c", "d", 5), ("e", "c", 2)]
    edges_df = make_df(spark, "source string, target string, weight bigint", edges)
    scores_df = page_rank(
        make_df(spark, "node string", [(node,) for node in nodes]),
        edges_df,
        damping=0.6,
    )
    assert dict(scores_df.collect()) == pytest.approx(
        compute_stationary_scores(nodes, edges, damping=0.6), abs=1e-9
    )


@pytest.mark.parametrize("tables", ["sample_dir", "hostile_dir"])
def test_page_importance_matches_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    urls = [url for (url,) in run_duckdb_query(data_dir, pages_sql.PAGES)]
    edges = run_duckdb_query(data_dir, pages_sql.PAGE_TRANSITIONS)
    result = pages.page_importance(spark, data_dir).collect()
    assert {row.url: row.score for row in result} == pytest.approx(
        compute_stationary_scores(urls, edges), abs=1e-9
    )
    assert all(
        row.moves_in == sum(weight for _, target, weight in edges if target == row.url)
        for row in result
    )
