"""Tests for connected components, shortest distances and risk propagation against pure Python references."""

from collections import defaultdict
from random import Random
from statistics import mean

import pytest

from cardwatch.analytics.queries import terminal_risk_propagation
from cardwatch.operators.graph import connected_components, find_nearest_sources
from cardwatch.operators.skew import SLICE_ROWS_SETTING
from tests.support import to_multiset, frame, measured, settings, sql_rows

EDGE_SCHEMA = {"src": "string", "dst": "string"}


def expected_distances(edges, source):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def make_chain_edges(prefix, length):
    nodes = [f"{prefix}{i}" for i in Random(length).sample(range(length), length)]
    return list(zip(nodes, nodes[1:]))


def make_edge_case_graph():
    """Return edges for a long chain, a star with attached chains, a cycle, a duplicate edge and a self-loop."""
    star_edges = [("hub", f"s{i}") for i in range(60)]
    branch_edges = [
        ("s1", "t0"),
        *make_chain_edges("t", 30),
        ("s2", "u0"),
        *make_chain_edges("u", 5),
        ("s3", "s4"),
    ]
    return [
        *make_chain_edges("c", 45),
        *star_edges,
        *branch_edges,
        ("x", "y"),
        ("y", "x"),
        ("x", "x"),
    ]


def test_components_are_labelled_by_minimum_node_id(spark):
    edges = make_edge_case_graph() + make_chain_edges("long", 300)
    expected = [
        (node, min(expected_distances(edges, node)))
        for node in {endpoint for edge in edges for endpoint in edge}
    ]
    assert to_multiset(
        connected_components(frame(spark, EDGE_SCHEMA, edges))
    ) == to_multiset(expected)


def test_nearest_sources_handles_component_too_large_for_one_task(spark):
    edges = make_edge_case_graph()
    sources = ["c7", "c8", "s10", "s9", "alone"]
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, distance in expected_distances(edges, source).items():
            candidates_by_node[node].append((distance, source))
    with settings(spark, {SLICE_ROWS_SETTING: "50"}):
        result_df = find_nearest_sources(
            frame(spark, EDGE_SCHEMA, edges),
            frame(spark, {"node": "string"}, [(s,) for s in sources]),
        )
    assert to_multiset(result_df) == to_multiset(
        (node, *min(candidates)) for node, candidates in candidates_by_node.items()
    )


def test_chain_too_large_for_one_task_needs_far_fewer_jobs_than_edges(spark):
    nodes = [f"n{i:04}" for i in range(3000)]
    edges = [
        *zip(nodes, nodes[1:]),
        ("n0500", "n0900"),
        ("n1500", "side"),
        ("n2000", "ring"),
        ("ring", "n2001"),
    ]
    candidates_by_node = defaultdict(list)
    for source in ("n0000", "n2999"):
        for node, distance in expected_distances(edges, source).items():
            candidates_by_node[node].append((distance, source))
    with settings(spark, {SLICE_ROWS_SETTING: "1000"}), measured(spark) as metrics:
        result_df = find_nearest_sources(
            frame(spark, EDGE_SCHEMA, edges),
            frame(spark, {"node": "string"}, [("n0000",), ("n2999",)]),
        )
    assert to_multiset(result_df) == to_multiset(
        (node, *min(candidates)) for node, candidates in candidates_by_node.items()
    )
    assert metrics["jobs"] < 500


def test_risk_propagation_matches_ten_reference_iterations(spark, messy, at_any_size):
    seeds = defaultdict(float)
    cards_by_terminal = defaultdict(set)
    terminals_by_card = defaultdict(set)
    for card, terminal, is_fraud in sql_rows(
        messy, "SELECT card_num, terminal, is_fraud FROM judged_operations"
    ):
        seeds[card] = max(seeds[card], is_fraud == 1)
        if terminal is not None:
            cards_by_terminal[terminal].add(card)
            terminals_by_card[card].add(terminal)
    card_risk = dict(seeds)
    for _ in range(10):
        terminal_risk = {
            terminal: mean(float(card_risk[card]) for card in cards)
            for terminal, cards in cards_by_terminal.items()
        }
        card_risk = {
            c: 0.15 * seeds[c] + 0.85 * mean(terminal_risk[t] for t in terminals)
            for c, terminals in terminals_by_card.items()
        }
    result_rows = terminal_risk_propagation(spark, messy).collect()
    assert {row.terminal: row.n_cards for row in result_rows} == {
        terminal: len(cards) for terminal, cards in cards_by_terminal.items()
    }
    assert {row.terminal: row.risk for row in result_rows} == pytest.approx(
        terminal_risk, abs=1e-12
    )
    assert len(set(terminal_risk.values())) > 1
