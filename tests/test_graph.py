import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import DataFrameWriter

from samplelake.operators import graph
from samplelake.queries import provenance
from samplelake.settings import DAY
from tests import brute_force
from tests.helpers import NOW, run_query, rows_of, sample, write_tables


def test_connected_components_of_chain_hub_and_random_edges_across_blocks(
    spark, like_a_cluster
):
    rng = random.Random(4)
    edges = (
        [(n, n + 1) for n in range(400)]
        + [(-1, 1_000 + n) for n in range(300)]
        + [(5_000, 5_000)]
    )
    edges += [
        (rng.randrange(2_000, 2_300), rng.randrange(2_000, 2_300)) for _ in range(170)
    ]
    labels = rows_of(
        graph.connected_components(
            spark.createDataFrame(edges, "a BIGINT, b BIGINT"), block_edges=90
        )
    )

    non_loop_edges = [edge for edge in edges if edge[0] != edge[1]]
    expected = brute_force.connected_components(
        {node for edge in non_loop_edges for node in edge}, non_loop_edges
    )
    assert [node for node, _ in labels] == sorted(expected)
    assert all(expected[node] == expected[component] for node, component in labels)
    assert len({component for _, component in labels}) == len(set(expected.values()))


def test_finds_roots_of_deep_chain_and_wide_tree(spark):
    parents = [(n, n - 1) for n in range(1, 300)] + [
        (n, -1) for n in range(1_000, 1_050)
    ]
    roots = graph.find_forest_roots(
        spark.createDataFrame(parents, "node BIGINT, parent BIGINT")
    )
    assert rows_of(roots) == [(n, 0, n) for n in range(1, 300)] + [
        (n, -1, 1) for n in range(1_000, 1_050)
    ]


def test_page_rank_converges_with_node_split_across_blocks(spark):
    rng = random.Random(5)
    weights = {
        (rng.randrange(1, 20), rng.randrange(40)): rng.randint(1, 3) for _ in range(14)
    }
    weights |= {(0, target): 1 for target in range(1, 40)} | {(1, 0): 1}
    edges = spark.createDataFrame(
        [(*edge, n) for edge, n in weights.items()],
        "source LONG, target LONG, weight INT",
    )
    ranks = graph.page_rank(
        spark.range(45).toDF("node"), edges, tolerance=1e-7, block_edges=20
    )
    assert dict(rows_of(ranks)) == pytest.approx(
        brute_force.page_rank(range(45), weights), rel=1e-5
    )


def test_page_rank_iterations_do_not_broadcast_edges_or_masses(
    spark, monkeypatch, capsys
):
    original_parquet = DataFrameWriter.parquet
    iteration_plans = []

    def explain_and_write(writer, path):
        if "masses" in writer._df.columns:
            writer._df.explain()
            iteration_plans.append(capsys.readouterr().out)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    weights = {(0, 1): 1, (0, 2): 3, (1, 2): 1}
    edges = spark.createDataFrame(
        [(*edge, n) for edge, n in weights.items()],
        "source LONG, target LONG, weight INT",
    )
    ranks = graph.page_rank(spark.range(4).toDF("node"), edges)
    assert dict(rows_of(ranks)) == pytest.approx(
        brute_force.page_rank(range(4), weights), rel=1e-9
    )
    # Skip the first plan, which writes the initial rank masses.
    assert iteration_plans[1:] and not [
        plan for plan in iteration_plans[1:] if "BroadcastExchange" in plan
    ]


@pytest.fixture(scope="module")
def chained_hosts(tmp_path_factory):
    """Write a host chain with a recent sample at each end, a cycle, an isolated host and a seed with no sources."""
    sources = [
        (n + step, f"http://h{n}.example/", n) for n in range(1, 9) for step in (0, 1)
    ]
    sources += [
        (20, "http://X.test", 1),
        (20, "http://y.test", 2),
        (21, "http://y.test", 1),
        (21, "ftp://x.test", 2),
    ]
    sources += [
        (30, "http://alone.test", 1),
        (30, "free text", 0),
        (31, "free text", 0),
    ]
    samples = [sample(id, added=NOW - DAY) for id in (1, 9, 40)] + [
        sample(20, added=NOW - DAY - 1)
    ]
    return write_tables(
        tmp_path_factory.mktemp("hosts"), samples=samples, sample_sources=sources * 2
    )


@pytest.fixture(params=["sample_data", "odd_data", "chained_hosts"])
def folder(request):
    if request.param == "odd_data":
        request.getfixturevalue("like_a_cluster")
    return request.getfixturevalue(request.param)


@pytest.fixture
def hosts_of(folder):
    """Map each sample ID to its distinct hosts, with the origin (earliest) host first."""
    hosts = defaultdict(list)
    rows = [
        (added, brute_force.extract_host(source), id)
        for id, source, added in run_query(folder, "FROM sample_sources")
    ]
    for _, host, id in sorted(row for row in rows if row[1]):
        if host not in hosts[id]:
            hosts[id].append(host)
    return dict(hosts)


def test_distribution_networks(spark, folder, hosts_of):
    edges = [(hosts[0], host) for hosts in hosts_of.values() for host in hosts]
    components = brute_force.connected_components({host for _, host in edges}, edges)
    n_hosts = Counter(components.values())
    n_samples = Counter(components[hosts[0]] for hosts in hosts_of.values())
    expected = sorted(
        (host, network, n_hosts[network], n_samples[network])
        for host, network in components.items()
    )
    assert rows_of(provenance.distribution_networks(spark, folder)) == expected


def test_host_rank(spark, folder, hosts_of):
    weights = Counter(
        (host, hosts[0]) for hosts in hosts_of.values() for host in hosts[1:]
    )
    expected = brute_force.page_rank(
        {host for hosts in hosts_of.values() for host in hosts}, weights
    )
    assert dict(rows_of(provenance.host_rank(spark, folder))) == pytest.approx(
        expected, rel=1e-9
    )


def test_pivot_distances(spark, folder, hosts_of):
    frontier = {
        id: id
        for id, in run_query(
            folder, f"SELECT id FROM samples WHERE added >= {NOW - DAY}"
        )
    }
    expected, hops = {}, 0
    while frontier:
        expected |= {id: (id, hops, seed) for id, seed in frontier.items()}
        candidates = defaultdict(list)
        for id in hosts_of.keys() - expected.keys():
            candidates[id] = [
                seed
                for node, seed in frontier.items()
                if set(hosts_of[id]) & set(hosts_of.get(node, []))
            ]
        frontier, hops = {
            id: min(seeds) for id, seeds in candidates.items() if seeds
        }, hops + 1
    assert rows_of(provenance.pivot_distances(spark, folder)) == sorted(
        expected.values()
    )
