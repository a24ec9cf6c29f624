"""Tests that force the code paths for skewed groups and large tables on small inputs."""

import random
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import array_append, col, desc, lit, when

from basketworks.operators import ordering
from basketworks.operators.copurchase import build_copurchase_network
from basketworks.operators.graphs import Graph, detect_communities, connected_components
from basketworks.operators.name_matching import find_similar_names
from basketworks.operators.pairs import generate_pairs_per_group
from basketworks.operators.set_matching import MinHashSearch, find_connecting_edges
from basketworks.queries import (
    catalog,
    catalog_sql,
    mining,
    mining_sql,
    network,
    network_sql,
)
from basketworks.session import overridden
from basketworks.sources.literals import create_local_df
from basketworks.sources.scratch import BROADCAST_BYTES_CONF_KEY
from tests.support import brute_force
from tests.support.compare import assert_same_table, connect
from tests.support.running import collect_tuples
from tests.support.shop import frame, make_order_line

NO_BROADCAST_CONF = {
    BROADCAST_BYTES_CONF_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def skewed(spark):
    """Return IDs 0 to 99, with the first 90 in a null group that spans all partitions."""
    return (
        spark.range(100)
        .withColumn("group", when(col("id") >= 90, "small"))
        .repartition(3)
    )


def test_global_row_number_across_partitions(spark, skewed):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = ordering.add_global_row_number(
            skewed, [desc("id")], "number"
        ).frame
    assert numbered_df.rdd.getNumPartitions() > 1
    assert dict(collect_tuples(numbered_df, "id", "number")) == {
        n: 99 - n for n in range(100)
    }


def test_running_total_across_partitions(skewed):
    totals_df = ordering.with_running_total(
        skewed, ["group"], ["id"], "id", "so_far", "whole"
    )
    groups = (range(90), range(90, 100))
    expected = [
        (running_total, sum(group))
        for group in groups
        for running_total in accumulate(group)
    ]
    assert collect_tuples(totals_df.orderBy("id"), "so_far", "whole") == expected


def test_lag_across_partitions(skewed):
    lagged_df = ordering.with_lag(skewed, ["group"], ["id"], col("id"), "previous")
    expected = {n: None if n in (0, 90) else n - 1 for n in range(100)}
    assert dict(collect_tuples(lagged_df, "id", "previous")) == expected


def test_tiled_pair_generation_emits_each_pair_once(skewed):
    expected = [*combinations(range(90), 2), *combinations(range(90, 100), 2)]
    assert (
        sorted(
            collect_tuples(
                generate_pairs_per_group(skewed, ["group"], "id", tile_size=16)
            )
        )
        == expected
    )


def test_copurchase_weights_are_exact_with_oversized_orders(spark):
    rng = random.Random(1)
    order_sizes = [150, *[12] * 20, *[3] * 60]
    lines = [
        make_order_line(f"OD-{order_id}", f"Product {product_id}")
        for order_id, size in enumerate(order_sizes)
        for product_id in rng.sample(range(200), size)
    ]
    graph = build_copurchase_network(frame(spark, lines), outsized=10)
    edges_df = graph.named(graph.named(graph.links, "a", "one"), "b", "other")
    expected = [(*pair, weight) for pair, weight in brute_force.links(lines).items()]
    assert sorted(collect_tuples(edges_df, "one", "other", "weight")) == sorted(
        expected
    )


def test_hot_minhash_buckets_match_pairwise_results(spark):
    rng = random.Random(2)
    suffixes = ("".join(rng.choices("abc ", k=rng.randrange(14))) for _ in range(150))
    lines_df = frame(
        spark,
        [make_order_line("OD-1", f"Lumo kettle steel {suffix}") for suffix in suffixes],
    )
    pairwise_matches, hot_bucket_matches = (
        sorted(
            collect_tuples(
                find_similar_names(
                    lines_df, search=MinHashSearch(crowd=bucket_threshold)
                )
            )
        )
        for bucket_threshold in (1_000, 1)
    )
    assert pairwise_matches and hot_bucket_matches == pairwise_matches


def test_similar_names_include_all_spelling_variant_pairs(spark):
    base_names = ("Lumo kettle steel 1 l", "LUMO kettle steel 1 lt", "?", "ab")
    names = [base_name + "!" * n for base_name in base_names for n in range(12)]
    actual = collect_tuples(
        find_similar_names(
            frame(spark, [make_order_line("OD-1", name) for name in names])
        )
    )
    expected = [
        (*pair, similarity)
        for pair, similarity in brute_force.similar_names(names).items()
    ]
    assert len(actual) == 24 * 23 // 2 and sorted(actual) == sorted(expected)


@pytest.mark.parametrize("crowd", [1_000, 1])
def test_edges_connect_all_matching_sets_of_any_size(spark, crowd):
    rng = random.Random(3)
    sets = [
        {
            f"{size}.{member}"
            for member in range(size)
            if member == 0 or rng.random() < 0.82
        }
        for size in range(4, 32)
        for _ in range(12)
    ]
    sets_df = create_local_df(
        spark, enumerate(map(sorted, sets)), "id long, members array<string>"
    )
    edges = collect_tuples(find_connecting_edges(sets_df, Fraction(4, 5), crowd))
    pairs = combinations(range(len(sets)), 2)
    matches = [(a, b) for a, b in pairs if brute_force.jaccard(sets[a], sets[b]) >= 0.8]
    assert brute_force.find_connected_components(
        edges
    ) == brute_force.find_connected_components(matches)


@pytest.mark.parametrize("length", [9, 40])
def test_near_duplicates_are_connected_without_generating_all_pairs(spark, length):
    members = array_append(lit(list(range(-length, 0))).cast("array<long>"), col("id"))
    near_duplicates_df = spark.range(2_000).withColumn("members", members)
    edges = collect_tuples(find_connecting_edges(near_duplicates_df, Fraction(4, 5)))
    assert len(edges) <= 20 * 2_000
    assert brute_force.find_connected_components(edges) == {frozenset(range(2_000))}


def test_connected_components_handles_long_chains(spark):
    edges_df = spark.range(300).select(col("id").alias("a"), (col("id") + 2).alias("b"))
    components = collect_tuples(connected_components(edges_df))
    assert len(components) == 302
    assert all(node % 2 == component % 2 for node, component in components)
    assert len({component for _, component in components}) == 2


def test_community_detection_separates_ring_of_cliques(spark):
    cliques = [range(start, start + 5) for start in range(0, 20, 5)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges += [(clique[-1], (clique[-1] + 1) % 20) for clique in cliques]
    directed_edges = [
        (*endpoints, 1) for edge in edges for endpoints in (edge, edge[::-1])
    ]
    graph = Graph.of(
        create_local_df(spark, directed_edges, "source long, target long, weight long")
    )
    communities = brute_force.collect_sets_by_key(
        detect_communities(graph).collect(), "community", "node"
    )
    assert sorted(map(sorted, communities.values())) == list(map(list, cliques))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(mining.regional_rules, mining_sql.REGIONAL_RULES, id="rules"),
        pytest.param(mining.bundle_revenue, mining_sql.BUNDLE_REVENUE, id="bundles"),
        pytest.param(
            network.bought_together, network_sql.BOUGHT_TOGETHER, id="partners"
        ),
        pytest.param(
            catalog.product_name_clusters, catalog_sql.PRODUCT_NAME_CLUSTERS, id="names"
        ),
    ],
)
def test_results_match_reference_sql_with_broadcast_disabled(
    spark, odd_dir, query, sql
):
    with overridden(spark, NO_BROADCAST_CONF):
        result = query(spark, odd_dir).toArrow()
    assert_same_table(result, connect(odd_dir).sql(sql).to_arrow_table())
