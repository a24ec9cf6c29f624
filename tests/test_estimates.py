"""Test approximate and heuristic queries against pure Python reference implementations."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import array, col, explode, when

from basketworks.operators.rule_variants import mine_sampled_itemsets
from basketworks.queries import catalog, landing, landing_sql, mining, network
from tests.support import brute_force
from tests.support.compare import connect
from tests.support.running import collect_tuples, collect_on_datasets


def test_latency_quantiles_are_within_rank_tolerance(spark, all_dirs):
    for data_dir, result in collect_on_datasets(
        spark, landing.arrival_latency_quantiles, all_dirs
    ).items():
        arrivals = connect(data_dir).sql(
            f"""SELECT f.bucket, first_received_at, landed_at
            FROM ({landing_sql.LANDING_RECONCILIATION}) JOIN landed_files f USING (file_id)
            WHERE mentions > 0"""
        )
        latencies = defaultdict(list)
        for bucket, received_at, landed_at in arrivals.fetchall():
            latencies[bucket].append(
                (received_at - landed_at) // timedelta(milliseconds=1)
            )
        assert sorted(row["bucket"] for row in result) == sorted(latencies)
        for row in result:
            sorted_latencies = sorted(latencies[row["bucket"]])
            n = len(sorted_latencies)
            assert (row["n_files"], row["max_ms"]) == (n, sorted_latencies[-1])
            for column, quantile in {
                "p50_ms": 0.5,
                "p95_ms": 0.95,
                "p99_ms": 0.99,
            }.items():
                ranks = [
                    rank
                    for rank, latency in enumerate(sorted_latencies, 1)
                    if latency == row[column]
                ]
                assert any(abs(rank - quantile * n) <= 0.005 * n + 1 for rank in ranks)


def test_brand_reach_approximates_distinct_counts(spark, all_dirs):
    metric_columns = {
        "orders": "order_id",
        "customers": "customer_id",
        "products": "product_name",
    }
    for data_dir, result in collect_on_datasets(
        spark, catalog.approx_brand_reach, all_dirs
    ).items():
        lines_by_brand = defaultdict(list)
        for line in brute_force.read_rows(data_dir):
            lines_by_brand[brute_force.fields(line["product_name"])[0]].append(line)
        assert sorted(row["extracted_brand"] for row in result) == sorted(
            lines_by_brand
        )
        for row in result:
            lines = lines_by_brand[row["extracted_brand"]]
            assert row["n_lines"] == len(lines)
            for metric, column in metric_columns.items():
                exact_count = len({line[column] for line in lines} - {None})
                assert row[f"approx_{metric}"] == pytest.approx(exact_count, rel=0.05)


def test_sampled_itemsets_use_all_baskets_on_small_datasets(spark, all_dirs):
    for data_dir, result in collect_on_datasets(
        spark, mining.sampled_itemsets, all_dirs
    ).items():
        baskets = brute_force.collect_sets_by_key(
            brute_force.read_rows(data_dir), "order_id", "sub_category"
        )
        expected = [
            (", ".join(items), len(items), count / len(baskets), len(baskets))
            for items, count in brute_force.find_frequent_itemsets(
                baskets.values(), 0.005
            ).items()
        ]
        assert sorted(tuple(row.values()) for row in result) == sorted(expected)


def test_sampled_itemsets_estimate_support_on_large_datasets(spark):
    periods = {"a": 2, "b": 3, "c": 70, "d": 401}
    items = array(
        *(when(col("id") % period == 0, item) for item, period in periods.items())
    )
    lines_df = spark.range(400_000).select(
        col("id").alias("basket"), explode(items).alias("item")
    )
    actual = collect_tuples(
        mine_sampled_itemsets(lines_df).frame, "itemset", "freq", "n_baskets"
    )

    itemset_periods = {
        "a": 2,
        "b": 3,
        "c": 70,
        "ab": 6,
        "ac": 70,
        "bc": 210,
        "abc": 210,
    }
    assert {"a", "b", "c", "ab", "ac"} <= {"".join(itemset) for itemset, _, _ in actual}
    for itemset, freq, sample_size in actual:
        support = 1 / itemset_periods["".join(itemset)]
        assert sample_size < 100_000
        assert abs(freq / sample_size - support) <= 0.002 + 0.05 * support


def test_similar_names_have_exact_scores_and_high_recall(spark, data_dirs):
    for data_dir, result in collect_on_datasets(
        spark, catalog.similar_product_names, data_dirs
    ).items():
        names = (line["product_name"] for line in brute_force.read_rows(data_dir))
        expected = brute_force.similar_names(names)
        actual = {(row["name_a"], row["name_b"]): row["similarity"] for row in result}
        assert len(actual) == len(result) >= 0.9 * len(expected)
        assert actual.items() <= expected.items()
        assert all(
            pair in actual for pair, similarity in expected.items() if similarity == 1
        )


def test_anchor_scores_match_exact_pagerank(spark, all_dirs):
    for data_dir, result in collect_on_datasets(
        spark, network.anchor_products, all_dirs
    ).items():
        edges = brute_force.links(brute_force.read_rows(data_dir))
        node_index = {row["product_name"]: i for i, row in enumerate(result)}
        n = len(result)
        assert len(node_index) == n and node_index.keys() == {
            name for pair in edges for name in pair
        }
        weights = np.zeros((n, n))
        for (a, b), weight in edges.items():
            weights[node_index[a], node_index[b]] = weights[
                node_index[b], node_index[a]
            ] = weight
        expected = np.linalg.solve(
            np.eye(n) - 0.85 * weights / weights.sum(0), np.full(n, 0.15) / n
        )
        assert [row["score"] for row in result] == pytest.approx(
            list(expected), rel=1e-3
        )
        assert [row["n_partners"] for row in result] == list((weights > 0).sum(0))
        assert sum(row["score"] for row in result) == pytest.approx(min(n, 1))


def test_shelf_community_modularity_is_comparable_to_category_baseline(spark, all_dirs):
    for data_dir, result in collect_on_datasets(
        spark, network.shelf_communities, all_dirs
    ).items():
        lines = brute_force.read_rows(data_dir)
        edges = brute_force.links(lines)
        communities = brute_force.collect_sets_by_key(
            result, "community", "product_name"
        )
        degrees = [(row["product_name"], row["link_weight"]) for row in result]
        assert sorted(degrees) == sorted(_weighted_degrees(edges).items())
        for row in result:
            members = communities[row["community"]]
            assert (row["community"], row["community_size"]) == (
                min(members),
                len(members),
            )
        modularity = _modularity(
            edges, {row["product_name"]: row["community"] for row in result}
        )
        category_modularity = _modularity(
            edges, brute_force.mode_by_key(lines, "product_name", "category")
        )
        assert modularity >= 0.9 * category_modularity


def _weighted_degrees(edges: dict) -> Counter:
    degrees = Counter()
    for pair, weight in edges.items():
        degrees.update(dict.fromkeys(pair, weight))
    return degrees


def _modularity(edges: dict, membership: dict) -> float:
    total_weight = sum(edges.values()) or 1
    volumes = Counter()
    for node, degree in _weighted_degrees(edges).items():
        volumes[membership.get(node)] += degree
    internal_weight = sum(
        weight
        for (a, b), weight in edges.items()
        if membership.get(a) == membership.get(b)
    )
    return internal_weight / total_weight - sum(
        (volume / total_weight / 2) ** 2 for volume in volumes.values()
    )
