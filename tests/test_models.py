"""Tests for ML models: valid output on all datasets and holdout accuracy on large enough ones."""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import islice

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from basketworks.models.embeddings import find_nearest_products
from basketworks.models.name_tagger import tag_names, train_tagger
from basketworks.queries import learning
from basketworks.queries.baskets import basket_one_hot
from basketworks.sources.dataset import PRODUCT_LABELS
from basketworks.sources.literals import create_local_df
from tests.support.brute_force import mode_by_key, collect_sets_by_key, read_rows, words
from tests.support.running import collect_tuples, collect_on_datasets


def test_tagger_outperforms_positional_baseline(spark, all_dirs):
    for data_dir, result in collect_on_datasets(
        spark, learning.learned_name_extraction, all_dirs
    ).items():
        labels = read_rows(data_dir, PRODUCT_LABELS)
        held_out = {
            row["label_id"]: row for row in labels if _is_held_out(row["product_name"])
        }
        assert sorted(row["label_id"] for row in result) == sorted(held_out)
        for position, field in enumerate(("brand", "product_type")):
            model_correct = baseline_correct = 0
            for row in result:
                tokens = words(row["product_name"])
                predicted = row[f"predicted_{field}"]
                assert predicted is None or f" {predicted} " in f" {' '.join(tokens)} "
                label_tokens = words(held_out[row["label_id"]][field])
                model_correct += words(predicted) == label_tokens
                baseline_correct += tokens[position : position + 1] == label_tokens
            if len(result) >= 100:
                assert model_correct >= min(
                    baseline_correct + 0.1 * len(result), 0.9 * len(result)
                )


def test_reloaded_tagger_extracts_multi_word_fields_from_unseen_names(spark, tmp_path):
    # Brands and products are synthetic test data.
    labels = [
        (template.format(brand, product_type), brand, product_type)
        for brand in ("Lumo", "Brisko", "Old Inkwell")
        for product_type in ("Comb", "Tea Pot", "Pen")
        for template in ("{0} {1} blue", "small {1} by {0}")
    ]
    schema = "product_name string, brand string, product_type string"
    train_tagger(create_local_df(spark, labels, schema)).save(str(tmp_path / "tagger"))
    names_df = create_local_df(
        spark, [("Tea Pot by Old Inkwell",), (None,)], "product_name string"
    )
    tagged_df = tag_names(names_df, PipelineModel.load(str(tmp_path / "tagger")))
    expected = {
        ("Tea Pot by Old Inkwell", "old inkwell", "tea pot"),
        (None, None, None),
    }
    assert set(collect_tuples(tagged_df)) == expected


def test_classifier_predicts_sub_categories_for_held_out_names(spark, all_dirs):
    for data_dir, result in collect_on_datasets(
        spark, learning.sub_category_classifier, all_dirs
    ).items():
        lines = [line for line in read_rows(data_dir) if line["product_name"]]
        labeled_lines = (line for line in lines if line["sub_category"])
        labels = mode_by_key(labeled_lines, "product_name", "sub_category")
        train_labels = {
            name: label for name, label in labels.items() if not _is_held_out(name)
        }
        names_to_predict = {
            line["product_name"] for line in lines
        } - train_labels.keys()
        actual = sorted(
            (row["product_name"], row["known_sub_category"]) for row in result
        )
        assert actual == [(name, labels.get(name)) for name in sorted(names_to_predict)]
        assert {row["predicted_sub_category"] for row in result} <= set(
            train_labels.values()
        )
        eval_rows = [row for row in result if row["known_sub_category"]]
        n_correct = sum(
            row["known_sub_category"] == row["predicted_sub_category"]
            for row in eval_rows
        )
        if len(train_labels) >= 2_000:
            assert n_correct >= 0.8 * len(eval_rows)


def test_recommendations_are_novel_diverse_and_comparable_to_popularity_baseline(
    spark, all_dirs
):
    for data_dir, result in collect_on_datasets(
        spark, learning.customer_recommendations, all_dirs
    ).items():
        splits = {True: [], False: []}
        for line in read_rows(data_dir):
            if line["customer_id"] and line["product_name"]:
                splits[line["landed_at"] < datetime(2025, 7, 1)].append(line)
        train_purchases, test_purchases = (
            collect_sets_by_key(lines, "customer_id", "product_name")
            for lines in splits.values()
        )
        buyer_counts = Counter(
            name for purchased in train_purchases.values() for name in purchased
        )
        best_sellers = sorted(
            buyer_counts, key=lambda name: (-buyer_counts[name], name)
        )
        recommendations = _validate_and_group_rankings(
            result, "customer_id", "suggestion_rank", "product_name", "score"
        )

        assert recommendations.keys() <= train_purchases.keys()
        hits = baseline_hits = 0
        for customer, purchased in train_purchases.items():
            baseline = set(
                islice((name for name in best_sellers if name not in purchased), 10)
            )
            assert len(recommendations[customer]) == len(baseline)
            assert all(
                name in buyer_counts and name not in purchased
                for name in recommendations[customer]
            )
            hits += not recommendations[customer].isdisjoint(
                test_purchases.get(customer, ())
            )
            baseline_hits += not baseline.isdisjoint(test_purchases.get(customer, ()))
        if len(train_purchases) >= 1_000:
            assert hits >= 0.8 * baseline_hits
            assert max(
                Counter(row["product_name"] for row in result).values()
            ) <= 0.9 * len(train_purchases)


def test_basket_segments_reduce_within_cluster_variance(spark, all_dirs):
    for data_dir, result in collect_on_datasets(
        spark, learning.basket_segments, all_dirs
    ).items():
        items_by_order = collect_sets_by_key(
            read_rows(data_dir), "order_id", "sub_category"
        )
        expected_sizes = Counter(
            (order, len(items)) for order, items in items_by_order.items() if items
        )
        assert (
            Counter((row["order_id"], row["n_items"]) for row in result)
            == expected_sizes
        )
        baskets = [frozenset(items_by_order[row["order_id"]]) for row in result]
        segments = np.array([row["segment_no"] for row in result])
        assert len(set(zip(baskets, segments))) == len(set(baskets))
        if len(result) >= 500:
            assert set(segments) == set(range(8))
            items = sorted(frozenset.union(*baskets))
            vectors = np.array(
                [[item in basket for item in items] for basket in baskets], float
            )
            centroids = [vectors[segments == segment].mean(0) for segment in range(8)]
            distances = np.array(
                [((vectors - centroid) ** 2).sum(1) for centroid in centroids]
            )
            assigned_distances = distances[segments, np.arange(len(result))]
            assert (
                assigned_distances.sum()
                <= 0.88 * ((vectors - vectors.mean(0)) ** 2).sum()
            )
            assert (assigned_distances == distances.min(0)).mean() >= 0.9


def test_nearest_neighbours_tend_to_share_a_category(spark, all_dirs):
    for data_dir, result in collect_on_datasets(
        spark, learning.product_embeddings, all_dirs
    ).items():
        lines = [
            line
            for line in read_rows(data_dir)
            if line["order_id"] and line["product_name"]
        ]
        orders_by_product = collect_sets_by_key(lines, "product_name", "order_id")
        frequent_products = {
            name for name in orders_by_product if len(orders_by_product[name]) >= 10
        }
        neighbours = _validate_and_group_rankings(
            result, "product_name", "neighbour_rank", "neighbour_name", "similarity"
        )
        assert neighbours.keys() == frequent_products
        assert all(
            row["n_orders"] == len(orders_by_product[row["product_name"]])
            for row in result
        )
        for name, neighbour_names in neighbours.items():
            assert neighbour_names <= frequent_products - {name} and len(
                neighbour_names
            ) == min(5, len(frequent_products) - 1)
        if len(frequent_products) >= 200:
            get_category = mode_by_key(lines, "product_name", "category").get
            category_sizes = Counter(map(get_category, frequent_products)).values()
            random_match_rate = (
                sum(n * (n - 1) for n in category_sizes)
                / len(frequent_products)
                / (len(frequent_products) - 1)
            )
            matches = [
                get_category(name) == get_category(neighbour)
                for name in neighbours
                for neighbour in neighbours[name]
            ]
            assert np.mean(matches) >= 1.5 * random_match_rate


@pytest.mark.parametrize(("count", "tile_size"), [(2_000, 500), (40_000, 4_096)])
def test_approximate_nearest_neighbour_search_has_high_recall_across_sizes(
    spark, count, tile_size
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(count // 20, 32)).repeat(20, 0)
    points += 0.6 * rng.normal(size=points.shape)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors_df = create_local_df(
        spark,
        [
            (product_id, str(product_id), 10, point)
            for product_id, point in enumerate(points.tolist())
        ],
        "product long, product_name string, n_orders long, vector array<double>",
    )
    result = collect_tuples(find_nearest_products(vectors_df, tile_size=tile_size))

    similarities = {
        (int(name), int(neighbour)): score for name, _, _, neighbour, score in result
    }
    product_ids, neighbour_ids = np.array(list(similarities)).T
    assert len(similarities) == 5 * count
    assert np.allclose(
        list(similarities.values()),
        (points[product_ids] * points[neighbour_ids]).sum(axis=1),
    )
    query_ids = range(0, count, count // 200)
    exact_pairs = [
        (query_id, neighbour)
        for query_id in query_ids
        for neighbour in np.argsort(-points @ points[query_id])[1:6]
    ]
    assert np.mean([pair in similarities for pair in exact_pairs]) >= 0.95


def test_stored_embeddings_reproduce_similarity_scores(spark, warehouse, odd_dir):
    result_df = learning.product_embeddings(spark, odd_dir, warehouse)
    vectors = dict(
        collect_tuples(warehouse.read("product_vectors"), "product_name", "vector")
    )
    assert {len(vector) for vector in vectors.values()} == {32}
    for name, neighbour, similarity in collect_tuples(
        result_df, "product_name", "neighbour_name", "similarity"
    ):
        assert np.dot(vectors[name], vectors[neighbour]) == pytest.approx(similarity)


def test_stored_profiles_match_segment_assignments(spark, warehouse, odd_dir):
    assignments = collect_tuples(learning.basket_segments(spark, odd_dir, warehouse))
    items_by_order = collect_sets_by_key(read_rows(odd_dir), "order_id", "sub_category")
    sizes = Counter(segment for _, _, segment in assignments)
    item_counts = Counter(
        (segment, item)
        for order, _, segment in assignments
        for item in items_by_order[order]
    )
    expected = {
        (segment, sizes[segment], item, count / sizes[segment])
        for (segment, item), count in item_counts.items()
    }
    assert set(collect_tuples(warehouse.read("segment_profiles"))) == expected


def test_stored_column_mapping_decodes_one_hot_matrix(spark, warehouse, odd_dir):
    basket_one_hot(spark, odd_dir, warehouse)
    item_by_column = dict(
        collect_tuples(warehouse.read("basket_matrix_columns"), "column_name", "item")
    )
    matrix = warehouse.read("basket_matrix").collect()
    items_by_order = collect_sets_by_key(read_rows(odd_dir), "order_id", "sub_category")
    assert {
        row.basket: {item_by_column[column] for column in item_by_column if row[column]}
        for row in matrix
    } == {
        order: set(" ".join(items).split(" ")) - {""}
        for order, items in items_by_order.items()
    }


def _is_held_out(name: str | None) -> bool:
    return name is not None and len(name) % 5 == 0


def _validate_and_group_rankings(
    rows: list[dict], key_col: str, rank_col: str, value_col: str, score_col: str
) -> dict[str, set]:
    """Group values by key, asserting unique values and finite, non-increasing scores by rank."""
    values_by_key = defaultdict(set)
    previous_scores = {}
    for row in sorted(rows, key=lambda row: row[rank_col]):
        values_by_key[row[key_col]].add(row[value_col])
        assert row[rank_col] == len(values_by_key[row[key_col]])
        assert np.isfinite(row[score_col]) and row[score_col] <= previous_scores.get(
            row[key_col], np.inf
        )
        previous_scores[row[key_col]] = row[score_col]
    return values_by_key
