"""Tests for shuffle volume and partition sizes. All test data is synthetic."""

from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql.functions import broadcast, concat, expr, lit

from basketworks.models.embeddings import train_product_embeddings
from basketworks.models.recommender import recommend
from basketworks.models.sub_categories import classify, train_classifier
from basketworks.operators.cleaning import clean_lines, find_key_conflicts
from basketworks.operators.rule_variants import mine_multilevel_rules
from basketworks.queries import catalog, cleaning, mining, mining_sql
from basketworks.session import TASK_BYTES_CONF_KEY, tune_partition_sizes, overridden
from basketworks.sources.dataset import TRANSACTIONS, read_transactions, get_table_path
from basketworks.sources.scratch import BROADCAST_BYTES_CONF_KEY, written
from tests.support.compare import assert_same_table
from tests.support.running import collect_tuples
from tests.support.shop import frame, make_order_line
from tests.support.traffic import traffic

NO_BROADCAST_CONF = {
    BROADCAST_BYTES_CONF_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# Spread a multi-file table across all cores to simulate a large table scan.
ONE_FILE_PER_TASK_CONF = {"spark.sql.files.maxPartitionBytes": "4m"}

NUM_LINES = 4_000
# Lower bound on the compressed size of the customer names in wide_lines.
ALL_NAMES_BYTES = NUM_LINES * 16 * 32


@pytest.fixture(scope="module")
def wide_lines(spark):
    """Materialize order lines with long random names. The first 40 share 20 keys, one null."""
    random_name = concat(
        *(expr(f"sha2(concat(id, '/{part}'), 256)") for part in range(16))
    )
    order_id = expr("string(nullif(if(id < 40, id div 2, id), 0))")
    lines_df = spark.range(0, NUM_LINES, 1, 16).crossJoin(
        broadcast(frame(spark, [make_order_line()]))
    )
    return written(
        lines_df.withColumns({"order_id": order_id, "customer_name": random_name}).drop(
            "id"
        )
    )


@pytest.fixture(scope="module")
def wide_dir(wide_lines, tmp_path_factory):
    """Return a data directory with wide_lines split across many Parquet files."""
    data_dir = str(tmp_path_factory.mktemp("wide"))
    wide_lines.write.option("maxRecordsPerFile", 50).parquet(
        get_table_path(data_dir, TRANSACTIONS)
    )
    return data_dir


@pytest.fixture
def small_tasks(spark):
    """Return an isolated session whose task size makes wide_lines count as a large table."""
    session = spark.newSession()
    session.conf.set(TASK_BYTES_CONF_KEY, "128k")
    return session


@pytest.fixture(scope="module")
def one_shuffle(spark, wide_lines):
    """Return the size in bytes of one full shuffle of wide_lines."""
    with traffic(spark) as metrics:
        written(wide_lines.repartition("order_id"))
    return metrics.shuffled_bytes


def make_corrections(lines):
    """Return newer versions of ten wide_lines rows, with quantity set to 77."""
    updates = {"quantity": lit(77), "landed_at": expr("landed_at + INTERVAL 1 DAY")}
    return lines.where("order_id LIKE '10_'").withColumns(updates)


def test_classifier_avoids_shuffling_exploded_votes(spark):
    products_df = spark.range(2_000).select(
        expr("concat('kind', id % 40, ' model', id) AS product_name"),
        expr("concat('Shelf ', id % 40) AS sub_category"),
    )
    model_df = written(train_classifier(products_df))
    with overridden(spark, {BROADCAST_BYTES_CONF_KEY: "50000"}), traffic(
        spark
    ) as metrics:
        predictions = collect_tuples(
            classify(products_df, model_df), "sub_category", "predicted_sub_category"
        )
    assert len(predictions) == 2_000 and all(
        label == predicted for label, predicted in predictions
    )
    assert 0 < metrics.shuffled_rows < 2_000 * 40 / 2


def test_product_embeddings_are_not_shuffled_with_order_lines(spark):
    lines_df = spark.range(0, 40_000, 1, 4).selectExpr(
        "string(id % 9973) AS order_id",
        "string(pmod(hash(id), if(id % 50 = 0, 90, 60))) AS product_name",
    )
    embeddings = []
    for broadcast_limit in ("1000000", "18000"):
        with overridden(spark, {BROADCAST_BYTES_CONF_KEY: broadcast_limit}), traffic(
            spark
        ) as metrics:
            vectors_df = train_product_embeddings(lines_df, min_orders=2, passes=1)
            embeddings.append(
                dict(collect_tuples(vectors_df, "product_name", "vector"))
            )
        assert 0 < metrics.shuffled_bytes < 40_000 * 32 * 8 / 3
    expected, actual = embeddings
    assert len(expected) == 90 and actual == {
        name: pytest.approx(expected[name]) for name in expected
    }


def test_saturated_key_filter_does_not_change_results(wide_lines):
    with patch("basketworks.operators.key_filter._WORD_BITS", 1):
        cleaned_df = clean_lines(wide_lines, rescan=True)
    assert_same_table(cleaned_df.toArrow(), clean_lines(wide_lines).toArrow())


def test_key_conflict_detection_avoids_shuffling_unique_rows(spark, wide_lines):
    with overridden(spark, NO_BROADCAST_CONF), traffic(spark) as metrics:
        conflicts = collect_tuples(
            find_key_conflicts(wide_lines), "versions", "differing_columns"
        )
    assert conflicts == [(2, "customer_name")] * 20
    assert 0 < metrics.shuffled_bytes < ALL_NAMES_BYTES / 4


def test_brand_rollup_scales_parallelism_for_large_tables(small_tasks, wide_dir):
    with traffic(small_tasks) as metrics:
        rollup_df = catalog.brand_type_rollup(small_tasks, wide_dir)
        assert (
            collect_tuples(rollup_df, "n_lines", "n_orders")
            == [(NUM_LINES - 20, NUM_LINES - 21)] * 3
        )
    assert metrics.most_tasks >= 80


@pytest.mark.parametrize("query", [read_transactions, cleaning.dedupe_by_key])
def test_deduplication_bounds_partition_size_for_large_tables(
    small_tasks, wide_dir, query
):
    partition_sizes = query(small_tasks, wide_dir).rdd.glom().map(len).collect()
    assert (
        sum(partition_sizes) >= NUM_LINES - 20
        and max(partition_sizes) <= NUM_LINES / 20
    )


@pytest.mark.parametrize(
    "query",
    [
        cleaning.dedupe_by_key,
        catalog.brand_type_rollup,
        mining.return_rules,
        mining.bundle_revenue,
    ],
)
def test_only_duplicate_keys_are_sorted_for_large_tables(
    spark, small_tasks, wide_dir, query
):
    with traffic(small_tasks) as metrics:
        actual = query(small_tasks, wide_dir).toArrow()
    assert 0 < metrics.shuffled_bytes < ALL_NAMES_BYTES
    assert_same_table(actual, query(spark, wide_dir).toArrow())


def test_partition_tuning_skips_small_tables_and_never_increases_sizes(spark):
    session = spark.newSession()
    max_partition_bytes_key = "spark.sql.files.maxPartitionBytes"
    session.conf.set(max_partition_bytes_key, "1m")
    original_conf = session.conf.getAll
    tune_partition_sizes(session, 2**20)
    assert session.conf.getAll == original_conf
    tune_partition_sizes(session, 2**30)
    assert session.conf.get(max_partition_bytes_key) == "1m"
    assert (
        session.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
        == "384"
    )


def test_recommender_avoids_shuffling_best_sellers_for_large_catalogs(spark):
    lines_df = spark.range(3_000).selectExpr(
        "string(id div 3) AS customer_id",
        "string(if(id % 3 = 0, id, -1 - pmod(hash(id), 30))) AS product_name",
        "'Home' AS category",
    )
    expected = sorted(collect_tuples(recommend(lines_df)))
    with overridden(spark, NO_BROADCAST_CONF | {BROADCAST_BYTES_CONF_KEY: "10000"}):
        recommendations_df = recommend(lines_df)
        with traffic(spark) as metrics:
            assert (
                sorted(collect_tuples(recommendations_df)) == expected
                and len(expected) == 10_000
            )
    assert metrics.shuffled_rows < len(expected) / 4
    with overridden(spark, NO_BROADCAST_CONF | {BROADCAST_BYTES_CONF_KEY: "700"}):
        assert sorted(collect_tuples(recommend(lines_df))) == expected


def test_multilevel_rules_scale_parallelism_for_large_tables(
    spark, small_tasks, wide_dir
):
    with traffic(small_tasks) as metrics:
        rules = mining.multilevel_rules(small_tasks, wide_dir).toArrow()
    assert metrics.most_tasks >= 80
    assert_same_table(rules, mining.multilevel_rules(spark, wide_dir).toArrow())


@pytest.mark.parametrize("in_huge_orders", [0, 40_000])
def test_multilevel_rules_shuffle_lines_once_and_preaggregate_huge_orders(
    spark, in_huge_orders
):
    small_orders_df = spark.range(0, NUM_LINES, 1, 4).selectExpr(
        "string(id div 40) AS order_id",
        "concat('Lumo kind', pmod(hash(id), 60)) AS product_name",
        "string(pmod(hash(id), 30)) AS category",
        "string(pmod(hash(id), 60)) AS sub_category",
    )
    huge_orders_df = spark.range(0, in_huge_orders, 1, 4).selectExpr(
        "if(id % 2 = 0, NULL, 'OD-huge')",
        "if(id % 3 = 0, 'Lumo kind0', concat('Lumo kind', id % 3, ' model', id % 50))",
        "string(id % 3)",
        "string(id % 3)",
    )
    lines_df = written(small_orders_df.union(huge_orders_df))
    with traffic(spark) as metrics:
        rules_df = mine_multilevel_rules(lines_df)
    assert 0 < metrics.shuffled_rows < 1.5 * NUM_LINES
    connection = duckdb.connect().register(TRANSACTIONS, lines_df.toArrow())
    expected = connection.sql(mining_sql.MULTILEVEL_RULES).to_arrow_table()
    assert expected.num_rows > 1_000
    assert_same_table(rules_df.select(*expected.column_names).toArrow(), expected)
