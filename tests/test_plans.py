"""Tests for the physical plan properties that jobs need in order to scale."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit, repeat

from basketworks.operators.arrivals import OBJECT_KEY_COLUMNS, fetch_files
from basketworks.operators.rule_usage import cross_sell, trend_by_quarter
from basketworks.queries import (
    baskets,
    catalog,
    cleaning,
    enrichment,
    landing,
    mining,
    runs,
)
from basketworks.session import overridden
from basketworks.sources.dataset import LANDED_FILES, read_table, read_transactions
from basketworks.sources.scratch import (
    BROADCAST_BYTES_CONF_KEY,
    CHECKPOINT_DIR_CONF_KEY,
    measure,
    get_scratch_dir,
    ensure_min_partitions,
)


@pytest.fixture
def plan(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        enrichment.enrich_products,
        landing.parse_notifications,
        landing.landing_file_audit,
    ],
)
def test_row_level_jobs_avoid_python_udfs_and_shuffles(spark, odd_dir, plan, query):
    assert not re.search("Python|Exchange", plan(query(spark, odd_dir)))


def test_name_is_tokenized_once_for_all_fields(spark, odd_dir, plan):
    assert (
        plan(enrichment.enrich_products(spark, odd_dir)).count("regexp_extract_all")
        == 1
    )


def test_csv_line_is_parsed_once_for_all_columns(spark, odd_dir, plan):
    assert plan(landing.csv_scan_typed(spark, odd_dir)).count("from_csv") == 1


def test_basket_scan_is_pruned_to_two_columns(spark, odd_dir, plan):
    schemas = re.findall("ReadSchema: (.*)", plan(baskets.basket_items(spark, odd_dir)))
    assert set(schemas) == {"struct<order_id:string,sub_category:string>"}


def test_reconciliation_prunes_content_column(spark, odd_dir, plan):
    assert "content" not in plan(landing.landing_reconciliation(spark, odd_dir))


def test_filters_are_pushed_down_to_scan(spark, odd_dir, plan):
    assert "EqualTo(status,FINISHED)" in plan(runs.run_comparison(spark, odd_dir))


def test_partial_deduplication_runs_before_shuffle(spark, odd_dir, plan):
    _, before_shuffle = plan(cleaning.dedupe_by_key(spark, odd_dir), "simple").split(
        "Exchange"
    )
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)


@pytest.mark.parametrize(
    "query",
    [
        mining.cross_sell_recommendations,
        mining.rule_trend_by_quarter,
        mining.substitute_pairs,
    ],
)
def test_rules_are_matched_to_baskets_with_equi_joins(spark, odd_dir, plan, query):
    assert not re.search("CartesianProduct|NestedLoop", plan(query(spark, odd_dir)))


def get_shuffled_columns(plan_text):
    return " ".join(re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_text))


def test_fetch_files_avoids_shuffle_when_keys_exceed_broadcast_limit(
    spark, larger_dir, plan
):
    files_df = read_table(spark, larger_dir, LANDED_FILES)
    with overridden(spark, {BROADCAST_BYTES_CONF_KEY: "8000"}):
        chunks = list(fetch_files(files_df, files_df.select(*OBJECT_KEY_COLUMNS)))
    assert (
        len(chunks) > 1 and sum(chunk.count() for chunk in chunks) == files_df.count()
    )
    for plan_text in map(plan, chunks):
        assert re.search(
            "ReadSchema: .*content", plan_text
        ) and not get_shuffled_columns(plan_text)


@pytest.fixture
def watched(spark, odd_dir):
    """Return an instrumented order lines DataFrame and a function that reports its scan count."""
    lines_df = read_transactions(spark, odd_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return (
        lines_df.mapInArrow(count_rows, lines_df.schema),
        lambda: rows_read.value / lines_df.count(),
    )


@pytest.mark.parametrize("job", [cross_sell, trend_by_quarter])
def test_rules_are_mined_and_applied_in_two_scans(watched, job):
    source_df, get_scan_count = watched
    assert job(source_df).collect() and get_scan_count() == 2


def test_brand_rollup_has_one_expand_per_scan(spark, odd_dir, plan):
    plan_text = plan(catalog.brand_type_rollup(spark, odd_dir), "simple")
    assert [branch.count("Expand") for branch in plan_text.split("Scan")[:-1]] == [
        1,
        1,
        1,
    ]


def test_spelling_signatures_are_shuffled_without_brand_columns(spark, odd_dir, plan):
    shuffled_columns = get_shuffled_columns(
        plan(catalog.brand_spelling_variants(spark, odd_dir))
    )
    assert "signature" in shuffled_columns and "brand" not in shuffled_columns


def test_table_is_broadcast_only_when_measured_size_is_within_limit(spark, plan):
    measured_table = measure(
        spark.range(100).withColumn("text", repeat(lit("x"), 1_000))
    )
    assert "BroadcastHashJoin" in plan(spark.range(5).join(measured_table.lookup, "id"))
    with overridden(spark, {BROADCAST_BYTES_CONF_KEY: "100000"}):
        assert "Broadcast" not in plan(spark.range(5).join(measured_table.lookup, "id"))


def test_skew_join_is_used_when_table_is_too_large_to_broadcast(spark, plan):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(hex(id))"
    )
    scaled_down_conf = {
        BROADCAST_BYTES_CONF_KEY: "0",
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with overridden(spark, scaled_down_conf):
        joined_df = skewed_df.join(
            measure(skewed_df.groupBy("key").count()).lookup, "key"
        )
        assert len(joined_df.collect()) == 60_000
    assert "SortMergeJoin(skew=true)" in plan(joined_df)


def test_ensure_min_partitions_skips_shuffle_with_enough_partitions(spark, plan):
    partitioned_df = spark.range(0, 1_000, 1, spark.sparkContext.defaultParallelism)
    assert "Exchange" not in plan(ensure_min_partitions(partitioned_df))


def test_scratch_dir_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_DIR_CONF_KEY) in get_scratch_dir(spark)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_spark = Mock()
    cluster_spark.sparkContext.master = "yarn"
    cluster_spark.sparkContext.getCheckpointDir.return_value = (
        cluster_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF_KEY):
        get_scratch_dir(cluster_spark)
