"""Fuzzy matching of brands and product names using signature-based blocking.

To avoid an all-pairs comparison, each name gets a few signatures, chosen so that near matches
share one. Only names with a common signature are compared.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    xxhash64,
)

from basketworks.functions.names import extract_leading_brand, tokenize_lowercase
from basketworks.operators.graphs import connected_components
from basketworks.operators.ordering import add_global_row_number
from basketworks.operators.set_matching import (
    MinHashSearch,
    find_connecting_edges,
    find_similar_sets,
)
from basketworks.sources.scratch import Measured, checkpoint, measure


def find_brand_spelling_variants(lines: DataFrame, min_length: int = 5) -> DataFrame:
    """For each brand, suggest the most frequent brand at edit distance 1, if it has more rows.

    A signature is a wildcard position and the text around it. Two brands share one exactly when
    they differ only by a substitution, insertion or deletion at that position, so the alphabet size
    bounds the brands per signature. Only the signature's hash and the brand's rank are shuffled.
    """
    by_brand = lines.groupBy(extract_leading_brand("product_name").alias("brand"))
    brand_counts = checkpoint(by_brand.agg(count("*").alias("n_rows")))
    eligible_brands = brand_counts.where(length("brand") >= min_length)
    ranked_brands = add_global_row_number(
        eligible_brands, [desc("n_rows"), "brand"], "rank"
    )
    brand, position = col("brand"), col("gap")
    deletion_variant = concat(
        substr(brand, lit(1), position), substr(brand, position + 2)
    )
    signatures = array(xxhash64(position, brand), xxhash64(position, deletion_variant))
    best_matches = (
        ranked_brands.frame.withColumn("gap", explode(sequence(lit(0), length(brand))))
        .select("rank", explode(signatures).alias("signature"))
        .withColumn("best", F.min("rank").over(Window.partitionBy("signature")))
        .where("best < rank")
        .groupBy("rank")
        .agg(F.min("best").alias("best"))
    )
    suggestions = ranked_brands.lookup.toDF("suggested_brand", "suggested_rows", "best")
    return (
        best_matches.join(ranked_brands.lookup, "rank")
        .join(suggestions, "best")
        .where("suggested_rows > n_rows AND levenshtein(brand, suggested_brand, 1) = 1")
        .select(
            brand.alias("extracted_brand"),
            "n_rows",
            "suggested_brand",
            "suggested_rows",
        )
    )


def find_similar_names(
    lines: DataFrame, threshold: float = 0.8, search: MinHashSearch = MinHashSearch()
) -> DataFrame:
    """Find name pairs whose character trigrams have a Jaccard similarity of at least ``threshold``.

    Similarities are exact, but ``search`` may miss a few pairs. Identical trigram sets are
    deduplicated before the search, and only matching pairs are expanded back to names.
    """
    normalized_name = array_join(tokenize_lowercase("product_name"), " ")
    trigrams = regexp_extract_all(normalized_name, lit("(?=(...))."), 1)
    names, trigram_sets = _assign_set_ids(
        lines.select("product_name").dropna().distinct(), trigrams
    )
    shared_sets = trigram_sets.frame.where((col("count") > 1) & (size("members") > 0))
    matches = find_similar_sets(
        trigram_sets, Fraction(str(threshold)), search
    ).unionByName(shared_sets.selectExpr("id AS a", "id AS b", "1D AS similarity"))
    name_lookup = measure(names.select("id", "product_name")).lookup
    with_left_name = matches.join(name_lookup.toDF("a", "one"), "a").repartition("one")
    return (
        checkpoint(with_left_name, spread=True)
        .join(name_lookup.toDF("b", "other"), "b")
        .where((col("a") != col("b")) | (col("one") < col("other")))
        .select(
            least("one", "other").alias("name_a"),
            greatest("one", "other").alias("name_b"),
            "similarity",
        )
    )


def cluster_names(lines: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Cluster similar names and return each with its cluster's most frequent name and size.

    Clusters are connected components, where two names are linked if their lower-case token sets
    have a Jaccard similarity of at least ``threshold``. No link is missed.
    """
    name_counts = lines.where(col("product_name") != "").groupBy("product_name").count()
    # A name without tokens must not match any other, so give it a unique set.
    tokens = coalesce(
        nullif(tokenize_lowercase("product_name"), array()), array("product_name")
    )
    names, token_sets = _assign_set_ids(name_counts, tokens)
    edges = find_connecting_edges(token_sets.frame, Fraction(str(threshold)))
    components = measure(connected_components(edges)).lookup.toDF("id", "component")
    cluster_id = coalesce("component", "id").alias("cluster")
    clustered = checkpoint(
        names.join(components, "id", "left").select("product_name", "count", cluster_id)
    )
    sort_key = struct(-col("count"), "product_name")
    clusters = clustered.groupBy("cluster").agg(
        min_by("product_name", sort_key).alias("standard_name"),
        count("*").alias("cluster_size"),
    )
    return clustered.join(measure(clusters).lookup, "cluster").drop("cluster", "count")


def _assign_set_ids(names: DataFrame, tokens: Column) -> tuple[DataFrame, Measured]:
    """Return the names with their token set's ``id``, and the distinct sets with their counts."""
    members = sort_array(array_distinct(tokens))
    tokenized = checkpoint(
        checkpoint(names, spread=True).withColumn("members", members)
    )
    set_counts = tokenized.groupBy("members").count()
    token_sets = measure(set_counts.withColumn("id", monotonically_increasing_id()))
    return (
        tokenized.join(token_sets.lookup.drop("count"), "members").drop("members"),
        token_sets,
    )
