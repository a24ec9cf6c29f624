"""Extract brand, product type and attributes from product names, and measure extraction quality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from basketworks.functions import names
from basketworks.functions.numbers import percentage, total
from basketworks.operators.tokenizers import WORD_TOKENIZER, Tokenizer


def enrich_products(
    df: DataFrame,
    tokenizer: Tokenizer = WORD_TOKENIZER,
    name_column: str = "product_name",
    tokenizer_column: str | None = None,
) -> DataFrame:
    """Add non-null brand, product type and attribute columns to a batch or streaming DataFrame.

    If ``tokenizer_column`` is set, that column records which tokenizer was used for each row.
    """
    tokens_expr, tokenizer_used = tokenizer.tokenize(coalesce(name_column, lit("")))
    tokens = col("_tokens")
    tokenized = df.withColumns({"_tokens": tokens_expr, "_tokenizer": tokenizer_used})
    fields = {
        "extracted_brand": names.extract_brand(name_column, tokens),
        "extracted_product_type": names.extract_product_type(name_column, tokens),
        "extracted_attributes": names.extract_attributes(name_column, tokens),
    }
    if tokenizer_column:
        fields[tokenizer_column] = col("_tokenizer")
    return tokenized.withColumns(fields).drop("_tokens", "_tokenizer")


def build_token_table(df: DataFrame, pattern: str = names.TOKEN_PATTERN) -> DataFrame:
    """Tokenize distinct product names into one row per name and token position."""
    tokens = posexplode(names.tokenize_name("product_name", pattern)).alias(
        "token_pos", "token"
    )
    return df.select("product_name").distinct().select("product_name", tokens)


def is_fallback() -> Column:
    """Check whether an enriched row was assigned the fallback product type."""
    return col("extracted_product_type") == names.FALLBACK_PRODUCT_TYPE


def get_fallback_rows(enriched: DataFrame) -> DataFrame:
    """Return enriched rows with the fallback product type. Rows with missing names are excluded."""
    return enriched.where(is_fallback())


def enrichment_count_exprs() -> dict[str, Column]:
    """Return count expressions for enriched rows, keyed by name. All are additive across groups."""
    return {
        "total_records_tokenized": count("*"),
        "general_merchandise_fallbacks": count_if(is_fallback()),
        "missing_names": count_if(names.is_missing("product_name")),
    }


def count_fallbacks(enriched: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Count rows, fallbacks and missing names per group, or overall if ``by`` is empty."""
    count_exprs = enrichment_count_exprs().items()
    return enriched.groupBy(*by).agg(*(expr.alias(name) for name, expr in count_exprs))


def sum_fallbacks(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate the output of ``count_fallbacks`` to a coarser grain."""
    return counts.groupBy(*by).agg(
        *(total(name).alias(name) for name in enrichment_count_exprs())
    )


def with_fallback_rate(counts: DataFrame) -> DataFrame:
    """Add the fallback rate as a percentage of total rows."""
    rate = percentage("general_merchandise_fallbacks", "total_records_tokenized")
    return counts.withColumn("fallback_rate_percentage", rate)


def compute_enrichment_metrics(enriched: DataFrame, by: str = "category") -> DataFrame:
    """Compute the fallback rate per ``by`` value, plus a grand total row even for empty input."""
    expanded_counts = count_fallbacks(enriched, [by]).withColumn(
        "is_total", explode(lit([False, True]))
    )
    empty_total = enriched.sparkSession.range(0, 1, 1, 1).select(
        lit(True).alias("is_total")
    )
    partial_counts = expanded_counts.withColumn(
        by, when(~col("is_total"), col(by))
    ).unionByName(empty_total, allowMissingColumns=True)
    return with_fallback_rate(sum_fallbacks(partial_counts, ["is_total", by]))


def compute_extraction_accuracy(labels: DataFrame) -> DataFrame:
    """Evaluate the first and second tokens against the hand-labelled brand and product type."""
    fields = ("brand", "product_type")

    def evaluate_field(position: int, field: str) -> Column:
        token = get("product_name", position)
        label = col(field)
        outcome = (
            when(size(label) == 0, "unlabelled")
            .when(token.isNull(), "not_extracted")
            .when(label == array(token), "match")
            .when(array_contains(label, token), "partial")
            .otherwise("wrong")
        )
        return struct(lit(field).alias("field"), outcome.alias("outcome"))

    tokens = labels.select(
        *(names.tokenize_lowercase(c).alias(c) for c in ("product_name", *fields))
    )
    outcomes = tokens.select(
        inline(array(*(evaluate_field(*field) for field in enumerate(fields))))
    )
    counts = outcomes.groupBy("field", "outcome").agg(count("*").alias("n_labels"))
    total_labels = F.sum("n_labels").over(Window.partitionBy("field"))
    return counts.withColumn("label_share", col("n_labels") / total_labels)
