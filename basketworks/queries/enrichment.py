"""Jobs that tokenize product names, extract catalog fields and measure extraction quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from basketworks.functions.english import ENGLISH_TOKEN_PATTERN
from basketworks.functions.names import tokenize_name, get_token_at
from basketworks.operators import enrichment
from basketworks.operators.joins import union_all
from basketworks.operators.tokenizers import (
    ENGLISH_TOKENIZER,
    WORD_TOKENIZER,
    PatternTokenizer,
    PythonTokenizer,
    make_tokenizer_loader,
    whitespace_splitter,
)
from basketworks.schemas import EXTRACTED_COLUMNS
from basketworks.sources.dataset import (
    PRODUCT_LABELS,
    read_retail_lines,
    read_table,
    read_transactions,
)


def tokenize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct product name's tokens and positions, for search and further extraction.

    Whitespace and most punctuation are delimiters, so 'Tea-Pot + lid (1.5 l)' has six tokens.
    """
    return enrichment.build_token_table(read_transactions(spark, data_dir))


def enrich_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order line with the brand, type and attributes parsed from its product name."""
    return enrichment.enrich_products(read_retail_lines(spark, data_dir))


def extract_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the brand from each distinct product name."""
    return _extract_field_per_name(spark, data_dir, "extracted_brand")


def extract_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product type from each distinct product name."""
    return _extract_field_per_name(spark, data_dir, "extracted_product_type")


def extract_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the attributes from each distinct product name."""
    return _extract_field_per_name(spark, data_dir, "extracted_attributes")


def enrich_custom_tokenizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each distinct name with a working Python tokenizer and with one that fails to load.

    The ``tokenizer`` column records which tokenizer actually ran: 'supplied' or 'fallback'.
    """
    names = _read_distinct_names(spark, data_dir)
    fallback = PatternTokenizer("fallback", WORD_TOKENIZER.pattern)
    loaders = (
        whitespace_splitter,
        make_tokenizer_loader("a_package_that_is_not_installed:load"),
    )
    enriched = union_all(
        enrichment.enrich_products(
            names,
            PythonTokenizer("supplied", loader, fallback),
            tokenizer_column="tokenizer",
        )
        for loader in loaders
    )
    return enriched.select("tokenizer", "product_name", *EXTRACTED_COLUMNS)


def enrich_linguistic_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct name with its space-separated English tokens and extracted fields.

    Possessives and units become separate tokens, while abbreviations and model codes stay intact.
    """
    tokens = array_join(tokenize_name("product_name", ENGLISH_TOKEN_PATTERN), " ")
    names = _read_distinct_names(spark, data_dir).withColumn("tokens", tokens)
    return enrichment.enrich_products(names, ENGLISH_TOKENIZER)


def fallback_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose name yielded no product type, for review by catalog staff."""
    short_name_lines = read_transactions(spark, data_dir).where(
        get_token_at("product_name", 1).isNull()
    )
    lines = enrichment.get_fallback_rows(enrichment.enrich_products(short_name_lines))
    return lines.select("order_id", "product_name", "sub_category", "extracted_brand")


def enrichment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extraction fallback rate per category and overall.

    Names with fewer than two tokens are fallbacks. Null and empty names are counted separately.
    """
    return enrichment.compute_enrichment_metrics(enrich_products(spark, data_dir))


def extraction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate positional extraction against manually labelled brands and product types.

    A token that matches only one word of a multi-word label counts as 'partial'.
    """
    return enrichment.compute_extraction_accuracy(
        read_table(spark, data_dir, PRODUCT_LABELS)
    )


def _read_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions(spark, data_dir).select("product_name").distinct()


def _extract_field_per_name(
    spark: SparkSession, data_dir: str, field: str
) -> DataFrame:
    names = enrichment.enrich_products(_read_distinct_names(spark, data_dir))
    return names.select("product_name", field)
