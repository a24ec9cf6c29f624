"""Product name tokenization and position-based extraction of catalog fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    when,
)

from basketworks.functions.casing import capitalize, lower_case, to_upper_case

# A token is a run of letters, marks and numbers with single inner dots, apostrophes or ampersands,
# or one symbol. Possessive quantifiers avoid a stack overflow on very long tokens.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]++(?:[.'&][\p{L}\p{M}\p{N}]++)*+|\p{S}"
_TOKEN_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}\p{S}]*+"

# Placeholder values used when the product name is null or empty.
MISSING_BRAND = "UNKNOWN_BRAND"
MISSING_PRODUCT_TYPE = "Unknown_Item"
MISSING_ATTRIBUTES = "Standard_Spec"

# Fallback values used when the product name has too few tokens for a field.
FALLBACK_BRAND = "GENERIC"
FALLBACK_PRODUCT_TYPE = "General_merchandise"
FALLBACK_ATTRIBUTES = "Standard"


def tokenize_name(name: Column | str, pattern: str = TOKEN_PATTERN) -> Column:
    """Tokenize a name, preserving order and case. Null yields an empty array."""
    return regexp_extract_all(coalesce(name, lit("")), lit(pattern), 0)


def tokenize_lowercase(name: Column | str) -> Column:
    """Tokenize a name and lowercase the tokens."""
    return array_remove(
        split(lower_case(array_join(tokenize_name(name), " ")), " "), ""
    )


def get_token_at(name: Column | str, position: int) -> Column:
    """Return the token at a zero-based position, or null, without scanning later tokens."""
    pattern = rf"\A(?:{_TOKEN_SEPARATOR_PATTERN}({TOKEN_PATTERN})){{{position + 1}}}"
    return nullif(regexp_extract(name, pattern, 1), lit(""))


def extract_leading_brand(name: Column | str) -> Column:
    """Return the uppercased first token, or null if there is none."""
    return to_upper_case(get_token_at(name, 0))


def is_missing(name: Column | str) -> Column:
    """Check whether a name is null or empty. Whitespace-only names do not count as missing."""
    return coalesce(name, lit("")) == ""


def extract_brand(name: Column | str, tokens: Column) -> Column:
    """Return the uppercased first token as the brand."""
    brand = coalesce(to_upper_case(get(tokens, 0)), lit(FALLBACK_BRAND))
    return when(is_missing(name), MISSING_BRAND).otherwise(brand)


def extract_product_type(name: Column | str, tokens: Column) -> Column:
    """Return the capitalized second token as the product type."""
    product_type = coalesce(capitalize(get(tokens, 1)), lit(FALLBACK_PRODUCT_TYPE))
    return when(is_missing(name), MISSING_PRODUCT_TYPE).otherwise(product_type)


def extract_attributes(name: Column | str, tokens: Column) -> Column:
    """Join the attribute tokens with underscores, also replacing any spaces within a token."""
    attributes = replace(
        array_join(get_attribute_tokens(tokens), "_"), lit(" "), lit("_")
    )
    return (
        when(is_missing(name), MISSING_ATTRIBUTES)
        .when(size(tokens) > 2, attributes)
        .otherwise(FALLBACK_ATTRIBUTES)
    )


def get_attribute_tokens(tokens: Column | str) -> Column:
    """Return the tokens that follow the brand and product type."""
    return F.slice(tokens, 3, size(tokens))
