"""Tests for product name tokenization and field extraction. All product names are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import array, array_compact, array_join

from basketworks.functions.english import ENGLISH_TOKEN_PATTERN
from basketworks.functions.names import tokenize_name, get_token_at
from basketworks.operators.enrichment import enrich_products
from basketworks.operators.tokenizers import (
    ENGLISH_TOKENIZER,
    WORD_TOKENIZER,
    PythonTokenizer,
    make_tokenizer_loader,
    make_spacy_tokenizer,
)
from basketworks.queries.enrichment import enrich_linguistic_tokens
from basketworks.schemas import EXTRACTED_COLUMNS
from basketworks.sources.literals import create_local_df
from tests.support import brute_force
from tests.support.running import (
    collect_tuples,
    evaluate_expression,
    collect_on_datasets,
)

EXPECTED_FIELDS = {
    None: ("UNKNOWN_BRAND", "Unknown_Item", "Standard_Spec"),
    "": ("UNKNOWN_BRAND", "Unknown_Item", "Standard_Spec"),
    "   ": ("GENERIC", "General_merchandise", "Standard"),
    "!!! ...": ("GENERIC", "General_merchandise", "Standard"),
    "Stapler": ("STAPLER", "General_merchandise", "Standard"),
    "acme eREADER": ("ACME", "Ereader", "Standard"),
    "Acme, chair (black) XL": ("ACME", "Chair", "black_XL"),
    "Wi-Fi + hub (1.5 kg)": ("WI", "Fi", "+_hub_1.5_kg"),
    "A&B men's 200g": ("A&B", "Men's", "200g"),
    "नमक दानी": ("नमक", "दानी", "Standard"),
    "straße ßOX": ("STRASSE", "Ssox", "Standard"),
    "iris ǆEM": ("IRIS", "ǅem", "Standard"),
    "acme ΟΣ": ("ACME", "Ος", "Standard"),
    "a" + ".b" * 20_000: ("A" + ".B" * 20_000, "General_merchandise", "Standard"),
}

ENGLISH_TOKENS = {
    "Acme's snack 200g": "Acme 's snack 200 g",
    "Dr. Lumo Ltd. U.S.A. tea": "Dr. Lumo Ltd. U.S.A. tea",
    "Lumo headset QX-1000M4, black": "Lumo headset QX-1000M4 black",
    "Wi-Fi hub w/o cable 1.5m": "Wi Fi hub w/o cable 1.5 m",
    "O'Neil don't-slip mat 3/4 (₹1,299.00)": "O'Neil do n't slip mat 3/4 ₹ 1,299.00",
    "Lumo RX-7-GT coupe": "Lumo RX-7-GT coupe",
    "Lumo 55-QX900 screen": "Lumo 55-QX900 screen",
    "phone SM-G991B/DS": "phone SM-G991B/DS",
    "drill X200-GT": "drill X200-GT",
    "sander PS-A-180": "sander PS-A-180",
    "mixer hl7756/00": "mixer hl7756/00",
    "cable v2.1": "cable v2.1",
    "Omega-3 oil": "Omega-3 oil",
    "2-in-1 shampoo": "2-in-1 shampoo",
    "3M tape": "3M tape",
    "5G router": "5G router",
    "4K monitor": "4K monitor",
    "7Up can": "7Up can",
    "A4 paper": "A4 paper",
    "Prof. Lumo's kit": "Prof. Lumo 's kit",
    "Capt. Brisko rum": "Capt. Brisko rum",
    "St. Ives scrub": "St. Ives scrub",
    "Inkwell Bros. pen": "Inkwell Bros. pen",
    "J.K. Lumo": "J.K. Lumo",
    "Green tea.": "Green tea",
    "ink No.5": "ink No. 5",
    "rice 5kgs": "rice 5 kgs",
    "butter 250gms": "butter 250 gms",
    "pan 10inch": "pan 10 inch",
    "pan 10-inch": "pan 10 inch",
    "ruler 12inches": "ruler 12 inches",
    "cola 1.5L": "cola 1.5 L",
    "oil 2Ltrs": "oil 2 Ltrs",
    "SUGAR 500G": "SUGAR 500 G",
    "saffron 5g": "saffron 5 g",
    "rope 3m": "rope 3 m",
    "bulb 9W": "bulb 9 W",
    "card 64GB": "card 64 GB",
    "cell 5000mAh": "cell 5000 mAh",
    "juice 6x200ml": "juice 6x200 ml",
    "jug 500ml/1L": "jug 500 ml 1 L",
    "socks 3-pack": "socks 3 pack",
    "men’s shirt": "men ’s shirt",
    "KID'S CAP": "KID 'S CAP",
    "girls' shoes": "girls shoes",
    "we're nuts": "we 're nuts",
    "sugar-free gum": "sugar free gum",
    "M&M bites": "M&M bites",
}

MISSING_LOADER = make_tokenizer_loader("no_such_package:load")


def run_enrichment(spark, names, tokenizer=WORD_TOKENIZER):
    """Return the three extracted fields for each name and the set of tokenizers used."""
    rows = create_local_df(spark, zip(names), "product_name string").coalesce(1)
    rows = collect_tuples(enrich_products(rows, tokenizer, tokenizer_column="ran"))
    return [row[1:4] for row in rows], {row[4] for row in rows}


def test_extracts_expected_fields_from_names(spark):
    assert run_enrichment(spark, EXPECTED_FIELDS) == (
        list(EXPECTED_FIELDS.values()),
        {"words"},
    )


def test_case_conversion_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert run_enrichment(spark, ["piña iñIGO"])[0] == [
            ("PIÑA", "Iñigo", "Standard")
        ]
    finally:
        locale.setDefault(original_locale)


@given(st.lists(st.text("aZß9é́İΣ .'&-+😀\n(", max_size=12), min_size=50))
def test_fields_and_tokens_match_python_reference(spark, names):
    assert run_enrichment(spark, names)[0] == list(map(brute_force.fields, names))
    leading_tokens = array_compact(
        array(*(get_token_at("value", index) for index in range(3)))
    )
    assert evaluate_expression(spark, leading_tokens, names) == [
        brute_force.tokenize(name)[:3] for name in names
    ]


def test_english_tokenization(spark):
    tokens = array_join(tokenize_name("value", ENGLISH_TOKEN_PATTERN), " ")
    assert evaluate_expression(spark, tokens, list(ENGLISH_TOKENS)) == list(
        ENGLISH_TOKENS.values()
    )


def test_possessive_is_not_extracted_as_product_type(spark):
    fields, _ = run_enrichment(spark, ["Acme's snack 200g"], ENGLISH_TOKENIZER)
    assert fields == [("ACME", "Snack", "200_g")]


def test_english_tokenization_preserves_alphanumeric_characters(spark, data_dirs):
    for data_dir, result in collect_on_datasets(
        spark, enrich_linguistic_tokens, data_dirs
    ).items():
        names = {line["product_name"] for line in brute_force.read_rows(data_dir)}
        assert (
            len(result) == len(names)
            and {row["product_name"] for row in result} == names
        )
        for row in result:
            token_chars = list(filter(str.isalnum, row["tokens"]))
            assert token_chars == list(filter(str.isalnum, row["product_name"] or ""))
            assert all(row[field] for field in EXTRACTED_COLUMNS)


def test_python_tokenizer_can_fall_back_to_another_python_tokenizer(spark):
    slash_tokenizer = PythonTokenizer("slashes", lambda: lambda text: text.split("/"))
    tokenizer = PythonTokenizer("missing", MISSING_LOADER, slash_tokenizer)
    fields, tokenizers_used = run_enrichment(
        spark, ["old acme/TEA POT/dark blue/1 l", None], tokenizer
    )
    assert fields == [("OLD ACME", "Tea pot", "dark_blue_1_l"), EXPECTED_FIELDS[None]]
    assert tokenizers_used == {"slashes"}


def test_missing_spacy_model_falls_back_to_english_rules(spark):
    fields, tokenizers_used = run_enrichment(
        spark, ["Acme snack 200g"], make_spacy_tokenizer("no_such_model")
    )
    assert fields == [("ACME", "Snack", "200_g")]
    assert tokenizers_used in ({"spacy_blank_en"}, {"english"})


def test_tokenization_errors_propagate(spark):
    with pytest.raises(PythonException, match="invalid literal"):
        run_enrichment(spark, ["Acme"], PythonTokenizer("broken", lambda: int))
