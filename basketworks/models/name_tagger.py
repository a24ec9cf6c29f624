"""Tag brand and product type spans in product names, trained on manually labelled examples.

A logistic regression classifies each token from its spelling, position and neighbouring tokens.
Each field is predicted as the token span with the highest total log-odds, so it may cover several
words, appear at any position, or be absent.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    log,
    posexplode,
    regexp_count,
    right,
    size,
    sort_array,
    struct,
    substr,
    when,
)

from basketworks.functions.names import tokenize_lowercase, tokenize_name
from basketworks.sources.scratch import checkpoint, measure

# Class label for each field's tokens; all other tokens are class 0.
FIELD_CLASSES = {"brand": 1, "product_type": 2}


def train_tagger(labels: DataFrame, n_features: int = 2**15) -> PipelineModel | None:
    """Fit a tagger on (product_name, brand, product_type) rows. Return None if there are no tokens."""
    label_spans = {
        f"{field}_span": _find_label_span(tokenize_lowercase(field))
        for field in FIELD_CLASSES
    }
    position = col("place")
    label_exprs = [
        when(
            position.between(col(f"{field}_span.first"), col(f"{field}_span.last")),
            class_id,
        )
        for field, class_id in FIELD_CLASSES.items()
    ]
    tokens = _build_token_features(_with_tokens(labels).withColumns(label_spans))
    examples = measure(
        tokens.select("clues", coalesce(*label_exprs, lit(0)).alias("label")).hint(
            "rebalance"
        )
    )
    if not examples.rows:
        return None
    stages = [
        HashingTF(
            inputCol="clues", outputCol="features", numFeatures=n_features, binary=True
        ),
        LogisticRegression(
            family="multinomial", maxIter=25, regParam=1e-4, standardization=False
        ),
    ]
    return Pipeline(stages=stages).fit(examples.frame)


def tag_names(df: DataFrame, tagger: PipelineModel | None) -> DataFrame:
    """Add predicted_brand and predicted_product_type as lowercase spans of the name, or null."""
    output_classes = {
        f"predicted_{field}": class_id for field, class_id in FIELD_CLASSES.items()
    }
    if tagger is None:
        return df.withColumns(
            {name: lit(None).cast("string") for name in output_classes}
        )
    names = checkpoint(df.select("product_name").distinct(), spread=True)
    tokens = tagger.transform(_build_token_features(_with_tokens(names)))
    scored_token = struct(
        "place", "word", vector_to_array("probability").alias("probabilities")
    )
    predictions = (
        tokens.groupBy("product_name")
        .agg(sort_array(collect_list(scored_token)).alias("scored"))
        .select(
            "product_name",
            *(
                _best_scoring_span(class_id).alias(name)
                for name, class_id in output_classes.items()
            ),
        )
    )
    return df.join(measure(predictions).lookup, "product_name", "left")


def _with_tokens(df: DataFrame) -> DataFrame:
    name_col = "product_name"
    return df.withColumns(
        {"written": tokenize_name(name_col), "words": tokenize_lowercase(name_col)}
    )


def _find_label_span(label_tokens: Column) -> Column:
    """Return the first and last token position of the label in ``words``, or null if absent."""

    def join_and_pad(tokens: Column | str) -> Column:
        return concat(lit(" "), array_join(tokens, " "), lit(" "))

    match_position = F.position(join_and_pad(label_tokens), join_and_pad("words"))
    start = regexp_count(
        substr(join_and_pad("words"), lit(1), match_position - 1), lit(" ")
    )
    span = struct(start.alias("first"), (start + size(label_tokens) - 1).alias("last"))
    return when(match_position > 0, span)


def _build_token_features(names: DataFrame) -> DataFrame:
    """Return one row per token with its position (``place``), ``word`` and features (``clues``)."""
    position = col("place")

    def get_word(offset: int) -> Column:
        return coalesce(get("words", position + offset), lit(""))

    def get_shape(offset: int) -> Column:
        token = get("written", position + offset)
        return (
            when(token.isNull(), "none")
            .when(token.rlike(r"\p{N}"), "number")
            .when(token.rlike(r"^\p{Lu}.*\p{Ll}"), "title")
            .when(token.rlike(r"^\p{Lu}"), "upper")
            .when(token.rlike(r"^\p{L}"), "lower")
            .otherwise("symbol")
        )

    capped_position = least(position, lit(6)).cast("string")
    features = {
        **{f"word{offset}": get_word(offset) for offset in range(-2, 3)},
        **{f"ending{offset}": right(get_word(offset), lit(2)) for offset in (-1, 0, 1)},
        "place": capped_position,
        "shapes": concat_ws(" ", get_shape(-1), get_shape(0), get_shape(1)),
        "shape and place": concat_ws(" ", get_shape(0), capped_position),
        "opening and place": concat_ws(" ", get("words", 0), capped_position),
        "length": least(F.length("word"), lit(9)).cast("string"),
    }
    feature_strings = [
        concat(lit(f"{feature_name}="), value)
        for feature_name, value in features.items()
    ]
    tokens = names.select("*", posexplode("words").alias("place", "word"))
    return tokens.withColumn("clues", array(*feature_strings))


def _best_scoring_span(class_id: int) -> Column:
    """Return the text of the ``scored`` token span with the highest positive total log-odds."""

    def make_span(score: Column, start: Column, length: Column) -> Column:
        return struct(
            score.alias("score"), start.alias("first"), length.alias("length")
        )

    def make_state(current_span: Column, best_span: Column) -> Column:
        return struct(current_span.alias("open"), best_span.alias("best"))

    def update_state(acc: Column, token: Column) -> Column:
        probability = coalesce(get(token["probabilities"], class_id), lit(0.0))
        log_odds = log((probability + 1e-9) / (1 - probability + 1e-9))
        current_span = acc["open"]
        extended_span = make_span(
            current_span["score"] + log_odds,
            current_span["first"],
            current_span["length"] + 1,
        )
        next_span = when(current_span["score"] > 0, extended_span).otherwise(
            make_span(log_odds, token["place"], lit(1))
        )
        return make_state(next_span, greatest(acc["best"], next_span))

    def extract_text(acc: Column) -> Column:
        words = F.slice(
            col("scored.word"), acc["best"]["first"] + 1, acc["best"]["length"]
        )
        return when(size(words) > 0, array_join(words, " "))

    empty_span = make_span(lit(0.0), lit(0), lit(0))
    return aggregate(
        "scored", make_state(empty_span, empty_span), update_state, extract_text
    )
