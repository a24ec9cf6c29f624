"""Tests for toxicity, quality and language classifiers on held-out data. Insults are synthetic."""

import random

import numpy as np
import pytest

from basketworks.llm import queries
from basketworks.llm.language import fit_language_model, identify_languages
from basketworks.llm.quality import fit_quality_model, score_quality
from basketworks.llm.sampling import SampleLimit, sample_training_data
from basketworks.llm.toxicity import fit_toxicity_model, score_toxicity
from basketworks.llm.weak_labels import fit_label_model
from basketworks.sources.dataset import read_table
from basketworks.sources.literals import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support.running import collect_tuples

SYLLABLES_BY_LANGUAGE = {
    "da": ("hed", "og", "skæ", "lø", "ige", "en"),
    "sv": ("het", "och", "skä", "lö", "iga", "en"),
    "es": ("ción", "ña", "que", "lla", "os", "de"),
    "pt": ("ção", "nha", "que", "lha", "os", "de"),
    "it": ("zione", "gna", "che", "glia", "i", "de"),
    "el": ("και", "το", "να", "ος", "μα", "ει"),
}


def generate_text_with_phrase(seed, phrase, n_words=40):
    tokens = words(seed, n_words)
    tokens.insert(random.Random(seed).randrange(n_words), phrase)
    return " ".join(tokens)


def compute_accuracy(df, label_column, prediction_column):
    return np.mean(
        [
            label == prediction
            for label, prediction in collect_tuples(df, label_column, prediction_column)
        ]
    )


def test_toxicity_model_learns_unigrams_bigrams_and_skip_grams(spark):
    def make_example(seed):
        filler = words(-seed, 1)[0]
        toxic = ["snarfle", "go away", f"you {filler} turnip"]
        non_toxic = [
            "go home",
            "far away",
            "you",
            "turnip",
            "away go",
            "turnip you",
            filler,
        ]
        phrase = (toxic + non_toxic)[seed % 10]
        return generate_text_with_phrase(seed, phrase), int(phrase in toxic)

    train_rows = [
        *map(make_example, range(1200)),
        (None, 1),
        ("no label", None),
        ("", 0),
    ]
    model = fit_toxicity_model(
        with_conflicting_columns(
            create_local_df(spark, train_rows, "text string, toxic int")
        )
    )
    test_rows = [
        *map(make_example, range(2000, 2200)),
        (generate_text_with_phrase(1, "“SNARFLE”!", 50_000), 1),
        *((text, 0) for text in EDGE_CASE_TEXTS * 2),
    ]
    test_df = with_conflicting_columns(
        create_local_df(spark, test_rows, "text string, toxic int")
    )
    assert compute_accuracy(score_toxicity(test_df, model), "toxic", "predicted") == 1
    assert len(model.weights) < 500


def test_em_recovers_labeling_function_accuracies(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.6, 0.7])
    true_labels = rng.choice([1, 1, 1, -1], (30_000, 1))
    votes = np.where(rng.random((30_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    votes_df = create_local_df(spark, votes.tolist(), "a int, b int, c int, d int")
    model = fit_label_model(votes_df, list("abcd"))
    assert list(model.accuracies.values()) == pytest.approx(accuracies, abs=0.02)
    assert model.prior == pytest.approx(0.75, abs=0.02)


def test_quality_model_learns_without_labels(spark):
    def make_example(seed):
        tokens = generate_text(seed).split()
        low_quality_texts = {
            0: " ".join(f"{word.upper()}!!" for word in tokens),
            1: " | ".join(words(seed, 80)),
            2: " ".join(word for word in tokens[:4] for _ in range(30)),
            3: " ".join(f"{word}###" for word in tokens),
        }
        return (
            low_quality_texts.get(seed % 16, " ".join(tokens)),
            seed % 16 not in low_quality_texts,
        )

    schema = "text string, good boolean"
    train_rows = [
        *map(make_example, range(640)),
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    model = fit_quality_model(
        with_conflicting_columns(create_local_df(spark, train_rows, schema))
    )
    test_rows = [
        *map(make_example, range(1000, 1200)),
        (generate_text(1, 50_000), True),
        (generate_text(2, 4), True),
    ]
    blank_rows = [(text, False) for text in EDGE_CASE_TEXTS[:3] * 2]
    scored_df = score_quality(
        with_conflicting_columns(
            create_local_df(spark, test_rows + blank_rows, schema)
        ),
        model,
    )
    assert compute_accuracy(scored_df, "good", "kept") == 1


def test_distinguishes_similar_languages_within_families(spark):
    def make_examples(seeds, n_words):
        return [
            (" ".join(words(seed, n_words, syllables)), lang)
            for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
            for seed in seeds
        ]

    schema = "text string, lang string"
    train_rows = [
        *make_examples(range(20), 60),
        (None, "fi"),
        ("123", "hu"),
        ("no language", None),
    ]
    model = fit_language_model(
        with_conflicting_columns(create_local_df(spark, train_rows, schema))
    )
    languages_by_family = {
        family: classifier.names for family, classifier in model.within.items()
    }
    assert languages_by_family == {
        "germanic": ["da", "sv"],
        "other": ["el"],
        "romance": ["es", "it", "pt"],
    }
    test_rows = [*make_examples(range(100, 130), 6), *make_examples([7, 7], 20_000)]
    test_rows += [(text, "und") for text in (None, "", " ", "12 ?! 🙂")]
    result = identify_languages(
        with_conflicting_columns(create_local_df(spark, test_rows, schema)), model
    )
    assert compute_accuracy(result, "lang", "lang_pred") == 1
    assert all(0 <= score <= 1 for (score,) in collect_tuples(result, "score"))


def test_pairwise_classifiers_stay_within_model_size_limit(spark):
    def make_examples_df(seeds):
        languages = SYLLABLES_BY_LANGUAGE.items()
        rows = [
            (" ".join(words(seed, 60, syllables)), lang)
            for lang, syllables in languages
            for seed in seeds
        ]
        return create_local_df(spark, rows, "text string, lang string")

    model = fit_language_model(
        make_examples_df(range(10)), families={}, model_bytes=300_000
    )
    classifier_weights = model.within["other"].machines.values()
    assert (
        len(classifier_weights) == 15
        and sum(weights.nbytes for weights in classifier_weights) <= 300_000
    )
    assert (
        compute_accuracy(
            identify_languages(make_examples_df(range(50, 60)), model),
            "lang",
            "lang_pred",
        )
        == 1
    )


def test_single_language_model_always_predicts_that_language(spark):
    model = fit_language_model(
        create_local_df(spark, [("words", "en")], "text string, lang string")
    )
    result = identify_languages(make_documents_df(spark, ["日本語"]), model)
    assert collect_tuples(result, "lang_pred", "score") == [("en", 1.0)]


def test_models_fitted_on_empty_input_return_neutral_predictions(spark):
    empty_df = create_local_df(spark, [], "text string, lang string, toxic int")
    docs = make_documents_df(spark, ["some words"])
    toxicity_model = fit_toxicity_model(empty_df)
    quality_model = fit_quality_model(empty_df)
    language_model = fit_language_model(empty_df)
    assert collect_tuples(
        score_toxicity(docs, toxicity_model), "score", "predicted"
    ) == [(0.5, 0)]
    assert collect_tuples(score_quality(docs, quality_model), "score", "kept") == [
        (0.5, True)
    ]
    assert collect_tuples(
        identify_languages(docs, language_model), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert score_toxicity(empty_df, toxicity_model).collect() == []


def test_training_sample_caps_large_strata_and_keeps_small_ones(spark):
    rows = [(f"{i:010}", "en") for i in range(5000)] + [
        ("a", None),
        ("a", None),
        ("b", None),
    ]
    df = create_local_df(spark, rows, "text string, lang string")
    sample = sample_training_data(
        df, SampleLimit(rows=1000, text_bytes=5000), 0, ["lang"]
    )
    stratum_sizes = dict(collect_tuples(sample.frame.groupBy("lang").count()))
    assert stratum_sizes == {"en": pytest.approx(500, rel=0.15), None: 2}


@pytest.mark.parametrize(
    ("query", "table", "truth", "guess", "least"),
    [
        (queries.toxicity_scores, "labels", "toxic", "predicted", 0.92),
        (queries.quality_scores, "labels", "quality", "kept", 0.98),
        (queries.document_languages, "documents", "lang", "lang_pred", 0.98),
    ],
)
def test_accuracy_on_held_out_sample_data(
    spark, larger_dir, query, table, truth, guess, least
):
    result = query(spark, larger_dir)
    held_out_df = result.where("held_out") if "held_out" in result.columns else result
    labeled_df = held_out_df.join(read_table(spark, larger_dir, table), "doc_id")
    assert compute_accuracy(labeled_df, truth, guess) >= least
