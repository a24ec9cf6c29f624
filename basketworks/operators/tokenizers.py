"""Product name tokenizers backed by native Spark regexes or user-supplied Python functions."""

import logging
import pkgutil
import re
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, reduce
from typing import ClassVar, Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, coalesce, lit, pandas_udf, when

from basketworks.functions.english import ENGLISH_TOKEN_PATTERN, POSSESSIVES
from basketworks.functions.names import TOKEN_PATTERN, tokenize_name

# Pickle this module by value so that workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TokenizeFn = Callable[[str], Iterable[str]]


class Tokenizer(Protocol):
    """Interface for tokenizing a column of names."""

    library: ClassVar[str]

    def tokenize(self, text: Column) -> tuple[Column, Column]:
        """Return the tokens for each non-null value and the name of the tokenizer used."""


@dataclass(frozen=True)
class PatternTokenizer:
    """Tokenizer that extracts the matches of a Java regex, excluding ``ignored`` tokens."""

    name: str
    pattern: str
    ignored: tuple[str, ...] = ()
    library: ClassVar[str] = "spark_regex"

    def tokenize(self, text: Column) -> tuple[Column, Column]:
        """Return the tokens for each value and this tokenizer's name."""
        tokens = reduce(array_remove, self.ignored, tokenize_name(text, self.pattern))
        return tokens, lit(self.name)


WORD_TOKENIZER = PatternTokenizer("words", TOKEN_PATTERN)

# Split off and drop a brand's possessive 's so that it is not mistaken for the product type.
ENGLISH_TOKENIZER = PatternTokenizer("english", ENGLISH_TOKEN_PATTERN, POSSESSIVES)


@dataclass(frozen=True)
class PythonTokenizer:
    """Tokenizer backed by a Python function that ``load`` initializes once per task.

    Uses ``fallback`` if loading fails, e.g. when the model is missing on a worker. Errors raised
    during tokenization propagate and fail the job.
    """

    name: str
    load: Callable[[], TokenizeFn]
    fallback: Tokenizer = WORD_TOKENIZER
    library: ClassVar[str] = "python"

    def tokenize(self, text: Column) -> tuple[Column, Column]:
        """Return the tokens for each value and the name of the tokenizer actually used."""
        tokens = _make_tokenizer_udf(self.load)(text)
        fallback_tokens, fallback_name = self.fallback.tokenize(
            when(tokens.isNull(), text)
        )
        tokenizer_name = when(tokens.isNull(), fallback_name).otherwise(self.name)
        return coalesce(tokens, fallback_tokens), tokenizer_name


def whitespace_splitter() -> TokenizeFn:
    """Build a function that splits on spaces, tabs and newlines, dropping punctuation-only tokens."""
    find_tokens = re.compile(r"[^ \t\r\n]+").findall

    def is_punctuation(token: str) -> bool:
        return all(unicodedata.category(character)[0] == "P" for character in token)

    return lambda text: [
        token for token in find_tokens(text) if not is_punctuation(token)
    ]


def make_tokenizer_loader(import_path: str) -> Callable[[], TokenizeFn]:
    """Build a loader from a ``package.module:function`` path, resolved only on the workers."""
    return lambda: pkgutil.resolve_name(import_path)()


def make_spacy_tokenizer(model: str = "en_core_web_sm") -> PythonTokenizer:
    """Build a spaCy tokenizer that falls back to blank English, then to ``ENGLISH_TOKENIZER``."""

    def load(blank: bool) -> TokenizeFn:
        import spacy

        tokenizer = (spacy.blank("en") if blank else spacy.load(model)).tokenizer
        return lambda text: [
            token.text for token in tokenizer(text.strip()) if not token.is_punct
        ]

    blank_tokenizer = PythonTokenizer(
        "spacy_blank_en", lambda: load(blank=True), ENGLISH_TOKENIZER
    )
    return PythonTokenizer(model, lambda: load(blank=False), blank_tokenizer)


def _make_tokenizer_udf(load: Callable[[], TokenizeFn]) -> Callable[[Column], Column]:
    """Build a pandas UDF that tokenizes text, returning null for null input or if loading fails."""

    def tokenize(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        @cache
        def get_tokenizer() -> TokenizeFn | None:
            try:
                return load()
            except Exception as error:
                logging.getLogger(__name__).warning(
                    "Using the fallback tokenizer: %r", error
                )
                return None

        for texts in batches:
            tokens_by_text = {
                text: list(get_tokenizer()(text))
                for text in set(texts.dropna())
                if get_tokenizer()
            }
            yield pd.Series([tokens_by_text.get(text) for text in texts], dtype=object)

    return pandas_udf(tokenize, "array<string>")
