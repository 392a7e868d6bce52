"""Text cleaning steps as column expressions.

Resources such as stop words or lemmas arrive as lookup or string columns (see
``revue.operators.resources``) or, for the full chain, as Python collections. Every function here stays
row-local: no shuffle, no join, and the work per row is proportional to its text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revue.functions.binding import let
from revue.functions.lookup import Lookup
from revue.functions.words import clean_words

# Characters kept by punctuation stripping: letters, numbers, underscore and
# white space (Unicode classes; \x1c-\x1f are separators Python counts as space).
PUNCTUATION_PATTERN = r"(?U)[^\p{L}\p{N}_\s\x1c-\x1f]"
DIGIT_PATTERN = r"\p{Nd}"
# Runs of what punctuation and digit stripping delete; the first range only finds most letters sooner.
STRIPPED_PATTERN = r"(?U)[^a-z\p{L}\p{Nl}\p{No}_\s\x1c-\x1f]+"
# The same white space as above, written out since ASCII classes are faster.
TOKEN_PATTERN = r"[^\s\x1c-\x1f\x85\p{Z}]+"
# Feature tokens: runs of two or more letters, numbers or underscores.
FEATURE_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"

# Fused forms that the tokenizer splits into two tokens.
FUSED_TOKENS = {"cannot": ["can", "not"]}

# Stop words that are always kept, because they carry negation.
KEEP_WORDS = ["not"]


def lowercase(c: Column) -> Column:
    """Unicode lower case."""
    return F.lower(c)


def strip_punctuation(c: Column) -> Column:
    """Delete (not replace) every character that is not a letter, number, underscore or space."""
    return F.regexp_replace(c, F.lit(PUNCTUATION_PATTERN), F.lit(""))


def strip_digits(c: Column) -> Column:
    """Delete every Unicode decimal digit, inside words too."""
    return F.regexp_replace(c, F.lit(DIGIT_PATTERN), F.lit(""))


def strip_punctuation_and_digits(c: Column) -> Column:
    """The same as :func:`strip_punctuation` and :func:`strip_digits` together."""
    return F.regexp_replace(c, F.lit(STRIPPED_PATTERN), F.lit(""))


def trim_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, F.lit(EDGE_SPACE_PATTERN), F.lit(""))


def expand_contractions(c: Column, expansions: Lookup, pattern: Column) -> Column:
    """Replace contractions, scanning left to right, longest form first.

    ``pattern`` splits the text into pieces that are either one whole
    contraction (bounded by word boundaries) or a run of text where no
    contraction starts; ``expansions`` maps a contraction to its expansion.
    Replaced text is never scanned again.
    """
    pieces = F.regexp_extract_all(c, pattern, 0)
    return F.array_join(F.transform(pieces, lambda p: F.coalesce(expansions[p], p)), "")


def tokenize(c: Column) -> Column:
    """Maximal runs of non-space characters, in order; fused forms are split."""
    split_forms = F.create_map(
        *[x for form, parts in FUSED_TOKENS.items() for x in (F.lit(form), F.array(*map(F.lit, parts)))]
    )

    def split_fused(tokens: Column) -> Column:
        # Few texts hold a fused form; the others keep their tokens as they are.
        fused = F.arrays_overlap(tokens, F.array(*map(F.lit, FUSED_TOKENS)))
        return F.when(fused, F.flatten(F.transform(tokens, lambda t: F.coalesce(split_forms[t], F.array(t))))).otherwise(tokens)

    return let(F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0), split_fused)


def remove_stopwords(tokens: Column, stop_words: Lookup, keep: list[str] | None = None) -> Column:
    """Drop tokens found in ``stop_words``, except the ``keep`` words; order and repeats stay."""
    keep = KEEP_WORDS if keep is None else keep
    keep_arr = F.array(*map(F.lit, keep)) if keep else F.array().cast("array<string>")
    return F.filter(tokens, lambda t: stop_words[t].isNull() | F.array_contains(keep_arr, t))


def lemmatize(tokens: Column, lemmas: Lookup) -> Column:
    """Replace each token by its lemma when it has one and join with single spaces."""
    return F.array_join(F.transform(tokens, lambda t: F.coalesce(lemmas[t], t)), " ")


def clean_text(
    c: Column,
    stop_words: set[str],
    lemmas: dict[str, str],
    expansions: Lookup,
    contraction_pattern: Column,
    expand_first: bool = False,
    keep: list[str] | None = None,
) -> Column:
    """The full cleaning chain: lower case, strip punctuation and digits,
    expand contractions, tokenize, drop stop words, lemmatize.

    By default contractions are expanded after punctuation is gone, so forms
    with an apostrophe cannot match; ``expand_first`` expands them right
    after lower-casing instead.
    """
    text = lowercase(c)
    if expand_first:
        text = expand_contractions(text, expansions, contraction_pattern)
    text = strip_punctuation_and_digits(text)
    if not expand_first:
        text = expand_contractions(text, expansions, contraction_pattern)
    # The same as tokenize, remove_stopwords and lemmatize, for many texts at once.
    return clean_words(text, stop_words - set(KEEP_WORDS if keep is None else keep), lemmas, FUSED_TOKENS)


def feature_tokens(c: Column) -> Column:
    """Tokens used for vocabulary features: runs of two or more word characters."""
    return F.regexp_extract_all(c, F.lit(FEATURE_TOKEN_PATTERN), 0)


def space_tokens(c: Column) -> Column:
    """The space-separated words of cleaned text; empty text has none."""
    return F.filter(F.split(c, " "), lambda t: t != "")
