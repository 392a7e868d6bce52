"""Language resources attached to rows as lookup columns, or sent to tasks with the functions that use them.

For a column, a resource table becomes one lookup value through a scalar subquery: Spark
evaluates it once per query and ships the value with the tasks, like a
broadcast. The tables are checked against a row bound first, so what is
shipped has a proven size; larger dictionaries belong in a join instead
(see ``revue.operators.spelling``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revue.functions.lookup import BUCKETS, bucket_of
from revue.functions.text import strip_digits, strip_punctuation
from revue.sources.reviews import read_resource

MAX_RESOURCE_ROWS = 200_000

# Column names under which the lookups are attached to rows.
STOP_COL = "_res_stop"
LEMMA_COL = "_res_lemma"
EXPANSION_COL = "_res_expansion"
CONTRACTION_PATTERN_COL = "_res_contraction_pattern"
RESOURCE_COLS = [STOP_COL, LEMMA_COL, EXPANSION_COL, CONTRACTION_PATTERN_COL]


def check_bounded(df: DataFrame, name: str, max_rows: int = MAX_RESOURCE_ROWS) -> DataFrame:
    """Fail unless ``df`` has at most ``max_rows`` rows."""
    n = df.count()
    if n > max_rows:
        raise ValueError(f"resource {name} has {n} rows, above the bound of {max_rows}; join it instead")
    return df


def lookup_table(df: DataFrame, key: str, value: str) -> Column:
    """A scalar subquery holding ``df`` as the buckets of a :class:`Lookup` from ``key`` to ``value``; NULL keys are skipped."""
    entries = df.where(F.col(key).isNotNull()).select(bucket_of(F.col(key)).alias("b"), F.struct(F.col(key).alias("k"), F.col(value).alias("v")).alias("e"))
    maps = entries.groupBy("b").agg(F.map_from_entries(F.collect_list("e")).alias("m"))
    held = maps.agg(F.map_from_entries(F.collect_list(F.struct("b", "m"))).alias("held"))
    return held.select(F.transform(F.sequence(F.lit(0), F.lit(BUCKETS - 1)), lambda b: F.col("held")[b])).scalar()


def word_values(df: DataFrame, key: str, value: str) -> dict:
    """The rows of a resource table, which is small, by their ``key``; those with a NULL are skipped, and no key may repeat."""
    rows = df.where(F.col(key).isNotNull()).select(F.col(key).alias("k"), F.col(value).alias("v")).collect()
    if len({r["k"] for r in rows}) < len(rows):
        raise ValueError(f"a resource has the same {key} twice")
    return {r["k"]: r["v"] for r in rows if r["v"] is not None}


def contraction_pattern(contractions: DataFrame, stripped: bool = False) -> Column:
    """Regex splitting text into whole contractions and the runs between them.

    Forms are tried longest first at each place preceded by a word boundary,
    and each must be followed by a word boundary. ``stripped`` text has no punctuation or
    digits left, so forms with any of them are not looked for.
    """
    if stripped:
        contractions = contractions.where(strip_digits(strip_punctuation(F.col("form"))) == F.col("form"))
    forms = contractions.where(F.col("form").isNotNull() & (F.col("form") != "")).select(
        F.concat(F.lit(r"\Q"), F.col("form"), F.lit(r"\E")).alias("q"), F.length("form").alias("n"), "form"
    )
    ordered = F.array_sort(
        F.collect_list(F.struct(-F.col("n"), F.col("form"), F.col("q")))
    )
    alternation = F.array_join(F.transform(ordered, lambda s: s.getField("q")), "|")
    one = F.concat(F.lit(r"\b(?:"), alternation, F.lit(r")\b"))
    pattern = F.concat(F.lit("(?U)"), one, F.lit("|(?:(?!"), one, F.lit(r")[\s\S])+"))
    fallback = F.lit("(?s).+")
    return forms.agg(F.when(F.count("*") > 0, pattern).otherwise(fallback)).scalar()


@dataclass
class TextResources:
    """Resource tables used by cleaning and scoring."""

    contractions: DataFrame
    stopwords: DataFrame
    lemmas: DataFrame
    lexicon: DataFrame | None = None
    modifiers: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, sentiment: bool = True) -> "TextResources":
        res = cls(
            contractions=read_resource(spark, data_dir, "contractions"),
            stopwords=read_resource(spark, data_dir, "stopwords"),
            lemmas=read_resource(spark, data_dir, "lemmas"),
        )
        if sentiment:
            res.lexicon = read_resource(spark, data_dir, "lexicon")
            res.modifiers = read_resource(spark, data_dir, "modifiers")
        return res.checked()

    def tables(self) -> dict[str, DataFrame]:
        named = {"contractions": self.contractions, "stopwords": self.stopwords, "lemmas": self.lemmas,
                 "lexicon": self.lexicon, "modifiers": self.modifiers}
        return {k: v for k, v in named.items() if v is not None}

    def checked(self, max_rows: int = MAX_RESOURCE_ROWS) -> "TextResources":
        for name, df in self.tables().items():
            check_bounded(df, name, max_rows)
        return self

    def cleaning_columns(self, stripped: bool = False) -> dict[str, Column]:
        stop = self.stopwords.select("word", F.lit(True).alias("flag"))
        return {
            STOP_COL: lookup_table(stop, "word", "flag"),
            LEMMA_COL: lookup_table(self.lemmas, "form", "lemma"),
            EXPANSION_COL: lookup_table(self.contractions, "form", "expansion"),
            CONTRACTION_PATTERN_COL: contraction_pattern(self.contractions, stripped),
        }

    def attach(self, df: DataFrame, stripped: bool = False) -> DataFrame:
        """``df`` with the resource lookups as columns (drop them with :func:`detach`).

        ``stripped``: contractions are expanded in text without punctuation and digits.
        """
        return df.withColumns(self.cleaning_columns(stripped))

    def cleaning_words(self) -> tuple[set[str], dict[str, str]]:
        """Stop words, and the lemma of each form."""
        return set(word_values(self.stopwords, "word", "word")), word_values(self.lemmas, "form", "lemma")

    def sentiment_words(self) -> tuple[dict[str, float], dict[str, float], dict[str, bool]]:
        """Valence of each lexicon word, and boost and negation flag of each modifier."""
        if self.lexicon is None or self.modifiers is None:
            raise ValueError("sentiment needs the lexicon and modifiers tables")
        return word_values(self.lexicon, "word", "valence"), word_values(self.modifiers, "word", "boost"), word_values(self.modifiers, "word", "negates")


def detach(df: DataFrame) -> DataFrame:
    """Drop the attached resource columns."""
    return df.drop(*[c for c in RESOURCE_COLS if c in df.columns])
