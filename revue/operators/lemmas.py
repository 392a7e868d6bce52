"""Base forms of regular inflections, looked up among known words.

Rules run once per distinct word; the dictionary is joined, so it may be of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revue.session import cut_lineage

MIN_LENGTH = 3


def base_candidates(word: Column) -> Column:
    """Possible base forms of an English plural, past or -ing form, in order of preference; NULL where a rule does not fit."""

    def without(n: int, ending: str = "") -> Column:
        return F.concat(F.substring(word, F.lit(1), F.length(word) - n), F.lit(ending))

    def stems(n: int) -> list[Column]:
        """The word without its ending, then also without the second of two equal last letters."""
        return [without(n), F.when(without(n).rlike(r"(\p{L})\1$"), without(n + 1))]

    plural = [without(1), F.when(word.endswith("ies"), without(3, "y")), F.when(word.endswith("es"), without(2))]
    past = [without(1), F.when(word.endswith("ied"), without(3, "y")), *stems(2)]
    present = [without(3, "e"), *stems(3)]
    return (
        F.when(word.endswith("s") & ~word.endswith("ss"), F.array(*plural))
        .when(word.rlike("[aeiouy].*ed$") & ~word.endswith("eed"), F.array(*past))
        .when(word.rlike("[aeiouy].*ing$"), F.array(*present))
    )


def extend_lemmas(words: DataFrame, lemmas: DataFrame, known: DataFrame, fixed: DataFrame) -> DataFrame:
    """The lemma table with the regular inflections among ``words``: ``(form, lemma, added, by_rule)``.

    A form's ``by_rule`` is its first candidate that ``known`` lists. Given
    lemmas stay as they are; ``fixed`` words are never added. All but
    ``lemmas`` have one column, ``word``.
    """
    given = lemmas.select("form", "lemma", F.lit(False).alias("added"))
    taken = lemmas.select(F.col("form").alias("word")).union(fixed.select("word"))
    # Stored, since both the rules and the result read the words found.
    new = cut_lineage(words.distinct()).join(taken, "word", "left_anti")
    rows = given.unionByName(new.select(F.col("word").alias("form"), F.lit(None).cast("string").alias("lemma"), F.lit(True).alias("added")))
    candidates = rows.select("form", F.posexplode(base_candidates(F.col("form"))).alias("place", "word")).where(F.length("word") >= MIN_LENGTH)
    by_rule = candidates.join(known.select("word").distinct(), "word").groupBy("form").agg(F.min_by("word", "place").alias("by_rule"))
    out = rows.join(by_rule, "form", "left").where(~F.col("added") | F.col("by_rule").isNotNull())
    return out.select("form", F.when(F.col("added"), F.col("by_rule")).otherwise(F.col("lemma")).alias("lemma"), "added", "by_rule")
