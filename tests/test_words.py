"""Cleaning and scoring texts in batches gives what the single steps give."""

from pyspark.sql import functions as F

from revue.operators import cleaning
from revue.operators.resources import TextResources
from revue.plans import common

# Made up for the test: odd white space, fused and repeated words, and texts without words.
TEXTS = ["I cannot LOVE this\x0b\x1cone very\x85much", "", "   ", None, "not the not", "cannot", "the very good one", "good"]


def test_batches_are_cleaned_as_by_single_steps(spark, data_root):
    res = TextResources.load(spark, f"{data_root}/sf0.001")
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "review_id long, text string").repartition(2)
    steps = rows.withColumn("tokens", cleaning.text.tokenize(cleaning.text.strip_punctuation_and_digits(F.lower("text"))))
    steps = cleaning.lemmatize_tokens(cleaning.stopword_filter(steps, res, "tokens", "kept"), res, "kept", "cleaned")
    want = {r["review_id"]: r["cleaned"] for r in steps.collect()}
    found = {r["review_id"]: r["cleaned_review"] for r in cleaning.clean_reviews(rows, res, {"text": "cleaned_review"}).collect()}
    assert found == want and found[3] is None and found[1] == "" and found[4] == "not not"


def test_words_before_a_text_do_not_change_its_score(spark, data_root):
    res = TextResources.load(spark, f"{data_root}/sf0.001")
    texts = ["good", "not", "good", "very", "good", "not good", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "review_id long, cleaned_review string").coalesce(1)
    scores = [r["compound"] for r in cleaning.score_reviews(rows, res).orderBy("review_id").collect()]
    assert scores[0] == scores[2] == scores[4] > 0 > scores[5] and scores[1] == scores[3] == 0 and scores[6] is None


def test_words_are_looked_up_in_batches(spark, data_root, capsys):
    common.labelled(spark, f"{data_root}/sf0.001").select("sentiment").explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython" in plan and "aggregate(" not in plan
