"""Languages of held-out documents, and of texts without words."""

import numpy as np
from pyspark.sql import functions as F

from slotmill.llm import language, queries


def test_held_out_documents(spark, sf_small):
    found = queries.document_languages(spark, sf_small)
    truth = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.97


def test_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 $", None), (5, "undie", None), (None, "", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_languages(docs, language.fit_languages(docs)).select("document.doc_id", "lang_pred", "score").collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "de", None: "und"}
    assert all(0 <= r.score <= 1 for r in found)
    none = docs.limit(0)
    assert language.identify_languages(docs, language.fit_languages(none)).where("lang_pred != 'und'").count() == 0


def test_a_rare_language_beside_a_common_one(spark):
    # Invented words: 400 of a common language, each more frequent than any of the rare one.
    common = [f"{a}{b}{c}" for a in "bdfgklmn" for b in "aeiou" for c in "prstvwxzhj"]
    rows = [(i, " ".join(common), "en") for i in range(5)] + [(5, "qyqyq yqqy qqyy", "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs, table_size=50)
    asked = spark.createDataFrame([(1, "qyqyq yqqy"), (2, "yqyqy"), (3, " ".join(common[::7]))], "doc_id long, text string")
    found = language.identify_languages(asked, model).select("document.doc_id", "lang_pred").collect()
    assert dict(map(tuple, found)) == {1: "rare", 2: "rare", 3: "en"}
    assert len(model.words) <= 2 * 50 + 20


def test_a_long_word_counts_in_full():
    model = language.LanguageModel(["a", "b"], {}, {"xxxx": 0, "yyyy": 1}, np.array([[1, -1], [-1, 1]], np.float32))
    assert language.predict_language(model, "x" * 100 + "y" * 1000)[0] == "b"
