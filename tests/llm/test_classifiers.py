import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import odd_texts, prose, table
from tripmart.llm.language import fit_languages
from tripmart.llm.toxicity import fit_toxicity

SYLLABLES = {"en": "th er on an", "de": "sch ein ung", "fr": "eau oi ez", "es": "cio nes ado", "xx": "qqa wwu yyi"}


def test_toxic_words_are_found_in_texts_not_learned_from(spark):
    texts, labels = [], []
    for i in range(600):
        words = prose(i, 40 + i % 200).split()
        if i % 6 == 0:
            words[3::25] = ["grumblefoo"] * len(words[3::25])  # stands for an insult, made up for the test
        texts.append((100 + i, " ".join(words)))
        labels.append((100 + i, int(i % 6 == 0)))
    docs, marks = table(spark, texts + odd_texts()), spark.createDataFrame(labels + [(1, 0), (2, None)], "doc_id bigint, toxic int")
    model = fit_toxicity(docs, marks.where("doc_id < 500"), per_class=100)
    scored = {r.doc_id: r.score for r in docs.select("doc_id", model.score(F.col("text")).alias("score")).collect()}
    assert all((scored[i] >= 0.5) == bool(toxic) for i, toxic in labels if i >= 500)
    assert all(0 <= scored[i] < 0.5 for i, _ in odd_texts())
    assert docs.limit(0).select(model.score(F.col("text"))).count() == 0


def test_long_toxic_texts_are_learned_from(spark):
    texts, labels = [], []
    for i in range(60):
        words = prose(i, 8_000 if i % 3 == 0 else 60).split()
        if i % 3 == 0:
            words[3::25] = ["grumblefoo"] * len(words[3::25])  # stands for an insult, made up for the test
        texts.append((i, " ".join(words)))
        labels.append((i, int(i % 3 == 0)))
    docs, marks = table(spark, texts), spark.createDataFrame(labels, "doc_id bigint, toxic int")
    for most in (1, 200_000, 30_000_000):
        model = fit_toxicity(docs, marks.where("doc_id < 45"), class_bytes=most)
        found = docs.where(model.score(F.col("text")) >= 0.5).select("doc_id").collect()
        assert {r.doc_id for r in found} >= {i for i, toxic in labels if toxic}


def test_what_is_not_known_is_not_toxic(spark):
    """Short toxic texts and clean ones full of rare words: the bias alone would tell the classes apart."""
    texts = [(i, "grumblefoo " * (1 + i % 3) if i % 2 else prose(i, 60)) for i in range(200)]  # an insult made up for the test
    marks = spark.createDataFrame([(i, i % 2) for i, _ in texts], "doc_id bigint, toxic int")
    strange = [(300, "今天天气很好，我们去公园散步吧。"), (301, "Сегодня хорошая погода"), (302, "ok"), (303, "hello"), (304, "7"), (305, "grumblefoo " * 9)]
    model = fit_toxicity(table(spark, texts), marks)
    docs = table(spark, odd_texts() + strange)
    assert [r.doc_id for r in docs.where(model.score(F.col("text")) >= 0.5).collect()] == [305]


def test_without_examples_nothing_is_toxic(spark):
    docs = table(spark, odd_texts())
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert docs.where(model.score(F.col("text")) >= 0.5).count() == 0


@pytest.mark.parametrize("known", [list(SYLLABLES), ["en"], ["en", "de"], []])
def test_languages_of_texts_not_learned_from(spark, known):
    texts = [(100 + 10 * i + k, prose(i, 30, SYLLABLES[lang])) for i in range(40) for k, lang in enumerate(known)]
    langs = {i: known[i % 10] for i, _ in texts}
    docs = table(spark, texts + odd_texts(), langs)
    model = fit_languages(docs.where("doc_id < 400"))
    found = {r.doc_id: r.found for r in docs.select("doc_id", model.predict(F.col("text")).alias("found")).collect()}
    assert all(found[i].lang == lang for i, lang in langs.items())
    assert all(found[i] == ("und", 0.0) for i in (1, 2, 3, 4, 9))
    assert all(0 <= x.score <= 1 for x in found.values())
    assert (found[6].lang != "und") == bool(known)
