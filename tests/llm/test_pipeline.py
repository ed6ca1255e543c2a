import os
from collections import defaultdict

import pytest

from corpus_pipeline import drop_benchmark_leaks, drop_near_duplicates, drop_toxic, keep_languages, run
from tests.llm.corpus import odd_texts, prose, table


@pytest.mark.parametrize("words", [30, 8_000])
@pytest.mark.parametrize("lang", [None, "en"])
def test_texts_with_a_letter_stay_whatever_there_is_to_learn_from(spark, scratch_dir, words, lang):
    texts = [(100 + i, prose(i, words)) for i in range(20)]
    docs = table(spark, texts + odd_texts(), {i: lang for i, _ in texts})
    kept = keep_languages(spark, docs, scratch_dir)
    assert kept.columns == [*docs.columns, "lang_pred", "lang_score"]
    assert sorted(r.doc_id for r in kept.collect()) == [5, 6, 6, 7, 8] + [i for i, _ in texts]


def test_texts_that_share_an_id_are_near_duplicates_only_of_their_like(spark, scratch_dir):
    copy, rest = prose(1, 200), [prose(i, 200) for i in range(2, 12)]
    texts = [(1, copy), (7, copy), (7, copy), *((7, text) for text in rest), (7, rest[0]), (8, rest[1]), (9, rest[2])]
    docs = table(spark, texts)
    kept = drop_near_duplicates(spark, docs, scratch_dir)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(1, copy), *((7, text) for text in rest)])


def test_only_the_leaked_text_of_a_shared_id_goes(spark, scratch_dir):
    item = prose(50, 40)
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = table(spark, [(7, f"{prose(1, 90)} {item}"), (7, prose(2, 90)), (7, prose(2, 90)), (8, prose(3, 90))])
    kept = drop_benchmark_leaks(spark, docs, scratch_dir)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(7, prose(2, 90)), (7, prose(2, 90)), (8, prose(3, 90))]


def test_only_asked_for_languages_stay(spark, scratch_dir):
    syllables = {"en": "th er on an", "de": "sch ein ung", "fr": "eau oi ez"}
    texts = [(i, prose(i, 30, syllables[lang])) for i, lang in enumerate(list(syllables) * 40)]
    docs = table(spark, texts + [(500, None), (501, "42")], {i: lang for i, lang in enumerate(list(syllables) * 40)})
    kept = keep_languages(spark, docs, scratch_dir, languages=["de"])
    assert sorted(r.doc_id for r in kept.collect()) == list(range(1, 120, 3))
    assert {r.lang_pred for r in kept.collect()} == {"de"}
    assert keep_languages(spark, docs, scratch_dir, least_score=1.1).count() == 0


def test_from_documents_to_sequences(spark, scratch_dir):
    """Toxic texts, copies, a leak and letterless texts go; all other texts are packed as a whole."""
    item = prose(900, 40)
    texts = [(i, prose(i, 60)) for i in range(200)] + [(i, "grumblefoo " * 9 + prose(i, 60)) for i in range(200, 260)]  # an insult made up for the test
    texts += [(300, prose(7, 60)), (301, f"{prose(301, 50)} {item}"), (302, None), (303, ""), (304, "42 !"), (305, "ok"), (306, "今天天气很好")]
    spark.createDataFrame([(i, int(200 <= i < 260)) for i, _ in texts[:260]], "doc_id bigint, toxic int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    docs = table(spark, texts, {i: "en" for i in range(200)})
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    assert drop_toxic(spark, docs, scratch_dir).columns == docs.columns
    assert {r.doc_id for r in drop_toxic(spark, docs, scratch_dir).collect()} == {i for i, _ in texts} - set(range(200, 260))
    lengths = defaultdict(int)
    for row in run(spark, scratch_dir).collect():
        lengths[row.doc_id] += row.length
        assert row.doc_tokens >= lengths[row.doc_id]
    assert set(lengths) == {*range(200), 305, 306}
