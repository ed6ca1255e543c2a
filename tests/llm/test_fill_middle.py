import hashlib
import os

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import odd_texts, prose, table
from tripmart.llm import queries
from tripmart.llm.fill_middle import UnitLanes, fill_in_middle, restored, unit_lengths


@given(st.lists(st.integers(0, 9), max_size=700), st.integers(0, 800))
def test_lanes_find_every_rank(lengths, rank):
    rank = min(rank, len(lengths))
    assert UnitLanes(np.array(lengths, np.int64)).code_points_before(rank) == sum(lengths[:rank])


@given(st.text("ab \n漢😀"), st.sampled_from([None, r"\w+", r"[^\n]*\n", "a|b"]))
def test_units_cover_the_text(text, unit):
    assert sum(unit_lengths(text, unit)) == len(text)


TEXTS = odd_texts() + [
    (20, "a <P> b"), (21, "<S>"), (22, "x<M"), (23, "😀é́漢\n" * 40), (24, "<" * 50), (25, "<P" * 50), (26, ">S>P>M" * 9), (None, "no id at all"),
] + [(100 + i, prose(i, i)) for i in range(120)]


@pytest.mark.parametrize("unit", [None, r"\w+", r"[^\n]*\n"])
def test_the_text_is_found_again(spark, unit):
    made = fill_in_middle(table(spark, TEXTS), unit=unit).withColumn("text", restored(F.col("output"), F.col("form"))).collect()
    assert sorted((str(r.doc_id), r.text) for r in made) == sorted((str(i), t or "") for i, t in TEXTS)
    forms = [r.form for r in made]
    assert {forms.count(x) > 9 for x in ("plain", "psm", "spm")} == {True}
    if unit:
        for r in (r for r in made if r.form != "plain"):
            ends = {0, *np.cumsum(unit_lengths(r.text, unit))}
            assert {r.prefix_chars, r.prefix_chars + r.middle_chars} <= ends


def expected(i, text):
    """One text's row, written out step by step."""
    text, digest = text or "", hashlib.sha256(f"1:{i}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[at : at + 8], 16) for at in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    form, output = "spm" if h4 % 100 < 20 else "psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"
    if form == "spm":
        output = f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    cuts = (a, b - a)
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        form, output, cuts = "plain", text, (None, None)
    return i, len(text), form, *cuts, *(hashlib.sha256(x.encode()).hexdigest() for x in (output, text))


def test_digests_of_whole_tables(spark, scratch_dir):
    texts = [(i, text) for i, text in TEXTS if i is not None]
    table(spark, texts).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    found = queries.middle_examples(spark, scratch_dir)
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str(expected(i, text)) for i, text in texts)


def test_no_documents(spark):
    assert fill_in_middle(table(spark, [])).count() == 0
