from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import odd_texts, prose, table
from tripmart.llm.decontamination import contaminated, tiles


def plain_coverage(item, text, least):
    """Words under tiles: runs from the longest length down, each from left to right, marked wherever nothing is marked yet."""
    used_item, used_text = set(), set()
    for n in range(min(len(item), len(text)), least - 1, -1):
        for a in range(len(item) - n + 1):
            for b in range(len(text) - n + 1):
                own, other = set(range(a, a + n)), set(range(b, b + n))
                if item[a : a + n] == text[b : b + n] and not own & used_item and not other & used_text:
                    used_item |= own
                    used_text |= other
    return len(used_item)


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=14), st.lists(st.integers(1, 3), max_size=14), st.integers(1, 4))
def test_tiles_equal_brute_force(item, text, least):
    a, b = (np.array(x, np.uint64) for x in (item, text))
    found = tiles(a, b, least)
    assert all(item[i : i + n] == text[j : j + n] for i, j, n in found)
    assert len({i + k for i, _, n in found for k in range(n)}) == len({j + k for _, j, n in found for k in range(n)}) == sum(n for *_, n in found)
    assert sum(n for *_, n in found) == plain_coverage(item, text, least)


def test_passages_in_any_order_are_found(spark):
    items = [(i, prose(1000 + i, 40)) for i in range(30)] + [(50, None), (51, ""), (52, "three short words"), (3, prose(1003, 40))]
    words = items[3][1].split()
    third = [" ".join(words[i : i + 14]) for i in (0, 14, 28)]
    texts = odd_texts() + [
        (100, f"{prose(1, 300)} {items[7][1].upper()} {prose(2, 50)}"),
        (101, f"{third[2]}. {prose(3, 90)} {third[0]}, {prose(4, 9)}: {third[1]}!"),
        (102, f"{prose(5, 60)} {third[1]} {prose(6, 60)}"),  # a third of an item is not enough
        (103, prose(7, 500)),
        (104, items[9][1]), (104, items[9][1]),
    ]
    found = contaminated(table(spark, texts), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(100, 7), (101, 3), (104, 9)]
    assert all(r.coverage == 1.0 and r.item_words == r.covered == 40 for r in found)


def test_items_of_every_script_and_length_are_found(spark):
    chinese = "一个农夫有十七只羊，除了九只以外都死了，还剩几只？"
    items = [(1, chinese), (2, "capital of Peru"), (3, prose(60, 20)), (4, "Ünïcode ÉTÉ Straße")]
    texts = [
        (1, f"前面的话。{chinese}后面的话。"), (2, "The  capital\u00a0of\u2003Peru, is Lima"), (3, prose(60, 20).replace(" ", "\u00a0")), (4, "x ünïcode été straße."),
        (5, "capital of Chile, Peru"), (6, "一个农夫没有羊"), (7, prose(61, 20)), (8, "Peru"), (9, None),
    ]
    found = contaminated(table(spark, texts), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in found) == [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0), (4, 4, 1.0)]


@pytest.mark.parametrize("coverage", [0.3, 0.5, 1.0])
def test_no_match_is_lost_among_candidates(spark, coverage):
    """Few different words, so that documents and items share many runs."""
    items = [(i, prose(i, 1 + i, "ba ke")) for i in range(40)]
    texts = [(100 + i, prose(200 + i, 3 * i, "ba ke")) for i in range(40)] + [(200 + i, " ".join(t.split()[i % 5 :])) for i, t in items]
    found = contaminated(table(spark, texts), spark.createDataFrame(items, "item_id bigint, text string"), 3, coverage).collect()
    expected = []
    for (doc, text), (item, words) in product(texts, items):
        own = words.split()
        covered = plain_coverage(own, text.split(), min(3, len(own)))
        if covered >= coverage * len(own):
            expected.append((doc, item, covered))
    assert sorted((r.doc_id, r.item_id, r.covered) for r in found) == sorted(expected)


def test_nothing_to_find(spark):
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert contaminated(table(spark, odd_texts()), items).count() == 0
    assert contaminated(table(spark, []), spark.createDataFrame([(1, prose(1, 20))], items.schema)).count() == 0
