import hashlib
import os
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
import numpy as np

from tests.llm.corpus import odd_texts, prose, table
from tripmart.llm import queries
from tripmart.llm.repeats import extended, joined, smallest, without_repeats


def plain(texts, size):
    """Kept words of every text, from a count of all windows."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    count = Counter(tuple(w[i : i + size]) for w in split for i in range(len(w) - size + 1))
    out = []
    for words in split:
        gone = {i + k for i in range(len(words) - size + 1) if count[tuple(words[i : i + size])] > 1 for k in range(size)}
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def mixed_texts():
    """Passages of many lengths that texts share, near copies, a common passage in each third text, and text that repeats itself."""
    shared = [prose(1000 + i, n) for i, n in enumerate((34, 35, 36, 50, 70, 140, 400))]
    texts = [(100 + i, f"{prose(i, 5 * i % 90)} {shared[i % 7]} {shared[3 * i % 7][7:]} {prose(-i, i % 50)}") for i in range(40)]
    texts += [(200 + i, f"{shared[3]}\n{prose(300 + i, 60)}" if i % 3 else prose(500 + i, 90)) for i in range(30)]
    words = prose(77, 400).split()
    texts += [(300 + i, " ".join(words[: 13 * i] + ["changed"] + words[13 * i :])) for i in range(25)]
    texts += [(400, "a b c " * 40), (401, "a " * 36), (402, "a " * 35), (403, "a b c d " * 8 + "e"), (404, " ".join(words[:35])), (404, "other " * 36)]
    return texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=60), st.integers(1, 60))
def test_windows_are_told_apart(items, size):
    size, hashes = min(size, len(items)), np.array(items, np.uint64)
    windows = [tuple(items[i : i + size]) for i in range(len(items) - size + 1)]
    found = extended(joined(hashes, hashes), 1, size).tolist()
    assert len(found) == len(windows) and len(set(zip(found, windows))) == len(set(found)) == len(set(windows))
    assert smallest(hashes, size).tolist() == [i + w.index(min(w)) for i, w in enumerate(windows)]


def check(spark, texts, size):
    found = without_repeats(table(spark, texts).repartition(5), size).collect()
    expected = [(str(i), *row) for (i, _), row in zip(texts, plain([t for _, t in texts], size))]
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in found) == sorted(expected)


def test_removed_words_equal_brute_force(spark):
    texts = odd_texts() + mixed_texts() + [(None, prose(1003, 50)), (None, prose(9, 50)), (None, None)]
    for size in (35, 8):
        check(spark, texts, size)


def test_short_windows(spark):
    for size in (1, 2, 3):
        check(spark, [(i, prose(i, 40, "ba ke li")) for i in range(6)] + odd_texts()[:4], size)


def test_digests_of_whole_tables(spark, scratch_dir):
    texts = mixed_texts()
    table(spark, texts).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    found = queries.unrepeated_documents(spark, scratch_dir)
    assert found.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    rows = [(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for (i, _), (n, gone, kept) in zip(texts, plain([t for _, t in texts], 35))]
    assert sorted(map(tuple, found.collect())) == sorted(rows)


def test_no_documents(spark):
    assert without_repeats(table(spark, [])).count() == 0
