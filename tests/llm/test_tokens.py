import os
from array import array
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import odd_texts, prose, table
from tripmart.llm.packing import HarmonicPacker, pack_documents
from tripmart.llm.token_counts import SPACE, PrefixScores, UnigramVocabulary, token_counts
from tripmart.llm.token_files import pack_blocks, read_token_files, segment, segments, unpack_blocks, with_start, write_token_files
from tripmart.llm.tokens import WordEncoder


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole(name, text):
    return Tokenizer.from_file(file(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_gives_the_ids_of_whole_texts(name):
    full, encoder = Tokenizer.from_file(file(name)), WordEncoder(file(name), held=40)
    pieces = st.sampled_from(
        [" ", " ", " ", "\n", "\t", " ", "a", "Be", "é", "́", "'s", "'", ".", ",", "7", "<|endoftext|>", "ß", "漢"]
        + ["İ", "€", "²", "S", "É", "ǅ", "Ⱥ", "ŉ", "Å", "×", "\x1c", "\xa0", "\u3000"]
    )

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.lists(pieces, max_size=14).map("".join), max_size=4))
    def check(texts):
        assert [encoder.encode(t) for t in texts] == [array("I", full.encode(t, add_special_tokens=False).ids).tobytes() for t in texts]

    check()


def test_every_id_lies_in_one_piece(spark):
    texts = odd_texts() + [(100 + i, prose(i, i * 7)) for i in range(80)]
    docs, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(table(spark, texts).repartition(3), file("byte_bpe_50k.json")).collect():
        assert row.length == len(row.tokens) // 4 > 0
        docs[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for i, text in texts:
        copies = sum(j == i for j, _ in texts)
        own, ids = sorted(docs[i], key=lambda r: r.start), whole("byte_bpe_50k.json", text) + [0]
        assert {r.doc_tokens for r in own} == {len(ids)}
        assert b"".join(r.tokens for r in own[::copies]) == array("I", ids).tobytes()
    padding = total = 0
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in own])
        assert [r.offset for r in own] == [0, *ends[:-1]] and ends[-1] <= 1024
        padding, total = padding + (0 if int(ends[-1]).bit_count() == 1 else 1024 - ends[-1]), total + ends[-1]
    assert padding < 0.02 * total


@given(st.integers(0, 5000), st.integers(1, 70))
def test_cuts_fit_their_class(length, capacity):
    cuts = list(HarmonicPacker(capacity).cut(length))
    assert sum(n for _, n in cuts) == length and all(0 < n <= capacity // kind for kind, n in cuts)


def test_nothing_to_pack(spark):
    assert pack_documents(table(spark, []), file("byte_bpe_50k.json")).count() == 0


@settings(deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=60), st.integers(1, 60))
def test_blocks_round_trip(values, times):
    ids = np.array(values * times, np.uint32)
    data, starts = pack_blocks(ids)
    assert np.array_equal(unpack_blocks(data, starts, len(ids)), ids)


def test_segments_round_trip():
    ids = [array("I", range(n)).tobytes() for n in (0, 1, 3000)]
    file = segment([5, -2, 7], ids) + b"\n" + segment([8], [b""]) + b"\n"
    (docs, counts, values), (last, *_) = segments(file)
    assert docs.tolist() == [5, -2, 7] and counts.tolist() == [0, 1, 3000] and last.tolist() == [8]
    assert values.astype("<u4").tobytes() == b"".join(ids)
    with pytest.raises(ValueError):
        list(segments(b"x" + file))


def test_token_files_round_trip(spark, scratch_dir):
    texts = odd_texts() + [(100 + i, prose(i, i * 3)) for i in range(80)]
    docs = table(spark, texts[::-1]).repartition(5)
    write_token_files(docs, file("word_bpe_49k.json"), scratch_dir + "/ids", segment_ids=2000)
    read = read_token_files(spark, scratch_dir + "/ids").withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("bigint"))
    found = sorted(with_start(read).collect(), key=lambda r: r.start)
    texts.sort(key=lambda row: row[0])
    assert [r.doc_id for r in found] == [i for i, _ in texts]
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    assert [bytes(r.tokens) for r in found] == [array("I", whole("word_bpe_49k.json", t) + [1]).tobytes() for _, t in texts]


def test_no_token_files(spark, scratch_dir):
    write_token_files(table(spark, []), file("word_bpe_49k.json"), scratch_dir + "/none")
    assert read_token_files(spark, scratch_dir + "/none").count() == 0


def plain_count(word, vocabulary):
    word, best = SPACE + word, [(0.0, 0)]
    for end in range(1, len(word) + 1):
        ways = [(best[end - 1][0] + vocabulary.unknown, best[end - 1][1] - len(word[end - 1].encode()))]
        ways += [(best[i][0] + vocabulary.scores[word[i:end]], best[i][1] - 1) for i in range(end) if word[i:end] in vocabulary.scores]
        best.append(max(ways))
    return -best[-1][1]


@given(st.lists(st.text("abcd漢", max_size=9), max_size=30), st.integers(1, 40))
def test_shared_prefixes_count_like_single_words(words, held):
    vocabulary = UnigramVocabulary({SPACE: -3, "a": -2, SPACE + "a": -2.5, "ab": -3, "bca": -3.5, "c": -4, "abcd": -5, "dd": -6}, -20)
    trie = PrefixScores(vocabulary, held)
    for part in (words[:9], words):
        trie.learn(part)
        assert {w: trie.counts[w] for w in part} == {w: plain_count(w, vocabulary) for w in part}


def test_counts_of_whole_texts(spark):
    vocabulary = UnigramVocabulary.from_ranks(file("piece_bpe_32k.model"))
    found = table(spark, odd_texts()).select("doc_id", token_counts(F.col("text"), file("piece_bpe_32k.model")).alias("n")).collect()
    expected = [(i, len((t or "").split()), sum(plain_count(w, vocabulary) for w in (t or "").split())) for i, t in odd_texts()]
    assert sorted((r.doc_id, *r.n) for r in found) == sorted(expected)


def test_long_words_are_forgotten():
    trie = PrefixScores(UnigramVocabulary({SPACE + "a": -1.0, "b": -2.0, "bb": -3.0}, -20.0))
    trie.learn(["abb", "a" + "b" * 5000])
    assert trie.counts["a" + "b" * 5000] == 2501
    trie.learn(["ab"])
    assert trie.counts == {"abb": 2, "ab": 2}


def test_no_texts_to_count(spark):
    found = table(spark, []).select("doc_id", token_counts(F.col("text"), file("piece_bpe_32k.model")).alias("n"))
    assert found.collect() == []
