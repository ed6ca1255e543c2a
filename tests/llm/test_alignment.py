import hashlib
import os
from collections import Counter, defaultdict

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import odd_texts, prose, table
from tripmart.llm import queries
from tripmart.llm.alignment import ByteTokens, PieceTokens, align_tokens, aligned_slice, with_link_scores


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


A, B = file("byte_bpe_50k.json"), file("piece_bpe_32k.model")
BYTES, PIECES = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
BYTES.encode_special_tokens = True


def spans(ids, lengths):
    ends = [sum(lengths[: i + 1]) for i in range(len(ids))]
    return [(i, end - length, end) for i, length, end in zip(ids, lengths, ends)]


def plain(text):
    """Links and written groups of a text, from the byte ranges of all pairs of tokens."""
    if not text:
        return [], "", 0, 0, 0
    whole = (" " + text).encode()
    found = BYTES.encode(" " + text, add_special_tokens=False)
    ids_b = PIECES.encode(text)
    pieces = [PIECES.id_to_piece(i) for i in ids_b]
    bytes_b = [bytes([int(p[3:5], 16)]) if PIECES.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, pieces)]
    if b"".join(bytes_b) != whole:
        return [], "", 0, 0, 0
    a, b = spans(found.ids, [len(t) for t in found.tokens]), spans(ids_b, [len(x) for x in bytes_b])
    links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
    shut = sorted({e for *_, e in a} & {e for *_, e in b})
    groups = []
    for low, high in zip([0, *shut], shut):
        groups.append("|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b)))
    return links, ";".join(groups), len(a), len(b), len(groups)


def test_encoders_give_the_ids_of_whole_texts():
    one, other = ByteTokens(A), PieceTokens(B, held=30)
    pieces = st.sampled_from([" ", " ", "  ", "\n", "\t", "a", "Be", "é", "́", "'s", ".", "7", "<|endoftext|>", "<s>", "<0x41>", "漢", "▁", "\U0001f600", "\x00", "\xa0"])

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.lists(pieces, min_size=1, max_size=14).map("".join), max_size=4))
    def check(texts):
        given = [" " + t for t in texts]
        ids = [memoryview(x).cast("I").tolist() for x in one.encode(given)]
        assert ids == [BYTES.encode(t, add_special_tokens=False).ids for t in given]
        assert [memoryview(x).cast("I").tolist() for x in other.encode(given)] == PIECES.encode(texts)
        for text, row in zip(texts, aligned_slice(texts, one, other).to_pylist()):
            links, groups, n_a, n_b, n_groups = plain(text)
            assert (row["groups"], row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == (groups, n_a, n_b, n_groups, len(links))
            assert {(x["a"], x["b"]): x["times"] for x in row["pairs"]} == Counter(links)

    check()


def expected(texts):
    """Rows of all texts, with the corpus-wide counts of their links."""
    found = [(i, *plain(t)) for i, t in texts]
    count = Counter(pair for _, links, *_ in found for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    for i, links, groups, n_a, n_b, n_groups in found:
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        yield i, n_a, n_b, n_groups, len(links), sum(count[p] == most[p[0]] for p in links), sum(count[p] for p in links), digest


TEXTS = [(i, t if t is None else t[:3000]) for i, t in odd_texts()] + [(20, "a▁b"), (21, "\x00 �")] + [(100 + i, prose(i, i)) for i in range(40)]


def test_digests_of_whole_tables(spark, scratch_dir):
    table(spark, TEXTS).repartition(3).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    found = queries.aligned_tokens(spark, scratch_dir)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(expected(TEXTS))


def test_many_pairs_are_joined_by_a_shuffle(spark):
    aligned = align_tokens(table(spark, TEXTS), A, B)
    few, many = (sorted(map(str, with_link_scores(aligned, limit).collect())) for limit in (10**6, 0))
    assert few == many


def test_no_documents(spark):
    assert with_link_scores(align_tokens(table(spark, []), A, B)).count() == 0
