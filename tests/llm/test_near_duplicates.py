import random

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import odd_texts, prose, table
from tripmart.llm.components import components
from tripmart.llm.near_duplicates import link_fingerprints, near_duplicates, radii, simhash


def groups(links, nodes):
    root = {node: node for node in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {node: find(node) for node in nodes}


def plain_simhash(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_groups_equal_brute_force(spark):
    texts = odd_texts()
    for i in range(60):
        words = prose(i % 25, 80).split()
        words[i % 80] = f"Word{i // 25}"
        texts.append((100 + i, " ".join(words)))
    prints = {i: plain_simhash(text, 4) for i, text in texts}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    found = near_duplicates(table(spark, texts)).collect()
    assert sorted(r.doc_id for r in found) == sorted(i for i, _ in texts)
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{x:016x}" for i, x in prints.items()}
    assert {r.doc_id: r.component_id for r in found} == groups(links, prints)
    assert len({r.component_id for r in found if r.doc_id >= 100}) < 60


def test_no_documents(spark):
    assert near_duplicates(table(spark, [])).count() == 0


@pytest.mark.parametrize("bands", [1, 2, 3, 4, 5])
def test_every_pair_in_reach_is_connected(spark, bands):
    chance = random.Random(bands)
    centre, prints = chance.getrandbits(64), {0, 2**64 - 1}
    for _ in range(600):
        near = centre if chance.random() < 0.5 else chance.getrandbits(64)
        for _ in range(3):
            prints.add(near)
            near ^= sum(1 << bit for bit in chance.sample(range(64), chance.randint(1, 5)))
    prints = sorted(prints)
    rows = [(int(np.uint64(x).view(np.int64)), i) for i, x in enumerate(prints)]
    frame = spark.createDataFrame(rows, "fingerprint bigint, id bigint")
    linked = link_fingerprints(frame, 4, bands=bands, shard_rows=50, block_rows=100).collect()
    assert all((prints[a] ^ prints[b]).bit_count() <= 64 for a, b in linked)
    within = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert groups(linked, range(len(prints))) == groups(within, range(len(prints)))


def test_radii_leave_no_pair_out():
    for bits in range(7):
        for bands in range(1, bits + 2):
            assert sum(radius + 1 for radius in radii(bits, bands)) == bits + 1
    with pytest.raises(ValueError):
        radii(4, 6)


def test_components_of_paths_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 90)] + [(7, 7), (300, 301), (301, 300)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    nodes = {x for link in links for x in link}
    assert found == {node: low for node, low in groups(links, nodes).items() if node != low}


def test_blank_texts_have_fingerprint_zero():
    assert simhash(None, 4) == simhash("", 4) == simhash(" \t\x0b", 4) == 0
    assert simhash("A b", 4) == simhash("a  B", 4) != 0
