"""Fingerprints against a bit-by-bit version, groups against a comparison of all pairs."""

import random
import re

import xxhash

from assayqc.llm.components import connected_components
from assayqc.llm.simhash import fingerprint, links, near_duplicates


def slow_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def slow_groups(nodes, edges):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


# made-up texts: copies, near copies, odd white space, missing and empty ones
def sample_texts():
    rng = random.Random(3)
    words = ["Ärger", "well", "plate", "READ", "error", "lamp", "drift", "x" * 50, "\x1c", "é"]
    texts = [None, "", " \t\n", "one", "Two words", "\x0b", "\xa0 wide"]
    for _ in range(30):
        base = [rng.choice(words) + str(rng.randrange(50)) for _ in range(rng.randrange(1, 400))]
        texts += [" ".join(base)] * rng.randrange(1, 3)
        for _ in range(2):
            near = base[:]
            near[rng.randrange(len(near))] = "changed"
            texts.append("\n".join(near))
    return texts


def test_fingerprints_match_the_definition():
    for text in sample_texts():
        assert fingerprint(text and text.encode(), 3) % 2**64 == slow_fingerprint(text)


def test_groups_match_all_pairs(spark):
    texts = sample_texts()
    docs = spark.createDataFrame([(i * 7, t, i) for i, t in enumerate(texts)], "doc_id long, text string, simhash int")
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = {i * 7: slow_fingerprint(t) for i, t in enumerate(texts)}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {k: r.component_id for k, r in got.items()} == slow_groups(prints, pairs)
    assert {k: r.fingerprint for k, r in got.items()} == {k: f"{v:016x}" for k, v in prints.items()}


def test_search_finds_every_close_pair(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(20)]
    values = {b ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(5))}) for b in base for _ in range(30)}
    values = list(values | {0, 2**64 - 1, 2**63, 1})
    rows = [(i, v - 2**64 if v >> 63 else v) for i, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "id long, simhash long")
    for most in (0, 1, 2, 3, 5):
        found = {(r.a, r.b) for r in links(frame, most).collect()}
        assert found == {(i, j) for i, a in enumerate(values) for j, b in enumerate(values)
                         if i < j and (a ^ b).bit_count() <= most}


def test_components_of_a_long_chain_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(400)] + [(5000, 5000), (7000, 6000)]
    edges += [(7000, 6000), (6000, 7000)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert got == {n: c for n, c in slow_groups({x for e in edges for x in e}, edges).items() if n != 5000}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
