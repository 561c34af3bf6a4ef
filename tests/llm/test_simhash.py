import numpy as np
import pytest
import xxhash

from tributary.llm import simhash
from tributary.llm.components import components


def plain_print(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    """The smallest reachable node of each, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("radius", [1, 3])
def test_masks_cover_the_radius(radius):
    masks = simhash.covering_masks(list(range(64)), radius)
    random = np.random.default_rng(1)
    for _ in range(2000):
        differing = sum(1 << int(p) for p in random.choice(64, radius, replace=False))
        assert any(not m & differing for m in masks)


def test_components_of_paths_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(201, 200), (202, 201), (200, 202), (7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {i: 200 for i in (200, 201, 202)}


@pytest.mark.parametrize("limit", [simhash.BUCKET_ROWS, 3])
def test_links_join_every_near_pair(spark, limit):
    """Random prints with dense neighbourhoods, also with buckets that must be split."""
    random = np.random.default_rng(5)
    prints = set()
    for base in random.integers(0, 2**63, 12).tolist() + [0]:
        for _ in range(8):
            base ^= sum(1 << int(p) for p in random.choice(63, random.integers(1, 6), replace=False))
            prints.add(base)
    rows = spark.createDataFrame([(p,) for p in prints], "simhash long")
    found = {r.node: r.root for r in components(simhash.near_links(rows, 3, limit)).collect()}
    expected = plain_components(sorted(prints), lambda a, b: (a ^ b).bit_count() <= 3)
    assert {p: found.get(p, p) for p in prints} == expected


def test_odd_documents_match_brute_force(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text), (3, text.upper()), (9, text + " tail"), (4, None), (8, ""), (7, " \n\t"), (11, "two words"),
            (12, "Two  WORDS"), (13, "é É"), (13, "é É"), (20, text * 50), (None, text), (None, "nameless")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, simhash string")
    got = sorted(map(str, (tuple(r) for r in simhash.near_duplicates(docs).collect())))
    prints = [plain_print(t) for _, t in rows]
    roots = plain_components(sorted(set(prints)), lambda a, b: (a ^ b).bit_count() <= 3)
    least = {}
    for (i, _), p in zip(rows, prints):
        if i is not None:
            least[roots[p]] = min(i, least.get(roots[p], i))
    assert got == sorted(str((i, f"{p:016x}", least.get(roots[p]))) for (i, _), p in zip(rows, prints))
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None} | {i for (i, _), p in zip(rows, prints) if i == least.get(roots[p])}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
