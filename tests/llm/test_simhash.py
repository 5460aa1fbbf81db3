"""Test SimHash fingerprints, the trie join and connected components against brute-force implementations."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    with_components,
    with_simhash,
)
from tests.llm.corpora import generate_overlapping_documents, prose


def signed(value):
    return value - (value >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def generate_clustered_fingerprints(seed, count):
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    return list(map(signed, fingerprints))


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        components |= dict.fromkeys(
            merged := components[left] | components[right], merged
        )
    return components


def test_simhash_matches_reference_implementation(documents, collected):
    rows = [
        *generate_overlapping_documents(1, count=15),
        (1, "Two WORDS"),
        (2, prose(random.Random(1), 70_000)),
    ]
    assert [row.simhash for row in collected(with_simhash(documents(*rows)))] == [
        fingerprint(text) for _, text in rows
    ]


@pytest.mark.parametrize("budget", [0, 1, 2, 5])
def test_trie_join_finds_each_close_pair_once(budget):
    fingerprints = sorted(set(generate_clustered_fingerprints(budget, 300)))
    trie_ids = np.arange(len(fingerprints)) % 2
    actual = [
        tuple(sorted(pair))
        for batch in find_close_pairs(trie_ids, np.array(fingerprints), budget)
        for pair in zip(*batch)
    ]
    pairs = combinations(range(len(fingerprints)), 2)
    assert sorted(actual) == [
        (a, b)
        for a, b in pairs
        if a % 2 == b % 2 and distance(fingerprints[a], fingerprints[b]) <= budget
    ]


@pytest.mark.parametrize(("max_distance", "trie_size"), [(2, 1 << 16), (2, 24), (0, 8)])
def test_components_are_independent_of_trie_partitioning(
    frame, max_distance, trie_size
):
    fingerprints = generate_clustered_fingerprints(7, 250)
    edges = [
        (a, b)
        for a, b in combinations(range(250), 2)
        if distance(fingerprints[a], fingerprints[b]) <= max_distance
    ]
    df = frame("doc_id BIGINT, simhash BIGINT", *enumerate(fingerprints))
    result = with_components(
        df, max_distance=max_distance, trie_size=trie_size
    ).collect()
    expected = {
        doc_id: (min(component), len(component))
        for doc_id, component in find_connected_components(range(250), edges).items()
    }
    assert {
        row.doc_id: (row.component_id, row.component_size) for row in result
    } == expected


def test_connected_components_merge_across_tasks(frame):
    edges = [
        *((n, n + 1) for n in range(150)),
        *((1000, n) for n in range(900, 1100)),
        (-1, -2),
        (-2, -1),
    ]
    roots = dict(
        connected_components(
            frame("left BIGINT, right BIGINT", *edges), edges_per_task=25
        ).collect()
    )
    actual = {
        node: frozenset(other for other in roots if roots[other] == root)
        for node, root in roots.items()
    }
    assert actual == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_drop_near_duplicates_keeps_one_row_per_component(documents, collected):
    text_a, text_b, text_c = (prose(random.Random(seed), 3000) for seed in range(3))
    rows = [
        (5, text_a),
        (4, text_a + " more"),
        (None, text_a),
        (4, text_b),
        (4, text_b),
        (None, text_c),
    ]
    rows += [(8, None), (7, " ")]
    deduplicated = [
        (row.doc_id, row.text)
        for row in collected(drop_near_duplicates(documents(*rows)))
    ]
    assert len(deduplicated) == 4 and set(deduplicated) == {
        (4, text_a + " more"),
        (4, text_b),
        (None, text_c),
        (7, " "),
    }


def test_empty_input_returns_no_rows(documents):
    assert drop_near_duplicates(documents()).count() == 0
