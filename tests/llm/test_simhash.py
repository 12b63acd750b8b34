import random
import tracemalloc
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cohortkit.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_edge_stream,
)
from cohortkit.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
    iter_near_duplicate_pairs,
)
from tests.llm.corpus import (
    ascii_lower,
    documents,
    edge_case_rows,
    random_text,
    collect_row_counts,
    spaced_words,
)
from tests.support import collect_by_key, make_df, override_group_row_limit


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = spaced_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    majority = [
        2 * np.count_nonzero(hashes & np.uint64(1 << b)) > len(hashes)
        for b in range(64)
    ]
    return signed(sum(1 << bit for bit, is_set in enumerate(majority) if is_set))


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_near_pairs(fingerprints, distance=4):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def reference_groups(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = {fingerprint for _, fingerprint in doc_fingerprints}
    roots = reference_connected_components(distinct, brute_force_near_pairs(distinct))
    min_id_by_root = {}
    for doc_id, fingerprint in sorted(
        row for row in doc_fingerprints if row[0] is not None
    ):
        min_id_by_root.setdefault(roots[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, min_id_by_root.get(roots[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


def make_near_duplicate_rows():
    rng = random.Random(9)
    words, rows = random_text(rng, 500).split(), []
    for doc_id in rng.sample(range(100), 60):
        words[rng.randrange(500)] = random_text(rng, 1)
        rows.append((doc_id, " ".join(words)))
    rows += [
        (doc_id, random_text(rng, doc_id % 7 * 9 + 2)) for doc_id in range(100, 130)
    ]
    rows += [(doc_id, "The SAME old\ttext again") for doc_id in range(200, 260)]
    return [
        *rows,
        (199, "the same old text\nagain"),
        (None, "without a number"),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize("distance", [1, 4])
def test_edges_produce_same_components_as_brute_force(spark, distance):
    rng = random.Random(10)

    def flip_bits(bits, count, positions=range(64)):
        return bits ^ sum(1 << bit for bit in rng.sample(positions, count))

    centres = [rng.getrandbits(64) for _ in range(200)]
    neighbours = [
        flip_bits(centre, distance + i % 2) for i, centre in enumerate(centres)
    ]
    dense_cluster = [
        flip_bits(centres[0], rng.randint(1, 6), range(21, 64)) for _ in range(150)
    ]
    fingerprints = set(map(signed, [*centres, *neighbours, *dense_cluster]))
    with override_group_row_limit(spark, 60):
        edges = find_near_duplicate_edges(
            make_df(spark, zip(fingerprints), "fingerprint bigint"), distance
        ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize("distance", [0, 1, 4])
@pytest.mark.parametrize("varying_bits", [11, 43, 64])
@pytest.mark.parametrize("size", [1, 2, 7, 900])
def test_near_duplicate_pairs_in_tile_match_brute_force(size, varying_bits, distance):
    rng = random.Random(size)
    lowest_bit = 64 - varying_bits
    fingerprints = set()
    while len(fingerprints) < size:
        centre = rng.getrandbits(varying_bits) << lowest_bit
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(lowest_bit, 64), rng.randint(1, 5))
        )
        fingerprints |= {signed(centre), signed(centre ^ flip_mask)}
    tile = rng.sample(sorted(fingerprints), size)
    actual = [
        pair
        for batch in iter_near_duplicate_pairs(np.array(tile), distance)
        for pair in batch.T.tolist()
    ]
    assert set(map(frozenset, actual)) == set(
        map(frozenset, brute_force_near_pairs(tile, distance))
    )


def test_empty_edge_batches_do_not_accumulate_memory():
    tracemalloc.start()
    try:
        list(
            contract_edge_stream(
                (np.empty((2, 0), np.int64) for _ in range(100_000)), 1_000
            )
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 4 << 20


def test_connected_components_of_chain_and_star_split_across_tasks(spark):
    rng = random.Random(11)
    edges = [
        *pairwise(rng.sample(range(150), 150)),
        *((300, leaf) for leaf in range(200, 290)),
    ]
    rng.shuffle(edges)
    with override_group_row_limit(spark, 2):
        components_df = connected_components(
            make_df(spark, [*edges, (7, 7), (400, 400)], EDGE_SCHEMA)
        )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_by_key(components_df, "node", "parent") == {
        n: r for n, r in expected.items() if n != r
    }


def test_groups_match_brute_force(spark):
    groups_df = find_near_duplicate_groups(
        documents(spark, make_near_duplicate_rows(), clashing=True)
    )
    expected = reference_groups(make_near_duplicate_rows())
    assert collect_row_counts(groups_df, *groups_df.columns) == Counter(expected)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 10


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    docs = documents(spark, make_near_duplicate_rows(), clashing=True)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    rows = collect_row_counts(deduplicated_df, "doc_id", "text")
    assert rows <= Counter(make_near_duplicate_rows())
    expected = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, group_id in reference_groups(
            make_near_duplicate_rows()
        )
        if doc_id == group_id
    }
    actual = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows.elements()]
    assert Counter(actual) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
