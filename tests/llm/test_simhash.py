import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    TextGenerator,
    assert_extra_columns_kept,
    create_docs_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import session_settings
from veiljoin.llm.components import connected_components
from veiljoin.llm.golay import fuzzy_keys, nearby_codewords
from veiljoin.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from veiljoin.storage.tables import create_literal_df


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_component_roots(fingerprints, max_distance=4):
    pairs = combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return reference_components(fingerprints, edges)


def brute_force(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    roots = get_component_roots([value for _, value in fingerprints])
    min_doc_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        min_doc_ids.setdefault(roots[value], doc_id)
    return [
        (doc_id, f"{value:016x}", min_doc_ids.get(roots[value]))
        for doc_id, value in fingerprints
    ]


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def test_every_word_has_one_or_six_nearby_codewords():
    counts = Counter((nearby_codewords(np.arange(2048)) >= 0).sum(axis=1).tolist())
    assert counts == {1: 1 + 23 + 253, 6: 1771}


def test_fingerprints_within_hamming_distance_four_share_a_key():
    rng = random.Random(1)
    segments = [range(22), range(22, 43), range(43, 64)]
    for error_counts in [e for e in product(range(5), repeat=3) if sum(e) <= 4] * 100:
        original = rng.getrandbits(64)
        flipped_bits = [
            bit
            for n, bits in zip(error_counts, segments)
            for bit in rng.sample(bits, n)
        ]
        perturbed = original ^ sum(1 << bit for bit in flipped_bits)
        keys, rows = fuzzy_keys(
            np.array([to_signed_int64(original), to_signed_int64(perturbed)])
        )
        assert set(keys[rows == 0]) & set(keys[rows == 1])


@pytest.mark.parametrize(("distance", "bucket_rows"), [(4, 64), (2, 20_000)])
def test_links_match_brute_force_on_dense_clusters_and_chains(
    spark, distance, bucket_rows
):
    rng = random.Random(2)
    fingerprints = [rng.getrandbits(64) for _ in range(30)]
    for n in range(600):
        base = fingerprints[0] if n % 2 else rng.choice(fingerprints)
        flipped_bits = rng.sample(range(64), rng.randint(1, 5))
        fingerprints.append(base ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = [to_signed_int64(value) for value in fingerprints]
    fingerprints_df = create_literal_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
    ):
        actual = dict(
            link_fingerprints(fingerprints_df, distance, bucket_rows).collect()
        )
    assert actual == {
        v: root
        for v, root in get_component_roots(fingerprints, distance).items()
        if v != root
    }


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(300, 500)),
        (7, 7),
        (2000, 2000),
    ]
    edges += [(rng.randrange(500, 900), rng.randrange(500, 900)) for _ in range(250)]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        create_literal_df(spark, edges, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (n, root) for n, root in expected.items() if n != root
    )


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark):
    generator = TextGenerator(4)
    originals = [generator.text(n) for n in (2, 3, 4, 5, 300, 900)]
    texts = [
        *originals,
        *map(generator.edited, originals * 8),
        "KA\x0bLo",
        "ka  lo",
        "É",
        "é",
    ]
    rows = [*enumerate(texts), (None, originals[5]), *edge_case_rows()]
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    expected = brute_force(rows)
    assert Counter(map(tuple, near_duplicate_groups(docs).collect())) == Counter(
        expected
    )
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 4

    deduped = drop_near_duplicates(docs).collect()
    assert_extra_columns_kept(deduped)
    roots = get_component_roots([int(value, 16) for _, value, _ in expected])
    groups = {(min_doc_id, roots[int(value, 16)]) for _, value, min_doc_id in expected}
    assert Counter(
        (r.doc_id, roots[reference_fingerprint(r.text)]) for r in deduped
    ) == Counter(groups)


def test_empty_input(spark):
    assert near_duplicate_groups(create_docs_df(spark, [])).collect() == []
