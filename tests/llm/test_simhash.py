import random
import re
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from lendwatch.llm.components import connected_components
from lendwatch.llm.queries import near_duplicate_groups
from lendwatch.llm.simhash import (
    select_anchors,
    link_similar_fingerprints,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicates,
)
from lendwatch.sources.scratch import create_local_dataframe
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    sorted_rows,
    read_rows,
)

MASK_64_BITS = (1 << 64) - 1


def plain_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def reference_connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) & MASK_64_BITS).bit_count()


@given(st.text("aAbÉé \n\t\x1c\xa0😀", max_size=40))
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint(text.encode(), 3) & MASK_64_BITS == plain_fingerprint(text)


@pytest.mark.parametrize("minimum_shared", [5, 6, 7, 8])
def test_every_near_duplicate_pair_shares_an_anchor(minimum_shared):
    anchors = select_anchors(minimum_shared)
    for shared in combinations(range(8), minimum_shared):
        assert any(set(anchor) <= set(shared) for anchor in anchors)


def test_job_matches_brute_force_pairwise_comparison(
    spark, sample_dir, tmp_path, no_broadcasts
):
    texts = [doc["text"] for doc in read_rows(sample_dir, "documents")]
    texts += [
        f"{text} {suffix}" for text in texts[:100] for suffix in ("one", "one two")
    ]
    make_documents(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    )
    component_ids = reference_connected_components(fingerprints, edges)
    groups = near_duplicate_groups(spark, str(tmp_path)).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert sorted(groups.collect()) == sorted(
        (doc_id, f"{bits:016x}", component_ids[doc_id])
        for doc_id, bits in fingerprints.items()
    )
    assert any(
        fingerprints[doc_id] != fingerprints[component_ids[doc_id]]
        for doc_id in fingerprints
    )


@pytest.mark.parametrize(
    ("max_distance", "longest_list"), [(1, 4), (2, 1), (2, 4), (2, 1000), (3, 12)]
)
def test_short_and_oversized_posting_lists_preserve_connectivity(
    spark, max_distance, longest_list
):
    rng, fingerprints = random.Random(max_distance), set()
    for cluster_size in (120, *[5] * 40):
        base_fingerprint, variable_bits = rng.getrandbits(64), rng.sample(range(64), 14)
        for _ in range(cluster_size):
            fingerprints.add(
                base_fingerprint
                ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 4)))
            )
    fingerprints = [bits - (bits >> 63 << 64) for bits in fingerprints]
    fingerprints_df = create_local_dataframe(
        spark, zip(fingerprints), "fingerprint bigint"
    )
    edges = link_similar_fingerprints(
        fingerprints_df, max_distance, longest_list
    ).collect()
    assert all(hamming_distance(*edge) <= max_distance for edge in edges)
    expected_edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected_edges)


def test_connected_components_of_long_chain_and_star_graphs(spark, no_broadcasts):
    edges = [
        *((n, n + 1) for n in range(200)),
        *((1000, n) for n in range(1001, 1400)),
        (7, 7),
        (5000, 5000),
    ]
    component_ids = dict(
        connected_components(
            create_local_dataframe(spark, edges, "left bigint, right bigint")
        ).collect()
    )
    assert component_ids.keys() == {*range(201), *range(1000, 1400)}
    assert len(set(component_ids.values())) == 2 and all(
        (node < 1000) == (component_id < 1000)
        for node, component_id in component_ids.items()
    )


def test_handles_edge_case_rows_and_keeps_one_per_group(spark):
    docs = make_documents(spark, [*EDGE_CASE_ROWS, (9, LONG_TEXT + " more")])
    report = find_near_duplicates(docs).drop("fingerprint").collect()
    blank_text_rows = [(doc_id, 1, 4) for doc_id in (1, 2, 3, None)]
    other_rows = [
        (4, 4, 2),
        (9, 4, 2),
        (6, 6, 2),
        (6, 6, 2),
        (None, None, 1),
        (7, 7, 1),
        (7, 7, 1),
    ]
    assert sorted_rows(report) == sorted_rows(blank_text_rows + other_rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted_rows(deduplicated_df.select("doc_id").collect()) == sorted_rows(
        zip([1, 4, 6, 7, 7, None])
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents(spark, [])).count() == 0
