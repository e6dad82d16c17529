"""Test SimHash fingerprints and near-duplicate groups against a brute-force all-pairs reference."""

import random
from itertools import combinations

import pytest
import xxhash

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    reference_split_words,
)
from tracetide.llm import simhash
from tracetide.llm.queries import simhash_groups
from tracetide.llm.simhash import (
    drop_near_duplicates,
    group_linked_fingerprints,
    find_near_duplicate_groups,
)


def reference_fingerprint(text, shingle_size=3):
    words = reference_split_words(text)
    shingles = [
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def signed(value):
    return value - (value >> 63 << 64)


def reference_groups(fingerprints, max_distance=3):
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= max_distance and groups[left] is not groups[
            right
        ]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def reference_components(rows, shingle_size=3):
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text, shingle_size)) for doc_id, text in rows
    ]
    groups = reference_groups(fingerprint for _, fingerprint in doc_fingerprints)
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in groups[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


@pytest.mark.parametrize("size", [1, 3])
def test_edge_case_rows_match_reference(unmerged, size):
    actual_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(unmerged, EDGE_CASE_ROWS)), size
    )
    assert_rows_equal(
        actual_df,
        [
            (doc_id, signed(fingerprint), min_id)
            for doc_id, fingerprint, min_id in reference_components(
                EDGE_CASE_ROWS, size
            )
        ],
    )


@pytest.mark.parametrize("narrow", [False, True])
@pytest.mark.parametrize("max_distance", [1, 3, 6])
def test_links_only_within_max_hamming_distance_for_all_byte_combinations(
    unmerged, monkeypatch, max_distance, narrow
):
    if narrow:
        monkeypatch.setattr(simhash, "_MAX_SLICES", 0)
    rng = random.Random(max_distance)
    fingerprints = []
    for n_bits in (max_distance, max_distance + 1):
        flip_patterns = [
            [8 * byte + rng.randrange(8) for byte in byte_indices]
            for byte_indices in combinations(range(8), n_bits)
        ]
        for bits in [*flip_patterns, range(n_bits)]:
            fingerprints += [
                base := rng.getrandbits(64),
                base ^ sum(1 << bit for bit in bits),
            ]
    assert_links(unmerged, fingerprints, max_distance)


def test_dense_clusters_and_chains_stay_connected_across_tiles_and_tasks(unmerged):
    rng = random.Random(0)
    center = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    cluster = [center ^ rng.getrandbits(18) << 20 for _ in range(300)]
    for _ in range(60):
        chain.append(chain[-1] ^ sum(1 << bit for bit in rng.sample(range(64), 3)))
    assert_links(
        unmerged, cluster + chain + [center] * 200, 3, slice_rows=40, links_per_task=500
    )


def make_near_duplicates(n_copies, n_flips):
    rng = random.Random(1)
    center = rng.getrandbits(64)
    return [
        center ^ sum(1 << bit for bit in rng.sample(range(0, 64, 2), n_flips))
        for _ in range(n_copies)
    ]


def test_dense_cluster_stays_connected_when_only_some_shards_are_subdivided(unmerged):
    assert_links(
        unmerged,
        make_near_duplicates(700, 5) + make_near_duplicates(30, 4),
        3,
        slice_rows=3,
    )


def test_subdividing_shards_prunes_most_candidate_pairs_in_dense_cluster(
    spark, monkeypatch
):
    cluster_df = spark.createDataFrame(
        [
            (signed(fingerprint),)
            for fingerprint in set(make_near_duplicates(20_000, 5))
        ],
        "fingerprint long",
    )

    def count_candidate_pairs():
        tile_counts_df = (
            simhash._assign_tiles(cluster_df, 3, slice_rows=8)
            .groupBy("mask", "shared_bytes", "tile")
            .count()
        )
        return tile_counts_df.selectExpr("sum(count * (count - 1) / 2)").first()[0]

    n_pairs_after_pruning = count_candidate_pairs()
    monkeypatch.setattr(simhash, "_MAX_SLICES", 20_000)
    assert n_pairs_after_pruning < count_candidate_pairs() / 4


def assert_links(spark, fingerprints, max_distance, **limits):
    fingerprints_df = spark.createDataFrame(
        [(signed(fingerprint),) for fingerprint in fingerprints], "fingerprint long"
    )
    groups = reference_groups(fingerprints, max_distance)
    expected = [
        (signed(fingerprint), min(map(signed, group)))
        for fingerprint, group in groups.items()
        if len(group) > 1
    ]
    assert_rows_equal(
        group_linked_fingerprints(fingerprints_df, max_distance, **limits), expected
    )


def test_tile_size_is_bounded_under_skew(spark):
    tiled_df = simhash._assign_tiles(
        spark.range(3_000).toDF("fingerprint"), 3, slice_rows=100
    )
    assert (
        max(
            row["count"]
            for row in tiled_df.groupBy("mask", "shared_bytes", "tile")
            .count()
            .collect()
        )
        < 300
    )


def test_drop_near_duplicates_keeps_one_row_per_group(unmerged):
    long_text = generate_text(7, 3_000)
    rows = [
        (5, long_text),
        (4, long_text + " more"),
        (None, long_text),
        (8, "twice"),
        (8, "twice"),
        (5, "other"),
        (1, None),
        (2, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(unmerged, [*rows, (None, "no id")]))
    )
    assert deduplicated_df.columns[5:] == list(CONFLICTING_COLUMNS)
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [rows[1], rows[3], rows[5], rows[6], (None, "no id")],
    )


def test_simhash_groups_job_matches_brute_force(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in reference_components(rows)
    ]
    assert_rows_equal(simhash_groups(spark, small_dir), expected)
