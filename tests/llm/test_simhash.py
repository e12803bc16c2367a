"""Tests for SimHash near-duplicate grouping, using an all-pairs comparison as the reference."""

import random

import pytest
import xxhash

from tests.llm.corpora import (
    create_documents_df,
    lowercase_ascii,
    sort_rows,
    generate_text,
    table,
    with_edge_case_rows,
    split_words,
)
from tillcast.llm.components import connected_components
from tillcast.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)


def reference_simhash(text):
    words = split_words(lowercase_ascii(text))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join("01"[2 * votes.count("1") > len(hashes)] for votes in zip(*hashes)),
        2,
    )


def signed(bits):
    return bits - (bits >> 63 << 64)


def brute_force_groups(fingerprints, max_distance):
    groups = []
    for bits in set(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any((bits ^ member).bit_count() <= max_distance for member in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {bits}.union(*matching_groups)
        ]
    return groups


@pytest.mark.parametrize(
    ("max_distance", "reach", "tile_size"),
    [(4, 1, 2048), (4, 2, 8), (3, 0, 4), (1, 1, 2048)],
)
def test_fingerprint_components_match_brute_force(
    spark, configure, max_distance, reach, tile_size
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    rng = random.Random(max_distance)

    def flip_bits(bits, count):
        return bits ^ sum(1 << position for position in rng.sample(range(64), count))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    fingerprints = {
        *centres,
        *(flip_bits(centre, max_distance + rng.randrange(2)) for centre in centres),
    }
    fingerprints |= {flip_bits(centres[2], rng.randrange(7)) for _ in range(60)}
    links_df = link_fingerprints(
        table(spark, [(signed(bits),) for bits in fingerprints], "fingerprint bigint"),
        max_distance,
        reach,
        tile_size,
    )
    groups = [
        sorted(map(signed, group))
        for group in brute_force_groups(fingerprints, max_distance)
    ]
    assert dict(connected_components(links_df).collect()) == {
        node: root for root, *others in groups for node in others
    }


def test_groups_and_drops_near_duplicates_with_edge_case_rows(spark, configure):
    configure("spark.tillcast.rowsPerTask", 5)
    rng = random.Random(1)
    base_text = generate_text(rng, 600)
    texts = [
        base_text.upper(),
        *(f"{base_text} {generate_text(rng, size)}" for size in range(0, 60, 3)),
        *[base_text] * 20,
    ]
    rows = with_edge_case_rows([*texts, generate_text(rng, 60_000)])
    fingerprints = [reference_simhash(text) for _, text in rows]
    canonical_ids = {}
    for group in brute_force_groups(fingerprints, 4):
        doc_ids = [
            doc_id
            for (doc_id, _), bits in zip(rows, fingerprints)
            if bits in group and doc_id is not None
        ]
        canonical_ids |= dict.fromkeys(group, min(doc_ids))
    docs = create_documents_df(spark, rows)
    expected = [
        (doc_id, signed(bits), canonical_ids[bits])
        for (doc_id, _), bits in zip(rows, fingerprints)
    ]
    assert sort_rows(find_near_duplicate_groups(docs).collect()) == sort_rows(expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        set(canonical_ids.values())
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
