import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from roomreel.llm import jaccard_join, lsh_forest, queries
from roomreel.llm.jaccard_join import JaccardJoin
from roomreel.llm.shingles import ShingleSets
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    read_table_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import ordered, tuples


def find_similar_pairs_brute_force(texts, threshold=0.8):
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in map(words_of, texts)
    ]
    for left, right in combinations(range(len(shingle_sets)), 2):
        sizes = len(shingle_sets[left]), len(shingle_sets[right])
        if min(sizes) >= threshold * max(sizes) - 1:
            overlap = len(shingle_sets[left] & shingle_sets[right])
            if (similarity := overlap / (sum(sizes) - overlap)) >= threshold:
                yield left, right, similarity


def find_clusters_brute_force(rows):
    clusters = [{index} for index in range(len(rows))]
    degrees = [0] * len(rows)
    for left, right, _ in find_similar_pairs_brute_force([text for _, text in rows]):
        degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
        for member in (merged := clusters[left] | clusters[right]):
            clusters[member] = merged
    for (doc_id, _), members, degree in zip(rows, clusters, degrees):
        yield doc_id, ordered([rows[member][:1] for member in members])[0][0], degree


def generate_near_duplicates(num_clusters, cluster_size):
    """Yield clusters of synthetic texts, where each variant differs from an earlier one by at most one word."""
    rng = random.Random(num_clusters)
    for cluster in range(num_clusters):
        versions = [random_text(cluster + 1, 110).split()]
        for version in range(cluster_size - 1):
            versions.append(list(rng.choice(versions)))
            if version % 7:
                versions[-1][rng.randrange(110)] = f"edit{version}"
        yield from map(" ".join, versions)


def test_near_copy_classes_matches_brute_force(spark, supplied):
    expected = ordered(
        list(
            find_clusters_brute_force(
                read_table_rows(supplied, "documents", "doc_id", "text")
            )
        )
    )
    assert ordered(queries.near_copy_classes(spark, supplied)) == expected


@pytest.mark.parametrize(
    "block_shingles", [1 << 19, 1 << 15], ids=["one block a family", "many blocks"]
)
def test_finds_each_similar_pair_exactly_once_in_large_clusters(spark, block_shingles):
    rows = list(enumerate(generate_near_duplicates(3, 90)))
    join = JaccardJoin(block_shingles=block_shingles)
    docs = create_documents_df(spark, rows)
    assert ordered(join.classes(docs)) == list(find_clusters_brute_force(rows))

    pairs, members = join.pairs(docs)
    texts = [text for _, text in rows]
    assert ordered(members) == [(doc_id, texts.index(text)) for doc_id, text in rows]
    canonical_pairs = [
        pair
        for pair in find_similar_pairs_brute_force(texts)
        if all(texts.index(texts[i]) == i for i in pair[:2])
    ]
    assert (
        sorted((*sorted(doc_ids), similarity) for *doc_ids, similarity in tuples(pairs))
        == canonical_pairs
    )


def test_clusters_skewed_near_duplicates_without_pairwise_comparison(
    spark, monkeypatch
):
    template = random_text(1, 80)
    captured = []
    original_seats = jaccard_join._seats
    monkeypatch.setattr(
        jaccard_join,
        "_seats",
        lambda *tables: captured.append(original_seats(*tables)) or captured[0],
    )
    rows = [
        (doc_id, random_text(doc_id + 2, 8) if doc_id % 3 else f"{template} {doc_id}")
        for doc_id in range(15_000)
    ]
    # This document is too dissimilar to join the clique, but still meets the similarity threshold with every member.
    rows.append((15_000, f"{template} {random_text(2, 15)}"))
    expected = [
        (doc_id, doc_id, 0) if doc_id % 3 else (doc_id, 0, 5000) for doc_id, _ in rows
    ]
    assert ordered(JaccardJoin().classes(create_documents_df(spark, rows))) == expected
    assert captured[0].count() < 5100


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h"),
        (2, "A b c d e f g h i"),
        (3, "q r s t u v w"),
        (4, "q r s t u v w x"),
    ]
    assert ordered(JaccardJoin().classes(create_documents_df(spark, rows))) == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 0),
        (4, 4, 0),
    ]


def test_handles_edge_cases_and_keeps_one_row_per_cluster(spark):
    midpoint = len(LONG_TEXT) // 2
    rows = [
        *EDGE_CASE_ROWS,
        (8, LONG_TEXT + " and more"),
        (9, LONG_TEXT[:midpoint] + random_text(1, 60_000)),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    assert ordered(JaccardJoin().classes(docs)) == ordered(
        list(find_clusters_brute_force(rows))
    )
    deduplicated = JaccardJoin().deduplicate(docs)
    assert deduplicated.columns == docs.columns
    assert ordered(deduplicated.select("doc_id", "text")) == ordered(
        [row for row in set(rows) if row[0] not in (1, 2, 3, 8)]
    )


def test_matches_documents_larger_than_block_size(spark):
    rows = [
        (10 * cluster + copy, f"{random_text(cluster, 9000)} {copy}")
        for cluster in range(6)
        for copy in range(3)
    ]
    result = JaccardJoin(block_shingles=3000).classes(create_documents_df(spark, rows))
    assert ordered(result) == [(doc_id, doc_id - doc_id % 10, 2) for doc_id, _ in rows]


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin()
    docs = create_documents_df(spark, [])
    assert [
        result.count()
        for result in (join.classes(docs), join.deduplicate(docs), *join.pairs(docs))
    ] == [0] * 4


def test_candidate_pairs_are_yielded_at_longest_common_prefix():
    labels = lsh_forest.compute_labels(
        ShingleSets.of(pa.array(list(generate_near_duplicates(2, 12))), 5), 4
    )
    depths = {
        (left, right): depth
        for depth, *indices in lsh_forest.iter_candidate_pairs(labels, labels)
        for left, right in zip(*indices)
    }
    differing_bytes = -(-np.frexp((labels[:, None] ^ labels).min(axis=2))[1] // 8)
    assert depths == {
        pair: lsh_forest.DEPTH - size
        for pair, size in np.ndenumerate(differing_bytes)
        if size < 7
    }


def test_prefix_collision_rate_matches_recall_formula():
    pairs = [
        (random_text(seed, 45), " ".join(random_text(seed, 50).split()[5:]))
        for seed in range(400)
    ]
    left, right = (
        lsh_forest.compute_labels(ShingleSets.of(pa.array(texts), 1), 32)
        for texts in zip(*pairs)
    )
    for depth in (1, 5, 7):
        assert (
            (left ^ right) >> lsh_forest.suffix_bits(depth) == 0
        ).mean() == pytest.approx(0.8**depth, abs=0.02)


def test_rejects_unreachable_recall_target():
    with pytest.raises(ValueError, match="cannot reach"):
        JaccardJoin(threshold=0.1, trees=4)
