from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadpulse.llm.components import connected_components
from roadpulse.llm.jaccard import find_jaccard_components, find_jaccard_edges
from roadpulse.llm.queries import similar_documents
from roadpulse.llm.shingles import (
    sorted_unique,
    bitmap_signature,
    intersection_size,
    intersection_upper_bounds,
)
from roadpulse.llm.texts import mix64
from tests.llm import plain
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_near_duplicate,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

COMPONENT_COLUMNS = ("doc_id", "n_shingles", "component_id")
NUMBER_SETS = st.sets(st.integers(0, 400), min_size=1, max_size=300)


def generate_overlapping_texts():
    """Generate near-duplicate clusters, a chain of edits, and texts with shared boilerplate.

    The clusters span both sides of the similarity threshold and of a band boundary.
    """
    random = Random(2)
    texts = list(EDGE_CASE_TEXTS)
    for n_words in (12, 66, 130):
        original = generate_text(random, n_words)
        texts += [
            make_near_duplicate(random, original, random.randint(0, 5))
            for _ in range(40)
        ]
    texts.append(generate_text(random, 100))
    for _ in range(30):
        texts.append(make_near_duplicate(random, texts[-1], 1))
    boilerplate = generate_text(random, 60)
    texts += [
        f"{boilerplate} {generate_text(random, random.randint(1, 15))}"
        for _ in range(40)
    ]
    random.shuffle(texts)
    return texts


def expected_rows(texts, width, threshold_percent):
    shingle_sets = [plain.shingle_set(text, width) for text in texts]
    components = plain.components(
        range(len(texts)), plain.find_jaccard_pairs(shingle_sets, threshold_percent)
    )
    return [
        (doc_id, len(shingles), components[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


@settings(max_examples=100)
@given(NUMBER_SETS, NUMBER_SETS)
def test_signatures_never_underestimate_intersection_size(left, right):
    shingle_sets = [
        sorted_unique(mix64(np.array(list(numbers), np.uint64)))
        for numbers in (left, right)
    ]
    sizes = np.array([len(left), len(right)])
    rows = np.arange(2)
    bounds = intersection_upper_bounds(
        [bitmap_signature(shingles) for shingles in shingle_sets], sizes, rows, rows
    )
    assert bounds[0, 1] >= intersection_size(*shingle_sets) == len(left & right)


def test_components_match_brute_force_when_groups_exceed_block_size(spark, as_if_huge):
    texts = generate_overlapping_texts()
    docs = with_conflicting_columns(
        create_documents_df(spark, texts), "size", "tile", "node", "component_id"
    )
    components = find_jaccard_components(docs, block_documents=3)
    assert collect_sorted_rows(components, *COMPONENT_COLUMNS) == expected_rows(
        texts, 5, 80
    )
    assert components.filter("kept != (doc_id = component_id)").isEmpty()


def test_edges_and_membership_cover_all_similar_pairs(spark):
    texts = generate_overlapping_texts()
    edges, membership = find_jaccard_edges(
        create_documents_df(spark, texts), 2, 0.45, block_documents=16
    )
    shingle_sets = [plain.shingle_set(text, 2) for text in texts]
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    assert collect_sorted_rows(membership) == list(enumerate(canonical_ids))
    expected = plain.find_jaccard_pairs(shingle_sets, 45).items()
    assert collect_sorted_rows(edges) == [
        (a, b, s)
        for (a, b), s in expected
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]


def test_threshold_is_inclusive_and_edge_case_rows_are_preserved(spark):
    words = [f"w{i}" for i in range(12)]
    shorter_text = " ".join(words[:11])
    longer_text = " ".join(words).upper()
    pairs = [
        (-5, shorter_text),
        (2**62, longer_text),
        (2**62, longer_text),
        (7, " ".join(words[:10])),
        (None, longer_text),
    ]
    docs = create_df(
        spark, [(*pair, None, None, None) for pair in pairs], DOCUMENTS_SCHEMA
    )
    assert collect_sorted_rows(
        find_jaccard_components(docs, 3, 0.9), *COMPONENT_COLUMNS
    ) == [
        (None, 10, None),
        (-5, 9, -5),
        (7, 8, 7),
        *[(2**62, 10, -5)] * 2,
    ]
    assert find_jaccard_components(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        find_jaccard_components(docs, threshold=0)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = expected_rows(load_sample_texts(sample_dir), 3, 90)
    assert collect_sorted_rows(similar_documents(spark, sample_dir)) == expected


def test_connected_components_handles_chain_and_star_across_tasks(spark):
    random = Random(3)
    nodes = random.sample(range(-300, 300), 400)
    edges = [
        *zip(nodes[:199], nodes[1:200], strict=True),
        *((nodes[200], n) for n in nodes[200:]),
    ]
    edges_df = create_df(spark, edges, "a BIGINT, b BIGINT").repartition(8)
    expected = sorted(
        pair for pair in plain.components(nodes, edges).items() if pair[0] != pair[1]
    )
    assert (
        collect_sorted_rows(connected_components(edges_df, links_per_task=20))
        == expected
    )


def test_heavily_duplicated_row_is_added_to_tile_once(spark):
    text = " ".join(f"word{i}" for i in range(30))
    docs = spark.range(100_001).selectExpr(
        "least(id, 1) AS doc_id", f"if(id = 0, '{text} more', '{text}') AS text"
    )
    counts = find_jaccard_components(docs).groupBy("doc_id", "component_id").count()
    assert sorted(counts.collect()) == [(0, 0, 1), (1, 0, 100_000)]


def test_many_texts_with_same_id_are_treated_as_distinct_documents(spark):
    text_expr = "array_join(transform(sequence(1, 20 + id % 2), n -> concat(id div 2, '-', n)), ' ')"
    docs = spark.range(30_000).selectExpr("7L AS doc_id", f"{text_expr} AS text")
    counts = find_jaccard_components(docs).groupBy("component_id", "kept").count()
    assert collect_sorted_rows(counts) == [(7, False, 15_000), (7, True, 15_000)]


def test_finds_edges_through_both_rare_and_frequent_shingles(spark):
    random = Random(5)
    original = generate_text(random, 70)
    texts = generate_overlapping_texts() + [
        make_near_duplicate(random, original, random.randint(1, 3)) for _ in range(600)
    ]
    components = find_jaccard_components(create_documents_df(spark, texts))
    assert collect_sorted_rows(components, *COMPONENT_COLUMNS) == expected_rows(
        texts, 5, 80
    )
