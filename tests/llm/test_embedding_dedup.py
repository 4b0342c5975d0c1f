import numpy as np
import pyarrow as pa
import pytest

from roadpulse.llm.embedding_dedup import find_embedding_components
from roadpulse.llm.projection_forest import ProjectionForest
from roadpulse.llm.queries import read_table, similar_embeddings
from tests.llm import plain
from tests.llm.corpus import collect_sorted_by_id, with_conflicting_columns
from tests.support import collect_sorted_rows


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def generate_vectors_at_cosine(random, vectors, cosine):
    noise = random.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


def generate_anisotropic_pairs(random, count, mean_cosine, topics=1):
    """Generate vector pairs with a cosine similarity of 0.9001.

    Unrelated vectors in the same topic have an average similarity of `mean_cosine`.
    """
    originals = normalize_rows(random.normal(size=(count, 128)))
    neighbors = generate_vectors_at_cosine(
        random, originals, (0.9001 - mean_cosine) / (1 - mean_cosine)
    )
    topic_vectors = (
        mean_cosine**0.5 * np.eye(topics)[random.integers(topics, size=count)]
    )
    return [
        np.hstack([topic_vectors, (1 - mean_cosine) ** 0.5 * vectors])
        for vectors in (originals, neighbors)
    ]


def table(spark, vectors, ids=None):
    columns = {
        "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def expected_rows(matrix):
    adjacency = normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.9
    components = plain.components(
        range(len(matrix)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (i, row.sum() - 1, components[i], components[i] == i)
        for i, row in enumerate(adjacency)
    ]


@pytest.mark.parametrize("lean", [0, 0.7], ids=["evenly spread", "all leaning one way"])
def test_recall_for_pairs_near_threshold(spark, lean):
    random = np.random.default_rng(1)
    originals = normalize_rows(random.normal(lean, 1, (1500, 64)))
    matrix = np.vstack(
        [
            originals,
            *(
                generate_vectors_at_cosine(random, originals, c)
                for c in (0.9001, 0.8999)
            ),
        ]
    )
    actual = np.array(
        collect_sorted_rows(
            find_embedding_components(table(spark, matrix), leaf_size=32)
        )
    )[:, 1]
    expected = np.array(expected_rows(matrix))[:, 1]
    assert (actual <= expected).all()
    assert actual.sum() >= 0.95 * expected.sum()


def test_recall_for_anisotropic_embeddings(spark):
    matrix = np.vstack(generate_anisotropic_pairs(np.random.default_rng(5), 1500, 0.7))
    actual = np.array(
        collect_sorted_rows(
            find_embedding_components(table(spark, matrix), leaf_size=32)
        )
    )[:, 1]
    expected = np.array(expected_rows(matrix))[:, 1]
    assert (actual <= expected).all()
    assert actual.sum() >= 0.99 * expected.sum()


@pytest.mark.parametrize(
    ("mean_cosine", "topics"), [(0, 1), (0.5, 1), (0.7, 1), (0.7, 3)]
)
def test_deep_forest_reaches_high_recall_on_held_out_pairs(mean_cosine, topics):
    left, right = generate_anisotropic_pairs(
        np.random.default_rng(6), 4000, mean_cosine, topics
    )
    forest = ProjectionForest.sized_for(1_000_000, 256, 0.9, 0.995)
    assert forest.depth == 14
    forest.grow(left[:2000], 0.9, 0.995)
    (left_rows, left_leaves), (right_rows, right_leaves) = map(
        forest.leaves, (left[2000:], right[2000:])
    )
    matched_rows = np.unique(
        left_rows[np.isin(left_leaves ^ left_rows, right_leaves ^ right_rows)]
    )
    assert len(matched_rows) >= 0.99 * 2000


def test_prefilter_keeps_all_pairs_just_above_threshold(spark):
    random = np.random.default_rng(4)
    # Heavy tails produce vectors with one dominant component, so the rest are coarsely quantized.
    originals = normalize_rows(random.standard_cauchy((300, 96)))
    neighbors = (
        generate_vectors_at_cosine(random, originals, 0.9 + margin)
        for margin in (1e-9, -1e-9)
    )
    matrix = np.vstack([originals, *neighbors])
    result = find_embedding_components(
        table(spark, matrix), leaf_size=len(matrix), block_size=40
    )
    assert collect_sorted_rows(result) == expected_rows(matrix)


def test_skewed_clusters_match_brute_force(spark, as_if_huge):
    random = np.random.default_rng(2)
    background = normalize_rows(random.normal(size=(500, 32)))
    cluster = generate_vectors_at_cosine(
        random, np.tile(background[0], (300, 1)), 0.999
    )
    chain = [background[1:2]]
    for _ in range(20):
        chain.append(generate_vectors_at_cosine(random, chain[-1], 0.94))
    matrix = random.permutation(
        np.vstack([background, cluster, cluster[:40], 3 * background[:40], *chain])
    )
    result = find_embedding_components(
        table(spark, matrix), recall=0.9999, leaf_size=64, block_size=70
    )
    assert collect_sorted_rows(result) == expected_rows(matrix)


def test_large_cluster_is_not_replicated_at_every_tree_level():
    random = np.random.default_rng(3)
    background = normalize_rows(random.normal(size=(1200, 64)))
    cluster = generate_vectors_at_cosine(
        random, np.tile(background[0], (800, 1)), 0.999
    )
    forest = ProjectionForest(trees=10, depth=8)
    forest.fit(np.vstack([background, cluster]), 0.9)
    assert len(forest.leaves(cluster)[0]) < 4 * 10 * len(cluster)
    assert np.unique(forest.leaves(background)[1], return_counts=True)[1].max() < 60


def test_handles_edge_case_vectors(spark):
    singletons = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, np.nan],
        [1, np.nan],
        [np.inf, 1],
        [3, 1],
    ]
    exactly_at_threshold = [[3, 1, 0], [3, 0, 1]]
    vectors = [*singletons, *exactly_at_threshold, [-1e300], [-1e-300], [-1e-300], [-1]]
    embeddings_df = with_conflicting_columns(
        table(spark, vectors, [*range(13), 12, None]), "node", "kept", "leaves"
    )
    assert collect_sorted_rows(find_embedding_components(embeddings_df)) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(9)),
        (9, 1, 9, True),
        (10, 1, 9, False),
        (11, 2, 11, True),
        *[(12, 2, 11, False)] * 2,
    ]
    assert find_embedding_components(embeddings_df.limit(0)).count() == 0


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    rows = collect_sorted_by_id(read_table(spark, sample_dir, "embeddings"), "vec_id")
    expected = expected_rows(np.array([row["embedding"] for row in rows]))
    assert collect_sorted_rows(similar_embeddings(spark, sample_dir)) == expected


def test_distinct_vectors_with_same_id_are_clustered_independently(spark):
    embeddings = [[1.0, 0.0], [1.0, 0.1], [0.0, 1.0], [1.0, 0.0, 0.0], [0.1, 1.0]]
    embeddings_df = table(spark, embeddings, ids=[1, 5, 5, 5, 9])
    assert collect_sorted_rows(find_embedding_components(embeddings_df)) == [
        (1, 1, 1, True),
        (5, 0, 5, True),
        (5, 1, 1, False),
        (5, 1, 5, True),
        (9, 1, 5, False),
    ]
