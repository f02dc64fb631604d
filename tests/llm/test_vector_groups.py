"""Links within large groups and among vectors that all point a similar way, against all pairs."""

import numpy as np
import pytest

from fieldscope.llm.embedding_duplicates import near_duplicate_vectors

ROWS = "vec_id bigint, embedding array<double>, label int"


def all_links(vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    return (unit @ unit.T >= 0.98).sum(axis=1) - 1


@pytest.mark.parametrize("batch", [50, 10_000])
def test_links_in_a_group_of_many_blocks(spark, batch):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal(16) + rng.standard_normal((1500, 16)) * 0.14
    links = all_links(vectors)
    assert 300 < links.mean() < 1400
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    found = near_duplicate_vectors(spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], ROWS), block=100).collect()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    wrong = [r for r in found if r.n_links != links[r.vec_id]]
    assert len(found) == 1500 and wrong == []


def test_pairs_among_vectors_of_one_direction(spark):
    rng = np.random.default_rng(8)
    # Any two vectors have a cosine near 0.8, but each has a partner with which it has 0.982.
    pairs = rng.standard_normal((10_000, 32)) + 2 * np.sqrt(32) * np.eye(32)[0]
    vectors = np.repeat(pairs, 2, axis=0) + rng.standard_normal((20_000, 32)) * 0.285
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = np.einsum("ij,ij->i", unit[::2], unit[1::2]) >= 0.98
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], ROWS)).collect()}
    together = np.array([found[2 * i].component_id == found[2 * i + 1].component_id for i in range(10_000)])
    assert linked.sum() > 3000 and together[linked].mean() > 0.999


def test_huge_and_tiny_numbers(spark):
    rows = [(1, [1e200, 1e200], 1), (2, [1e-200, 1e-200], 1), (3, [1.0, -1.0], 1), (4, [1.0, 1.0], 2)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, ROWS)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 0, 4)]
    assert near_duplicate_vectors(spark.createDataFrame([], ROWS)).count() == 0
