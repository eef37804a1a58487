import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from appgauge.llm import queries
from appgauge.llm.angle_index import IndexBlock, build_index
from appgauge.llm.hard_negatives import mine_hard_negatives

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "label": pa.string(), "embedding": pa.list_(pa.float64())}
)


def vectors(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(3)


def brute_force(rows, is_anchor, band=(50, 95)):
    quantized = {}
    for vec_id, label, embedding in sorted(
        row
        for row in rows
        if None not in row and all(x is not None and math.isfinite(x) for x in row[2])
    ):
        quantized.setdefault(vec_id, (label, [math.floor(256 * x) for x in embedding]))
    triplets = []
    for anchor in filter(is_anchor, quantized):
        label, query = quantized[anchor]
        scores = {
            other: min(
                max(math.sumprod(query[: len(v)], v[: len(query)]), -(2**63)), 2**63 - 1
            )
            for other, (_, v) in quantized.items()
        }
        ranked = sorted(
            scores.keys() - {anchor}, key=lambda other: (-scores[other], other)
        )
        for positive in [other for other in ranked if quantized[other][0] == label][:5]:
            low, high = (percent * scores[positive] for percent in band)
            in_band = [
                n
                for n in ranked
                if quantized[n][0] != label and low <= 100 * scores[n] <= high
            ]
            for rank, negative in enumerate(in_band[:3], 1):
                pair_scores = scores[positive], scores[negative]
                triplets.append((anchor, positive, rank, negative, *pair_scores))
    return sorted(triplets)


def clustered(count, dim=24):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, dim))
    points = centroids[rng.integers(12, size=count)] + 0.3 * rng.normal(
        size=(count, dim)
    )
    points *= rng.uniform(0.02, 0.2, (count, 1))
    return [
        (n, f"label {rng.integers(4)}", point)
        for n, point in enumerate(points.tolist())
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    embeddings = queries.read_table(spark, sample_dir, "embeddings")
    expected = brute_force(
        embeddings.select(*SCHEMA.names).collect(), lambda vec_id: vec_id % 50 == 0
    )
    assert sorted(queries.hard_negatives(embeddings).collect()) == expected != []


@pytest.mark.parametrize(
    ("directions", "block_bytes", "most_scored"), [(1, 2_000, 1), (12, 1 << 20, 0.4)]
)
def test_pruning_is_lossless_across_block_sizes(
    spark, directions, block_bytes, most_scored
):
    rows = clustered(600 if directions == 1 else 4000)
    scored = spark.sparkContext.accumulator(0)
    index = build_index(vectors(spark, rows), directions=directions)
    stride = len(rows) // 150
    result = mine_hard_negatives(
        index, col("vec_id") % stride == 0, block_bytes=block_bytes, scored=scored
    )
    assert sorted(result.collect()) == brute_force(
        rows, lambda vec_id: vec_id % stride == 0
    )
    assert 0 < scored.value < most_scored * len(rows) ** 2 / stride


def test_handles_ties_duplicates_and_edge_case_rows(spark):
    rng = np.random.default_rng(1)
    rows = [
        (n, "ab"[n % 2], (rng.integers(-3, 4, 3) / 256).tolist())
        for n in range(-20, 100)
    ]
    rows += [(n, "abc"[n % 3], [2 / 256, 1 / 256, 0.0]) for n in range(100, 300)]
    rows += [
        (300, "b", [0.01, 0.0, 0.0]),
        (300, "b", [0.01, 0.0, 0.0]),
        (300, "a", [0.0, 0.01]),
    ]
    invalid = (None, [None, 1.0], [math.nan, 1.0], [math.inf], [1.0, -math.inf])
    edge_cases = (
        [],
        [0.0] * 3,
        [0.01] * 9,
        [1e15, -1e15, 0.0],
        [1e15, 0.0, 0.0],
        [2e4, 0.0, 1e3],
    )
    rows += [
        (n, "a", embedding) for n, embedding in enumerate([*invalid, *edge_cases], 400)
    ]
    rows += [(500, None, [1.0]), (None, "a", [1.0]), (501, "alone", [1.0])]
    conflicting_columns = dict.fromkeys(
        ("row", "norm", "vector", "tile", "windows", "score"), lit("mine")
    )
    index = build_index(
        vectors(spark, rows).withColumns(conflicting_columns), directions=2
    )
    result = mine_hard_negatives(index, lit(True))
    assert sorted(result.collect()) == brute_force(rows, lambda vec_id: True)


@pytest.mark.parametrize("directions", [1, 5, 24])
def test_score_bounds_hold_despite_angle_quantization(spark, directions):
    rows = clustered(150) + [(-n, "axis", np.eye(24)[n].tolist()) for n in range(1, 24)]
    block = IndexBlock.of(
        build_index(vectors(spark, rows), 2**20, directions).toArrow()
    )
    lower, upper = block.score_bounds(block)
    scores = block.vectors.astype(np.int64) @ block.vectors.T
    assert ((lower <= scores) & (scores <= upper)).all()
    if directions == 24:
        assert (upper - lower < 0.003 * np.outer(block.norms, block.norms)).all()


def test_handles_empty_input(spark):
    result = queries.hard_negatives(vectors(spark, []))
    assert (result.collect(), len(result.columns)) == ([], 6)
