import struct
import zlib
from collections import Counter
from math import ceil, isqrt

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from appgauge.llm import queries
from appgauge.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpus import (
    row_multiset,
    make_documents_df,
    final_plan,
    edge_case_rows,
    with_conflicting_columns,
)


@pytest.mark.parametrize("size", [1, 2, 3, 5, 64, 65, 1001, 4161])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=size)
    permuted = (
        spark.range(size).withColumn("to", permutation.forward(col("id"))).toArrow()
    )
    assert sorted(permuted["to"].to_pylist()) == list(range(size))
    mismatched_df = spark.createDataFrame(permuted).filter(
        permutation.backward(col("to")) != col("id")
    )
    assert mismatched_df.isEmpty()


def reference_position(index, size, seed):
    def round_function(round_index, value):
        state = 42
        for field in (
            struct.pack("<i", seed),
            struct.pack("<i", round_index),
            struct.pack("<q", value),
        ):
            state = xxh64_intdigest(field, state)
        return state - (state >> 63 << 64)

    n_columns = isqrt(size - 1) + 1
    while True:
        row, column = divmod(index, n_columns)
        for round_index in range(0, 8, 2):
            row = (row + round_function(round_index, column)) % ceil(size / n_columns)
            column = (column + round_function(round_index + 1, row)) % n_columns
        if (index := row * n_columns + column) < size:
            return index


def test_manifest_matches_reference_feistel_permutation(spark, sample_dir):
    docs = sorted(queries.read_table(spark, sample_dir, "documents").collect())
    expected = []
    for index, doc in enumerate(docs):
        (slot, shard), data = (
            divmod(reference_position(index, len(docs), 0), 40),
            doc.text.encode(),
        )
        expected.append(
            (doc.doc_id, len(data) + 16, zlib.crc32(data), "rows", shard, slot, None)
        )
    assert sorted(queries.sharding(spark, sample_dir).collect()) == expected


def test_permutation_round_trips_beyond_32_bits(spark):
    size = 10**17 + 3
    permutation = FeistelPermutation(size)
    permuted_df = spark.range(size - 50, size).withColumn(
        "to", permutation.forward(col("id"))
    )
    materialized_df = spark.createDataFrame(permuted_df.toArrow())
    rows = materialized_df.withColumn("back", permutation.backward(col("to"))).collect()
    assert all(0 <= row.to < size and row.back == row.id for row in rows)


def test_shards_are_balanced_contiguous_shuffled_and_deterministic(
    spark, small_partitions
):
    rows = [(7 * index, f"text {index % 3}") for index in range(2003)]

    def get_assignments(n_partitions, seed):
        sharded_df = assign_shards(
            make_documents_df(spark, rows, n_partitions), 10, seed
        )
        return sorted(row_multiset(sharded_df, "doc_id", "row_number", "shard", "slot"))

    assignments = get_assignments(1, seed=0)
    assert [row_number for _, row_number, _, _ in assignments] == list(range(2003))
    positions = [10 * slot + shard for _, _, shard, slot in assignments]
    assert sorted(positions) == list(range(2003))
    assert abs(np.corrcoef(range(2003), positions)[0, 1]) < 0.1
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.1
    assert assignments == get_assignments(5, seed=0) != get_assignments(5, seed=1)


def test_assigns_slots_to_edge_case_rows_without_python_udfs(spark):
    sharded_df = assign_shards(
        with_conflicting_columns(make_documents_df(spark, edge_case_rows())), 5
    )
    assert row_multiset(sharded_df, "doc_id", "text", "place") == Counter(
        (*row, "mine") for row in edge_case_rows()
    )
    assert sorted(row_multiset(sharded_df, "slot", "shard")) == [
        divmod(n, 5) for n in range(len(edge_case_rows()))
    ]
    assert "Python" not in final_plan(sharded_df)


def test_handles_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), 4).collect() == []


def test_shard_files_are_sorted_by_slot(spark, small_partitions, tmp_path):
    sharded_df = assign_shards(
        make_documents_df(spark, [(index, "text") for index in range(300)]), 3
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(100))
