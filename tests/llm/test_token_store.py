from collections import Counter
from itertools import accumulate

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from appgauge.llm.token_store import read_token_store, write_token_store
from appgauge.llm.tokenization import get_tokenizer_path
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    reference_encoder,
    random_text,
    with_conflicting_columns,
)


def test_round_trip_preserves_all_rows_sorted_by_doc_id(
    spark, small_partitions, tmp_path
):
    rows = edge_case_rows() + [
        (1000 - index, random_text(index, index)) for index in range(200)
    ]
    write_token_store(
        with_conflicting_columns(make_documents_df(spark, rows)),
        str(tmp_path),
        get_tokenizer_path(),
        0,
    )
    stored = read_token_store(spark, str(tmp_path)).orderBy("start").collect()

    encode = reference_encoder()
    assert Counter((row.doc_id, *row.token_ids) for row in stored) == Counter(
        (doc_id, *encode(text), 0) for doc_id, text in rows
    )
    expected_ids = [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.doc_id for row in stored] == expected_ids
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]
    files = sorted((tmp_path / "tokens").glob("*.orc"))
    assert len(files) > 1
    assert [
        n for file in files for n in orc.read_table(file)["doc_id"].to_pylist()
    ] == expected_ids


@pytest.fixture(scope="module")
def striped(spark, tmp_path_factory):
    """Write a token store of the even doc IDs below 40,000, using small ORC stripes."""
    store_dir = tmp_path_factory.mktemp("striped")
    docs_df = spark.range(0, 40_000, 2).selectExpr("id AS doc_id", "'a text' AS text")
    write_token_store(
        docs_df, str(store_dir), get_tokenizer_path(), 0, stripe_bytes=1024
    )
    return store_dir


def test_files_have_stripes_and_row_indexes(striped):
    files = [orc.ORCFile(file) for file in (striped / "tokens").glob("*.orc")]
    assert sum(file.nstripes for file in files) > 3 * len(files)
    assert {file.row_index_stride for file in files} == {1000}


def count_scanned_rows(spark, store_dir, doc_id):
    matched_df = spark.read.orc(f"{store_dir}/tokens").filter(col("doc_id") == doc_id)
    matched_df.collect()
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_point_lookup_scans_one_row_group_on_hit_and_none_on_miss(spark, striped):
    (row,) = read_token_store(spark, str(striped), doc_ids=[20_002, 20_003]).collect()
    assert (row.doc_id, row.start) == (20_002, 10_001 * row.n_tokens)
    assert 0 < count_scanned_rows(spark, striped, 20_002) <= 1024
    # This ID is within a row group's min/max range, so only the Bloom filter can prune the group.
    assert count_scanned_rows(spark, striped, 20_003) == 0


def test_write_accepts_empty_input_and_rejects_existing_store(spark, tmp_path):
    write_token_store(
        make_documents_df(spark, []), str(tmp_path), get_tokenizer_path(), 0
    )
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            make_documents_df(spark, [(1, "text")]),
            str(tmp_path),
            get_tokenizer_path(),
            0,
        )
