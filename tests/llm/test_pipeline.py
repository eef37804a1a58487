"""End-to-end tests of the five pipeline stages on a small synthetic corpus covering each case."""

import zlib
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import length, raise_error

import corpus_pipeline
from appgauge.execution import materialize
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    reference_encoder,
    random_text,
    with_conflicting_columns,
)

# Fictional word used as a placeholder for a toxic term.
SLUR = "grubnik"
PASSAGE = "\n".join(random_text(("passage", line), 14) for line in range(4))
BENCHMARK_ITEM = random_text("item", 25)

CLEAN = {100 + index: random_text(("clean", index), 80) for index in range(90)}
TOXIC = {
    200 + index: f"{random_text(('toxic', index), 80)} {SLUR}" for index in range(30)
}
INJECTED_DOCS = {
    301: f"{random_text(301, 30)}\n{PASSAGE}",
    302: f"{PASSAGE}\n{random_text(302, 30)}",
    303: CLEAN[100],
    304: random_text("long", 3000),
    305: random_text("long", 3001),
    306: f"{random_text(306, 30)} {BENCHMARK_ITEM}",
}
EXPECTED_DOCS = CLEAN | {
    301: INJECTED_DOCS[301],
    302: random_text(302, 30),
    304: INJECTED_DOCS[304],
}


def write_corpus(spark, data_dir, rows):
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    with_conflicting_columns(docs).write.parquet(f"{data_dir}/documents.parquet")
    label_rows = [(doc_id, int(doc_id in TOXIC)) for doc_id in [*CLEAN, *TOXIC]]
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    make_documents_df(spark, [(1, BENCHMARK_ITEM)], id_column="item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, [*(CLEAN | TOXIC | INJECTED_DOCS).items(), *edge_case_rows()]
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    # Among the edge-case rows, SimHash deduplicates the texts with no words and the duplicate pair.
    removed_by_stage = [sorted(TOXIC), [303], [None, 2, 3, 5, 305], [306]]
    for (name, stage), expected_ids in zip(corpus_pipeline.STAGES, removed_by_stage):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        output_df = spark.read.parquet(f"{data_dir}/{name}")
        assert output_df.dtypes == docs.dtypes
        removed_df = (
            docs.select("doc_id")
            .exceptAll(output_df.select("doc_id"))
            .orderBy("doc_id")
        )
        assert [doc_id for (doc_id,) in removed_df.collect()] == expected_ids
        docs = output_df
    rows = docs.filter("doc_id >= 100").collect()
    assert {row.doc_id: row.text for row in rows} == EXPECTED_DOCS
    assert all((row.n_chars, row.removed) == (len(row.text), "mine") for row in rows)


def test_keeps_only_edited_lines_of_near_duplicate(spark):
    first, *rest = PASSAGE.split("\n")
    docs = make_documents_df(
        spark, [(1, PASSAGE), (2, "\n".join([f"{first} edited", *rest]))]
    )
    line_deduped_df = materialize(corpus_pipeline.line_dedup(spark, docs, ""))
    result = corpus_pipeline.simhash_near_dedup(spark, line_deduped_df, "")
    assert sorted(result.collect()) == [(1, PASSAGE), (2, f"{first} edited")]


@pytest.mark.parametrize("is_empty", [False, True])
def test_run_packs_exactly_the_retained_documents(spark, tmp_path, is_empty):
    rows, expected_docs = (
        ({}, {}) if is_empty else (CLEAN | TOXIC | INJECTED_DOCS, EXPECTED_DOCS)
    )
    pieces = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows.items()))
    packed = {}
    for piece in pieces.orderBy("start").collect():
        assert piece.ids_crc32 == zlib.crc32(piece.token_ids)
        packed.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.token_ids, "<u4")
        )
    encode = reference_encoder()
    assert packed == {
        doc_id: [*encode(text), 1] for doc_id, text in expected_docs.items()
    }


def test_rerun_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    data_dir = write_corpus(spark, tmp_path, [(1, "One")])
    first_stage = Mock(return_value=spark.range(3))
    failing_df = spark.range(1).select(
        raise_error("stopped by the test").cast("long").alias("id")
    )
    second_stage = Mock(side_effect=[failing_df, spark.range(2)])
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Exception, match="stopped by the test"):
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
    assert corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").count() == 2
    assert (first_stage.call_count, second_stage.call_args.args[1].count()) == (1, 3)
