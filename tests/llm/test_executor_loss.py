"""Verify that row numbers and offsets are unaffected by lost shuffle outputs (executor loss)."""

from appgauge.llm.packing import pack_documents
from appgauge.llm.sharding import assign_shards
from appgauge.llm.token_store import read_token_store, write_token_store
from appgauge.llm.tokenization import get_tokenizer_path
from tests.llm.corpus import make_documents_df, random_text
from tests.test_executor_loss import losing_shuffle_outputs


def test_slots_pieces_and_token_offsets_are_stable_under_executor_loss(
    spark, small_partitions, tmp_path
):
    docs_df = make_documents_df(
        spark, [(doc_id, random_text(doc_id, doc_id % 40)) for doc_id in range(500)]
    )

    def collect_results(path):
        write_token_store(docs_df, path, get_tokenizer_path(), 0)
        packed_df = pack_documents(docs_df, get_tokenizer_path(), 1, pool_bytes=50_000)
        result_dfs = (
            assign_shards(docs_df, 7),
            packed_df,
            read_token_store(spark, path),
        )
        return [sorted(df.collect()) for df in result_dfs]

    with losing_shuffle_outputs(spark, every_seconds=0.3):
        results_with_failures = collect_results(str(tmp_path / "disturbed"))
    assert results_with_failures == collect_results(str(tmp_path / "calm"))
