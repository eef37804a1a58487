"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the columns of ``docs``,
including extra ones. Null and empty texts pass the filters as texts with no words, so SimHash
deduplicates them to one. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from appgauge.execution import create_scratch_dir, scratch_scope
from appgauge.files import HadoopFileSystem
from appgauge.llm.decontamination import drop_contaminated
from appgauge.llm.labels import held_out
from appgauge.llm.line_dedup import remove_repeated_chunks
from appgauge.llm.packing import pack_documents
from appgauge.llm.queries import PACKING_END_ID, read_table, with_checksums
from appgauge.llm.rows import unique_column_name
from appgauge.llm.simhash import drop_near_duplicates
from appgauge.llm.tokenization import get_tokenizer_path
from appgauge.llm.toxicity import drop_toxic, fit_toxicity
from appgauge.session import build_session


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels``. No-op without toxic labels."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    return drop_toxic(docs, fit_toxicity(docs, train_labels))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages, recompute ``n_chars``, and drop documents this leaves blank.

    A near-duplicate loses the lines it shares with the original and keeps its edited lines. The
    remainder no longer resembles the original, so the next stage does not drop it.
    """
    removed_col = unique_column_name(docs, "removed")
    is_modified = size(removed_col) > 0
    cleaned = remove_repeated_chunks(docs, report_as=removed_col)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn(
            "n_chars", when(is_modified, length).otherwise(col("n_chars"))
        )
    return cleaned.filter(~is_modified | col("text").rlike(r"\S")).drop(removed_col)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate group, collapsing duplicate rows."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a ``benchmark`` item, or a whole shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's segments with their token ids and positions in the packed sequences."""
    return with_checksums(pack_documents(docs, get_tokenizer_path(), PACKING_END_ID))


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output under ``folder``.

    Losing an executor therefore recomputes at most part of one stage, and a rerun with the same
    folder resumes after the last completed stage. Without a folder, outputs go to the shared
    scratch directory and last for the lifetime of the application. A stage's intermediate tables
    are deleted once its output is written.
    """
    folder = folder or create_scratch_dir(spark, "corpus")
    fs = HadoopFileSystem(spark, folder)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        # Retry an interrupted stage in a new attempt directory, leaving partial output untouched.
        attempt = len(fs.names(f"{folder}/{name}"))
        if not fs.exists(f"{folder}/{name}/{attempt}/_SUCCESS"):
            attempt += 1
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}/{attempt}")
        docs = spark.read.parquet(f"{folder}/{name}/{attempt}")
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--tables", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--out", required=True, help="folder for every stage's result; resumable"
    )
    args = parser.parse_args()
    print(f"{run(build_session(), args.tables, args.out).count()} pieces are packed")


if __name__ == "__main__":
    main()
