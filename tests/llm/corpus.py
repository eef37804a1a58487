"""Small test corpora and shared helpers. All text is synthetic."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from appgauge.llm.tokenization import get_tokenizer_path

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """
    key row cut salt hash lines chunks words position place origin copy counted label features pool
    part offset fingerprint score n_words shard slot row_number kept removed a.b
""".split()


def random_text(seed: object, num_words: int) -> str:
    """Generate a deterministic sequence of random words that varies with the seed."""
    rng = Random(str(seed))
    syllables = ("ba", "ko", "ri", "tu", "mé", "san", "lo", "vi", "zen", "dü")
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blank and very long texts, duplicate rows and ids, and unusual characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\r\n"),
        (4, "One"),
        (5, random_text(5, 60)),
        (5, random_text(5, 60)),
        (5, random_text(6, 30)),
        (None, random_text(7, 25)),
        (None, None),
        (-8, "\n".join(random_text(("line", line), 12) for line in range(5000))),
        (9, "x" * 70_000),
        (
            10,
            "İK É\u00a0é\u2003 漢字 😀\x00\x1c it's  <|endoftext|> 12.5%\u0085\n\n End\n",
        ),
    ]


def make_documents_df(
    spark: SparkSession, rows, num_partitions=3, id_column="doc_id"
) -> DataFrame:
    """Create a DataFrame from ``(id, text)`` rows."""
    rows = list(rows)
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {id_column: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def sql_row_multiset(query: str, data_dir: str) -> Counter:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return Counter(connection.sql(query).fetchall())


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_encoder(tokenizer_name: str = "byte_bpe_50k.json"):
    """Return a function that encodes a full text directly with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffles(df: DataFrame, schema_substring: str) -> int:
    """Execute ``df`` and count the shuffle exchanges whose schema contains ``schema_substring``."""

    def count_exchanges(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_exchanges(node.plan())
        is_match = (
            node.nodeName() == "Exchange"
            and schema_substring in node.schema().catalogString()
        )
        children = node.children()
        return is_match + sum(
            count_exchanges(children.apply(index)) for index in range(children.size())
        )

    df.collect()
    return count_exchanges(df._jdf.queryExecution().executedPlan().executedPlan())
