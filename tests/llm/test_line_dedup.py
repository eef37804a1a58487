from collections import Counter
from random import Random

import pytest
from xxhash import xxh64_intdigest

from appgauge.llm.line_dedup import remove_repeated_chunks
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    row_multiset,
    make_documents_df,
    final_plan,
    edge_case_rows,
    random_text,
    count_shuffles,
    with_conflicting_columns,
)


def random_lines(seed, count, words=9):
    return [random_text((seed, index), words) for index in range(count)]


def run_line_dedup(spark, texts, **options):
    docs = make_documents_df(spark, enumerate(map("\n".join, texts)))
    result = dict(
        remove_repeated_chunks(docs, **options).select("doc_id", "text").collect()
    )
    return [
        result[index].split("\n") if result[index] else []
        for index in range(len(texts))
    ]


def test_removes_exactly_the_duplicate_passage_at_any_offset(spark):
    texts, expected = [], []
    for length in (2, 3, 7, 40):
        passage = random_lines(("shared", length), length)
        for offset in range(6):
            before = random_lines(("before", length, offset), offset)
            after = random_lines(("after", length, offset), 2)
            texts.append(before + passage + after)
            expected.append(before + after if offset else texts[-1])
    assert run_line_dedup(spark, texts) == expected


def test_detects_duplicate_passage_adjacent_to_common_line(spark):
    passage, (banner,) = random_lines("shared", 3), random_lines("banner", 1)
    texts = [passage, [banner, *passage, "a"], [banner, *passage, "b"]]
    assert run_line_dedup(spark, texts) == [passage, [banner, "a"], ["b"]]


def test_removes_overlapping_passages_from_different_documents(spark):
    texts, expected = [], []
    for seed in range(8):
        passage = random_lines(seed, 3)
        texts += [passage, passage[:2], passage[1:]]
        expected += [passage, [], []]
    assert run_line_dedup(spark, texts) == expected


def test_removes_overlapping_passages_from_one_document(spark):
    texts, expected = [], []
    for seed in range(8):
        passage = random_lines(seed, 3)
        texts += [passage, [*passage[:2], "middle", *passage[1:]]]
        expected += [passage, ["middle"]]
    assert run_line_dedup(spark, texts) == expected


def test_removes_single_duplicate_line_only_if_paragraph_length(spark):
    short_line = random_text("short", 49)
    long_line = random_text("long", 50)
    texts = [[short_line, random_text(index, 5), long_line] for index in range(3)]
    assert run_line_dedup(spark, texts) == [texts[0], texts[1][:2], texts[2][:2]]


def test_keeps_reordered_lines_and_chunks_below_min_words(spark):
    passage = random_lines("shared", 4)
    texts = [["Yes.", "No.", *passage], [*reversed(passage), "Yes.", "No."]]
    assert run_line_dedup(spark, texts) == [texts[0], texts[1][:4]]
    assert run_line_dedup(spark, texts, min_words=8) == texts


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    # Blank lines are not hashed, so all three texts have the same rolling hash.
    first, second = random_lines("shared", 2)
    texts = [[first, "", second], [first, " ", second], [first, "", second]]
    assert run_line_dedup(spark, texts) == [texts[0], texts[1], []]


def test_removes_and_reports_duplicate_within_document(spark):
    passage = random_lines("shared", 3)
    docs = make_documents_df(
        spark, [(7, "\n".join([*passage, "middle", *passage, "end"]))]
    )
    (row,) = remove_repeated_chunks(docs).collect()
    assert row.text == "\n".join([*passage, "middle", "end"])
    assert [tuple(span) for span in row.removed] == [(4, 6)]


def test_removes_only_duplicate_line_pairs_and_keeps_every_distinct_line(spark):
    rng = Random(1)
    passages = [random_lines(seed, 1 + seed % 6) for seed in range(40)]
    texts = [sum(rng.sample(passages, 4), []) for _ in range(60)]
    result = run_line_dedup(spark, texts)
    seen, n_duplicates, n_removed = set(), 0, 0
    for text, deduped in zip(texts, result):
        pairs = set(zip(text, text[1:]))
        removable = {line for pair in pairs & seen for line in pair}
        assert set(text) - set(deduped) <= removable
        seen, n_duplicates, n_removed = (
            seen | pairs,
            n_duplicates + len(removable),
            n_removed + len(text) - len(deduped),
        )
    assert n_removed >= 0.98 * n_duplicates
    assert set(sum(result, [])) == set(sum(texts, []))


def reference_dedup(texts, refine):
    seen_chunks, seen_subchunks = set(), set()
    for text in texts:
        indices = [index for index, line in enumerate(text) if line.strip()]
        hashes = [xxh64_intdigest(text[index].encode(), 42) for index in indices]
        rolling = [
            (prev << 1 | prev >> 63) ^ curr for prev, curr in zip(hashes, hashes[1:])
        ]
        starts = indices[:1] + [
            n for n, value in zip(indices[1:], rolling[1:]) if value % 4 == 0
        ]
        spans = [
            (seen_chunks, *bounds) for bounds in zip(starts, starts[1:] + indices[-1:])
        ]
        if refine:
            spans += [
                (seen_subchunks, *bounds)
                for bounds in zip(indices * 2, indices + indices[1:])
            ]
        removed = set()
        for seen, first, last in spans:
            content = "\n".join(text[first : last + 1])
            if content in seen and (first < last or len(content.split()) >= 50):
                removed.update(range(first, last + 1))
            seen.add(content)
        yield [line for index, line in enumerate(text) if index not in removed]


@pytest.mark.parametrize("refine", [False, True])
def test_matches_reference_with_and_without_refinement(spark, refine):
    rng = Random(2)
    passages = [
        random_lines(seed, 1 + seed % 15, rng.choice([2, 9, 60])) for seed in range(30)
    ]
    passages += [["", "Home", " "], ["Home"]]
    texts = [sum(rng.choices(passages, k=rng.randint(1, 4)), []) for _ in range(90)]
    expected = ["\n".join(text) for text in reference_dedup(texts, refine)]
    assert [
        "\n".join(text) for text in run_line_dedup(spark, texts, refine=refine)
    ] == expected


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    result = remove_repeated_chunks(
        with_conflicting_columns(make_documents_df(spark, edge_case_rows())),
        report_as="gone",
    )
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "gone"]
    assert row_multiset(result, "doc_id", "text", "key", "cut") == Counter(
        (*row, "mine", "mine") for row in edge_case_rows()
    )


def test_removes_all_lines_from_long_duplicate_document(spark):
    text = random_lines("long", 20_000, words=8)
    assert run_line_dedup(spark, [text, text]) == [text, []]


def test_handles_empty_input(spark):
    assert remove_repeated_chunks(make_documents_df(spark, [])).collect() == []


def test_plan_has_one_text_shuffle_and_one_udf_evaluation(
    spark, sample_dir, shuffle_joins
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    result = remove_repeated_chunks(docs).filter("text != ''")
    assert (
        count_shuffles(result, "text:")
        == final_plan(result).count("ArrowEvalPython")
        == 1
    )
