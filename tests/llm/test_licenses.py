from collections import Counter, defaultdict
from random import Random

import pytest

from appgauge.execution import materialize
from appgauge.llm import licenses, queries
from appgauge.llm.definitions import load_sql_definition
from appgauge.llm.license_templates import BASE_PHRASES, GNU_NOTICES, NOTICES, Template
from appgauge.llm.licenses import scan_licenses
from tests.llm.corpus import (
    alphanumeric_words,
    row_multiset,
    make_documents_df,
    edge_case_rows,
    random_text,
    count_shuffles,
    sql_row_multiset,
    with_conflicting_columns,
)


def find_phrase_spans(text):
    words = alphanumeric_words(text)
    phrases = [
        (template.name, alphanumeric_words(template.text)) for template in BASE_PHRASES
    ]
    return tuple(
        (start, start + len(phrase), name)
        for start in range(len(words))
        for name, phrase in phrases
        if words[start : start + len(phrase)] == phrase
    )


def test_phrases_match_brute_force_on_near_misses_and_edge_cases(spark):
    rng = Random(4)
    fragments = (
        "UNDER the|MIT\nlicense|the mit|Apache License,|version 2.0|cc by|-nc|é".split(
            "|"
        )
    )
    rows = edge_case_rows() + [
        (n, " ".join(rng.choices(fragments, k=n - 100))) for n in range(100, 220)
    ]
    rows.append((300, "cc by nc " * 20_000))
    result = scan_licenses(
        with_conflicting_columns(make_documents_df(spark, rows)), BASE_PHRASES
    ).collect()
    assert Counter(
        (row.doc_id, row.n_words, tuple(span[:3] for span in row.spans))
        for row in result
    ) == Counter(
        (n, len(alphanumeric_words(text)), find_phrase_spans(text)) for n, text in rows
    )


def test_matches_edited_notice_as_one_span_and_ignores_fragments(spark):
    words = alphanumeric_words(NOTICES[0].text)
    edited = [*words[:12], "and", "gladly", *words[12:30], *words[33:]]
    fragments = [
        " ".join(words[start : start + 6]) for start in range(0, len(words), 6)
    ]
    texts = [
        f"{random_text(1, 20)} {' '.join(edited)} {random_text(2, 20)}",
        " ".join(words[:20]),
        f" {random_text(3, 40)} ".join(fragments),
        " ".join(words + words),
    ]
    result = scan_licenses(make_documents_df(spark, enumerate(texts)))
    spans = dict(result.select("doc_id", "spans").collect())
    coverage = (len(words) - 3) / len(words)
    assert spans[0] == [(20, 20 + len(edited), "mit-notice", "mit", coverage)]
    assert spans[1] == spans[2] == []
    assert [span[:2] for span in spans[3]] == [
        (0, len(words)),
        (len(words), 2 * len(words)),
    ]


def reference_spans(text, template):
    words = alphanumeric_words(text)
    template_words = alphanumeric_words(template.text)
    matches = defaultdict(list)
    for doc_pos in range(len(words) - 2):
        for template_pos in range(len(template_words) - 2):
            if (
                words[doc_pos : doc_pos + 3]
                == template_words[template_pos : template_pos + 3]
            ):
                matches[doc_pos - template_pos].append((doc_pos, template_pos))
    bands, previous = [], None
    for diagonal in sorted(
        diagonal for diagonal in matches if len(matches[diagonal]) > 1
    ):
        if previous is None or diagonal - previous > len(template_words) * (
            1 - template.min_coverage
        ):
            bands.append([])
        bands[-1] += matches[previous := diagonal]
    for band in bands:
        coverage = len(
            {template_pos + offset for _, template_pos in band for offset in range(3)}
        ) / len(template_words)
        if coverage >= template.min_coverage:
            yield min(band)[0], max(band)[
                0
            ] + 3, template.name, template.label, coverage


def test_spans_match_brute_force_without_shuffling_text(
    spark, shuffle_joins, monkeypatch
):
    def materialize_with_shuffle_check(df):
        assert "key" not in df.columns or not count_shuffles(df, ",words:")
        return materialize(df)

    monkeypatch.setattr(licenses, "materialize", materialize_with_shuffle_check)
    rng = Random(5)
    words = alphanumeric_words(NOTICES[0].text) * 2
    edits = [*["{}"] * 25, "", "{} and", "{} " + random_text(0, 14)]
    texts = [
        " ".join(rng.choice(edits).format(word) for word in words) for _ in range(80)
    ]
    result = scan_licenses(make_documents_df(spark, enumerate(texts)), NOTICES[:1])
    expected = {
        n: sorted(reference_spans(text, NOTICES[0])) for n, text in enumerate(texts)
    }
    assert dict(result.select("doc_id", "spans").collect()) == expected
    assert {len(spans) for spans in expected.values()} == {0, 1, 2}


def test_each_gnu_notice_gets_only_its_own_label(spark):
    result = scan_licenses(
        make_documents_df(spark, enumerate(notice.text for notice in GNU_NOTICES))
    )
    labels = [{span.label for span in row.spans} for row in sorted(result.collect())]
    assert labels == [{"gpl"}, {"lgpl"}, {"agpl"}]


def test_handles_empty_input_and_rejects_short_template(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(
            make_documents_df(spark, []), [Template("short", "mit", "MIT license")]
        )


def test_query_matches_sql_definition_and_adds_labels(spark, sample_dir):
    result = queries.license_scan(spark, sample_dir)
    expected = sql_row_multiset(load_sql_definition("license_phrases"), sample_dir)
    assert row_multiset(result.drop("labels", "score"), "*") == expected
    labels = row_multiset(result, "base_labels", "labels")
    assert ("", "gpl-3") in labels
    assert all(
        set(base_labels.split(",")) <= {"", *all_labels.split(",")}
        for base_labels, all_labels in labels
    )
