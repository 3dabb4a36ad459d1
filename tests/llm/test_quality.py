"""Check boilerplate removal and filtering of documents with too little text left against hand-computed results."""

from stopreach.llm.quality import QualityRules, apply_quality_rules, judge_quality
from tests.llm.corpora import collect_sorted_by_id, documents, make_unique_text

_RULES = QualityRules(min_words=5, max_line_documents=2)


def test_removes_boilerplate_per_host_and_drops_depleted_documents(spark):
    texts = [
        f"{make_unique_text(0, 6)}\nAll rights reserved since 2019\n\nbye",
        f"ALL  rights reserved since 2024\r\n{make_unique_text(1, 6)}",
        "two words\nAll rights reserved since 1999",
        f"{make_unique_text(3, 6)}\nAll rights reserved since 2019",
    ]
    docs = documents(spark, texts, [None, None, None, "elsewhere"])
    actual = [
        (row.boilerplate_lines, row.depleted, row.kept)
        for row in collect_sorted_by_id(judge_quality(docs, _RULES))
    ]
    assert actual == [
        ([1], False, True),
        ([0], False, True),
        ([1], True, False),
        ([], False, True),
    ]
    cleaned_rows = collect_sorted_by_id(apply_quality_rules(docs, _RULES))
    assert [row.text for row in cleaned_rows] == [
        f"{make_unique_text(0, 6)}\n\nbye",
        make_unique_text(1, 6),
        texts[3],
    ]
    assert all(row.n_chars == len(row.text) for row in cleaned_rows)


def test_exact_duplicates_and_repeats_within_a_document_are_not_boilerplate(spark):
    texts = [make_unique_text("copied", 20)] * 5 + [
        f"{make_unique_text(1, 20)}\nmenu\nx\nmenu\ny\nmenu"
    ]
    assert [
        row.text
        for row in collect_sorted_by_id(
            apply_quality_rules(documents(spark, texts), _RULES)
        )
    ] == texts


def test_boilerplate_threshold_scales_with_host_size(spark):
    texts = [
        f"{make_unique_text(n, 9)}\n{'common' if n < 6 else 'rare' if n < 9 else ''}"
        for n in range(50)
    ]
    rules = QualityRules(min_words=5, max_line_documents=2, max_line_share=0.1)
    flagged_docs = judge_quality(documents(spark, texts), rules).where(
        "n_boilerplate_words > 0"
    )
    assert [row.doc_id for row in collect_sorted_by_id(flagged_docs)] == list(range(6))


def test_default_boilerplate_threshold_is_independent_of_host_size(spark):
    pages = [
        f"{make_unique_text(n, 9)}\n{make_unique_text('footer', 45)}\nmenu"
        for n in range(11)
    ]
    pages_at_threshold = [
        f"{make_unique_text(n, 9)}\n{make_unique_text('quoted', 45)}"
        for n in range(11, 21)
    ]
    for n_filler_docs in (0, 12_000):
        docs = documents(
            spark,
            pages
            + pages_at_threshold
            + [make_unique_text(n, 2) for n in range(n_filler_docs)],
        )
        flagged_rows = collect_sorted_by_id(
            judge_quality(docs).where("n_boilerplate_words > 0")
        )
        actual = [
            (row.doc_id, row.boilerplate_lines, row.depleted) for row in flagged_rows
        ]
        assert actual == [(n, [1, 2], True) for n in range(11)]
        assert [
            row.text for row in collect_sorted_by_id(apply_quality_rules(docs))
        ] == pages_at_threshold
