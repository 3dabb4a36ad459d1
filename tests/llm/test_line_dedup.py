"""Check line-window deduplication against hand-computed results."""

from stopreach.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import collect_sorted_by_id, documents


def test_removes_later_duplicate_windows_and_merges_overlaps(spark):
    cases = {
        "a\nb\nc\nd": "a\nb\nc\nd",
        "x\n a\r\n\nb\nc\nd\ny": "x\n\ny",
        "a\nb\nz\nc\nd": "a\nb\nz\nc\nd",
        "A\nB\nC": "A\nB\nC",
        "p\nq\nr\n-\np\nq\nr": "p\nq\nr\n-",
        "ab\nc\nd": "ab\nc\nd",
        "a\nb": "a\nb",
    }
    result = collect_sorted_by_id(remove_repeated_lines(documents(spark, list(cases))))
    assert [row.text for row in result] == list(cases.values())
    assert (result[1].n_lines, result[1].removed_lines, result[1].n_chars) == (
        7,
        [1, 3, 4, 5],
        4,
    )
