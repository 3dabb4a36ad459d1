"""Tests for detecting benchmark contamination and locating matches in the original text."""

from stopreach.llm.decontamination import drop_contaminated, find_contamination
from stopreach.llm.queries import read_benchmark, read_documents
from tests.llm.corpora import collect_sorted_by_id, documents, items


def test_spans_index_original_text_regardless_of_case_and_punctuation(spark):
    texts = [
        "é😀 WHAT,  is\nthe Área? Then: what is the Área",
        "somewhat is the Área",
        "what is the área",
        "what is",
    ]
    result = collect_sorted_by_id(
        find_contamination(documents(spark, texts), items(spark, ["What is the Área"]))
    )
    assert [texts[0][start:stop] for start, stop in result[0].hit_spans] == [
        "WHAT,  is\nthe Área",
        "what is the Área",
    ]
    assert [(row.n_words, row.n_hit, row.item_ids) for row in result] == [
        (10, 8, ["0"]),
        *[(4, 0, [])] * 2,
        (2, 0, []),
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    docs = documents(spark, ["x one two", "three y"]).orderBy("doc_id").coalesce(1)
    assert drop_contaminated(docs, items(spark, ["one two three"])).count() == 2


def test_questions_and_answers_are_matched_separately(spark):
    benchmark = spark.createDataFrame(
        [("q7", "a b c d", "e f")], "item_id string, question string, answer string"
    )
    result = find_contamination(
        documents(spark, ["b c d", "e f", "c d e"]),
        benchmark,
        ["question", "answer"],
        window=3,
    )
    assert [(row.n_hit, row.item_ids) for row in collect_sorted_by_id(result)] == [
        (3, ["q7"]),
        (2, ["q7"]),
        (0, []),
    ]


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(documents(spark, ["a b c", None]), items(spark, [])).count()
        == 2
    )


def test_splitting_benchmark_across_automata_gives_same_result(spark, corpus_dir):
    docs = read_documents(spark, corpus_dir)
    benchmark = read_benchmark(spark, corpus_dir)
    split_result = find_contamination(docs, benchmark, automaton_bytes=20_000)
    assert collect_sorted_by_id(split_result) == collect_sorted_by_id(
        find_contamination(docs, benchmark)
    )
