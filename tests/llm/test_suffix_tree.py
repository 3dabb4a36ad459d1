"""Test the suffix tree against a full-vocabulary reference implementation and on held-out text."""

import math
import random
import zlib
from collections import Counter
from functools import cache

import pytest

from stopreach import session
from stopreach.llm import key_filter, suffix_tree
from stopreach.llm.queries import language_model_report
from stopreach.llm.suffix_tree import TreeSettings, score_texts, train_suffix_tree
from stopreach.sources.scratch import stage
from tests.llm.corpora import collect_sorted_by_id, documents, read_texts
from tests.support.compare import assert_rows_equal

_END, _UNSEEN = b" end", b" unseen"


def _tokenize(text: str) -> tuple[bytes, ...]:
    return (*text.encode().lower().split(), _END)


class _ReferenceSuffixTree:
    def __init__(self, texts: list[str], settings: TreeSettings):
        self.settings, self.counts = settings, Counter()
        for tokens in map(_tokenize, texts):
            for size in range(1, settings.max_depth + 2):
                self.counts.update(
                    tokens[start : start + size]
                    for start in range(len(tokens) - size + 1)
                )
        self.alphabet = [ngram[0] for ngram in self.counts if len(ngram) == 1] + [
            _UNSEEN
        ]
        self.n_tokens = sum(self.counts[token,] for token in self.alphabet)
        self.distribution = cache(self._distribution)
        candidates = [
            s
            for s, n in self.counts.items()
            if len(s) <= settings.max_depth and n >= settings.min_count
        ]
        self.states = {
            s[start:]
            for s in filter(self._diverges, candidates)
            for start in range(len(s) + 1)
        } | {()}

    def _distribution(self, context: tuple) -> dict[bytes, float]:
        if not context:
            return {
                w: (self.counts[w,] + 1) / (self.n_tokens + len(self.alphabet))
                for w in self.alphabet
            }
        next_counts = {
            w: n
            for w in self.alphabet
            if (n := self.counts[(*context, w)]) >= self.settings.min_count
        }
        discounted_probs = {
            w: (n - self.settings.discount) / self.counts[context]
            for w, n in next_counts.items()
        }
        backoff_weight = 1 - sum(discounted_probs.values())
        return {
            w: discounted_probs.get(w, 0) + backoff_weight * p
            for w, p in self.distribution(context[1:]).items()
        }

    def _diverges(self, context: tuple) -> bool:
        parent_probs = self.distribution(context[1:])
        kl_nats = sum(
            p * math.log(p / parent_probs[w])
            for w, p in self.distribution(context).items()
        )
        return (
            kl_nats >= self.settings.min_divergence
            and self.counts[context] * kl_nats >= self.settings.min_evidence
        )

    def score(self, text: str) -> float:
        tokens, log_prob = _tokenize(text), 0.0
        for pos, token in enumerate(tokens):
            state = next(
                tokens[start:pos]
                for start in range(pos + 1)
                if tokens[start:pos] in self.states
            )
            log_prob += math.log10(
                self.distribution(state)[token if (token,) in self.counts else _UNSEEN]
            )
        return log_prob


def _generate_markov_text(rng: random.Random) -> str:
    """Generate text where the token after ``b c`` depends on the token before it, and ``x`` is uninformative."""
    phrases = ["a b c D", "e b c f", "x", "y", "z"]
    return " ".join(
        rng.choice([*phrases, f"w{rng.randrange(400)}"])
        for _ in range(rng.randrange(25))
    )


@pytest.mark.parametrize(
    "settings",
    [TreeSettings(), TreeSettings(max_depth=2, min_share=0.01, discount=0.5)],
)
def test_scores_match_reference_implementation(spark, small_chunks, settings):
    rng = random.Random(5)
    train_texts, test_texts = (
        [_generate_markov_text(rng) for _ in range(n)] for n in (300, 40)
    )
    reference = _ReferenceSuffixTree(train_texts, settings)
    model = train_suffix_tree(documents(spark, train_texts), settings)
    assert all(
        sum(reference.distribution(state).values()) == pytest.approx(1)
        for state in reference.states
    )
    assert model.n_states == [
        sum(len(s) == depth for s in reference.states)
        for depth in range(1, settings.max_depth + 1)
    ]
    assert ((b"a", b"b", b"c") in reference.states) == (settings.max_depth == 3) and (
        b"x",
        b"y",
    ) not in reference.states

    scores = collect_sorted_by_id(score_texts(documents(spark, test_texts), model))
    assert [row.score for row in scores] == pytest.approx(
        [reference.score(text) for text in test_texts]
    )
    assert sum(row.score for row in scores) > 0.7 * sum(
        row.base_score for row in scores
    )


def test_rare_contexts_remain_states_regardless_of_broadcast_threshold(spark):
    train_texts = (
        ["x y z " * 20] * 30 + ["a b c d"] * 40 + ["e b c f"] * 40 + ["seldom seen"] * 5
    )
    test_texts = [
        "seldom seen",
        "seldom x",
        "a b c d",
        "a b c f",
        "e b",
        "c f",
        "",
        "new seldom",
    ]
    reference = _ReferenceSuffixTree(train_texts, TreeSettings())
    scores = []
    assert {(b"seldom",), (b"a", b"b", b"c")} <= reference.states
    for min_share in (1.0, 0.03, 1e-6):
        model = train_suffix_tree(
            documents(spark, train_texts), TreeSettings(min_share=min_share)
        )
        scores.append(
            [
                row.score
                for row in collect_sorted_by_id(
                    score_texts(documents(spark, test_texts), model)
                )
            ]
        )
        assert scores[-1] == pytest.approx(
            [reference.score(text) for text in test_texts]
        )
        assert len(model.frequent) <= 4 / min_share
    assert scores[0] == scores[1] == scores[2]


def test_counts_are_shuffled_as_arrays_and_lookups_avoid_sorting(
    spark, small_chunks, monkeypatch, capsys
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(suffix_tree, "_COUNTED_AT_ONCE", 400)
    monkeypatch.setattr(suffix_tree, "stage", lambda df: df.explain() or stage(df))
    rng = random.Random(6)
    train_texts, test_texts = (
        [_generate_markov_text(rng) for _ in range(n)] for n in (200, 20)
    )
    reference = _ReferenceSuffixTree(train_texts, TreeSettings())
    model = train_suffix_tree(documents(spark, train_texts))
    assert (
        capsys.readouterr().out.count("FlatMapGroupsInArrow")
        == TreeSettings().max_depth
    )

    scores = collect_sorted_by_id(score_texts(documents(spark, test_texts), model))
    plans = capsys.readouterr().out
    assert "ShuffledHashJoin [key" in plans and "Sort [key" not in plans
    assert [row.score for row in scores] == pytest.approx(
        [reference.score(text) for text in test_texts]
    )


def test_report_has_exact_counts_and_fits_only_on_training_split(spark, corpus_dir):
    doc_tokens = {
        doc_id: _tokenize(text) for doc_id, text in read_texts(corpus_dir).items()
    }
    held_out_ids = {
        doc_id for doc_id in doc_tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in doc_tokens.keys() - held_out_ids
        for token in doc_tokens[doc_id]
    )
    total = counts.total()

    def build_expected_row(doc_id, tokens):
        base_score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        return (
            doc_id,
            doc_id in held_out_ids,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            base_score,
        )

    assert_rows_equal(
        language_model_report(spark, corpus_dir).drop("score"),
        map(build_expected_row, doc_tokens, doc_tokens.values()),
    )


def test_tree_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out_df = language_model_report(spark, sample_dir).where("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.02
    )


def test_rejects_min_share_that_could_exceed_executor_memory():
    with pytest.raises(ValueError, match="min_share"):
        TreeSettings(min_share=0)


@pytest.mark.parametrize(
    ("max_words", "others_passed"), [(key_filter.MAX_WORDS, 0.06), (1, 1.0)]
)
def test_key_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, others_passed
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", max_words)
    keys_df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS key")
    filter_words = key_filter.build_filter(stage(keys_df.where("id < 10000")))
    matches = key_filter.might_contain(
        filter_words, keys_df.toArrow()["key"].to_numpy()
    )
    assert matches[:10_000].all() and matches[10_000:].mean() == pytest.approx(
        others_passed, abs=0.02
    )
