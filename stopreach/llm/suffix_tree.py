"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Tokens are represented by 64-bit
hashes. Each tree state is a context (the preceding tokens), and its parent is the same context without the oldest
token. The root is the empty context and assigns probability ``(count + 1) / (N + V + 1)``, for ``N`` training tokens
and vocabulary size ``V``. Every other state ``s`` is smoothed towards its parent by absolute discounting::

    P(w | s) = (count(s w) - discount) / count(s)  [if w is a continuation of s]  +  escape(s) * P(w | parent of s)

where ``escape(s)`` is the remaining probability mass. Every context with a continuation is tested, and is retained
if its distribution, or that of a descendant, diverges sufficiently from the parent's. Each token is scored in the
longest state that is a suffix of the preceding text.

In log space, that probability is a sum along the path from the root: each state adds its escape term, plus a ``gain``
if the token is one of its continuations. A text's score is therefore a sum over its sequences, whose ``weight`` is
their gain as a continuation plus their escape term as a state. States and continuations grow with the corpus, so they
are stored in a table and joined. Frequent sequences (at most ``1 / min_share`` per length) would be hot keys in that
join and are broadcast instead. The lookup method does not affect scores.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopreach.llm.documents import (
    DOC_KEY,
    join_without_broadcast,
    join_staged,
    wrap_documents,
)
from stopreach.llm.key_filter import build_filter, might_contain
from stopreach.llm.tasks import WorkerBroadcast, iter_chunks, map_chunks
from stopreach.llm.tree_walk import (
    ROOT,
    SEQUENCE_KEY,
    FrequentSequences,
    find_continuations,
    sequence_key,
)
from stopreach.session import setting, task_count_for_rows
from stopreach.sources.scratch import drop_staged, row_count, stage

# Lower bound on min_share, so that the broadcast sequences fit in executor memory.
MIN_SHARE = 1e-7

# Approximate number of tokens a task buffers before emitting partial counts.
_COUNTED_AT_ONCE = 2_000_000
# Approximate number of sequences in each task's hash table during the lookup join.
_SEQUENCES_PER_TASK = 500_000
# Fixed-point unit for weights. Summing integers makes the result independent of row order.
_WEIGHT_UNIT = 2.0**-32


@dataclass(frozen=True)
class TreeSettings:
    """Suffix tree hyperparameters and broadcast threshold."""

    # Maximum context length in tokens.
    max_depth: int = 3
    # Sequences with at least this relative frequency are broadcast instead of joined. Does not affect scores.
    min_share: float = 1e-6
    # Minimum KL divergence of a context from its parent, in nats: per token, and summed over all its occurrences.
    min_divergence: float = 0.002
    min_evidence: float = 10.0
    # Minimum number of times a token must follow a context to count as a continuation. The root requires only one.
    min_count: int = 5
    discount: float = 2.0

    def __post_init__(self) -> None:
        if (
            self.min_share < MIN_SHARE
            or not 0 < self.discount < self.min_count
            or self.max_depth < 0
        ):
            raise ValueError(
                f"Needed: min_share >= {MIN_SHARE}, 0 < discount < min_count and max_depth >= 0."
            )


@dataclass(frozen=True)
class SuffixTreeModel:
    """A model trained on ``n_tokens`` tokens with a vocabulary of size ``n_kinds``.

    ``n_states`` holds the number of states per context length, starting at one token. ``frequent`` holds the frequent
    sequences, and ``infrequent`` is a staged table of all other states and continuations. Both have the columns
    ``key``, ``weight``, ``at_root`` (true for single tokens) and ``base`` (a single token's gain at the root).
    """

    n_tokens: int
    n_kinds: int
    n_states: list[int]
    frequent: pd.DataFrame
    infrequent: DataFrame


def train_suffix_tree(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTreeModel:
    """Train on the ``text`` of every row, including duplicates, with one pass over the texts per depth.

    A null text is treated as empty and yields only the end token. With no input rows, every token gets probability 1.
    """
    texts = docs.select("text")
    vocabulary = _count_tokens(texts)
    n_tokens, vocab_size = vocabulary.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
    ).first()

    root_exprs = [
        f"{ROOT}L AS suffix",
        f"(n + 1) / {n_tokens + vocab_size + 1} AS probability",
        "log10(n + 1) AS gain",
    ]
    by_depth = [vocabulary.selectExpr("*", f"{SEQUENCE_KEY} AS key", *root_exprs)]
    for depth in range(1, settings.max_depth + 1):
        # Skip contexts that are too rare to have a continuation.
        contexts = by_depth[-1].where(F.col("n") >= settings.min_count)
        if not row_count(contexts):
            break
        counts = _count_next_tokens(
            texts, depth, build_filter(contexts), settings.min_count, n_tokens
        )
        by_depth.append(_smooth_probabilities(counts, contexts, settings.discount))
        drop_staged(counts)
    states = _select_states(by_depth[1:], settings)
    n_states = [row_count(level) for level in states]

    # Keep frequent sequences even if they have no weight, so they never reach the lookup join.
    is_frequent = F.col("n") >= max(settings.min_count, settings.min_share * n_tokens)
    weighted = (
        _compute_sequence_weights(by_depth, states)
        .withColumn("frequent", is_frequent)
        .where("frequent OR in_tree")
    )
    sequences = stage(weighted.drop("n", "in_tree"))
    drop_staged(vocabulary, *by_depth[1:], *states)
    frequent = sequences.where("frequent").drop("frequent").toArrow().to_pandas()
    infrequent = stage(sequences.where("NOT frequent").drop("frequent"))
    drop_staged(sequences)
    return SuffixTreeModel(n_tokens, vocab_size, n_states, frequent, infrequent)


def score_texts(docs: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Return one row per row of ``docs``, with its ``doc_id`` and the log10 probability of its full text.

    ``score`` uses the full tree and ``base_score`` only the root. ``n_tokens`` includes the end token, and
    ``n_known`` counts the tokens seen in training. Texts are read twice and never shuffled. See ``documents``
    for edge-case row handling.
    """
    frequent = WorkerBroadcast(
        docs.sparkSession, FrequentSequences(model.frequent, len(model.n_states) + 1)
    )
    infrequent_filter = WorkerBroadcast(
        docs.sparkSession, build_filter(model.infrequent)
    )
    texts = wrap_documents(docs).selectExpr(
        *DOC_KEY, "bigint(row.doc_id) AS doc_id", "row.text"
    )

    def compute_partial_scores(chunk: pa.RecordBatch) -> dict:
        return {
            **{name: chunk[name] for name in (*DOC_KEY, "doc_id")},
            **frequent.value.partial_scores(chunk["text"]),
        }

    def emit_lookup_keys(chunk: pa.RecordBatch) -> dict:
        text_indices, keys = frequent.value.open_questions(
            chunk["text"], infrequent_filter.value
        )
        return {
            **{name: chunk[name].take(text_indices) for name in DOC_KEY},
            "key": keys,
        }

    columns = [
        *DOC_KEY,
        "doc_id",
        "n_tokens",
        "n_frequent",
        "frequent_base",
        "frequent_weight",
    ]
    partial_scores = stage(
        map_chunks(
            texts,
            compute_partial_scores,
            ", ".join(f"{name} bigint" for name in columns),
        )
    )
    totals = _sum_sequence_weights(
        map_chunks(texts, emit_lookup_keys, "id bigint, variant bigint, key bigint"),
        model.infrequent,
    )
    sum_columns = totals.drop(*DOC_KEY).columns
    # Duplicate rows of a document emit the same lookup keys, so divide the totals by the row count.
    totals = totals.join(partial_scores.groupBy(DOC_KEY).count(), DOC_KEY).selectExpr(
        *DOC_KEY, *[f"{c} div count AS {c}" for c in sum_columns]
    )
    scored = join_without_broadcast(partial_scores, totals, DOC_KEY, "left").fillna(
        0, sum_columns
    )
    frequent.destroy()
    infrequent_filter.destroy()

    unseen_log_prob = -F.col("n_tokens") * math.log10(
        model.n_tokens + model.n_kinds + 1
    )
    return scored.select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.col("n_rare")).alias("n_known"),
        (
            unseen_log_prob + (F.col("frequent_base") + F.col("base")) * _WEIGHT_UNIT
        ).alias("base_score"),
        (
            unseen_log_prob
            + (F.col("frequent_weight") + F.col("weight")) * _WEIGHT_UNIT
        ).alias("score"),
    )


def _sum_sequence_weights(lookup_keys: DataFrame, sequences: DataFrame) -> DataFrame:
    """Join ``lookup_keys`` to ``sequences`` and stage the summed weights per document.

    The lookup keys are the streamed side of a hash join and are never sorted or buffered, so only the sequences
    determine how many tasks are needed. Extra tasks would use more disk, since each emits a partial sum for every
    document it sees.
    """
    spark = lookup_keys.sparkSession
    n_tasks = max(
        2 * spark.sparkContext.defaultParallelism,
        math.ceil(row_count(sequences) / _SEQUENCES_PER_TASK),
    )
    matches = lookup_keys.join(sequences.hint("shuffle_hash"), "key")
    agg_exprs = (
        F.count_if("at_root").alias("n_rare"),
        F.sum("base").alias("base"),
        F.sum("weight").alias("weight"),
    )
    with setting(spark, "spark.sql.shuffle.partitions", str(n_tasks)):
        return stage(matches.groupBy(DOC_KEY).agg(*agg_exprs))


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Stage the count ``n`` of each ``token``, with the root as its ``context``."""

    def emit_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for counts in _count_partition(batches, depth=0, counted=None):
            yield from counts.to_batches(100_000)

    counts = texts.mapInArrow(
        emit_partial_counts, "context bigint, token bigint, n bigint"
    )
    return stage(counts.groupBy("context", "token").agg(F.sum("n").alias("n")))


def _count_next_tokens(
    texts: DataFrame, depth: int, counted: np.ndarray, min_count: int, n_tokens: int
) -> DataFrame:
    """Stage the count ``n`` of each ``token`` after each ``context`` of ``depth`` tokens, where ``n >= min_count``.

    Most sequences occur only once per task, so there are almost as many partial counts as input tokens. They are
    shuffled as arrays, grouped by sequence hash. The group count scales with ``n_tokens`` to keep group size bounded.
    """
    context_filter = WorkerBroadcast(texts.sparkSession, counted)
    n_groups = task_count_for_rows(texts.sparkSession, n_tokens)

    def emit_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for counts in _count_partition(batches, depth, context_filter.value):
            yield from (
                _pack_counts_by_group(batch, n_groups)
                for batch in counts.to_batches(_COUNTED_AT_ONCE // 4)
            )

    def merge_counts(group: pa.Table) -> pa.Table:
        counts = pa.table(
            {name: pc.list_flatten(group[name]) for name in ("context", "token", "n")}
        )
        totals = counts.group_by(["context", "token"], use_threads=False).aggregate(
            [("n", "sum")]
        )
        return totals.filter(
            pc.greater_equal(totals["n_sum"], min_count)
        ).rename_columns({"n_sum": "n"})

    counts = texts.mapInArrow(
        emit_partial_counts,
        "group bigint, context array<bigint>, token array<bigint>, n array<bigint>",
    )
    continuations = stage(
        counts.groupBy("group").applyInArrow(
            merge_counts, "context bigint, token bigint, n bigint"
        )
    )
    context_filter.destroy()
    return continuations


def _count_partition(
    batches: Iterable[pa.RecordBatch], depth: int, counted: np.ndarray | None
) -> Iterator[pa.Table]:
    buffer = []
    for chunk in iter_chunks(batches):
        buffer.append(
            pa.record_batch(
                [*find_continuations(chunk["text"], depth, counted)],
                ["context", "token"],
            )
        )
        if sum(map(len, buffer)) >= _COUNTED_AT_ONCE:
            counts, buffer = _count_occurrences(buffer), []
            yield counts
    if buffer:
        yield _count_occurrences(buffer)


def _count_occurrences(occurrences: list[pa.RecordBatch]) -> pa.Table:
    groups = pa.Table.from_batches(occurrences).group_by(
        ["context", "token"], use_threads=False
    )
    return groups.aggregate([([], "count_all")]).rename_columns({"count_all": "n"})


def _pack_counts_by_group(counts: pa.RecordBatch, n_groups: int) -> pa.RecordBatch:
    """Return one row per hash ``group``, with each column of ``counts`` packed into an array."""
    group_ids = (
        sequence_key(counts["context"].to_numpy(), counts["token"].to_numpy())
        % n_groups
    )
    sorted_counts = counts.take(
        np.argsort(group_ids.astype(np.min_scalar_type(n_groups)), kind="stable")
    )
    sizes = np.bincount(group_ids)
    offsets = pa.array(np.r_[0, sizes[sizes > 0].cumsum()], pa.int32())
    arrays = {
        name: pa.ListArray.from_arrays(offsets, sorted_counts[name])
        for name in counts.column_names
    }
    return pa.record_batch({"group": np.flatnonzero(sizes), **arrays})


def _smooth_probabilities(
    counts: DataFrame, lower_order: DataFrame, discount: float
) -> DataFrame:
    """Stage the continuations of ``lower_order`` with their smoothed ``probability``, parent probability and ``gain``.

    ``key`` identifies the context plus its continuation, and ``suffix`` the same sequence without its oldest token.
    """
    discounted_totals = counts.groupBy("context").agg(
        (F.sum("n") - discount * F.count("*")).alias("claimed")
    )
    lower_order = lower_order.hint("merge")
    contexts = discounted_totals.join(
        lower_order.selectExpr("key AS context", "suffix AS parent", "n AS n_context"),
        "context",
    )
    contexts = stage(
        contexts.withColumn("escape", F.expr("1 - claimed / n_context")).drop("claimed")
    )
    parent_probs = lower_order.selectExpr(
        "context AS parent", "token", "key AS suffix", "probability AS inherited"
    )
    continuations = stage(
        join_staged(counts, contexts, ["context"])
        .join(parent_probs, ["parent", "token"])
        .withColumn(
            "probability",
            (F.col("n") - discount) / F.col("n_context") + F.expr("escape * inherited"),
        )
        .withColumn("gain", F.expr("log10(probability / (escape * inherited))"))
        .withColumn("key", F.expr(SEQUENCE_KEY))
    )
    drop_staged(contexts)
    return continuations


def _evaluate_divergence(continuations: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the ``parent``, ``escape`` and ``diverges`` flag of each context that has continuations."""
    # A token that is not a continuation has the parent's probability scaled by the escape probability.
    kl_divergence = F.expr(
        "sum(probability * ln(probability / inherited)) + escape * (1 - sum(inherited)) * ln(escape)"
    )
    diverges = (kl_divergence >= settings.min_divergence) & (
        F.col("n_context") * kl_divergence >= settings.min_evidence
    )
    return continuations.groupBy("context", "parent", "n_context", "escape").agg(
        diverges.alias("diverges")
    )


def _select_states(
    continuations_by_depth: list[DataFrame], settings: TreeSettings
) -> list[DataFrame]:
    """Stage the diverging contexts and their ancestors, one DataFrame per context length starting at one token."""
    states = []
    for continuations in reversed(continuations_by_depth):
        candidates = _evaluate_divergence(continuations, settings)
        is_state = F.col("diverges")
        if states:
            parents = (
                states[0].selectExpr("parent AS context", "true AS needed").distinct()
            )
            candidates = candidates.join(parents.hint("merge"), "context", "left")
            is_state = is_state | F.col("needed")
        states.insert(
            0, stage(candidates.where(is_state).select("context", "parent", "escape"))
        )
    return states


def _compute_sequence_weights(
    by_depth: list[DataFrame], states: list[DataFrame]
) -> DataFrame:
    """Compute the weights of every counted sequence, flagging states and their continuations as ``in_tree``."""
    columns = "key", "context", "n", "gain"
    levels = [
        table.selectExpr(*columns, f"{depth} = 0 AS at_root")
        for depth, table in enumerate(by_depth)
    ]
    flagged_levels = [levels[0].withColumn("follows", F.lit(True))]
    for level, contexts in zip(levels[1:], states):
        flagged_levels.append(
            level.join(
                contexts.selectExpr("context", "true AS follows").hint("merge"),
                "context",
                "left",
            )
        )
    sequences = reduce(DataFrame.unionByName, flagged_levels)
    if states:
        escape_probs = reduce(DataFrame.union, states).selectExpr(
            "context AS key", "escape"
        )
        sequences = sequences.join(escape_probs.hint("merge"), "key", "left")
    else:
        sequences = sequences.withColumn("escape", F.lit(None).cast("double"))
    return sequences.selectExpr(
        "key",
        "n",
        "at_root",
        "follows IS NOT NULL OR escape IS NOT NULL AS in_tree",
        f"bigint(rint(if(at_root, gain, 0) / {_WEIGHT_UNIT!r}D)) AS base",
        f"bigint(rint((if(follows, gain, 0) + coalesce(log10(escape), 0)) / {_WEIGHT_UNIT!r}D)) AS weight",
    )
