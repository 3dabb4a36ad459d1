"""Cluster near-duplicates using ProbMinHash signatures, LSH banding and exact verification on weighted shingles.

Two texts share an edge if their probability Jaccard similarity meets the threshold, and clusters are the connected
components. Any two such texts that share a band, and therefore a bucket, end up in the same cluster. The pairs in a
bucket are never materialised, regardless of its size:

1. Collapse exact duplicates into a single node.
2. Verify each node against its bucket's pivot (lowest node ID). This resolves almost all buckets, even large ones.
3. In buckets that still contain multiple clusters, prune nodes that share too little weight with other clusters.
   This resolves large groups of texts that only have a passage in common.
4. Compare the remaining nodes block by block, as matrices. Skip pairs within the largest cluster, and pairs where both
   nodes have too much unique content, such as pages generated from one template. Each block pair emits only edges
   that merge clusters.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopreach.llm.documents import (
    join_without_broadcast,
    join_staged,
    wrap_documents,
    unwrap_documents,
)
from stopreach.llm.probminhash import Shingles, compute_band_keys, similarity_bounds
from stopreach.llm.tasks import map_chunks
from stopreach.operators.components import with_component
from stopreach.operators.ordered import top_n_per_group
from stopreach.session import task_count
from stopreach.sources.scratch import row_count, stage, stage_result

# Target bytes of text per block. Each text counts as at least a thousandth of a block.
BLOCK_BYTES = 1 << 20

_TEXTS_PER_BLOCK = 1000
# Each block holds one kind of node, a bitmask of these two flags. An edge needs each flag on at least one endpoint.
_GUEST, _CENTRAL, _N_KINDS = 1, 2, 4
# Texts are identified by two 64-bit hashes.
_TEXT_KEY = ["variant", "check"]
# Floating-point tolerances for exact similarities and for their single-precision upper bounds.
_EXACT_SLACK, _BOUND_SLACK = 1e-9, 1e-3


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_size) ** n_bands``. With the
    defaults, this false negative rate is 3e-6 at 0.8 and 4e-13 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.n_bands, self.band_size) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the sizes 1 or more."
            )


def find_near_copies(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add each document's cluster ID (``class_id``), cluster row count (``class_size``) and ``representative`` flag.

    The representative is the document with the lowest ``doc_id``, with ties broken by text hash, and its ``doc_id``
    is the ``class_id``. Words are split on ASCII whitespace, with A-Z lower-cased. Texts shorter than one shingle
    match only if all their words match, so all texts without words form one cluster. See ``documents`` for other
    edge cases.
    """
    rows = _key_by_text(docs)
    nodes = stage_result(docs.sparkSession, lambda: _cluster_texts(rows, likeness))
    clusters = _summarise_clusters(nodes).where("n_rows > 1")
    rows = join_without_broadcast(
        rows,
        join_staged(nodes.select(*_TEXT_KEY, "label"), clusters, ["label"]),
        _TEXT_KEY,
        "left",
    )
    return unwrap_documents(
        rows,
        class_id=F.coalesce("first.doc_id", F.col("row.doc_id").cast("bigint")),
        class_size=F.coalesce("n_rows", F.lit(1)),
        representative=F.expr(
            "first IS NULL OR (first.id, first.variant, first.check) = (id, variant, check)"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each cluster's representative row, unchanged and exactly once even if the input repeats it."""
    rows = _key_by_text(docs)
    key_columns = ["id", *_TEXT_KEY]
    nodes = stage_result(docs.sparkSession, lambda: _cluster_texts(rows, likeness))
    unique_rows = top_n_per_group(rows, key_columns, ["id"], 1, "listing")
    return unwrap_documents(
        join_without_broadcast(
            unique_rows,
            _summarise_clusters(nodes).select("first.*"),
            key_columns,
            "semi",
        )
    )


def _key_by_text(docs: DataFrame) -> DataFrame:
    return wrap_documents(
        docs, check=F.xxhash64(F.lit(1), F.coalesce("text", F.lit("")))
    )


def _summarise_clusters(nodes: DataFrame) -> DataFrame:
    """Return the representative document (``first``) and row count (``n_rows``) for each cluster ``label``."""
    representative = F.min(F.struct("id", *_TEXT_KEY, "doc_id")).alias("first")
    return nodes.groupBy("label").agg(representative, F.sum("n_rows").alias("n_rows"))


def _cluster_texts(rows: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text, with its cluster ``label``."""
    nodes = stage(_build_text_nodes(rows, likeness))
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    pivots = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), F.count("*").alias("n"))
        .where("n > 1")
    )
    members = stage(join_staged(members, pivots.drop("n"), ["bucket"]))
    texts = stage(
        _get_node_texts(rows, nodes.join(members.select("node"), "node", "semi"))
    )

    clusters = stage(
        _merge_clusters(
            texts.selectExpr("node", "node AS label"),
            _find_pivot_edges(members, texts, likeness),
        )
    )
    candidates = stage(_find_candidate_nodes(members, clusters, texts, likeness))
    if row_count(candidates):
        clusters = stage(
            _merge_clusters(
                clusters, _find_cross_cluster_edges(candidates, texts, likeness)
            )
        )
    return (
        nodes.drop("buckets")
        .join(clusters, "node", "left")
        .withColumn("label", F.coalesce("label", "node"))
    )


def _build_text_nodes(rows: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Build one ``node`` per distinct text, with its LSH ``buckets``, minimum ``id`` and ``doc_id``, and ``n_rows``."""

    def assign_buckets(chunk: pa.RecordBatch) -> dict:
        texts = chunk["text"].dictionary_encode(null_encoding="encode")
        keys = compute_band_keys(
            Shingles.of(texts.dictionary, likeness.shingle_words),
            likeness.n_bands,
            likeness.band_size,
        )
        buckets = pa.FixedSizeListArray.from_arrays(
            keys.view(np.int64).ravel(), likeness.n_bands
        ).take(texts.indices)
        return {
            **{name: chunk[name] for name in columns},
            "buckets": buckets.cast(pa.list_(pa.int64())),
        }

    columns = [*_TEXT_KEY, "id", "doc_id"]
    schema = ", ".join(f"{name} bigint" for name in columns) + ", buckets array<bigint>"
    bucketed = map_chunks(
        rows.selectExpr(*_TEXT_KEY, "id", "bigint(row.doc_id) AS doc_id", "row.text"),
        assign_buckets,
        schema,
    )
    min_ids = [F.min(name).alias(name) for name in ("id", "doc_id")]
    nodes = bucketed.groupBy(_TEXT_KEY).agg(
        *min_ids, F.count("*").alias("n_rows"), F.first("buckets").alias("buckets")
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _get_node_texts(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row per ``node``, with its ``text``."""
    node_texts = join_without_broadcast(
        rows.select("id", *_TEXT_KEY, "row.text"),
        nodes.select("id", *_TEXT_KEY, "node"),
        ["id", *_TEXT_KEY],
    )
    return top_n_per_group(node_texts, ["node"], ["id"], 1, "listing").select(
        "node", "text"
    )


def _merge_clusters(clusters: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the clusters ``a`` and ``b`` of each edge, and return each ``node`` with its updated ``label``."""
    labels = clusters.selectExpr("0L AS area_id", "label AS node", "node AS member")
    components = with_component(labels, edges.selectExpr("0L AS area_id", "a", "b"))
    return components.selectExpr("member AS node", "component AS label")


def _find_pivot_edges(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    def verify_pairs(chunk: pa.RecordBatch) -> dict:
        encoded = pa.concat_arrays(
            [chunk["text"], chunk["pivot_text"]]
        ).dictionary_encode(null_encoding="encode")
        shingles = Shingles.of(encoded.dictionary, likeness.shingle_words)
        similarities = np.array(
            [
                shingles.similarity(*pair)
                for pair in encoded.indices.to_numpy().reshape(2, -1).T
            ]
        )
        is_match = similarities >= likeness.threshold - _EXACT_SLACK
        return {
            "a": chunk["node"].filter(is_match),
            "b": chunk["pivot"].filter(is_match),
        }

    pairs = (
        members.where("node <> pivot")
        .select("node", "pivot")
        .distinct()
        .join(texts, "node")
    )
    pairs = pairs.join(texts.selectExpr("node AS pivot", "text AS pivot_text"), "pivot")
    return map_chunks(pairs, verify_pairs, "a bigint, b bigint")


def _find_candidate_nodes(
    members: DataFrame,
    clusters: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return nodes that may still match another cluster, with ``label`` and ``central``, once per ``arena``.

    ``arena`` is the comparison group key. It is the label of the bucket's largest cluster, so all buckets dominated
    by the same cluster are processed together, once.
    """
    labelled = stage(
        members.where("node <> pivot")
        .join(clusters, "node")
        .select("bucket", "node", "label")
    )
    unresolved = stage(_filter_multi_cluster_buckets(labelled).drop("arena"))
    if not row_count(unresolved):
        return unresolved.selectExpr(
            "label AS arena", "node", "label", "true AS central"
        )
    candidates = _filter_by_shared_weight(
        unresolved.select("node", "label").distinct().join(texts, "node"), likeness
    )
    return (
        _filter_multi_cluster_buckets(stage(unresolved.join(candidates, "node")))
        .drop("bucket")
        .distinct()
    )


def _filter_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that contain multiple clusters, adding the largest cluster's label as ``arena``."""
    cluster_sizes = members.groupBy("bucket", "label").count()
    largest_cluster = F.max_by("label", F.struct("count", "label")).alias("arena")
    buckets = (
        cluster_sizes.groupBy("bucket")
        .agg(largest_cluster, F.count("*").alias("n_classes"))
        .where("n_classes > 1")
    )
    return join_staged(members, buckets.drop("n_classes"), ["bucket"])


def _filter_by_shared_weight(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Keep nodes that share enough shingle weight with other clusters. The shared fraction bounds their similarity.

    Two nodes with shared fractions ``a`` and ``b`` have similarity at most ``1 / (1 / a + 1 / b - 1)``. To meet the
    threshold ``t``, one of them must therefore be ``central``, meaning its fraction is at least ``2 t / (1 + t)``.
    """

    def explode_shingles(chunk: pa.RecordBatch) -> dict:
        shingles = Shingles.of(chunk["text"], likeness.shingle_words)
        node_columns = {
            name: chunk[name].take(shingles.text_of) for name in ("node", "label")
        }
        return {
            **node_columns,
            "shingle": shingles.hashes.view(np.int64),
            "share": shingles.shares,
        }

    repartitioned = texts.repartition(task_count(texts.sparkSession), "node")
    shingles = map_chunks(
        repartitioned,
        explode_shingles,
        "node bigint, label bigint, shingle bigint, share double",
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("several")
    )
    shared_shingles = join_staged(
        shingles, shingle_flags.where("several").select("shingle"), ["shingle"], "semi"
    )
    overlap = shared_shingles.groupBy("node").agg(F.sum("share").alias("share"))
    is_central = (
        F.col("share")
        >= 2 * likeness.threshold / (1 + likeness.threshold) - _BOUND_SLACK
    )
    return overlap.where(F.col("share") >= likeness.threshold - _BOUND_SLACK).select(
        "node", is_central.alias("central")
    )


def _find_cross_cluster_edges(
    candidates: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Within each ``arena``, compare nodes outside the dominant cluster with each other and with that cluster.

    Nodes outside the dominant cluster are flagged ``_GUEST``. Each kind of node is hash-partitioned into its own
    blocks. A task compares two blocks, where at least one is ``_GUEST`` and at least one is ``_CENTRAL``.
    """
    block_fraction = F.greatest(
        F.octet_length("text") / BLOCK_BYTES, F.lit(1 / _TEXTS_PER_BLOCK)
    )
    kind = F.expr(f"if(label <> arena, {_GUEST}, 0) | if(central, {_CENTRAL}, 0)")
    nodes = stage(
        candidates.join(texts, "node").withColumns(
            {"kind": kind, "load": block_fraction}
        )
    )
    blocks_per_kind = nodes.groupBy("arena", "kind").agg(
        F.expr("ceil(sum(least(load, 1))) AS n")
    )
    block_counts = blocks_per_kind.groupBy("arena").agg(
        F.map_from_entries(F.collect_list(F.struct("kind", "n"))).alias("n_blocks")
    )
    block_assignments = (
        join_staged(nodes, block_counts, ["arena"])
        .selectExpr(
            "*", f"kind + {_N_KINDS} * pmod(xxhash64(node), n_blocks[kind]) AS block"
        )
        .selectExpr("*", "explode(n_blocks) AS (partner_kind, n_partners)")
        .where(f"(kind | partner_kind) = {_GUEST | _CENTRAL}")
        .selectExpr(
            "*",
            f"explode(sequence(partner_kind, {_N_KINDS} * n_partners - 1, {_N_KINDS})) AS partner",
        )
    )
    tiles = block_assignments.selectExpr(
        "arena",
        "least(block, partner) AS left",
        "greatest(block, partner) AS right",
        "block",
        "label",
        "text",
    )
    tile_key = ["arena", "left", "right"]
    tiles = tiles.repartition(task_count(texts.sparkSession), *tile_key).groupBy(
        tile_key
    )
    return tiles.applyInArrow(
        lambda tile: _link_blocks(tile, likeness), "a bigint, b bigint"
    ).distinct()


def _link_blocks(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of verified edges between clusters, comparing two blocks or one block with itself."""
    tile = tile.sort_by("block")
    block_ids = tile["block"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    n_left = np.sum(block_ids == tile["left"][0].as_py())
    right_start = np.sum(block_ids < tile["right"][0].as_py())
    edges = []
    if n_left and right_start < len(tile):
        shingles = Shingles.of(tile["text"].combine_chunks(), likeness.shingle_words)
        bounds = similarity_bounds(
            shingles[0:n_left], shingles[right_start : len(tile)]
        )
        is_candidate = bounds >= likeness.threshold - _BOUND_SLACK
        for i in range(n_left):
            for j in right_start + np.flatnonzero(
                is_candidate[i] & (labels[right_start:] != labels[i])
            ):
                in_different_clusters = labels[j] != labels[i]
                if (
                    in_different_clusters
                    and shingles.similarity(i, j) >= likeness.threshold - _EXACT_SLACK
                ):
                    edges.append((labels[i], labels[j]))
                    labels[labels == labels[j]] = labels[i]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])
