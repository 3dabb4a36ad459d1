"""Per-document reports that run each operator with its production settings on the tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopreach.llm.decontamination import find_contamination
from stopreach.llm.line_dedup import remove_repeated_lines
from stopreach.llm.mixing import mix_sources_with_metadata
from stopreach.llm.near_dedup import find_near_copies
from stopreach.llm.quality import judge_quality
from stopreach.llm.sharding import write_shards
from stopreach.llm.substring_dedup import remove_repeated_passages
from stopreach.llm.suffix_tree import score_texts, train_suffix_tree
from stopreach.llm.token_files import read_token_files, write_token_files
from stopreach.llm.tokenizing import TextEncoder
from stopreach.sources.scratch import new_folder
from stopreach.sources.tables import spread_if_small, table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with all its columns."""
    path = table_path(data_dir, "documents")
    return spread_if_small(spark.read.parquet(path), path, "doc_id")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``benchmark`` table, with columns ``item_id`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark passages, and which items they match."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("hit_spans").cast("bigint").alias("n_passages"),
    )


def substring_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document has in passages duplicated from earlier ones, and a digest of the rest."""
    normalised_text = F.trim(
        F.regexp_replace(
            "text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        _digest(normalised_text).alias("kept_sha256"),
        F.size("removed_spans").cast("bigint").alias("n_cuts"),
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many lines are removed from each document as duplicate three-line spans, and a digest of the rest."""
    return remove_repeated_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        F.col("n_lines").cast("bigint"),
        F.size("removed_lines").cast("bigint").alias("n_removed"),
        _digest(F.col("text")).alias("kept_sha256"),
    )


def shard_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents as shards to the new directory ``output``, and read back each one's shard assignment."""
    sharded_docs = write_shards(
        read_documents(spark, data_dir), output or new_folder(spark, "shards")
    )
    return sharded_docs.selectExpr(
        "doc_id", "shard", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under a suffix tree model trained on 6/7 of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = F.expr("crc32(string(doc_id)) % 7 <=> 2")
    model = train_suffix_tree(docs.where(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    scores = score_texts(docs, model).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster of exact and near-duplicates, identified by the cluster's lowest ``doc_id``."""
    clustered_docs = find_near_copies(read_documents(spark, data_dir))
    return clustered_docs.select(
        "doc_id", "class_id", "class_size", F.col("representative").alias("kept")
    )


def token_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files ordered by ``doc_id``, and read back each one's offset."""
    return tokenise_and_index(
        read_documents(spark, data_dir), "doc_id", output, tokenizer_dir
    )


def tokenise_and_index(
    docs: DataFrame,
    sort_column: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files to the new directory ``output``, and read back each document's offset and checksum.

    ``tokenizer_dir`` must contain ``TOKENIZER_FILE``, and defaults to the environment variable ``TOKENIZER_DIR``.
    """
    output_dir = output or new_folder(docs.sparkSession, "tokens")
    encoder = TextEncoder(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_ID,
        by_word=True,
    )
    write_token_files(docs, output_dir, encoder, [sort_column])
    tokenised_docs = read_token_files(docs.sparkSession, output_dir)
    return tokenised_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the filters, using ``source`` as the host."""
    return judge_quality(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        F.size("boilerplate_lines").cast("bigint").alias("n_boilerplate_lines"),
        "n_boilerplate_words",
    )


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document copy in a shuffled mix, weighting each source by the square root of its size."""
    return mix_sources_with_metadata(read_documents(spark, data_dir))


def _digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)
