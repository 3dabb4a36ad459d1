"""Shared helpers for operators on document DataFrames, which must have ``doc_id`` and ``text`` columns.

Every operator follows these rules:

* Null text is treated as empty and remains null in the output.
* A null ``doc_id`` sorts last.
* Rows with the same ``doc_id`` and text are duplicates of one document, and each gets that document's result.
  Rows that share only the ``doc_id`` are different documents.
* Other columns are passed through regardless of name, unless a result column of the same name overwrites them.
* Empty input produces empty output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopreach.sources.scratch import stage

# Composite key of a document in intermediate tables: a non-null ID and a hash of the text.
DOC_KEY = ["id", "variant"]
MAX_ID = 2**63 - 1


def wrap_documents(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the original columns in a ``row`` struct and add the ``DOC_KEY`` columns and ``extra_columns``."""
    return docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_ID)).alias("id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("variant"),
        *[column.alias(name) for name, column in extra_columns.items()],
    )


def unwrap_documents(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by ``wrap_documents`` and add ``results``.

    If there is an ``n_chars`` column, it is recomputed for rows whose ``text`` changed.
    """
    input_fields = {field.name.lower(): field for field in rows.schema["row"].dataType}
    columns = {
        name: F.col("row")[field.name].alias(field.name)
        for name, field in input_fields.items()
    }
    if "text" in results and "n_chars" in input_fields:
        new_length = F.length(results["text"]).cast(input_fields["n_chars"].dataType)
        is_unchanged = results["text"].eqNullSafe(F.col("row.text"))
        results["n_chars"] = F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            new_length
        )
    columns.update({name: result.alias(name) for name, result in results.items()})
    return rows.select(*columns.values())


def join_staged(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Stage a lookup table of any size and join it to rows whose join keys may be skewed.

    Staging gives Spark the lookup's actual size, so it is broadcast only if it is small. Otherwise both
    sides are reshuffled, which lets adaptive query execution split the skewed partitions.
    """
    return rows.join(stage(lookup), list(keys), how)


def join_without_broadcast(
    docs: DataFrame, results: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join documents with their results, which grow with the corpus and so are never broadcast."""
    return docs.join(stage(results).hint("merge"), list(keys), how)
