"""Helpers for document keys and text columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.salting import unique_column_name

WHITESPACE = " \t\n\x0b\x0c\r"
MAX_DOC_ID = 2**63 - 1
DOC_KEY_COLUMNS = ("doc", "variant")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def doc_id_sort_key() -> Column:
    """Return ``doc_id`` as a non-null long, with null ids mapped to ``MAX_DOC_ID`` so that they sort last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))


def document_key() -> dict[str, Column]:
    """Return a composite key (id and text hash) that identifies a document even if its id is null or reused."""
    return dict(zip(DOC_KEY_COLUMNS, (doc_id_sort_key(), F.xxhash64(text_or_empty()))))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def select_with_doc_key(docs: DataFrame, **columns: Column) -> DataFrame:
    """Select only the document key and the given columns, so intermediate names cannot collide with input columns."""
    return docs.select(*alias_columns({**document_key(), **columns}))


def select_one_row_per_key(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return one unchanged row of ``docs`` for each document key in ``doc_keys``."""
    key_aliases = {name: unique_column_name(docs, name) for name in DOC_KEY_COLUMNS}
    keyed_docs = docs.withColumns(
        {key_aliases[name]: key for name, key in document_key().items()}
    )
    keys_df = doc_keys.select(
        *(F.col(name).alias(key_aliases[name]) for name in DOC_KEY_COLUMNS)
    )
    return (
        keyed_docs.join(keys_df, keys_df.columns, "left_semi")
        .dropDuplicates(keys_df.columns)
        .drop(*keys_df.columns)
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` reads it for every array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
