"""Documents table helpers that handle nulls, duplicate IDs and column name collisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.errors import LayoutError
from feedloom.scratch import materialize_as_table

REQUIRED_COLUMNS = ("doc_id", "text")
OPTIONAL_COLUMNS = {"lang": "string", "source": "string", "n_chars": "bigint"}

# Composite key that identifies and orders documents in a working table. Neither column is ever null.
KEY = ["doc", "variant"]

_NULL_ID_SENTINEL = 2**63 - 1


def to_working_table(docs: DataFrame) -> DataFrame:
    """Add the :data:`KEY` columns and ``content`` (the text, or an empty string if null), and alias extra columns.

    Optional columns missing from ``docs`` are added as nulls.
    """
    df = alias_extra_columns(docs, REQUIRED_COLUMNS, list(OPTIONAL_COLUMNS))
    null_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in OPTIONAL_COLUMNS.items()
        if name not in docs.columns
    }
    doc_key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL))
    return df.withColumns(
        {
            **null_columns,
            "content": _text_or_empty(),
            "doc": doc_key,
            "variant": F.xxhash64(_text_or_empty()),
        }
    )


def restore_columns(df: DataFrame, docs: DataFrame, *added: str) -> DataFrame:
    """Project a working table back to the original columns of ``docs``, followed by the ``added`` columns."""
    name_pairs = zip(
        _working_names(docs, [*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS]), docs.columns
    )
    return df.select(
        *(
            F.col(alias).alias(name)
            for alias, name in name_pairs
            if name.lower() not in added
        ),
        *added,
    )


def update_text(df: DataFrame, condition: Column, new_text: Column) -> DataFrame:
    """Replace ``text`` and recompute ``n_chars`` for the working table rows that match ``condition``."""
    length = F.length("text").cast(df.schema["n_chars"].dataType)
    df = df.withColumn("text", F.when(condition, new_text).otherwise(F.col("text")))
    return df.withColumn(
        "n_chars", F.when(condition, length).otherwise(F.col("n_chars"))
    )


def attach_results(
    df: DataFrame, results: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Apply :func:`join_results` to a working table, recomputing ``content`` to avoid shuffling the text twice."""
    return join_results(df.drop("content"), results, join_keys, how).withColumn(
        "content", _text_or_empty()
    )


def join_results(
    df: DataFrame, results: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``df`` to ``results``, which has one row per key. ``df`` is expensive, so it is scanned only once.

    Results grow with the corpus, so they are never broadcast. They are materialized first so that both join
    inputs come directly from a shuffle, which lets adaptive query execution (AQE) split skewed partitions.
    """
    return df.join(materialize_as_table(results).hint("merge"), list(join_keys), how)


def key_to_doc_id(doc_key: Column) -> Column:
    """Convert the ``doc`` key column back to the original nullable ``doc_id``."""
    return F.nullif(doc_key, F.lit(_NULL_ID_SENTINEL))


def alias_extra_columns(
    df: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Give unlisted columns positional aliases. If a listed name is duplicated, only the first column keeps it."""
    if missing := [name for name in required if name not in df.columns]:
        raise LayoutError(f"the table lacks the columns: {', '.join(missing)}")
    return df.toDF(*_working_names(df, [*required, *optional]))


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _working_names(df: DataFrame, known_columns: Sequence[str]) -> list[str]:
    names = df.columns
    return [
        name if name in known_columns and names.index(name) == i else f"given_{i}"
        for i, name in enumerate(names)
    ]
