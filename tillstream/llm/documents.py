"""Document keys, and helpers for joining operator results back to the input rows.

Documents have an integer ``doc_id`` and a ``text``. Rows that match on both are duplicates of the
same document. Documents are ordered by id, nulls last, with ties broken by a hash of the text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.staging import staged
from tillstream.operators.groups import salted_join, split_on_hot_keys
from tillstream.operators.ordered import running_count, with_window_measures

DOC_KEY_COLUMNS = ["id", "text_hash"]
_NULL_ID_SENTINEL = 2**63 - 1


def sort_id() -> Column:
    """Return ``doc_id`` as a long, replacing null with a sentinel that sorts last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))


def select_with_doc_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the non-null document key (`DOC_KEY_COLUMNS`) and the given columns."""
    return docs.select(
        sort_id().alias("id"), F.xxhash64("text").alias("text_hash"), *columns
    )


def to_doc_id(id_column: str = "id") -> Column:
    """Convert a document key's id back to ``doc_id``, restoring nulls."""
    return F.nullif(F.col(id_column), F.lit(_NULL_ID_SENTINEL)).alias("doc_id")


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Add the document key and nest the input columns in a ``row`` struct to avoid name clashes."""
    return select_with_doc_key(docs, F.struct("*").alias("row"))


def join_and_number_duplicates(
    rows: DataFrame, results: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join `wrap_rows` output to ``results`` and number duplicates from 1 in ``repeat``.

    Duplicates are ordered by the JSON of their non-text columns, so numbering is deterministic.
    Hot keys are numbered and joined across multiple tasks to avoid skew.
    """
    tiebreaker = F.to_json(F.col("row").dropFields("text"))

    def join_regular_keys(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(tiebreaker))
        return df.join(results, list(keys)).withColumn("repeat", row_number)

    def join_hot_keys(df: DataFrame) -> DataFrame:
        numbered = with_window_measures(
            df.withColumn("others", tiebreaker),
            keys,
            ["others"],
            repeat=running_count(),
        )
        return salted_join(staged(numbered.drop("others")), results, keys, "repeat")

    return split_on_hot_keys(rows, ["id"], join_regular_keys, join_hot_keys)


def unwrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Restore the rows nested by `wrap_rows`, adding or replacing the given columns."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")
