"""Small synthetic corpora and assertion helpers for the corpus tests."""

import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tillstream.llm.jobs import get_job_sql

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's  we'LL\n\n\nsee:    x 　 y\u0085z  ",
    "日本語のテキスト、そして🙂🙂 emoji ́\x00\x1c nul",
    "a\n\n",
    "b<|endoftext|> 12,345.67e-3 ''s !'t",
]
# Hypothesis strategy for texts that exercise boundary cases in the pre-tokenization pattern.
tricky_texts = st.lists(
    st.sampled_from([*" \n\t\r'sd1a.-é²字  　\u0085«€\x1c", "'re", "  ", " the"]),
    max_size=14,
).map("".join)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ids_of(packed):
    return np.frombuffer(packed, "<u4").tolist()


def create_df(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)


def with_extra_columns(df, *column_names):
    """Add columns to test for collisions with an operator's own names; each holds its own name."""
    return df.withColumns({name: F.lit(name) for name in column_names})


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def assert_job_matches_sql(job, spark, data_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir) / name}.parquet'"
            )
        expected = pa.table(conn.sql(get_job_sql(job.__name__)))
    result_df = job(spark, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
