"""Synthetic data generators and assertion helpers shared by the corpus tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockcast.llm.statements import load_sql
from tests.support import assert_tables_equal, run_duckdb_query

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = """
    digest hash kept id content row size key name count bucket target width blob rules host found
    before start epochs last_key item_id payload original node a.b""".split()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: object, n_words: int) -> str:
    """Generate random words. Texts from different seeds have no phrases in common."""
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices("ghijklmnop", k=6)) for _ in range(n_words))


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    """Replace the words at the given positions with `word`."""
    return " ".join(
        word if i in positions else old for i, old in enumerate(text.split())
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with collision-prone names that operators must pass through unchanged."""
    extra_cols = [
        lit(name).alias(name) for name in CLASHING_NAMES if name not in df.columns
    ]
    return df.select("*", *extra_cols)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of `doc_id`, `text`, any `extra_schema` fields, then clashing columns."""
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    return with_clashing_columns(table(spark, rows, schema))


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with at most three partitions, cached for repeated reads."""
    return spark.createDataFrame(list(rows), schema).coalesce(3).cache()


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each distinct row, using only `columns` if given."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def groups_of(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def assert_matches_sql(result_df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that a job's result matches the reference SQL run in DuckDB on `data_dir`."""
    table_names = ("documents", "benchmark", "pages")
    tables = {name: pq.read_table(f"{data_dir}/{name}.parquet") for name in table_names}
    assert_tables_equal(
        result_df.toArrow(), run_duckdb_query(data_dir, load_sql(query_name), **tables)
    )


def assert_no_python_udfs(plans: list[str]) -> None:
    """Assert that query plans were captured and that none contains a Python UDF."""
    assert plans
    assert not [
        plan for plan in plans if re.search("EvalPython|InPandas|InArrow", plan)
    ]
