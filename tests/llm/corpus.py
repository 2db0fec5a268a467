"""Helpers for building small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random
from collections import Counter
from collections.abc import Callable, Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\r\n\v\f",
    "\0",
    "é",
    "日本語の文章 😀",
    "x" * 300_000,
]
EDGE_CASE_ROWS = list(enumerate(EDGE_CASE_TEXTS, start=9000))


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text` with at most three partitions."""
    return make_df(spark, records, "doc_id bigint, text string").coalesce(3)


def words(count: int, seed: object) -> list[str]:
    """Generate random words that are very unlikely to collide across seeds."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("aeioubdfgklmnprstü", k=rng.randint(3, 11)))
        for _ in range(count)
    ]


def random_text(count: int, seed: object) -> str:
    return " ".join(words(count, seed))


def replace_random_words(text: str, count: int, seed: object) -> str:
    """Return `text` with `count` randomly chosen words replaced."""
    tokens = text.split(" ")
    for pos, word in zip(
        random.Random(str(seed)).sample(range(len(tokens)), count),
        words(count, (seed, "new")),
    ):
        tokens[pos] = word
    return " ".join(tokens)


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each distinct combination of values in `columns`."""
    return Counter(map(tuple, df.select(*columns).collect()))


def collect_by_id(df: DataFrame, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_documents_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        return connection.sql(sql).to_arrow_table()


def brute_force_components(
    ids: list[int | None], has_edge: Callable[[int, int], bool]
) -> Counter:
    """Compare all pairs of rows and return a multiset of (id, degree, smallest id in the connected component)."""
    nodes = range(len(ids))
    neighbours = [
        {other for other in nodes if other != node and has_edge(node, other)}
        for node in nodes
    ]
    component_ids = {}
    for node in (node for node in nodes if node not in component_ids):
        component, frontier = {node}, {node}
        while frontier := set().union(*(neighbours[i] for i in frontier)) - component:
            component |= frontier
        component_ids |= dict.fromkeys(
            component,
            min((ids[i] for i in component if ids[i] is not None), default=None),
        )
    return Counter(
        (ids[node], len(neighbours[node]), component_ids[node]) for node in nodes
    )
