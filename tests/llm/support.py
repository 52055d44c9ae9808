"""Small test corpora and shared helpers. All texts in this folder are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm.tokenization import resolve_tokenizer_path
from larder.sources.inputs import create_local_df
from tests.support import sample_data_dir

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "score",
    "spans",
    "start",
    "count",
    "salt",
    "content",
    "words",
    "a.b",
)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in (*CONFLICTING_COLUMNS, *extra_columns)
        ),
    )


def make_documents(spark, rows, *extra_columns: str) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text) rows with conflicting columns added."""
    df = create_local_df(spark, rows, "doc_id bigint, text string")
    return with_conflicting_columns(df.repartition(3), *extra_columns)


def random_text(seed: int, num_words: int) -> str:
    """Generate `num_words` random words. Different seeds share no long word sequences."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )
    return " ".join(words)


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.001"
) -> list[tuple]:
    table = pq.read_table(f"{sample_data_dir(scale)}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def to_multiset(rows) -> Counter:
    """Count rows for order-insensitive comparison. Supports nested lists and structs."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def reference_token_ids(
    texts, eos_id: int, tokenizer_name: str = "word_bpe_49k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def brute_force_components(ids: list, is_linked) -> list[tuple]:
    """Return (id, degree, minimum id in component) per row by checking all row index pairs."""
    nodes = range(len(ids))
    neighbours = [
        {other for other in nodes if other != node and is_linked(node, other)}
        for node in nodes
    ]
    results = []
    for node in nodes:
        visited = {node}
        while frontier := set().union(*(neighbours[i] for i in visited)) - visited:
            visited |= frontier
        min_id = min((ids[i] for i in visited if ids[i] is not None), default=None)
        results.append((ids[node], len(neighbours[node]), min_id))
    return results


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        node in get_physical_plan(df) for node in ("Python", "Pandas", "InArrow")
    )
