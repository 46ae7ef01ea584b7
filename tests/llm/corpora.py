"""Small synthetic corpora, reference implementations and shared test helpers."""

import hashlib
import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two words",
    "the same text twice",
    "the same text twice",
    "ÉCOLE naïve 漢字 😀\u00a0no break\x00nul\ufeff",
    "long words again " * 20_000,
    "z" * 200_001,
]

# Intermediate and output column names used by the operators, for testing name collisions.
CLASHING_NAMES = (
    "row key salt key_hash count size copies node block score label shard content digest spans "
    "terms identifiers fingerprint n_tokens token_ids decoded length weight outcome response"
).split()


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.withColumns({name: lit(f"my {name}") for name in extra_columns})


def column_by_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row["doc_id"])]


def random_text(rng: random.Random, num_words: int) -> str:
    syllables = "an be ca do el fi go hu in jo ka le mi no or pa".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def reference_component_ids(
    nodes: Sequence[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ["EvalPython", "InPandas", "InArrow"])


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
