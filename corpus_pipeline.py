"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
but the last return the columns of `documents` and pass through any extra columns, regardless of
name. Texts are not truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bellgap.llm import jobs
from bellgap.llm.expressions import row_as_struct
from bellgap.llm.kernels import limit_batch_bytes
from bellgap.llm.mixing import plan_mix, assign_cyclic_weights, apply_mix_plan
from bellgap.llm.quality import with_quality
from bellgap.llm.sanitizing import sanitize
from bellgap.llm.simhash import deduplicate_by_simhash
from bellgap.llm.tables import read_corpus
from bellgap.sources.locations import materialize, release_materialized


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that the quality classifier accepts, or all rows if there are no labels.

    Null and empty texts are scored like any other. Duplicate rows are all kept or all dropped.
    """
    limit_batch_bytes(spark)
    model = jobs.quality_model(docs, read_corpus(spark, sf_dir, "labels"))
    scored = with_quality(docs.select("text", row_as_struct(docs)), model)
    return scored.filter(col("score") >= jobs.QUALITY_THRESHOLD).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest `doc_id` per SimHash cluster. Blank texts form one cluster.

    A document with no near-duplicate is kept, even if its ID is null or duplicated.
    """
    limit_batch_bytes(spark)
    return deduplicate_by_simhash(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and the terms that reveal it. Rows with neither are unchanged."""
    return sanitize(docs, length="n_chars" if "n_chars" in docs.columns else None)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights: drop, keep or duplicate each row. Duplicates keep their ID."""
    return apply_mix_plan(
        docs, plan_mix(docs, assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as token IDs. Null or empty text yields no tokens."""
    limit_batch_bytes(spark)
    return jobs.encode_documents(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("pii", hide_personal_data),
    ("mix", mix_sources),
    ("encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs
