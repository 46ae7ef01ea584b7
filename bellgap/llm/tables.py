"""Read corpus input tables and locate tokenizer vocabulary files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from bellgap.columns import require_columns
from bellgap.sources.locations import Location

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Required columns for each table. Extra columns pass through.
CORPUS_TABLES = {
    "documents": ["doc_id", "text"],
    "labels": ["doc_id"],
    "embeddings": ["vec_id", "embedding", "label"],
    "pages": ["page_id", "url", "html"],
}


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the file or directory `<table>.parquet` in `data_dir` and check its required columns."""
    location = Location(spark, str(data_dir)) / f"{table}.parquet"
    if not location.exists():
        raise FileNotFoundError(f"table {table} not found at {location.uri}")
    df = spark.read.parquet(location.uri)
    require_columns(df, CORPUS_TABLES[table], table)
    return df


def resolve_tokenizer_path(path: str | None, default_name: str) -> Path:
    """Return `path`, or the default file in `$TOKENIZER_DIR`. Only the driver reads this file."""
    if path is not None:
        return Path(path)
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise FileNotFoundError(
            f"name a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR]) / default_name
