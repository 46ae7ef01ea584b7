"""Jobs that run each corpus operator on a directory of tables, using production settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    format_string,
    octet_length,
    sha2,
    size,
    transform,
)

from bellgap.llm.byte_pairs import BytePairCodec, with_round_trip
from bellgap.llm.embedding_dedup import cluster_embeddings
from bellgap.llm.expressions import to_valid_text
from bellgap.llm.identifiers import IDENTIFIER_TYPES
from bellgap.llm.kernels import limit_batch_bytes
from bellgap.llm.mixing import plan_mix, assign_cyclic_weights
from bellgap.llm.order_minhash import with_order_minhash
from bellgap.llm.quality import QualityModel, train_quality_model, with_quality
from bellgap.llm.revisits import resolve_revisits
from bellgap.llm.sanitizing import TERM_KIND, with_sensitive_spans
from bellgap.llm.simhash import cluster_by_simhash
from bellgap.llm.tables import read_corpus, resolve_tokenizer_path
from bellgap.llm.token_counts import with_token_count
from bellgap.llm.toxicity import train_toxicity_model, with_toxicity
from bellgap.llm.training import assign_fold
from bellgap.llm.transducer import CountingTransducer
from bellgap.llm.warc import parse_records, read_archives

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
TOKENIZER_FILENAME = "byte_bpe_50k.json"
RANKS_FILENAME = "byte_bpe_50k.tiktoken"


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size.

    Weights are assigned round-robin to the sources, sorted by name.
    """
    docs = read_corpus(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, weights), seed=seed)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the context limit."""
    transducer = CountingTransducer.from_file(
        resolve_tokenizer_path(tokenizer, TOKENIZER_FILENAME)
    )
    return with_token_count(
        _read_documents_for_kernels(spark, data_dir), transducer
    ).select(
        "doc_id",
        octet_length(to_valid_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Score every document for quality. One fifth is held out of training for evaluation."""
    docs = _read_documents_for_kernels(spark, data_dir)
    model = quality_model(docs, read_corpus(spark, data_dir, "labels"))
    return _select_predictions(
        with_quality(docs, model), _is_quality_holdout(), threshold
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Score every document for toxicity. One third is held out of training for evaluation."""
    docs = _read_documents_for_kernels(spark, data_dir)
    is_holdout = assign_fold(3) == 1
    model = train_toxicity_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_holdout)
    )
    return _select_predictions(with_toxicity(docs, model), is_holdout, threshold)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_by_simhash(_read_documents_for_kernels(spark, data_dir))
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def embedding_duplicates(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.98
) -> DataFrame:
    """Cluster each label's embeddings by cosine similarity; flag the first per cluster as kept."""
    clusters = cluster_embeddings(
        read_corpus(spark, data_dir, "embeddings"), threshold=threshold
    )
    return clusters.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Order MinHash signature, which is sensitive to edit distance."""
    docs = read_corpus(spark, data_dir, "documents")
    return with_order_minhash(docs).select("doc_id", "fingerprint")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's identifiers and the terms that reveal them, as `kind:start:end`."""

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    identifier_spans = F.filter("spans", lambda span: span["kind"] != TERM_KIND)
    return with_sensitive_spans(docs).select(
        "doc_id",
        *(
            count_spans(id_type.name).alias(f"n_{id_type.name}")
            for id_type in IDENTIFIER_TYPES
        ),
        sha2(format_spans(identifier_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def archive_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the not-modified revisits in a directory of WARC files to their original content."""
    return resolve_revisits(parse_records(read_archives(spark, data_dir)))


def token_round_trips(
    spark: SparkSession, data_dir: str, *, ranks: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token IDs and decoded bytes."""
    return encode_documents(_read_documents_for_kernels(spark, data_dir), ranks).drop(
        "token_ids"
    )


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality model, excluding the held-out fifth of the labels."""
    return train_quality_model(docs, labels.filter(~_is_quality_holdout()))


def encode_documents(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Return each row's `token_ids`, with digests for auditing the IDs and the round trip."""
    codec = BytePairCodec.from_file(resolve_tokenizer_path(ranks, RANKS_FILENAME))
    serialized_ids = concat_ws(" ", col("token_ids").cast("array<string>"))
    return with_round_trip(docs, codec).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _read_documents_for_kernels(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_batch_bytes(spark)
    return read_corpus(spark, data_dir, "documents")


def _is_quality_holdout() -> Column:
    return assign_fold(5) == 0


def _select_predictions(
    scored_docs: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted
    )
