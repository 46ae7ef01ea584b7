"""Resolve the not-modified revisit records of a web archive to their original content.

When a server returns 304, the crawler stores only the headers. The content comes from the latest
earlier full response for the same URL, provided their validators match. Headers are merged per
RFC 9111: those that a 304 may update replace the stored ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    exists,
    lower,
    regexp_replace,
    sha2,
    struct,
    substring_index,
    when,
)

from bellgap.llm.ordering import assign_range_partitions, repartition_by_range_number
from bellgap.llm.urls import canonicalize_url
from bellgap.llm.warc import get_header_value
from bellgap.operators.skew import with_salt
from bellgap.sources.locations import materialize

# The headers that a 304 response may update. None of them describes the bytes of the payload.
UPDATABLE_HEADERS = (
    "Age",
    "Cache-Control",
    "Content-Location",
    "Date",
    "ETag",
    "Expires",
    "Last-Modified",
    "Vary",
)

_NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"


def resolve_revisits(
    records: DataFrame, updatable_headers: Sequence[str] = UPDATABLE_HEADERS
) -> DataFrame:
    """Return one row per distinct not-modified revisit in the output of `parse_records`.

    Each row has `record_id`, `url`, `canonical_url`, `captured_at` and an `outcome`:

    * `resolved`: `headers` are merged; `payload` and `payload_sha256` come from the response.
    * `validator_mismatch`: the page changed after the response; older responses are not tried.
    * `no_validator`: the revisit and the response have no validator type in common.
    * `no_earlier_response`: no response is strictly earlier than the revisit.
    * `unplaced`: the revisit lacks a URL or a parseable date.

    `response_id` and `response_at` identify the response that was checked. Unresolved revisits keep
    their own headers and have a null payload. A full response has status 200 and is not truncated;
    timestamp ties are broken by the highest record ID. Records are deduplicated. Payloads are
    returned in full, including empty ones. Other records, malformed records and extra columns are
    ignored, and empty input produces empty output.
    """
    record_type = col("record_type")
    status = col("status")
    is_response = (record_type == "response") & (status == 200) & col("is_whole")
    is_revisit = (record_type == "revisit") & coalesce(
        col("profile").endswith(_NOT_MODIFIED_PROFILE), status == 304
    )
    digest = sha2("payload", 256)
    captures = records.select(
        canonicalize_url(col("url")).alias("canonical_url"),
        "captured_at",
        when(is_response, True).when(is_revisit, False).alias("is_response"),
        "record_id",
        "url",
        "payload_digest",
        coalesce("headers", array()).alias("headers"),
        digest.alias("payload_sha256"),
    )
    captures = materialize(captures.dropna(subset="is_response").distinct())

    is_resolved = col("outcome") == "resolved"
    merged_headers = _merge_headers(
        col("response.headers"), col("headers"), updatable_headers
    )
    revisits = materialize(
        _with_latest_response(captures)
        .withColumn("outcome", _validation_outcome())
        .select(
            "record_id",
            "url",
            "canonical_url",
            "captured_at",
            "outcome",
            col("response.record_id").alias("response_id"),
            col("response.captured_at").alias("response_at"),
            when(is_resolved, merged_headers)
            .otherwise(col("headers"))
            .alias("headers"),
            when(is_resolved, col("response.payload_sha256")).alias("payload_sha256"),
        )
    )
    payloads = records.filter(is_response).select(
        digest.alias("payload_sha256"), "payload"
    )
    return _with_payloads(revisits, payloads)


def _with_latest_response(captures: DataFrame) -> DataFrame:
    """Return each revisit with the latest earlier `response` for its URL (an as-of join).

    Captures can be heavily skewed by URL, so they are range-partitioned by URL and time. Each
    partition is searched locally, and only its last response is carried forward to later ones.
    """
    sort_cols = ["canonical_url", "captured_at", "is_response", "record_id"]
    response = when(
        col("is_response") & col("captured_at").isNotNull(),
        struct(*sort_cols, "payload_sha256", "payload_digest", "headers"),
    )
    partitioned = assign_range_partitions(captures, *sort_cols)
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    carried_forward = (
        partitioned.groupBy("range_no")
        .agg(F.max(response).alias("last"))
        .select(
            "range_no",
            F.max("last").over(preceding.orderBy("range_no")).alias("handed_on"),
        )
    )
    local_latest = F.max(response).over(
        preceding.partitionBy("range_no").orderBy(*sort_cols)
    )
    latest = coalesce("in_range", "handed_on")
    return (
        repartition_by_range_number(partitioned)
        .withColumn("in_range", local_latest)
        .filter(~col("is_response"))
        .join(broadcast(carried_forward), "range_no")
        .withColumn(
            "response", when(latest["canonical_url"] == col("canonical_url"), latest)
        )
    )


def _validation_outcome() -> Column:
    """Determine the outcome from the strongest shared validator. ETags use weak comparison."""

    def header_matches(name: str) -> Column:
        revisit_value, response_value = (
            regexp_replace(get_header_value(col(headers_col), name), "^W/", "")
            for headers_col in ("headers", "response.headers")
        )
        return revisit_value == response_value

    revisit_digest = lower("payload_digest")
    response_digest = lower("response.payload_digest")
    same_algorithm = substring_index(revisit_digest, ":", 1) == substring_index(
        response_digest, ":", 1
    )
    validators_match = coalesce(
        when(same_algorithm, revisit_digest == response_digest),
        header_matches("ETag"),
        header_matches("Last-Modified"),
    )
    return (
        when(col("canonical_url").isNull() | col("captured_at").isNull(), "unplaced")
        .when(col("response").isNull(), "no_earlier_response")
        .when(validators_match, "resolved")
        .when(~validators_match, "validator_mismatch")
        .otherwise("no_validator")
    )


def _merge_headers(
    stored: Column, updates: Column, updatable_headers: Sequence[str]
) -> Column:
    def is_updatable(header: Column) -> Column:
        return lower(header["name"]).isin([name.lower() for name in updatable_headers])

    def is_replaced(old: Column) -> Column:
        has_update = exists(
            updates, lambda new: lower(new["name"]) == lower(old["name"])
        )
        return is_updatable(old) & has_update

    return concat(
        F.filter(stored, lambda old: ~is_replaced(old)), F.filter(updates, is_updatable)
    )


def _with_payloads(revisits: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join payloads to revisits, shuffling payloads once for both deduplication and the join."""
    salted_revisits, salted_payloads = with_salt(
        revisits, payloads, ["payload_sha256"], "record_id"
    )
    join_keys = ["payload_sha256", "salt"]
    joined = salted_revisits.join(
        salted_payloads.dropDuplicates(join_keys), join_keys, "left"
    )
    return joined.select(*revisits.columns, "payload")
