"""Tests for reading WARC files and resolving revisit records. All records are synthetic."""

import gzip
import random
from datetime import datetime, timedelta

from pyspark.sql.functions import col

from bellgap.llm import jobs
from bellgap.llm.revisits import resolve_revisits
from bellgap.llm.urls import canonicalize_url
from bellgap.llm.warc import build_record, parse_records, read_archives
from tests.llm.corpora import with_clashing_columns

PROFILES = "http://netpreserve.org/warc/1.1/revisit/"
CRAWL_START = datetime(2024, 3, 10)


def record(
    warc_type, record_id, url, offset_secs, status, headers, payload=b"", fields=()
) -> bytes:
    timestamp = (
        "never"
        if offset_secs is None
        else (CRAWL_START + timedelta(0, offset_secs)).isoformat()
    )
    block = (
        "\r\n".join([f"HTTP/1.1 {status} Text", *headers, "", ""]).encode("latin-1")
        + payload
    )
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {timestamp}Z",
        f"WARC-Target-URI: {url}",
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*warc_headers, "", ""]).encode() + block + b"\r\n\r\n"


def make_response(
    record_id, url, offset_secs, *headers, payload=None, status=200, fields=()
) -> bytes:
    payload = record_id.encode() if payload is None else payload
    return record(
        "response", record_id, url, offset_secs, status, headers, payload, fields
    )


def make_revisit(
    record_id, url, offset_secs, *headers, profile="server-not-modified", fields=()
) -> bytes:
    fields = [f"WARC-Profile: {PROFILES}{profile}", *fields]
    return record("revisit", record_id, url, offset_secs, 304, headers, fields=fields)


def parse_raw_records(spark, records):
    return parse_records(
        spark.createDataFrame([(raw,) for raw in records], "record binary")
    )


def test_url_variants_are_canonicalized(spark):
    cases = {
        " HTTPS://me:pw@WWW.Example.org.:443/a/./b/../C?z=1&utm_source=x&a=2#top": (
            "example.org/a/C?a=2&z=1"
        ),
        "http://example.org": "example.org/",
        "http://example.org:443/a/b/..?": "example.org:443/a/",
        "http://[::1]:8080/../.x": "[::1]:8080/.x",
        "dns:Example.org": "dns:Example.org",
        " ": None,
        None: None,
    }
    urls = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(urls.select("url", canonicalize_url(col("url"))).collect()) == cases


def test_revisits_resolve_to_expected_outcomes(spark):
    etag1 = 'ETag: "1"'
    etag2 = 'ETag: "2"'
    last_modified = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
    url_a = "http://a.example/"
    url_b = "http://b.example/"
    records = [
        make_response("old", url_a, 10, etag1, last_modified),
        *[make_response("new", url_a, 20, etag2, last_modified)] * 2,
        make_response("error", url_a, 22, etag2, status=500),
        make_response("cut", url_a, 23, etag2, fields=["WARC-Truncated: length"]),
        make_response("short", url_a, 24, etag2)[:-6],
        make_response("undated", url_b, None, etag1),
        make_response("tie 1", url_b, 5, etag1),
        make_response(
            "tie 2", url_b, 5, etag1, fields=["WARC-Payload-Digest: sha1:AA"]
        ),
        *[make_revisit("between", "https://WWW.a.example:443#x", 15, 'etag: W/"1"')]
        * 2,
        make_revisit("same instant", url_a, 20, etag1),
        make_revisit("by date", url_a, 30, last_modified),
        make_revisit("stale", url_a, 30, etag1, last_modified),
        make_revisit("bare", url_a, 30),
        make_revisit("early", url_b, 5, etag1),
        make_revisit("tied", url_b, 6, etag1),
        make_revisit(
            "other digest", url_b, 6, etag1, fields=["WARC-Payload-Digest: sha1:BB"]
        ),
        make_revisit("no date", url_a, None, etag1),
        make_revisit("no url", "", 30, etag1),
        make_revisit(
            "other profile", url_a, 30, etag2, profile="identical-payload-digest"
        ),
        *[None, b"", b"\xff\xfe not a record"],
    ]
    resolved = resolve_revisits(
        with_clashing_columns(parse_raw_records(spark, records))
    )
    assert sorted(
        resolved.select("record_id", "outcome", "response_id", "payload").collect()
    ) == [
        ("bare", "no_validator", "new", None),
        ("between", "resolved", "old", b"old"),
        ("by date", "resolved", "new", b"new"),
        ("early", "no_earlier_response", None, None),
        ("no date", "unplaced", None, None),
        ("no url", "unplaced", None, None),
        ("other digest", "validator_mismatch", "tie 2", None),
        ("same instant", "resolved", "old", b"old"),
        ("stale", "validator_mismatch", "new", None),
        ("tied", "resolved", "tie 2", b"tie 2"),
    ]


def test_resolution_matches_sequential_scan_on_skewed_urls(spark):
    rng = random.Random(0)
    urls = ["http://hot.example/"] * 20 + [f"http://s{n}.example/" for n in range(20)]
    events = [
        (offset_secs, rng.choice(urls), rng.random() < 0.02)
        for offset_secs in range(2000)
    ]
    records, latest_payloads, expected = [], {}, {}
    for offset_secs, url, is_response in events:
        if is_response and offset_secs < 800:
            latest_payloads[url] = str(offset_secs).encode()
            records.append(make_response(str(offset_secs), url, offset_secs, "ETag: x"))
        else:
            expected[str(offset_secs)] = latest_payloads.get(url)
            records.append(make_revisit(str(offset_secs), url, offset_secs, "ETag: x"))
    rng.shuffle(records)
    actual = (
        resolve_revisits(parse_raw_records(spark, records))
        .select("record_id", "payload")
        .collect()
    )
    assert dict(actual) == expected and len(actual) == len(expected)


def test_job_reads_archives_and_merges_only_allowed_headers(spark, tmp_path):
    url = "http://a.example/é"
    body = bytes(range(256)) * 4000 + b"\r\n\r\nWARC/1.1\r\n"
    response_headers = [
        "Content-Type: a/b;\r\n  c=é",
        "ETag: x",
        "Vary: A",
        "vary: B",
        "Expires: 0",
    ]
    revisit_headers = [
        "ETag: x",
        "VARY: C",
        "Vary: D",
        "Content-Type: no",
        "Content-Length: 0",
    ]
    responses = [
        make_response("page", url, 1, *response_headers, payload=body),
        make_response("", "x", 1),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, responses)))
    # The second record in this file is intentionally truncated.
    (tmp_path / "b.warc").write_bytes(
        make_revisit("again", url, 2, *revisit_headers) + responses[0][:400]
    )
    records = read_archives(spark, str(tmp_path))
    assert (records.count(), records.dropna().count()) == (4, 3)
    (restored,) = jobs.archive_revisits(spark, str(tmp_path)).collect()
    assert restored.payload == body
    assert [": ".join(header) for header in restored.headers] == [
        "Content-Type: a/b; c=é",
        "Expires: 0",
        "ETag: x",
        "VARY: C",
        "Vary: D",
    ]


def write_archives(directory) -> list[bytes]:
    """Write test archives and return the sorted records expected from reading them.

    The uncompressed and gzipped files hold the same records and have special characters in
    their names. A third file is empty.
    """
    records = [make_response(f"r{n}", "u", 1, payload=bytes(n)) for n in range(200)]
    (directory / "a b%20#é.warc").write_bytes(b"".join(records))
    (directory / "c+d.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (directory / "empty.warc").write_bytes(b"")
    return sorted(raw.removesuffix(b"\r\n\r\n") for raw in records * 2)


def test_files_exceeding_binary_file_max_length_are_streamed(spark, tmp_path):
    expected = write_archives(tmp_path)
    max_length_key = "spark.sql.sources.binaryFile.maxLength"
    spark.conf.set(max_length_key, "100")
    try:
        actual = read_archives(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset(max_length_key)
    assert sorted(row.record for row in actual) == expected


def test_hadoop_only_filesystems_fall_back_to_whole_file_reads(spark, tmp_path, caplog):
    expected = write_archives(tmp_path)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.crawl.link./all", tmp_path.as_uri()
    )
    actual = read_archives(spark, "viewfs://crawl/all").collect()
    assert sorted(row.record for row in actual) == expected
    assert "read whole" in caplog.text


def test_build_record_round_trips_through_parser(spark):
    original = parse_raw_records(
        spark, [make_response("r", "u", 1, "A: é", "A: 2", payload=b"\xff\r\n\r\n\x00")]
    )
    http_columns = [col(name) for name in ["status", "headers", "payload"]]
    serialized = build_record({"WARC-Target-URI": col("url")}, *http_columns)
    reparsed = parse_records(original.select(serialized.alias("record")))
    columns = ["url", "is_whole", *http_columns]
    assert reparsed.select(columns).first() == original.select(columns).first()


def test_empty_input_returns_no_revisits(spark):
    assert resolve_revisits(parse_raw_records(spark, [])).collect() == []
