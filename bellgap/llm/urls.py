"""Canonicalize URLs that a web archive treats as the same page."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    trim,
    when,
)

# Captures scheme, host, port, path and query; userinfo and fragment are ignored.
_URL_PATTERN = r"(?is)^(https?)://(?:[^/?#]*@)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?$"

# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid)(=|$)"


def canonicalize_url(url: Column) -> Column:
    """Return the host, path and query of an HTTP or HTTPS URL in canonical form.

    The scheme, userinfo, default port, leading `www.`, fragment and tracking parameters are
    removed. The host is lowercased, dot segments are resolved and query parameters are sorted.
    Any other text is only trimmed, and null or blank input returns null.
    """
    url = trim(url)
    scheme, host, port, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in range(1, 6)
    )
    default_port = when(lower(scheme) == "https", "443").otherwise("80")
    params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    canonical_url = concat(
        regexp_replace(lower(host), r"^www\.|\.$", ""),
        when(port.isin("", default_port), "").otherwise(concat(lit(":"), port)),
        when(path.contains("/."), _remove_dot_segments(path)).otherwise(
            greatest(path, lit("/"))
        ),
        regexp_replace(array_join(sort_array(params), "&"), "^(?=.)", "?"),
    )
    return when(scheme != "", canonical_url).when(url != "", url)


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "/.", acc)
            .when(segment == "/..", regexp_replace(acc, "/[^/]*+$", ""))
            .otherwise(concat(acc, segment))
        )

    normalized_path = regexp_replace(path, r"(/\.\.?)$", "$1/")
    return aggregate(
        regexp_extract_all(normalized_path, lit("/[^/]*"), 0), lit(""), resolve_segment
    )
