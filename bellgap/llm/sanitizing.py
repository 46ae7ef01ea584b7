"""Information-theoretic PII sanitisation using only built-in Spark functions.

Redacting an address is not enough if the text still contains words that occur almost exclusively
with that address. Following Sánchez and Batet, "C-sanitized" (2016), each direct identifier is a
protected entity c with information content IC(c) = -log p(c). A term t discloses
PMI(c; t) = log p(c | t) / p(c) about it. Probabilities are fractions of all documents.

A term that discloses too much about an entity in its document is generalised to a short prefix
(its stem), or redacted if the stem is also unsafe. There is no minimum frequency: a word unique
to one document reveals that document, and therefore the identifiers it contains.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    inline,
    lit,
    log,
    lower,
    md5,
    repeat,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from bellgap.llm.expressions import let, row_as_struct, to_valid_text
from bellgap.llm.identifiers import has_identifier, find_identifier_spans
from bellgap.llm.spans import find_match_spans, find_matches, replace_spans
from bellgap.operators.skew import salted_join
from bellgap.sources.locations import materialize, release_materialized

TERM_KIND = "term"
STEM_LENGTH = 3
REDACTION_PLACEHOLDER = "[REMOVED]"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"


def with_sensitive_spans(
    docs: DataFrame, *, max_disclosure: float = 0.9, output: str = "spans"
) -> DataFrame:
    """Add the sensitive spans of `text`, each with `kind`, `start`, `end` and `replacement`.

    Args:
        max_disclosure: A term is masked if it discloses more than this fraction of the information
            content of an identifier in its document, no matter how rare that identifier is.

    Identifier spans come first, sorted by kind and start, followed by term spans sorted by start.
    Texts without identifiers, including null and empty ones, get no spans and are never shuffled.
    All rows are preserved, including duplicates, and identical texts get identical spans. Empty
    input gives empty output. Long texts are not truncated. Other columns pass through, and an
    existing `output` column is overwritten.
    """
    text = to_valid_text()
    pii_docs = materialize(
        docs.filter(has_identifier(text)).select(
            row_as_struct(docs),
            unhex(md5(text)).alias("digest"),
            find_identifier_spans(text).alias("identifiers"),
        )
    )
    subjects = _find_subject_mentions(pii_docs)
    masked_texts = materialize(_mask_identifiers(pii_docs))
    unsafe_forms = _find_unsafe_forms(docs, masked_texts, subjects, max_disclosure)
    release_materialized(subjects)
    spans = concat(
        transform("identifiers", _with_type_placeholder), coalesce("terms", array())
    )
    annotated = (
        salted_join(
            pii_docs,
            _find_unsafe_term_spans(masked_texts, unsafe_forms),
            ["digest"],
            "row.doc_id",
            "left",
        )
        .select(col("row").withField(output, spans).alias("row"))
        .select("row.*")
    )
    return annotated.union(
        docs.filter(~has_identifier(text)).withColumn(output, array())
    )


def sanitize(
    docs: DataFrame, *, max_disclosure: float = 0.9, length: str | None = None
) -> DataFrame:
    """Replace the spans found by `with_sensitive_spans` in `text`, leaving other rows unchanged.

    If `length` names a column, it is updated to the new code point count of each modified text.
    """
    annotated = with_sensitive_spans(
        docs.select(
            "doc_id",
            "text",
            row_as_struct(docs).withField("text", lit("")).alias("row"),
        ),
        max_disclosure=max_disclosure,
    )
    is_changed = size("spans") > 0
    row = col("row")
    text = when(is_changed, replace_spans(to_valid_text(), col("spans"))).otherwise(
        col("text")
    )
    if length is not None:
        row = row.withField(
            length, when(is_changed, F.length("text")).otherwise(row[length])
        )
    sanitized_row = row.withField("text", col("text")).alias("row")
    return annotated.withColumn("text", text).select(sanitized_row).select("row.*")


def _find_unsafe_forms(
    docs: DataFrame, masked_texts: DataFrame, subjects: DataFrame, max_disclosure: float
) -> DataFrame:
    """Return (`digest`, `form`) pairs where the term or stem discloses a subject of that text."""
    forms = materialize(
        masked_texts.select(
            "digest", explode(_extract_terms_and_stems(col("text"))).alias("form")
        )
    )
    frequencies = _document_frequencies(docs, masked_texts).join(
        forms.select("form").distinct(), "form"
    )
    forms_with_counts = salted_join(forms, frequencies, ["form"], "digest")
    info_content = log(lit(docs.count()) / col("subject_docs"))

    def exceeds_threshold(count_col: str) -> Column:
        return (
            info_content + log(col(count_col) / col("form_docs"))
            > max_disclosure * info_content
        )

    # Prune early: most words are common enough to be safe even if all of the subject's documents
    # contain them.
    candidates = materialize(
        subjects.join(forms_with_counts, "digest").filter(
            exceeds_threshold("subject_docs")
        )
    )
    unsafe_pairs = (
        candidates.groupBy("subject", "subject_docs", "form", "form_docs")
        .agg(F.sum("copies").alias("shared_docs"))
        .filter(exceeds_threshold("shared_docs"))
        .select("subject", "form")
    )
    unsafe_mentions = salted_join(
        candidates, unsafe_pairs, ["subject", "form"], "digest"
    )
    unsafe_forms = materialize(unsafe_mentions.select("digest", "form").distinct())
    release_materialized(forms, candidates)
    return unsafe_forms


def _find_unsafe_term_spans(
    masked_texts: DataFrame, unsafe_forms: DataFrame
) -> DataFrame:
    """Return the `digest` of each text containing unsafe terms, with their spans in `terms`."""
    term = lower("value")
    unsafe_stems = unsafe_forms.select(
        "digest", col("form").alias("stem"), lit(True).alias("is_unsafe")
    )
    can_generalize = col("is_unsafe").isNull() & (F.length("form") > STEM_LENGTH)
    replacement = (
        when(can_generalize, col("stem"))
        .otherwise(REDACTION_PLACEHOLDER)
        .alias("replacement")
    )
    span = struct(lit(TERM_KIND).alias("kind"), "start", "end", replacement)
    return (
        masked_texts.join(unsafe_forms, "digest", "left_semi")
        .select("digest", inline(find_match_spans(col("text"), _TERM_PATTERN)))
        .select("digest", "start", "end", term.alias("form"), _stem(term).alias("stem"))
        .join(unsafe_forms, ["digest", "form"], "left_semi")
        .join(unsafe_stems, ["digest", "stem"], "left")
        .groupBy("digest")
        .agg(sort_array(collect_list(span)).alias("terms"))
    )


def _find_subject_mentions(pii_docs: DataFrame) -> DataFrame:
    """Return (`digest`, `subject`) pairs with their document counts, `copies` and `subject_docs`.

    Identifiers that occur in exactly the same texts have the same statistics, so they are merged
    into one subject. This avoids pairing every address in a directory with every word in it.
    """
    mentions = materialize(
        pii_docs.select(
            "digest", explode(array_distinct("identifiers.entity")).alias("entity")
        )
        .groupBy("digest", "entity")
        .agg(count("*").alias("copies"))
    )
    entities = mentions.groupBy("entity").agg(
        bit_xor(xxhash64("digest")).alias("subject"),
        F.sum("copies").alias("subject_docs"),
    )
    joined = salted_join(mentions, entities, ["entity"], "digest")
    subject_mentions = materialize(
        joined.select("digest", "copies", "subject", "subject_docs").distinct()
    )
    release_materialized(mentions)
    return subject_mentions


def _mask_identifiers(pii_docs: DataFrame) -> DataFrame:
    """Deduplicate texts, count their `copies`, and mask their identifiers with spaces.

    `freed` lists the forms that only appear after masking, such as a name attached to a number.
    """

    def mask_span(span: Column) -> Column:
        return span.withField(
            "replacement", repeat(lit(" "), span["end"] - span["start"])
        )

    original = col("original")
    new_forms = array_except(
        _extract_terms_and_stems(col("text")), _extract_terms_and_stems(original)
    )
    return (
        pii_docs.groupBy("digest")
        .agg(
            first(to_valid_text("row.text")).alias("original"),
            first("identifiers").alias("identifiers"),
            count("*").alias("copies"),
        )
        .withColumn(
            "text", replace_spans(original, transform("identifiers", mask_span))
        )
        .select("digest", "copies", "text", new_forms.alias("freed"))
    )


def _document_frequencies(docs: DataFrame, masked_texts: DataFrame) -> DataFrame:
    """Compute the document frequency (`form_docs`) of each term and stem (`form`) in the corpus."""
    return (
        docs.select(
            explode(_extract_terms_and_stems(to_valid_text())).alias("form"),
            lit(1).alias("copies"),
        )
        .union(masked_texts.select(explode("freed"), "copies"))
        .groupBy("form")
        .agg(F.sum("copies").alias("form_docs"))
    )


def _extract_terms_and_stems(text: Column) -> Column:
    """Return the distinct terms and stems of a text."""
    terms = array_distinct(find_matches(lower(text), _TERM_PATTERN))
    return let(
        terms,
        lambda bound_terms: concat(
            bound_terms, array_distinct(transform(bound_terms, _stem))
        ),
    )


def _stem(term: Column) -> Column:
    return concat(substring(term, 1, STEM_LENGTH), lit("*"))


def _with_type_placeholder(identifier: Column) -> Column:
    """Drop the span's `entity` and set its `replacement` to a `[KIND]` placeholder."""
    placeholder = concat(lit("["), upper(identifier["kind"]), lit("]"))
    return identifier.dropFields("entity").withField("replacement", placeholder)
