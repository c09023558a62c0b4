"""Detect licenses by matching the digest of a text's canonical form.

Normalization loosely follows the SPDX matching guidelines: case, copyright lines, list numbering,
punctuation, whitespace and spelling variants are ignored, and all other words must match.
It runs map-side with built-in DataFrame functions, and only the digests are joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    sort_array,
    spark_partition_id,
    split,
    when,
)

from gridcast.checkpoints import materialize_with_metrics
from gridcast.llm.documents import DOCUMENT_KEYS, document_key_cols, text_col
from gridcast.operators.balance import NARROW_ROW_BYTES, broadcast_if_small
from gridcast.operators.columns import with_columns_evaluated_once

# Maps the stems of spelling variants to their canonical spelling.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Require a symbol, year or placeholder after "copyright", so wrapped sentences that mention copyright don't match.
_COPYRIGHT_LINE = (
    r"(?:copyright[ \t:]*+(?:\(c\)|©|[0-9]{4}|[\[<{])|©|\(c\)[ \t]*+[0-9]{4})[^\n]*+"
)
_LIST_NUMBER = r"(?:[0-9]{1,2}[.)]|\(?[a-z]\))(?=[ \t])"
_IGNORED_AT_LINE_START = rf"\n[ \t#*/;%>!<-]*+(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})"
_NO_LETTER_OR_DIGIT = r"[^a-z\n\p{L}\p{N}]++"


def scan(documents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each full text, and each of its whole lines, against a ``catalog`` of ``license`` and ``text`` rows.

    A catalog row may provide a full-text ``digest`` instead: the ``canonical_sha256`` from an earlier scan.

    Returns one row per input row: ``doc_id``, ``canonical_sha256``, ``license`` (the full-text match,
    or null) and ``licenses`` (the full-text match if there is one, otherwise the sorted line matches).

    Null and empty texts hash as the empty string and match nothing. Long texts are not truncated.
    If several licenses have the same text, the name that sorts first is used. IDs are passed through
    and duplicate rows are preserved. Other columns are ignored. Empty input gives empty output.
    """
    digests, metrics = materialize_with_metrics(
        _known_digests(catalog),
        size=F.sum(octet_length("license") + 2 * NARROW_ROW_BYTES),
        longest=F.max("size"),
    )
    digests = broadcast_if_small(digests.drop("size"), metrics["size"] or 0)

    texts = documents.select(
        *document_key_cols(documents), text_col(documents).alias("text")
    )
    normalized = with_columns_evaluated_once(
        texts, lines=_normalize_lines(col("text"))
    ).select(
        *DOCUMENT_KEYS,
        posexplode(
            array_prepend(split("lines", "\n"), _normalize_full_text(col("lines")))
        ).alias("line", "form"),
    )
    is_full_text = col("line") == 0
    candidates = normalized.filter(
        is_full_text | octet_length("form").between(1, metrics["longest"] or 0)
    )
    matched = candidates.withColumn("digest", sha2("form", 256)).join(
        digests, "digest", "left"
    )
    # Salt the grouping key with the partition ID to avoid skew from duplicate rows.
    matched = matched.filter(is_full_text | isnotnull("license")).withColumn(
        "task", spark_partition_id()
    )
    aggregated = matched.groupBy(*DOCUMENT_KEYS, "task").agg(
        F.max(when(is_full_text, col("digest"))).alias("canonical_sha256"),
        F.max(when(is_full_text, col("license"))).alias("license"),
        sort_array(collect_set("license")).alias("licenses"),
        count_if(is_full_text).alias("rows"),
    )
    exploded = aggregated.withColumn("row", explode(sequence(lit(1), "rows")))
    licenses = when(isnull("license"), col("licenses")).otherwise(array("license"))
    return exploded.select(
        "doc_id", "canonical_sha256", "license", licenses.alias("licenses")
    )


def _known_digests(catalog: DataFrame) -> DataFrame:
    """Return one ``license`` per ``digest``, with the ``size`` of the canonical form if its text was provided."""
    provided_digest = (
        lower(catalog["digest"]) if "digest" in catalog.columns else lit(None)
    )
    normalized = catalog.select(
        "license",
        provided_digest.alias("given"),
        _normalize_full_text(_normalize_lines(text_col(catalog))).alias("form"),
    )
    entries = normalized.withColumn(
        "digest", when(col("form") != "", sha2("form", 256)).otherwise(col("given"))
    )
    valid_entries = entries.filter("license IS NOT NULL AND digest IS NOT NULL")
    return valid_entries.groupBy("digest").agg(
        F.min("license").alias("license"), F.max(octet_length("form")).alias("size")
    )


def _normalize_lines(text: Column) -> Column:
    """Normalize text to the letters and digits used for matching, preserving line breaks."""
    lines = concat(lit("\n"), replace(lower(text), lit("\r"), lit("\n")))
    lines = regexp_replace(lines, _IGNORED_AT_LINE_START, "\n")
    # Most of the stripped characters are spaces, which a literal replace removes faster than the regex.
    alphanumeric = regexp_replace(
        _replace_all(lines, {" ": "", "&": "and"}), _NO_LETTER_OR_DIGIT, ""
    )
    return _replace_all(alphanumeric, SPELLINGS)


def _normalize_full_text(lines: Column) -> Column:
    """Concatenate normalized lines. If more text follows it, "All rights reserved" is dropped as part of the copyright."""
    joined = replace(
        regexp_replace(lines, r"\nallrightsreserved(?=\n++.)", ""), lit("\n")
    )
    return _replace_all(joined, {"copyrightowner": SPELLINGS["copyrightowner"]})


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda acc, old: replace(acc, lit(old), lit(replacements[old])),
        replacements,
        text,
    )
