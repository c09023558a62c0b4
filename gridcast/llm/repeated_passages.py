"""Exact substring deduplication: use suffix arrays to remove passages that occur earlier in the corpus.

A corpus-wide suffix array does not fit on one machine, so Spark splits the text into pieces, keyed
so that identical substrings of the minimum length share a key (see ``passage_pieces``):

1. Shuffle only the keys first. Most are unique, and their text is never shuffled.
2. Shuffle the remaining pieces by key and build a suffix array per key (see ``suffix_arrays``).
3. For hot keys, such as boilerplate, keep the earliest of each set of identical pieces and repeat
   these steps on it with narrower pieces. The final pass uses one window per piece, so no hot keys
   remain and every window is checked.

Keys are used only for partitioning; matches are confirmed by comparing bytes. Whole-document
duplicates are identified by SHA-256 beforehand and excluded from the search.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    sequence,
    sha2,
    shiftleft,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from gridcast.checkpoints import materialize, materialize_with_metrics
from gridcast.llm.documents import (
    DOCUMENT_KEYS,
    text_bytes_col,
    doc_id_col,
    document_key_cols,
    join_results,
)
from gridcast.llm.memory import with_memory_release
from gridcast.llm.passage_pieces import (
    KEY_SCHEMA,
    MAX_PIECES_PER_KEY,
    PIECE_SCHEMA,
    PassageSplitter,
)
from gridcast.operators.balance import (
    NARROW_ROW_BYTES,
    attach,
    broadcast_if_small,
    lookup,
    filter_by_keys,
)
from gridcast.operators.columns import alias_columns

MIN_BYTES = 100
FRAGMENT_BYTES = 1 << 18

_SPAN_BYTES = 32
_SPANS_TYPE = "array<struct<start: long, stop: long>>"


def find_repeated_spans(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Find the byte ranges covered by substrings of ``min_bytes`` UTF-8 bytes that also occur earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Matches
    may overlap but never cross documents. Returns one row per input row: ``doc_id``, ``n_bytes``,
    ``spans`` (maximal ranges as ``start`` and exclusive ``stop``) and ``remaining`` (the bytes outside
    the spans, which may include partial characters).

    Null texts are treated as empty, texts below the minimum have no spans, and long texts are searched
    in full. Null ids sort last, and different texts with the same id are ordered by hash. Duplicate
    rows count as one document: they get the same result and do not match each other. Other columns
    are ignored, and empty input produces empty output.
    """
    joined_df, result = join_results(
        documents, _find_spans(documents, min_bytes), "left"
    )
    spans = coalesce(result.spans, array().cast(_SPANS_TYPE))
    df = joined_df.select(
        doc_id_col(documents), text_bytes_col(documents), spans.alias("spans")
    )
    remaining = _remove_spans(col("text"), col("spans")).cast("binary")
    return df.select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        "spans",
        remaining.alias("remaining"),
    )


def remove_repeated_spans(
    documents: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove the spans reported by ``find_repeated_spans`` from each document's ``text``.

    Partially covered characters are kept. A document is dropped if removal leaves only whitespace.
    The ``n_chars`` column is updated if present; all other columns are unchanged.
    """
    joined_df, result = join_results(
        documents, _find_spans(documents, min_bytes), "left"
    )
    df = joined_df.select(
        struct(documents["*"]).alias("row"),
        text_bytes_col(documents),
        result.spans.alias("spans"),
    )
    text = col("text")
    char_aligned_spans = transform(
        "spans",
        lambda span: struct(
            _nearest_char_boundary(text, span.start, 1).alias("start"),
            _nearest_char_boundary(text, span.stop, -1).alias("stop"),
        ),
    )
    df = df.select(
        "row",
        when(isnotnull("spans"), _remove_spans(text, char_aligned_spans)).alias("rest"),
    )
    updated_row = col("row").withField("text", col("rest"))
    if "n_chars" in documents.columns:
        updated_row = updated_row.withField(
            "n_chars", length("rest").cast(documents.schema["n_chars"].dataType)
        )
    output_row = when(isnull("rest"), col("row")).when(
        col("rest").rlike(r"\S"), updated_row
    )
    return df.select(inline(array_compact(array(output_row))))


def _find_spans(documents: DataFrame, min_bytes: int) -> DataFrame:
    """Return the sorted, merged repeated spans of each document that has any."""
    if min_bytes < 16:
        raise ValueError(f"min_bytes must be at least 16, not {min_bytes}")
    duplicates_df = lookup(_find_duplicate_documents(documents, min_bytes))
    originals_df, _ = join_results(documents, duplicates_df, "left_anti")
    fragments_df = _split_into_fragments(originals_df, min_bytes)

    span_dfs = [
        duplicates_df.select(
            *DOCUMENT_KEYS,
            lit(0).cast("long").alias("start"),
            col("n_bytes").alias("stop"),
        )
    ]
    for width in sorted({min_bytes // 2 - 3, min_bytes // 12, 1}, reverse=True):
        pass_df, metrics = materialize_with_metrics(
            _run_detection_pass(fragments_df, PassageSplitter(min_bytes, width)),
            open=count("text"),
        )
        repeats_df = pass_df.filter("text IS NULL")
        fragments_df = pass_df.filter("text IS NOT NULL")
        span_dfs.append(
            repeats_df.selectExpr(
                *DOCUMENT_KEYS, "start", f"start + windows + {min_bytes - 1}"
            )
        )
        if not metrics["open"]:
            break

    estimated_bytes = F.sum(NARROW_ROW_BYTES + _SPAN_BYTES * size("spans").cast("long"))
    spans_df, metrics = materialize_with_metrics(
        _merge_spans(reduce(DataFrame.union, span_dfs)), size=estimated_bytes
    )
    return broadcast_if_small(spans_df, metrics["size"] or 0)


def _find_duplicate_documents(documents: DataFrame, min_bytes: int) -> DataFrame:
    """Find byte-identical duplicates of earlier documents. They are removed in full and need not be searched."""
    text = text_bytes_col(documents)
    fingerprint_cols = alias_columns(
        n_bytes=length(text).cast("long"), digest=unhex(sha2(text, 256))
    )
    digests_df = materialize(
        documents.select(*document_key_cols(documents), *fingerprint_cols).filter(
            col("n_bytes") >= min_bytes
        )
    )
    groups_df = digests_df.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("rows")
    )
    duplicates_df = attach(digests_df, groups_df.filter("rows > 1"), ["digest"]).filter(
        "NOT doc_id <=> first_id"
    )
    return duplicates_df.select(*DOCUMENT_KEYS, "n_bytes").distinct()


def _split_into_fragments(documents: DataFrame, min_bytes: int) -> DataFrame:
    """Split texts into bounded-size fragments that overlap so each window is contained in exactly one."""
    texts_df = documents.select(
        *document_key_cols(documents), text_bytes_col(documents)
    ).filter(length("text") >= min_bytes)
    starts = sequence(
        lit(0).cast("long"), length("text") - min_bytes, lit(FRAGMENT_BYTES)
    )
    fragment = substring("text", col("start") + 1, FRAGMENT_BYTES + min_bytes - 1)
    return texts_df.withColumn("start", explode(starts)).select(
        *DOCUMENT_KEYS, "start", fragment.alias("text")
    )


def _run_detection_pass(
    fragments_df: DataFrame, splitter: PassageSplitter
) -> DataFrame:
    """Run one pass, returning the detected repeats and the hot-key pieces that need another pass."""
    # Join key from piece keys back to their fragment. A collision only gives fragments each other's candidate keys.
    fragment_id = coalesce("doc_id", "text_hash").bitwiseXOR(shiftleft("start", 32))
    fragments_df = fragments_df.select(
        *DOCUMENT_KEYS, "start", "text", fragment_id.alias("owner")
    )
    key, is_flagged = col("key"), col("key") < 0

    keys_df = fragments_df.select("owner", "text").mapInArrow(
        with_memory_release(splitter.keys), KEY_SCHEMA
    )
    key_counts_df = keys_df.withColumn(
        "pieces",
        count("*").over(Window.partitionBy(key, when(is_flagged, col("owner")))),
    )
    tagged_key = when(
        ~is_flagged & (col("pieces") > MAX_PIECES_PER_KEY), bitwise_not(key)
    ).otherwise(key)
    candidate_keys_df, metrics = materialize_with_metrics(
        key_counts_df.filter(is_flagged | (col("pieces") > 1))
        .groupBy("owner")
        .agg(collect_set(tagged_key).alias("wanted")),
        rows=count("*"),
    )
    candidates_df = filter_by_keys(
        fragments_df, candidate_keys_df.select("owner"), metrics["rows"]
    ).join(candidate_keys_df, "owner")

    # For hot keys, only identical pieces must be co-located. Known repeats can go to any partition.
    partition_key = (
        when(isnull("text"), xxhash64(*DOCUMENT_KEYS))
        .when(is_flagged, xxhash64("text").bitwiseOR(lit(-(1 << 63))))
        .otherwise(key)
    )
    pieces_df = candidates_df.mapInArrow(
        with_memory_release(splitter.pieces), PIECE_SCHEMA
    ).withColumn("key", partition_key)
    return (
        pieces_df.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(with_memory_release(splitter.judge), PIECE_SCHEMA)
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy(*DOCUMENT_KEYS).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn("opens", col("start") > prev_max_stop)
    numbered_df = flagged_df.withColumn("span", count_if("opens").over(doc_window))
    merged_df = numbered_df.groupBy(*DOCUMENT_KEYS, "span").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    return merged_df.groupBy(*DOCUMENT_KEYS).agg(
        sort_array(collect_list(struct("start", "stop"))).alias("spans")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of ``text`` outside the sorted spans, as a string."""
    starts = array_prepend(spans.stop, lit(0).cast("long"))
    stops = array_append(spans.start, length(text).cast("long"))
    gaps = zip_with(
        starts,
        stops,
        lambda start, stop: substring(text, start + 1, stop - start).cast("string"),
    )
    return array_join(gaps, "")


def _nearest_char_boundary(text: Column, position: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary at or beyond ``position`` in the given direction."""
    candidates = [position + direction * step for step in range(4)]
    return coalesce(
        *(
            when(~substring(text, offset + 1, 1).between(b"\x80", b"\xbf"), offset)
            for offset in candidates
        ),
        position,
    )
