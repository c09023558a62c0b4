"""Language identification with a byte-level CNN trained on the corpus's own labels.

Training uses a bounded sample. Inference runs map-side, with no shuffle, and reads every byte of
every text in batches of fixed-length windows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    count,
    forall,
    greatest,
    length,
    lit,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from gridcast.llm.arrays import concat_ranges
from gridcast.llm.byte_cnn import Network, Architecture, train, extract_windows
from gridcast.llm.documents import text_bytes_col, text_col
from gridcast.llm.memory import release_unused
from gridcast.llm.texts import ascii_lower, flat_bytes
from gridcast.operators.balance import lookup
from gridcast.operators.columns import alias_columns
from gridcast.operators.picking import top_n_per_group

UNDETERMINED = "und"
MIN_SCORE = 0.5

_OVERSAMPLING_FACTOR = 3
_WINDOWS_PER_BATCH = 64


@dataclass(frozen=True)
class TrainingSettings:
    """Training options. Samples one excerpt per text, up to ``rows_per_language`` per language and ``max_rows`` total."""

    rows_per_language: int = 1000
    max_rows: int = 50_000
    excerpt_bytes: int = 1024
    steps: int = 600
    batch: int = 96
    seed: int = 0


class LanguageModel(NamedTuple):
    """A fitted language classifier. Without labelled training rows, ``languages`` is empty and ``network`` is None."""

    languages: list[str]
    network: Network | None
    shape: Architecture

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over its windows and weighted by their byte counts."""
        data, offsets = flat_bytes(ascii_lower(texts))
        stride = self.shape.stride
        lengths = np.diff(offsets)
        window_counts = -(-lengths // stride)
        row_idx = np.arange(len(texts)).repeat(window_counts)
        starts = offsets[row_idx] + concat_ranges(0, window_counts) * stride
        stops = offsets[row_idx + 1]
        weights = np.minimum(stops - starts, stride) / lengths[row_idx]
        scores = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(row_idx), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            probabilities = self.network.probabilities(
                extract_windows(data, starts[batch], stops[batch], self.shape)
            )
            np.add.at(scores, row_idx[batch], probabilities * weights[batch, None])
        return scores


def fit(
    documents: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    architecture: Architecture = Architecture(),
) -> LanguageModel:
    """Train on the rows that have a ``lang`` label and at least one letter in ``text``.

    Texts and excerpts are sampled by text hash, so the model doesn't depend on row order.
    """
    sample = _sample_excerpts(documents, settings).toArrow()
    if not len(sample):
        return LanguageModel([], None, architecture)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = flat_bytes(ascii_lower(sample["excerpt"].combine_chunks()))
    network = train(
        data,
        offsets,
        labels,
        architecture,
        settings.steps,
        settings.batch,
        settings.seed,
    )
    return LanguageModel(languages.tolist(), network, architecture)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` in [0, 1] for each input row, based only on its full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties are broken by language name. IDs are passed through, so null or duplicate IDs
    and duplicate rows need no special handling. Other columns are ignored. Empty input gives empty output.
    """
    return documents.select(
        "doc_id", _predict_language(documents, model).alias("guess")
    ).select("doc_id", "guess.*")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score`` and is in ``languages``, if given.

    Texts without letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return documents.filter(_has_letter(documents))
    prediction = _predict_language(documents, model)
    allowed_languages = [
        language
        for language in languages or model.languages
        if language != UNDETERMINED
    ]
    return documents.filter(
        forall(
            array(prediction),
            lambda x: x.lang_pred.isin(allowed_languages) & (x.score >= min_score),
        )
    )


def _sample_excerpts(documents: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Sample excerpts of the distinct texts with the lowest hashes, shuffling only a small multiple of the quota."""
    text = text_bytes_col(documents)
    sample_hash = shiftrightunsigned(
        xxhash64(text_col(documents), lit(settings.seed)), 1
    )
    start = (
        sample_hash % greatest(length(text) - settings.excerpt_bytes + 1, lit(1))
    ).cast("int")
    excerpt = substring(text, start + 1, settings.excerpt_bytes)
    lang = documents["lang"].cast("string")
    labelled = documents.filter(_has_letter(documents)).select(
        *alias_columns(lang=lang, draw=sample_hash, excerpt=excerpt)
    )

    hash_threshold = lit(
        _OVERSAMPLING_FACTOR * settings.rows_per_language * 2.0**63
    ) / count("*")
    thresholds = lookup(
        documents.groupBy(lang.alias("lang")).agg(hash_threshold.alias("reach"))
    )
    candidates = (
        labelled.join(thresholds, "lang")
        .filter("draw <= reach")
        .drop("reach")
        .distinct()
    )
    sampled = top_n_per_group(
        candidates, ["lang"], ["draw"], settings.rows_per_language
    )
    return sampled.orderBy("position", "lang").limit(settings.max_rows)


def _has_letter(documents: DataFrame) -> Column:
    return text_col(documents).rlike(r"\p{L}")


def _predict_language(documents: DataFrame, model: LanguageModel) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    labels = pa.array([UNDETERMINED, *model.languages])

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        scores = np.pad(model.shares(texts), ((0, 0), (1, 0)))
        columns = labels.take(scores.argmax(axis=1)), pa.array(
            scores.max(axis=1).clip(0, 1)
        )
        release_unused()
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return predict(
        when(_has_letter(documents), text_bytes_col(documents)).otherwise(lit(b""))
    )
