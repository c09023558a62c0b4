"""A class-based bigram language model (Brown et al., 1992) for scoring documents by perplexity.

    P(word | previous word) = P(class | previous class) * P(word | class)

Texts are ASCII-lowercased and split on ASCII whitespace. Each text gets one end token, which also
serves as the context of the first word. Every training token is counted, and every word has its
own emission probability. Classes are learned by exchange clustering, in two phases:

1. Cluster *units*: the most frequent words, plus the remaining words bucketed by suffix. The unit
   bigram matrix is bounded by the settings alone, so this phase runs sequentially.
2. Reassign every other word that is frequent enough to be classified by its own neighbours, with no
   limit on vocabulary size. Spark aggregates neighbour counts by class and reassigns all words in
   parallel, as in Uszkoreit and Brants (2008). Rare and unseen words keep the class of their suffix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    length,
    lit,
    struct,
    substring,
)

from gridcast.checkpoints import materialize, materialize_with_metrics
from gridcast.llm import word_blocks
from gridcast.llm.arrays import lengths_to_offsets, find_runs
from gridcast.llm.documents import text_bytes_col, doc_id_col
from gridcast.llm.exchange import class_bigrams, exchange_classes, move_to_best_class
from gridcast.llm.texts import (
    Words,
    ascii_lower,
    binary_array,
    flat_bytes,
    split_on_whitespace,
    sums_per_text,
)
from gridcast.llm.word_blocks import Block
from gridcast.operators.balance import (
    NARROW_ROW_BYTES,
    broadcast_if_small,
    get_shuffle_partitions,
)

END_TOKEN = b""
SUFFIX_BYTES = 3
PSEUDO_COUNT = 0.5

_PAIR_SCHEMA = "pair long, count long"
_NEIGHBOUR_SCHEMA = "word binary, old long, cell array<short>, count array<int>"
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class Settings:
    """Clustering settings. At most ``(words + endings + 2) ** 2`` bigram counts are collected to the driver."""

    classes: int = 48
    words: int = 1500
    endings: int = 500
    unit_sweeps: int = 8
    word_sweeps: int = 1
    min_count: int = 20


class ClusterUnits(NamedTuple):
    """The clustering units: the end token, frequent words, frequent suffixes and one catch-all bucket."""

    words: pa.Array
    endings: pa.Array

    @property
    def size(self) -> int:
        return len(self.words) + len(self.endings) + 1

    def of(self, words: pa.Array) -> np.ndarray:
        suffix_idx = pc.fill_null(
            pc.index_in(pc.binary_slice(words, -SUFFIX_BYTES), self.endings),
            len(self.endings),
        )
        return pc.coalesce(
            pc.index_in(words, self.words), pc.add(suffix_idx, len(self.words))
        ).to_numpy()


class ClassStats(NamedTuple):
    """Bounded-size model state: unit class assignments, class bigram counts and distinct word counts per class."""

    units: ClusterUnits
    class_of: np.ndarray
    bigrams: np.ndarray
    sizes: np.ndarray

    @property
    def tokens(self) -> int:
        return int(self.bigrams.sum())

    @property
    def mass(self) -> np.ndarray:
        """Per-class denominator of the add-half emission probabilities, with one pseudo-count for unseen words."""
        return self.bigrams.sum(axis=0) + PSEUDO_COUNT * (self.sizes + 1)

    @property
    def transitions(self) -> np.ndarray:
        """Class transition probabilities, smoothed towards the overall class distribution."""
        smoothed = self.bigrams + len(self.sizes) * self.mass / self.mass.sum()
        return smoothed / smoothed.sum(axis=1, keepdims=True)

    def of(self, words: pa.Array, class_overrides: pa.Array) -> np.ndarray:
        """Return each word's class override, falling back to the class of its unit."""
        return (
            pc.coalesce(class_overrides, self.class_of[self.units.of(words)])
            .to_numpy()
            .astype(np.int32)
        )


class Model(NamedTuple):
    """``words`` has one row per distinct training token: ``word``, ``count`` and, if reassigned, ``own_class``."""

    words: DataFrame
    classes: ClassStats


def tokenize(documents: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Tokenize documents into materialized blocks for ``fit`` and ``score``. A null ``held_out`` counts as false."""
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    rows = documents.select(
        doc_id_col(documents), is_held_out.alias("held_out"), text_bytes_col(documents)
    )
    return materialize(word_blocks.pack_blocks(rows, _split_tokens))


def fit(corpus: DataFrame, settings: Settings = Settings()) -> Model:
    """Train on a tokenized corpus, excluding held-out documents. Frequency ties are broken by byte order."""
    block_counts = word_blocks.map_blocks(
        corpus, _count_words, "word binary, count long"
    )
    counts = block_counts.groupBy("word").agg(F.sum("count").alias("count"))
    counts, metrics = materialize_with_metrics(counts, distinct=F.count("*"))
    units, unit_sizes = _select_units(counts, settings, metrics["distinct"])
    pairs = word_blocks.map_blocks(
        corpus,
        lambda block: _count_bigrams(block, units.of(block.vocabulary)),
        _PAIR_SCHEMA,
    )
    bigrams = _collect_bigram_matrix(pairs, units.size)

    class_ids = exchange_classes(bigrams, settings.classes, settings.unit_sweeps)
    class_counts = class_bigrams(bigrams, class_ids, settings.classes)
    sizes = np.bincount(class_ids, unit_sizes, settings.classes)
    model = Model(
        counts.withColumn("own_class", lit(None).cast("long")),
        ClassStats(units, class_ids, class_counts, sizes),
    )
    for _ in range(settings.word_sweeps):
        model = _reassign_word_classes(corpus, model, settings.min_count)
    return model


def score(corpus: DataFrame, model: Model) -> DataFrame:
    """Score the full text of each document in a tokenized corpus, returning one row per document row.

    ``score`` is the text's log10 probability and ``perplexity`` its inverse probability per token.
    ``base_score`` is the log10 probability under an add-half unigram model, and ``n_known`` is how
    many of the ``n_tokens`` were seen in training. A null or empty text is a single end token. Ids
    are passed through, and duplicate rows are counted and scored separately. Other columns are
    ignored, empty input gives empty output, and a model trained on no tokens is uniform over its classes.
    """
    lookups = _lookup_words(corpus, model.words)
    scored = word_blocks.map_blocks_with_lookups(
        corpus, lookups, partial(_score_block, model.classes), _SCORE_SCHEMA
    )
    return scored.withColumn(
        "perplexity", F.pow(lit(10.0), -col("score") / col("n_tokens"))
    )


def _reassignable_words(words: DataFrame, min_count: int) -> DataFrame:
    """Return the words frequent enough to reassign, with a broadcast hint if their measured size allows."""
    size_bytes = F.sum(length("word") + NARROW_ROW_BYTES)
    frequent, metrics = materialize_with_metrics(
        words.filter(col("count") >= min_count), size=size_bytes
    )
    return broadcast_if_small(frequent, metrics["size"] or 0)


def _lookup_words(corpus: DataFrame, words: DataFrame) -> DataFrame:
    joined = word_blocks.build_word_lookups(corpus).join(words, "word", "left")
    return joined.select("slot", coalesce("count", lit(0)).alias("count"), "own_class")


def _reassign_word_classes(corpus: DataFrame, model: Model, min_count: int) -> Model:
    """Reassign each word to its best class with all other words held fixed, then recount the class bigrams."""
    classes = model.classes
    lookups = _lookup_words(corpus, _reassignable_words(model.words, min_count))
    block_counts = word_blocks.map_blocks_with_lookups(
        corpus, lookups, partial(_count_neighbour_classes, classes), _NEIGHBOUR_SCHEMA
    )
    by_word = block_counts.repartition(
        get_shuffle_partitions(corpus.sparkSession), "word"
    )
    cells = by_word.select("word", "old", inline(arrays_zip("cell", "count")))
    totals = cells.groupBy("word", "old", "cell").agg(F.sum("count").alias("count"))
    totals = totals.groupBy("word", "old").agg(
        collect_list(struct("cell", "count")).alias("neighbours")
    )
    moves = materialize(
        totals.mapInArrow(
            partial(_find_class_moves, classes.bigrams),
            "word binary, old long, new long",
        )
    )

    sizes = classes.sizes.copy()
    for old_class, new_class, count in (
        move_counts := moves.groupBy("old", "new").count().collect()
    ):
        sizes[[old_class, new_class]] += -count, count
    if not move_counts:
        return model
    words = model.words.join(moves, "word", "left").selectExpr(
        "word", "count", "coalesce(new, own_class) AS own_class"
    )
    model = model._replace(words=materialize(words))

    def count_class_bigrams(
        block: Block, block_lookups: pa.Table
    ) -> list[pa.RecordBatch]:
        return [
            _count_bigrams(
                block, classes.of(block.vocabulary, block_lookups["own_class"])
            )
        ]

    lookups = _lookup_words(corpus, _reassignable_words(model.words, min_count))
    pairs = word_blocks.map_blocks_with_lookups(
        corpus, lookups, count_class_bigrams, _PAIR_SCHEMA
    )
    return model._replace(
        classes=classes._replace(
            bigrams=_collect_bigram_matrix(pairs, len(sizes)), sizes=sizes
        )
    )


def _collect_bigram_matrix(pairs: DataFrame, size: int) -> np.ndarray:
    totals = materialize(
        pairs.groupBy("pair").agg(F.sum("count").alias("count"))
    ).toArrow()
    matrix = np.zeros((size, size))
    matrix[np.divmod(totals["pair"].to_numpy(), 1 << 16)] = totals["count"].to_numpy()
    return matrix


def _select_units(
    counts: DataFrame, settings: Settings, vocab_size: int
) -> tuple[ClusterUnits, np.ndarray]:
    """Select the clustering units and count the distinct words in each."""
    words = counts.filter(length("word") > 0)
    frequent = (
        words.orderBy(desc("count"), "word")
        .limit(settings.words)
        .select("word")
        .toArrow()
    )
    rare = words.join(
        broadcast(counts.sparkSession.createDataFrame(frequent)), "word", "left_anti"
    )
    suffixes = rare.groupBy(
        substring("word", -SUFFIX_BYTES, SUFFIX_BYTES).alias("ending")
    ).agg(F.sum("count").alias("count"), F.count("*").alias("words"))
    suffixes = (
        suffixes.orderBy(desc("count"), "ending").limit(settings.endings).toArrow()
    )
    sizes = [min(vocab_size, 1), *[1] * len(frequent), *suffixes["words"].to_pylist()]
    units = ClusterUnits(
        pa.array([END_TOKEN, *frequent["word"].to_pylist()]),
        suffixes["ending"].combine_chunks(),
    )
    return units, np.array([*sizes, vocab_size - sum(sizes)])


def _split_tokens(texts: pa.Array) -> Words:
    words = split_on_whitespace(ascii_lower(texts))
    data, byte_offsets = flat_bytes(words.values)
    ends = words.offsets[1:]
    return Words(
        binary_array(data, np.insert(byte_offsets, ends, byte_offsets[ends])),
        words.offsets + np.arange(len(texts) + 1),
    )


def _training_codes(block: Block) -> np.ndarray:
    held_out = block.rows["held_out"].to_numpy(zero_copy_only=False)
    return block.codes[(~held_out).repeat(block.rows["n_words"].to_numpy())]


def _count_words(block: Block) -> pa.RecordBatch:
    counts = np.bincount(_training_codes(block), minlength=len(block.vocabulary))
    return pa.record_batch({"word": block.vocabulary, "count": counts}).filter(
        counts > 0
    )


def _count_bigrams(block: Block, labels: np.ndarray) -> pa.RecordBatch:
    """Count label bigrams. Every text ends with an end token, so ``np.roll`` also puts one before each text."""
    token_labels = labels.astype(np.uint32)[_training_codes(block)]
    pairs, counts = np.unique(
        (np.roll(token_labels, 1) << 16) + token_labels, return_counts=True
    )
    return pa.record_batch({"pair": pairs.astype(np.int64), "count": counts})


def _count_neighbour_classes(
    classes: ClassStats, block: Block, lookups: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Count successor classes, predecessor classes and self-loops for each suffix-bucketed word with a lookup match."""
    class_ids = classes.of(block.vocabulary, lookups["own_class"])
    n_classes = len(classes.sizes)
    is_bucketed = classes.units.of(block.vocabulary) >= len(classes.units.words)
    codes = _training_codes(block)
    is_eligible = (is_bucketed & (lookups["count"].to_numpy() > 0))[codes]
    eligible_codes = codes[is_eligible].astype(np.int64)

    def encode_cells(side: int, neighbours: np.ndarray) -> np.ndarray:
        return (eligible_codes << 16) + np.where(
            neighbours == eligible_codes,
            2 * n_classes + side,
            side * n_classes + class_ids[neighbours],
        )

    next_codes = np.roll(codes, -1)[is_eligible]
    prev_codes = np.roll(codes, 1)[is_eligible]
    keys, counts = np.unique(
        np.append(encode_cells(0, next_codes), encode_cells(1, prev_codes)),
        return_counts=True,
    )
    starts, lengths = find_runs(keys >> 16)
    word_codes = keys[starts] >> 16
    yield pa.record_batch(
        {
            "word": block.vocabulary.take(word_codes),
            "old": class_ids[word_codes].astype(np.int64),
            "cell": pa.ListArray.from_arrays(
                lengths_to_offsets(lengths), keys.astype(np.int16)
            ),
            "count": pa.ListArray.from_arrays(
                lengths_to_offsets(lengths), counts.astype(np.int32)
            ),
        }
    )


def _find_class_moves(
    bigrams: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_classes = len(bigrams)
    for batch in batches:
        cell, count = (
            column.to_numpy() for column in batch["neighbours"].flatten().flatten()
        )
        neighbour_counts = np.zeros((len(batch), 2 * n_classes + 2))
        neighbour_counts[
            pc.list_parent_indices(batch["neighbours"]).to_numpy(), cell
        ] = count
        old = batch["old"].to_numpy()
        new = [
            move_to_best_class(
                bigrams.copy(), class_id, row[:n_classes], row[n_classes:-2], row[-1]
            )
            for class_id, row in zip(old, neighbour_counts)
        ]
        yield batch.select(["word", "old"]).append_column(
            "new", pa.array(new, pa.int64())
        ).filter(old != new)


def _score_block(
    classes: ClassStats, block: Block, lookups: pa.Table
) -> Iterator[pa.RecordBatch]:
    counts = lookups["count"].to_numpy()
    class_ids = classes.of(block.vocabulary, lookups["own_class"])
    unigram = np.log10(
        (counts + PSEUDO_COUNT)
        / (classes.tokens + PSEUDO_COUNT * (classes.sizes.sum() + 1))
    )
    emission = np.log10((counts + PSEUDO_COUNT) / classes.mass[class_ids])
    transition = np.log10(classes.transitions)
    for rows, codes, offsets in block.slices():
        token_classes = class_ids[codes]
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "held_out": rows["held_out"],
                "n_tokens": rows["n_words"],
                "n_known": sums_per_text(counts[codes] > 0, offsets),
                "base_score": sums_per_text(unigram[codes], offsets),
                "score": sums_per_text(
                    transition[np.roll(token_classes, 1), token_classes]
                    + emission[codes],
                    offsets,
                ),
            }
        )
