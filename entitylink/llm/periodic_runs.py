"""Detect periodic runs of words, common in generated text and scraped listings, and collapse each to one period.

A run is a maximal span in which words one period apart are identical, and which covers at least twice its smallest
period. Runs never cross document boundaries, so no shuffle is needed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from entitylink.llm.basic_factors import find_maximal_runs
from entitylink.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    map_texts,
    split_words_with_terminator,
)

MIN_RUN_WORDS = 12
_RUN_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, all `runs` of at least `min_words` words, and the `collapsed` text.

    Words are split on ASCII whitespace, compared exactly, and indexed from 0. Each run has a `start`, `length` and
    `period`, measured in words. Runs may overlap or nest, and are sorted by start and then period. The collapsed text
    drops every word that falls after the first period of any run, and joins the rest with single spaces.

    A null or blank text has no words, no runs and an empty collapsed text. Rows are processed independently,
    regardless of their ids.
    """
    result = map_texts(
        partial(_detect_runs, min_words), "text", StructType.fromDDL(_RUN_RESULT_SCHEMA)
    )
    return docs.select("doc_id", result.alias("findings")).select(
        "doc_id", "findings.*"
    )


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Return `docs` with each text reduced to the words of its `collapsed` form. Other columns are unchanged.

    Each word is removed along with its leading whitespace, which preserves the remaining line breaks and indentation.
    Texts without runs, including null and blank ones, are unchanged.
    """
    return docs.withColumn(
        "text",
        F.coalesce(
            map_texts(partial(_collapse_texts, min_words), "text", StringType()), "text"
        ),
    )


def _detect_runs(min_words: int, texts: pa.Array) -> pa.Array:
    words, offsets = split_words_with_terminator(texts)
    starts, lengths, periods = find_maximal_runs(
        words.dictionary_encode().indices.to_numpy(), offsets, min_words
    )
    run_offsets = np.searchsorted(starts, offsets)
    relative_starts = starts - np.repeat(offsets[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [relative_starts, lengths, periods], ["start", "length", "period"]
    )

    n_opened, n_closed = (
        np.bincount(starts + shifts, minlength=len(words))
        for shifts in (periods, lengths)
    )
    keep_mask = np.cumsum(n_opened - n_closed) == 0
    keep_mask[offsets[1:] - 1] = False
    kept_words = pa.ListArray.from_arrays(
        sizes_to_offsets(keep_mask)[offsets], words.filter(keep_mask)
    )
    columns = (
        np.diff(offsets) - 1,
        pa.ListArray.from_arrays(run_offsets, runs),
        pc.binary_join(kept_words, " "),
    )
    return pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"])


def _collapse_texts(min_words: int, texts: pa.Array) -> pa.Array:
    """Collapse the runs in each text, returning null for texts with nothing to remove."""
    words, word_offsets = split_words_with_terminator(texts)
    starts, lengths, periods = find_maximal_runs(
        words.dictionary_encode().indices.to_numpy(), word_offsets, min_words
    )
    data, offsets = flatten_bytes(texts)
    # The concatenated words are exactly the non-whitespace bytes of the texts.
    positions = np.flatnonzero(~np.isin(data, list(b" \t\n\v\f\r")))
    word_byte_offsets = flatten_bytes(words)[1]
    cut_points = (
        positions[word_byte_offsets[starts + shifts] - 1] + 1
        for shifts in (periods, lengths)
    )
    n_opened, n_closed = (
        np.bincount(points, minlength=len(data) + 1) for points in cut_points
    )
    keep_mask = np.cumsum(n_opened - n_closed)[:-1] == 0
    collapsed_offsets = sizes_to_offsets(keep_mask)[offsets]
    collapsed = to_binary_array(data[keep_mask], collapsed_offsets).cast(pa.string())
    return pc.if_else(np.diff(collapsed_offsets) < np.diff(offsets), collapsed, None)
