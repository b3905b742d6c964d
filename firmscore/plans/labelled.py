"""Prefilter inputs to avoid shuffling rows that the label join would drop anyway.

Bloom filters have no false negatives, so labelled companies get exactly the same features as they
would from the unfiltered tables. Building the filters takes an extra pass over the keys, which only
pays off for files too large for one task; other input is left unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from firmscore.operators.bloom import BloomFilter
from firmscore.operators.frames import union_all
from firmscore.plans.labels import extract_label_names
from firmscore.schema import ID, KEYS, LABELS, NAME, REGISTRY, SATELLITES
from firmscore.sources.tables import Tables
from firmscore.sources.workspace import INPUT_BYTES_PER_TASK, get_input_bytes

# Filter size is capped at about eight million keys; beyond that, the false positive rate rises.
_KEYS_PER_FILTER_WORD = 8
_MAX_FILTER_WORDS = 1 << 20
_ROWS_PER_FALSE_POSITIVE = 8


def filter_to_labelled_companies(tables: Tables) -> Tables:
    """Prefilter `tables` to the data labelled companies need when satellites are joined by id.

    Keeps all rows for any name observed with a labelled company's id, since rows with other ids
    affect that name's latest record and count. Features of other companies will be incomplete.
    """
    satellite_keys = union_all(tables[table].select(*KEYS) for table in SATELLITES)
    if not _is_worth_filtering(satellite_keys):
        return tables
    # False positives from one filter become keys of the next, so include them in the sizing.
    n_words = _get_filter_word_count(
        tables[LABELS].count() + tables[REGISTRY].count() // _ROWS_PER_FALSE_POSITIVE
    )
    label_filter = BloomFilter.of(
        extract_label_names(tables[LABELS]), n_words
    ).materialized()
    id_filter = BloomFilter.of(
        label_filter.candidates(tables[REGISTRY]).select(ID), n_words
    ).materialized()
    name_filter = BloomFilter.of(
        id_filter.candidates(satellite_keys).select(NAME), n_words
    ).materialized()
    filtered_tables = {
        table: name_filter.candidates(tables[table]) for table in SATELLITES
    }
    # Keep all registry keys and timestamps: they determine which companies exist and how missing
    # timestamps are imputed.
    filtered_tables[REGISTRY] = label_filter.blank_others(
        tables[REGISTRY], REGISTRY.attributes
    )
    return dict(tables) | filtered_tables


def prefilter_by_label_names(companies: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Keep all `companies` named in `label_lines`; the result may include false positives."""
    if not _is_worth_filtering(companies):
        return companies
    n_words = _get_filter_word_count(label_lines.count())
    return BloomFilter.of(extract_label_names(label_lines), n_words).candidates(
        companies
    )


def _is_worth_filtering(rows: DataFrame) -> bool:
    return (get_input_bytes(rows) or 0) > INPUT_BYTES_PER_TASK


def _get_filter_word_count(n_keys: int) -> int:
    return min(n_keys // _KEYS_PER_FILTER_WORD + 1, _MAX_FILTER_WORDS)
