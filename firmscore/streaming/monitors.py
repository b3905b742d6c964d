"""Streaming counts and alerts. None uses a watermark, as rows arriving months late must count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnotnull
from pyspark.sql.streaming import StreamingQuery

from firmscore.functions.encoders import OPERATING, FULLY_UNFULFILLED
from firmscore.operators.joins import join_many_to_one
from firmscore.plans.features import STATE, feature
from firmscore.plans.sightings import (
    is_header,
    is_keyed,
    extract_observations,
    union_company_tables,
)
from firmscore.schema import (
    CHANGES,
    COLLECTED_AT,
    COURT_DEFAULTS,
    ID,
    KEYS,
    LOAD_DATE,
    NAME,
    SOURCE_TABLE,
)
from firmscore.sources.buckets import KeySet
from firmscore.sources.store import Store
from firmscore.sources.tables import Tables
from firmscore.sources.workspace import materialize
from firmscore.streaming.runtime import StoreSink, deduplicate_stream

CHANGE_COUNTS_TABLE = "change_counts"
VOLUME_TABLE = "collection_volume"
ALERTS_TABLE = "default_alerts"

LATE_AFTER_DAYS = 7


def count_changes(changes_df: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Maintain `change_counts`: the distinct change count and latest collection time per name."""

    def upsert_counts(store: Store, batch_df: DataFrame) -> None:
        counts_df = batch_df.groupBy(NAME).agg(
            count("*").alias("n_records"),
            F.max(COLLECTED_AT).alias("last_collected_at"),
        )
        if CHANGE_COUNTS_TABLE in store:
            stored_df = store.read(CHANGE_COUNTS_TABLE, KeySet(batch_df.select(NAME)))
            counts_df = counts_df.join(
                stored_df.toDF(NAME, "_n", "_last"), NAME, "left"
            ).selectExpr(
                NAME,
                "n_records + coalesce(_n, 0) AS n_records",
                "greatest(last_collected_at, _last) AS last_collected_at",
            )
        store.merge(CHANGE_COUNTS_TABLE, counts_df, [NAME], found_by=[NAME])

    return sink.start(
        deduplicate_stream(extract_observations(changes_df, CHANGES)), upsert_counts
    )


def count_collected_rows(streams: Tables, sink: StoreSink) -> StreamingQuery:
    """Maintain `collection_volume`: row counts per table and collection day.

    Rows with a null key and rows loaded more than a week after that day also get separate counts.
    """
    day = col(COLLECTED_AT).cast("date")
    volume_df = (
        union_company_tables(streams)
        .filter(~is_header() & day.isNotNull())
        .groupBy(SOURCE_TABLE, day.alias("collection_day"))
        .agg(
            count("*").alias("n_rows"),
            count_if(~is_keyed()).alias("n_null_key"),
            count_if(datediff(LOAD_DATE, day) > LATE_AFTER_DAYS).alias("n_late"),
        )
    )
    keys = [SOURCE_TABLE, "collection_day"]
    return sink.start(
        volume_df, lambda store, batch_df: store.merge(VOLUME_TABLE, batch_df, keys)
    )


def raise_default_alerts(
    defaults_df: DataFrame, companies_df: DataFrame, sink: StoreSink
) -> StreamingQuery:
    """Append to `default_alerts` once per operating company and day with a fully unfulfilled judgment.

    `companies_df` is the cleaned registry, snapshotted when the stream starts.
    """
    operating_df = materialize(
        companies_df.filter(feature(STATE) == OPERATING).select(*KEYS), "operating"
    )
    default_days_df = (
        extract_observations(defaults_df, COURT_DEFAULTS)
        .filter(
            (feature("execute_perform") == FULLY_UNFULFILLED) & isnotnull(COLLECTED_AT)
        )
        .select(ID, col(COLLECTED_AT).cast("date").alias("alert_day"))
    )

    def append_alerts(store: Store, batch_df: DataFrame) -> None:
        store.append(ALERTS_TABLE, join_many_to_one(batch_df, operating_df, ID))

    return sink.start(deduplicate_stream(default_days_df), append_alerts)
