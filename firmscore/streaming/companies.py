"""Streaming jobs that maintain one up-to-date row per company.

A late-arriving row can reassign a name to another id, which can update, delete or restore other
companies. That requires lookups by both name and id, so each micro-batch is merged into stored
tables instead of per-key streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from firmscore.jobs.stored_profiles import StoredProfiles, merge_scores
from firmscore.jobs.stored_registry import StoredRegistry
from firmscore.model.saved import ScoringModel
from firmscore.plans.features import CONTACT_FLAGS, STATE, feature
from firmscore.plans.sightings import union_company_tables, extract_source_table
from firmscore.schema import COLLECTED_AT, CONTACTS, COURT_DEFAULTS, KEYS, REGISTRY
from firmscore.sources.store import Store
from firmscore.sources.tables import Tables
from firmscore.streaming.runtime import StoreSink

STATUS_TABLE = "company_status"
STATUS_SATELLITES = (CONTACTS, COURT_DEFAULTS)
STATUS_INPUTS = (REGISTRY, *STATUS_SATELLITES)
STATUS_FEATURES = (STATE, *CONTACT_FLAGS, COURT_DEFAULTS.count_column)

# Attributes break ties in order, so those after the state cannot affect which state is selected.
_ATTRIBUTES_AFTER_STATE = REGISTRY.attributes[REGISTRY.attributes.index(STATE) + 1 :]


def start_registry_stream(registry_df: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Merge a stream of raw registry rows into the cleaned registry read by `StoredRegistry`."""
    return sink.start(
        registry_df, lambda store, batch_df: StoredRegistry(store).merge(batch_df)
    )


def start_status_stream(streams: Tables, sink: StoreSink) -> StreamingQuery:
    """Maintain `company_status`: each company's state, contact flags and court default count.

    `streams` must contain the registry, contacts and court defaults. Satellite rows that arrive
    before their company are included once it appears, and excluded if its id is removed.
    """

    def select_status(profiles_df: DataFrame) -> DataFrame:
        return profiles_df.select(*KEYS, *map(feature, STATUS_FEATURES))

    def merge_batch(store: Store, batch_df: DataFrame) -> None:
        batch_tables = {
            table: extract_source_table(batch_df, table) for table in STATUS_INPUTS
        }
        StoredProfiles(
            store, STATUS_TABLE, select_status, STATUS_SATELLITES, presence_only=True
        ).update(batch_tables)

    null_columns = dict.fromkeys(_ATTRIBUTES_AFTER_STATE, lit(None).cast("string"))
    pruned_streams = {**streams, REGISTRY: streams[REGISTRY].withColumns(null_columns)}
    return sink.start(
        union_company_tables(pruned_streams).drop(COLLECTED_AT), merge_batch
    )


def start_scoring_stream(
    registry_df: DataFrame, satellites: Tables, model: ScoringModel, sink: StoreSink
) -> StreamingQuery:
    """Score companies as their registry rows arrive; read the result with `read_stored_scores`.

    The `satellites` are read in full once, with the first micro-batch, and stored as summaries.
    """

    def merge_batch(store: Store, batch_df: DataFrame) -> None:
        merge_scores(
            store, {REGISTRY: batch_df, **({} if store.version else satellites)}, model
        )

    return sink.start(registry_df, merge_batch)
