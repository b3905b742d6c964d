"""Tables with one row per company, maintained incrementally by merging batches of raw rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from firmscore.functions.text import nullify_placeholder
from firmscore.jobs.score import SCORE_TABLE
from firmscore.jobs.stored_registry import StoredRegistry, select_non_null_ids
from firmscore.model.saved import COMPANY_SCORE, ScoringModel
from firmscore.operators.dedup import get_latest_per_key
from firmscore.operators.diff import DELETE, UNCHANGED, compare_versions
from firmscore.operators.frames import union_all
from firmscore.plans.features import COUNT_ONLY_TABLES, FEATURES_TABLE, derive_features
from firmscore.plans.lookups import LOOKUPS_TABLE, build_code_lookups
from firmscore.plans.profile import (
    N_RECORDS,
    NAME_KEY,
    PAIR_KEY,
    SATELLITE_ORDER,
    VISIT_KEY,
    join_satellite_summaries,
    count_pairs,
    deduplicate_records,
    union_satellite_observations,
    pivot_by_table,
    summarize_names,
    summarize_pairs,
)
from firmscore.plans.sightings import SATELLITE_SLOTS, is_from_tables
from firmscore.schema import (
    COLLECTED_AT,
    ID,
    KEYS,
    NAME,
    RECORD_TABLES,
    REGISTRY,
    SATELLITES,
    SNAPSHOT_TABLES,
    STANDARD_CODES,
    CompanyTable,
)
from firmscore.session import concurrently
from firmscore.sources.buckets import KeySet
from firmscore.sources.store import DELETED, Store
from firmscore.sources.tables import Tables, select_tables
from firmscore.sources.workspace import ScratchFolder

_SATELLITE_RECORDS_TABLE = "satellite_sightings"
_PAIR_SUMMARIES_TABLE = "pair_summaries"
_NAME_SUMMARIES_TABLE = "name_summaries"
_SEEN_NAMES_TABLE = "seen_names"
_MODEL = "model"


class StoredProfiles:
    """A materialized `table` that `derive` computes row by row from the profiles joined on id.

    The store persists each aggregation level: deduplicated records, summaries per (id, name) pair,
    and summaries per name. Only the rows that a load changes at one level propagate to the next.
    This includes companies affected indirectly, through a shared name or the fill time, so the
    table always matches a full recompute over all loads. As in the feature table, count-only
    satellites have null attributes. If `derive` only checks whether satellite attributes are
    present, set `presence_only` to replace their text with a marker.

    Lookups use bucket pruning. Summaries are bucketed by name, and an index of the names seen for
    each id supports lookups by id. A load that affects a large fraction of a level is merged with
    the whole level in one pass, and the downstream levels are rebuilt.

    A merge is staged in the store, and the caller publishes it with `store.commit()`.
    """

    def __init__(
        self,
        store: Store,
        table: str,
        derive: Callable[[DataFrame], DataFrame],
        satellites: Sequence[CompanyTable] = SATELLITES,
        presence_only: bool = False,
    ):
        self._store = store
        self._registry = StoredRegistry(store)
        self._table = table
        self._derive = derive
        self._satellites = satellites
        self._presence_only = presence_only

    def merge(self, load: Tables, derive_all: bool = False) -> DataFrame:
        """Merge raw rows and return the table's changed rows, with `is_deleted` marking deletes.

        Every load must include the registry, and the first must also include every satellite; any
        of them may be empty. Pass `derive_all` if `derive` itself has changed since the last merge.
        """
        ids = self._merge_levels(load)
        if self._table not in self._store:
            return self._store.merge(
                self._table, self._derived_rows(), [ID], found_by=[ID]
            )
        return self._merge_rows(None if derive_all else ids)

    def update(self, load: Tables) -> None:
        """Like `merge`, but return nothing, which lets a full rebuild skip the diff."""
        if ids := self._merge_levels(load):
            self._merge_rows(ids)
        else:
            self._store.replace(
                self._table, self._derived_rows(), [ID], [ID], regroup=False
            )

    def _merge_levels(self, load: Tables) -> KeySet | None:
        """Merge the load into all upstream levels; return the affected ids, or None for all ids."""
        is_initial_load = self._table not in self._store
        previous_fill_time = self._registry.fill_time
        satellites = select_tables(load, self._satellites)
        changed_ids, changed_pairs = concurrently(
            self._store.spark,
            [
                lambda: self._registry.merge(load[REGISTRY]),
                lambda: self._merge_pairs(satellites),
            ],
        )
        if (
            is_initial_load
            or changed_ids is None
            or (satellites and changed_pairs is None)
        ):
            name_summaries = self._summarize_names(
                self._store.read(_PAIR_SUMMARIES_TABLE), self._registry.read()
            )
            self._store.replace(
                _NAME_SUMMARIES_TABLE,
                name_summaries,
                NAME_KEY,
                found_by=[NAME],
                regroup=False,
            )
            return None

        inserted_or_deleted_ids = KeySet(changed_ids.filter("came_or_went").select(ID))
        affected_id_dfs = [
            changed_ids.select(ID),
            self._merge_names(inserted_or_deleted_ids, changed_pairs),
        ]
        if self._registry.fill_time != previous_fill_time:
            null_timestamp_rows = self._registry.read_unfilled().filter(
                isnull(COLLECTED_AT)
            )
            affected_id_dfs.append(null_timestamp_rows.select(ID))
        return KeySet(union_all(affected_id_dfs))

    def _merge_rows(self, ids: KeySet | None) -> DataFrame:
        changes = _compute_changes(
            self._store.read(self._table, ids), self._derived_rows(ids), [ID]
        )
        return self._store.merge(self._table, changes.drop("before"), [ID])

    def _merge_pairs(self, satellites: Tables) -> DataFrame | None:
        """Merge new observations into the pair summaries and return the pairs that changed.

        Return None if there are no satellites, or if all pair summaries were rebuilt.
        """
        if not satellites:
            return None
        new_observations = self._take_in(satellites)
        if _PAIR_SUMMARIES_TABLE not in self._store:
            return self._replace_pairs(_aggregate_by_pair(new_observations))
        affected_keys = KeySet(new_observations.select(*PAIR_KEY), [NAME])
        total_records = F.sum(N_RECORDS)
        if self._store.is_cheaper_to_rebuild(_PAIR_SUMMARIES_TABLE, affected_keys):
            combined = union_all(
                [
                    self._store.read(_PAIR_SUMMARIES_TABLE),
                    _records_to_summaries(new_observations),
                ]
            )
            pairs = get_latest_per_key(
                combined, PAIR_KEY, SATELLITE_ORDER, n_records=total_records
            )
            return self._replace_pairs(pairs)

        stored = self._store.read(_PAIR_SUMMARIES_TABLE, affected_keys).withColumn(
            "_is_stored", lit(True)
        )
        is_stored = col("_is_stored")
        sort_key = SATELLITE_ORDER.within(PAIR_KEY).sort_key
        is_new_pair = count(is_stored) == 0
        has_more_records = total_records > F.sum(when(is_stored, col(N_RECORDS)))
        has_newer_record = F.min(sort_key) < F.min(when(is_stored, sort_key))
        pairs = get_latest_per_key(
            union_all([stored, _records_to_summaries(new_observations)]),
            PAIR_KEY,
            SATELLITE_ORDER,
            n_records=total_records,
            has_news=is_new_pair | has_more_records | has_newer_record,
            is_fresh=is_new_pair,
        )
        changed_pairs = self._store.merge(
            _PAIR_SUMMARIES_TABLE, pairs.filter("has_news").drop("has_news"), PAIR_KEY
        )
        self._store.append(
            _SEEN_NAMES_TABLE, changed_pairs.filter("is_fresh").select(*KEYS).distinct()
        )
        return changed_pairs

    def _take_in(self, satellites: Tables) -> DataFrame:
        """Append new records to the store and return them along with all incoming snapshots.

        Snapshots are not stored: only the latest one matters, and duplicates cannot change it.
        """
        dfs = []
        if snapshots := select_tables(satellites, SNAPSHOT_TABLES):
            dfs.append(union_satellite_observations(snapshots))
        if records := select_tables(satellites, RECORD_TABLES):
            incoming = union_satellite_observations(records)
            if _SATELLITE_RECORDS_TABLE in self._store:
                stored = self._store.read(
                    _SATELLITE_RECORDS_TABLE, KeySet(incoming.select(*VISIT_KEY))
                )
                new_records = _find_new_rows(incoming, stored)
            else:
                new_records = deduplicate_records(incoming)
            dfs.append(
                self._store.append(
                    _SATELLITE_RECORDS_TABLE, new_records, found_by=VISIT_KEY
                )
            )
        return union_all(dfs)

    def _replace_pairs(self, pairs: DataFrame) -> None:
        stored = self._store.replace(
            _PAIR_SUMMARIES_TABLE, pairs, PAIR_KEY, found_by=[NAME], regroup=False
        )
        # A pair appears once per table. Lookups ignore duplicates; deduplicating costs a shuffle.
        self._store.replace(
            _SEEN_NAMES_TABLE, stored.select(*KEYS), found_by=[ID], regroup=False
        )

    def _merge_names(
        self, inserted_or_deleted_ids: KeySet, changed_pairs: DataFrame | None
    ) -> DataFrame:
        """Recompute affected name summaries; return the old and new ids of those that changed.

        A name is affected if any of its pairs changed, or any of its ids was inserted or deleted.
        """
        affected_names = self._names_of(inserted_or_deleted_ids)
        if changed_pairs is not None:
            affected_names = affected_names.union(changed_pairs.select(NAME))
        with ScratchFolder(self._store.spark, "due-names") as scratch:
            name_keys = KeySet(scratch.materialize(affected_names.distinct()))
            pairs = scratch.materialize(
                self._store.read(_PAIR_SUMMARIES_TABLE, name_keys)
            )
            companies = self._registry.read(KeySet(pairs.select(ID)))
            summaries = self._summarize_names(pairs, companies)
            changes = (
                _compute_changes(
                    self._store.read(_NAME_SUMMARIES_TABLE, name_keys),
                    summaries,
                    NAME_KEY,
                )
                .withColumn("previous_id", col("before")[ID])
                .drop("before")
            )
            return select_non_null_ids(
                self._store.merge(_NAME_SUMMARIES_TABLE, changes, NAME_KEY),
                ID,
                "previous_id",
            )

    def _summarize_names(self, pairs: DataFrame, companies: DataFrame) -> DataFrame:
        """Aggregate pair summaries by name.

        Attribute text only breaks ties within a pair, so a presence marker can replace it here.
        """
        if self._presence_only:
            pairs = pairs.withColumns(
                {
                    slot: when(nullify_placeholder(col(slot)).isNotNull(), "present")
                    for slot in SATELLITE_SLOTS
                }
            )
        return summarize_names(pairs, companies, self._satellites, COUNT_ONLY_TABLES)

    def _derived_rows(self, ids: KeySet | None = None) -> DataFrame:
        name_summaries = self._store.read(
            _NAME_SUMMARIES_TABLE, ids and KeySet(self._names_of(ids))
        )
        name_summaries = pivot_by_table(name_summaries, self._satellites, keys=[NAME])
        return self._derive(
            join_satellite_summaries(
                self._registry.read(ids), name_summaries, self._satellites
            )
        )

    def _names_of(self, ids: KeySet) -> DataFrame:
        return self._store.read(_SEEN_NAMES_TABLE, ids).select(NAME)


def merge_registry(store: Store, load: Tables) -> None:
    """Stage a load in the stored cleaned registry."""
    StoredRegistry(store).merge(load[REGISTRY])


def merge_features(store: Store, load: Tables) -> DataFrame:
    """Stage a load in the stored feature table, and return the rows that changed.

    The first load must include the standard codes; their lookups are stored for later loads.
    """
    if LOOKUPS_TABLE not in store:
        store.replace(LOOKUPS_TABLE, build_code_lookups(load[STANDARD_CODES]))
    return get_stored_features(store, store.read(LOOKUPS_TABLE)).merge(load)


def merge_scores(store: Store, load: Tables, model: ScoringModel) -> None:
    """Stage a load in the stored score table, rescoring only the companies whose row changed.

    If the stored scores came from another model, all companies are rescored.
    """
    model.expect_join_key(ID)
    is_new_model = store.properties.get(_MODEL) != model.identifier
    changed_features = get_stored_features(store, model.lookups).merge(
        load, derive_all=is_new_model
    )
    rescore(store, changed_features, model)


def rescore(store: Store, changed_features: DataFrame, model: ScoringModel) -> None:
    """Stage scores for `changed_features`, or for the whole feature table if the model is new."""
    if store.properties.get(_MODEL) != model.identifier:
        scores = model.score(store.read(FEATURES_TABLE)).select(*KEYS, COMPANY_SCORE)
        store.replace(SCORE_TABLE, scores, [ID])
        store.properties[_MODEL] = model.identifier
    else:
        store.merge(
            SCORE_TABLE,
            model.score(changed_features).select(*KEYS, COMPANY_SCORE, DELETED),
            [ID],
        )


def read_stored_scores(store: Store) -> DataFrame:
    """Return the name and score of each company in the stored score table."""
    return store.read(SCORE_TABLE).select(NAME, COMPANY_SCORE)


def get_stored_features(store: Store, lookups: DataFrame) -> StoredProfiles:
    """Return the stored feature table, using `lookups` to resolve categories."""
    return StoredProfiles(
        store, FEATURES_TABLE, lambda profiles: derive_features(profiles, lookups)
    )


def _compute_changes(
    stored: DataFrame, current: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the change set from `stored` to `current`, with each row's old values in `before`."""
    action = col("action")
    return (
        compare_versions(stored, current, *keys)
        .filter(action != UNCHANGED)
        .select(*keys, "after.*", (action == DELETE).alias(DELETED), "before")
    )


def _aggregate_by_pair(observations: DataFrame) -> DataFrame:
    is_count_only = is_from_tables(COUNT_ONLY_TABLES)
    return union_all(
        [
            summarize_pairs(observations.filter(~is_count_only)),
            count_pairs(observations.filter(is_count_only)),
        ]
    )


def _records_to_summaries(observations: DataFrame) -> DataFrame:
    """Convert each observation to its own summary, to be aggregated with the stored summaries."""
    has_attributes = ~is_from_tables(COUNT_ONLY_TABLES)
    attributes = {slot: when(has_attributes, col(slot)) for slot in SATELLITE_SLOTS}
    return observations.withColumns(
        {**attributes, N_RECORDS: is_from_tables(RECORD_TABLES).cast("long")}
    )


def _find_new_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return distinct incoming rows not in `stored`. Unlike an anti join, deduplicate first."""
    combined = union_all([incoming, stored.withColumn("_is_known", lit(True))])
    counts = combined.groupBy(*incoming.columns).agg(
        count("_is_known").alias("_times_known")
    )
    return counts.filter(col("_times_known") == 0).drop("_times_known")
