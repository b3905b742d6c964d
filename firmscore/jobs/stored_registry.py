"""A cleaned registry, maintained incrementally by merging batches of raw rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from firmscore.functions.times import timestamp_literal
from firmscore.operators.dedup import get_latest_wide_row_per_key
from firmscore.plans.cleaning import REGISTRY_ORDER, nullify_placeholders
from firmscore.plans.sightings import extract_observations
from firmscore.schema import COLLECTED_AT, ID, KEYS, NAME, REGISTRY
from firmscore.session import concurrently
from firmscore.sources.buckets import KeySet
from firmscore.sources.store import DELETED, Store

_LATEST_BY_NAME_TABLE = "name_holders"
_HELD_NAMES_TABLE = "held_names"
_COMPANIES_TABLE = "companies"
_FILL_TIME = "fill_time"
_FILL_LEAD = "fill_time_lead"


class StoredRegistry:
    """The companies from all loads merged so far. Merges are idempotent and order-independent.

    Besides the companies, the store keeps the latest row per name and the name history of each id.
    A row superseded by a newer name for the same id is needed again if that name moves to another
    id. The fill time, which replaces unparseable timestamps, is stored once and applied on read,
    so no rows are rewritten when it changes.

    A merge reads and writes only the names and ids affected by its load, unless a full rebuild is
    cheaper. It is staged in the store, and the caller publishes it with `store.commit()`.
    """

    def __init__(self, store: Store):
        self.store = store

    @property
    def fill_time(self) -> str | None:
        return self.store.properties.get(_FILL_TIME)

    def read(self, ids: KeySet | None = None) -> DataFrame:
        """Return one cleaned row per company, optionally filtered to `ids`."""
        filled_timestamp = coalesce(COLLECTED_AT, timestamp_literal(self.fill_time))
        return self.read_unfilled(ids).withColumn(COLLECTED_AT, filled_timestamp)

    def read_unfilled(self, ids: KeySet | None = None) -> DataFrame:
        """Like `read`, but leave unparseable collection timestamps null."""
        return nullify_placeholders(self.store.read(_COMPANIES_TABLE, ids), REGISTRY)

    def merge(self, load: DataFrame) -> DataFrame | None:
        """Merge raw registry rows, and return the distinct ids whose row may have changed.

        `came_or_went` flags inserted and deleted companies. Return None if a load after the first
        triggers a full rebuild.
        """
        observations = extract_observations(load, REGISTRY)
        if _LATEST_BY_NAME_TABLE not in self.store:
            return self._elect_all(observations).select(
                ID, lit(True).alias("came_or_went")
            )
        names = KeySet(observations.select(NAME))
        if self.store.is_cheaper_to_rebuild(_LATEST_BY_NAME_TABLE, names):
            self._elect_all(
                observations.unionByName(self.store.read(_LATEST_BY_NAME_TABLE))
            )
            return None

        upserts = self._pass_names_on(
            get_latest_wide_row_per_key(observations, NAME, REGISTRY_ORDER), names
        )
        newly_assigned_names = upserts.filter(~col("previous_id").eqNullSafe(col(ID)))
        changes = self._store_companies(
            self._elect_again(upserts), newly_assigned_names
        )
        self._follow_times(changes)
        return changes.select(ID, "came_or_went")

    def _elect_all(self, observations: DataFrame) -> DataFrame:
        """Rebuild all registry tables from `observations` and return the companies."""
        replace = partial(self.store.replace, regroup=False)
        latest_by_name = replace(
            _LATEST_BY_NAME_TABLE,
            get_latest_wide_row_per_key(observations, NAME, REGISTRY_ORDER),
            [NAME],
            [NAME],
        )
        latest_by_id = get_latest_wide_row_per_key(latest_by_name, ID, REGISTRY_ORDER)
        writes = [
            lambda: replace(_COMPANIES_TABLE, latest_by_id, [ID], [ID]),
            lambda: replace(
                _HELD_NAMES_TABLE, latest_by_name.select(*KEYS), found_by=[ID]
            ),
        ]
        companies, _ = concurrently(self.store.spark, writes)
        self._count_times()
        return companies

    def _pass_names_on(self, incoming: DataFrame, names: KeySet) -> DataFrame:
        """Upsert rows that are now the latest for their name; return them with `previous_id`."""
        stored_sort_keys = self.store.read(_LATEST_BY_NAME_TABLE, names).select(
            NAME, REGISTRY_ORDER.sort_key.alias("_held")
        )
        upserts = (
            incoming.join(stored_sort_keys, NAME, "left")
            .filter(isnull("_held") | (REGISTRY_ORDER.sort_key < col("_held")))
            .select(*incoming.columns, col("_held")[ID].alias("previous_id"))
        )
        return self.store.merge(_LATEST_BY_NAME_TABLE, upserts, [NAME])

    def _elect_again(self, upserts: DataFrame) -> DataFrame:
        """Return the latest row per id that gained or lost a name, or a delete if none remains."""
        ids = KeySet(select_non_null_ids(upserts, ID, "previous_id"))
        names = KeySet(
            self.store.read(_HELD_NAMES_TABLE, ids)
            .select(NAME)
            .union(upserts.select(NAME))
        )
        latest_by_id = get_latest_wide_row_per_key(
            self.store.read(_LATEST_BY_NAME_TABLE, names), ID, REGISTRY_ORDER
        )
        before = self.store.read(_COMPANIES_TABLE, ids).select(
            ID, struct(COLLECTED_AT).alias("before")
        )
        is_deleted = isnull(NAME)
        return (
            ids.rows.distinct()
            .join(latest_by_id, ID, "left")
            .join(before, ID, "left")
            .withColumns(
                {DELETED: is_deleted, "came_or_went": is_deleted != isnull("before")}
            )
        )

    def _store_companies(
        self, changes: DataFrame, newly_assigned_names: DataFrame
    ) -> DataFrame:
        writes = [
            lambda: self.store.merge(_COMPANIES_TABLE, changes, [ID]),
            lambda: self.store.append(
                _HELD_NAMES_TABLE, newly_assigned_names.select(*KEYS)
            ),
        ]
        return concurrently(self.store.spark, writes)[0]

    def _follow_times(self, changes: DataFrame) -> None:
        """Update the lower bound on the fill time's frequency margin over other timestamps.

        Another timestamp can only tie once the margin is used up, which triggers a full recount.
        """
        deltas = changes.selectExpr(
            f"stack(2, {COLLECTED_AT}, 1, before.{COLLECTED_AT}, -1) AS (time, step)"
        )
        net_deltas = deltas.dropna().groupBy("time").agg(F.sum("step").alias("gain"))
        is_fill_time = col("time").eqNullSafe(timestamp_literal(self.fill_time))
        fill_time_delta, max_other_delta = net_deltas.agg(
            F.max(when(is_fill_time, col("gain"))),
            F.max(when(~is_fill_time, col("gain"))),
        ).first()
        self.store.properties[_FILL_LEAD] += (fill_time_delta or 0) - max(
            max_other_delta or 0, 0
        )
        if self.store.properties[_FILL_LEAD] <= 0:
            self._count_times()

    def _count_times(self) -> None:
        """Store the most frequent timestamp (earliest on ties) and its margin over the next."""
        counts = (
            self.store.read(_COMPANIES_TABLE).groupBy(COLLECTED_AT).count().dropna()
        )
        top_two = counts.orderBy(desc("count"), COLLECTED_AT).limit(2)
        top_rows = top_two.select(col(COLLECTED_AT).cast("string"), "count").collect()
        (fill_time, top_count), (_, second_count), *_ = [
            *top_rows,
            (None, 0),
            (None, 0),
        ]
        self.store.properties |= {
            _FILL_TIME: fill_time,
            _FILL_LEAD: top_count - second_count,
        }


def select_non_null_ids(df: DataFrame, *columns: str) -> DataFrame:
    """Return the non-null ids from all `columns` as a single id column."""
    return df.select(explode(array_distinct(array(*columns))).alias(ID)).dropna()
