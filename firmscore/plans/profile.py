"""Build one wide row per company with the latest attributes and record counts of its satellites.

Satellite tables are aggregated together: record tables by id and name, then all tables by name,
then by company. The last two steps use partial aggregation before the shuffle, and the result is
joined one-to-one to the companies.

Intermediate results use a wide format with one struct column per table. Each struct is named after
its table, holds only the required fields, and is null if the table has no data for the row's keys.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import cache
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from firmscore.functions.text import is_placeholder, nullify_placeholder
from firmscore.functions.times import to_recency_key, from_recency_key
from firmscore.operators.dedup import get_latest_per_key
from firmscore.operators.frames import union_all
from firmscore.operators.joins import filter_matching_keys
from firmscore.operators.skew import find_hot_key_hashes
from firmscore.plans.cleaning import extract_companies, extract_company_keys
from firmscore.plans.sightings import (
    SATELLITE_SLOTS,
    is_from_tables,
    newest_first,
    union_observations,
)
from firmscore.schema import (
    COLLECTED_AT,
    COMPANY_TABLES,
    ID,
    KEYS,
    NAME,
    RECORD_TABLES,
    REGISTRY,
    SATELLITES,
    SNAPSHOT_TABLES,
    SOURCE_TABLE,
    CompanyTable,
)
from firmscore.sources.tables import SourceLike, Tables, select_tables, read_tables
from firmscore.sources.workspace import repartition_by_input_size

N_RECORDS = "n_records"
SATELLITE_ORDER = newest_first(SATELLITE_SLOTS)
VISIT_KEY = (ID, NAME, COLLECTED_AT)
PAIR_KEY = (ID, NAME, SOURCE_TABLE)
NAME_KEY = (NAME, SOURCE_TABLE)

# Records with a null timestamp may come from any number of crawls, so salt them to avoid skew.
_SALT = "_part"
_NULL_TIME_SALT_BUCKETS = 256

# Number of salt buckets for the records of a hot id.
_HOT_KEY_SALT_BUCKETS = 4096

_STALENESS = "_staleness"
_PRESENT = "present"


def union_satellite_observations(satellites: Tables) -> DataFrame:
    """Union the observations of the satellite tables, preserving duplicates."""
    return union_observations(satellites).select(*SATELLITE_ORDER.columns, SOURCE_TABLE)


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate unioned record table observations, colocating rows from the same crawl.

    Records from one crawl share their keys and timestamp, so they also compress far better together.
    """
    salt = when(
        isnull(COLLECTED_AT), pmod(xxhash64(*SATELLITE_SLOTS), _NULL_TIME_SALT_BUCKETS)
    )
    return (
        repartition_by_input_size(records.withColumn(_SALT, salt), *VISIT_KEY, _SALT)
        .distinct()
        .drop(_SALT)
    )


def summarize_pairs(observations: DataFrame) -> DataFrame:
    """Return the latest observation per table, id and name, counting only record table rows."""
    n_records = count_if(is_from_tables(RECORD_TABLES))
    return get_latest_per_key(
        observations, PAIR_KEY, SATELLITE_ORDER, n_records=n_records
    )


def count_pairs(observations: DataFrame) -> DataFrame:
    """Like `summarize_pairs`, but count every row and leave attributes null to avoid a sort."""
    return observations.groupBy(*PAIR_KEY).agg(
        F.max(COLLECTED_AT).alias(COLLECTED_AT),
        count("*").alias(N_RECORDS),
        *_null_attribute_columns(),
    )


def pivot_by_table(
    observations: DataFrame,
    satellites: Collection[CompanyTable],
    counted_only: Collection[CompanyTable] = (),
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Reshape each unioned observation and its `n_records` into `keys` plus one struct per table."""

    def build_summary(table: CompanyTable) -> Column:
        other_keys = (key for key in KEYS if key not in keys)
        summary = struct(
            _STALENESS,
            *other_keys,
            *_get_attribute_slots(table, counted_only),
            N_RECORDS,
        )
        return when(is_from_tables([table]), summary).alias(table.name)

    with_recency = observations.withColumn(
        _STALENESS, to_recency_key(col(COLLECTED_AT))
    )
    return with_recency.select(*keys, *map(build_summary, satellites))


def summarize_satellites(
    tables: Tables, counted_only: Collection[CompanyTable] = ()
) -> DataFrame:
    """Summarize the satellites in `tables` in wide format, with record counts per id and name.

    Duplicate records count once; a hot id has one row per salt bucket. Snapshots have a record
    count of 0, so their duplicates are harmless and need no separate shuffle. Attributes of the
    `counted_only` record tables are omitted.
    """
    record_tables = select_tables(tables, RECORD_TABLES)
    summaries = []
    if snapshot_tables := select_tables(tables, SNAPSHOT_TABLES):
        observations = union_satellite_observations(snapshot_tables).withColumn(
            N_RECORDS, lit(0).cast("long")
        )
        summaries.append(pivot_by_table(observations, snapshot_tables))
    if attribute_tables := select_tables(
        record_tables, (table for table in record_tables if table not in counted_only)
    ):
        observations = _deduplicate_by_pair(
            union_satellite_observations(attribute_tables), attribute_tables
        )
        latest = get_latest_per_key(
            observations, (*PAIR_KEY, _SALT), SATELLITE_ORDER, n_records=count("*")
        )
        summaries.append(pivot_by_table(latest, attribute_tables))
    if count_only_tables := select_tables(record_tables, counted_only):
        summaries.append(_count_records(count_only_tables))
    return union_all(summaries)


def pivot_name_summaries(
    summaries: DataFrame,
    companies: DataFrame,
    satellites: Sequence[CompanyTable] = SATELLITES,
    counted_only: Collection[CompanyTable] = (),
    presence_only: Collection[CompanyTable] = (),
) -> DataFrame:
    """Return one row per name with each table's latest observation and record count.

    `summaries` holds the `satellites` in wide format, keyed by id and name; only ids in `companies`
    are included. Attributes are not used as tiebreakers after this step, so populated attributes
    of `presence_only` tables are replaced with a short marker.
    """

    def build_summary(table: CompanyTable) -> Column:
        slots = _get_attribute_slots(table, counted_only)
        slot_paths = [f"{table.name}.{slot}" for slot in slots]
        tiebreakers = (field for path in slot_paths for field in (isnull(path), path))
        sort_key = struct(f"{table.name}.{_STALENESS}", ID, *tiebreakers)
        latest = F.min(when(isnotnull(table.name), sort_key))
        fields = {name: latest[name] for name in (_STALENESS, ID, *slots)}
        if table in presence_only:
            fields |= {
                slot: when(~is_placeholder(latest[slot]), _PRESENT) for slot in slots
            }
        fields[N_RECORDS] = F.sum(f"{table.name}.{N_RECORDS}")
        summary = struct(*(value.alias(name) for name, value in fields.items()))
        return when(latest.isNotNull(), summary).alias(table.name)

    # Pack the structs into one column so consumers of different tables reuse the upstream shuffles.
    return (
        filter_matching_keys(summaries, companies, ID)
        .groupBy(NAME)
        .agg(array(struct(*map(build_summary, satellites))).alias("_summaries"))
        .select(NAME, inline("_summaries"))
    )


def summarize_names(
    observations: DataFrame,
    companies: DataFrame,
    satellites: Sequence[CompanyTable] = SATELLITES,
    counted_only: Collection[CompanyTable] = (),
) -> DataFrame:
    """Return the latest observation and record count per table and name, for ids in `companies`.

    Each row of `observations` represents `n_records` records from one of the `satellites`.
    The attributes of the `counted_only` tables are left null.
    """

    def build_row_struct(table: CompanyTable) -> Column:
        slots = _get_attribute_slots(table, counted_only)
        return struct(
            lit(table.name).alias(SOURCE_TABLE),
            *(f"{table.name}.{name}" for name in (_STALENESS, ID, N_RECORDS, *slots)),
            *_null_attribute_columns()[len(slots) :],
        )

    summaries = pivot_by_table(observations, satellites, counted_only)
    return (
        pivot_name_summaries(summaries, companies, satellites, counted_only)
        .select(NAME, inline(array(*map(build_row_struct, satellites))))
        .filter(isnotnull(_STALENESS))
        .withColumn(COLLECTED_AT, from_recency_key(col(_STALENESS)))
        .select(SOURCE_TABLE, *SATELLITE_ORDER.columns, N_RECORDS)
    )


def drop_former_names(name_summaries: DataFrame) -> DataFrame:
    """Keep only the latest name per id in each snapshot table, leaving record tables unchanged."""
    return union_all(
        [
            name_summaries.filter(is_from_tables(RECORD_TABLES)),
            _get_latest_snapshots(name_summaries),
        ]
    )


def join_satellite_summaries(
    companies: DataFrame,
    name_summaries: DataFrame,
    satellites: Sequence[CompanyTable],
    join_key: str = ID,
) -> DataFrame:
    """Left-join satellite attributes and counts from wide-format `name_summaries` to `companies`.

    When joining by id, a company gets the summary and count of the latest name last seen with its
    id. When joining by name, it gets the summary of its own name, which must be unique in
    `name_summaries`. Unmatched companies get null attributes and a count of 0.
    """
    if join_key not in KEYS:
        raise ValueError(f"satellites are joined on {ID} or {NAME}, not on {join_key}")
    join_inputs = []
    if join_key == NAME:
        # Join record tables separately from snapshots to reuse their partitioning by name.
        if record_columns := [
            table.name for table in satellites if table in RECORD_TABLES
        ]:
            join_inputs.append(name_summaries.select(NAME, *record_columns))
        if snapshot_tables := [
            table for table in satellites if table in SNAPSHOT_TABLES
        ]:
            join_inputs.append(
                _reaggregate_by_key(
                    _reaggregate_by_key(name_summaries, snapshot_tables, ID),
                    snapshot_tables,
                    NAME,
                )
            )
    elif satellites:
        join_inputs.append(_reaggregate_by_key(name_summaries, satellites, ID))
    profiles = companies
    for summaries in join_inputs:
        profiles = profiles.join(summaries, join_key, "left")
    flattened_columns = (
        _flatten_summary(table, _get_summary_fields(name_summaries, table))
        for table in satellites
    )
    return profiles.select(*companies.columns, *chain.from_iterable(flattened_columns))


def with_satellites(
    companies: DataFrame,
    tables: Tables,
    join_key: str = ID,
    counted_only: Collection[CompanyTable] = (),
    presence_only: Collection[CompanyTable] = (),
) -> DataFrame:
    """Enrich `companies` with attributes and counts from any raw satellites in `tables`."""
    satellites = list(select_tables(tables, SATELLITES))
    if not satellites:
        return companies
    pair_summaries = summarize_satellites(tables, counted_only)
    name_summaries = pivot_name_summaries(
        pair_summaries, companies, satellites, counted_only, presence_only
    )
    return join_satellite_summaries(companies, name_summaries, satellites, join_key)


def build_profile(
    tables: Tables,
    join_key: str = ID,
    counted_only: Collection[CompanyTable] = (),
    presence_only: Collection[CompanyTable] = (),
) -> DataFrame:
    """Clean the registry in `tables` and join the satellite tables to it."""
    companies = extract_companies(tables[REGISTRY])
    return with_satellites(companies, tables, join_key, counted_only, presence_only)


def company_profile(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return one wide row per company, with all eight satellites joined by id."""
    return build_profile(read_tables(spark, source, COMPANY_TABLES), ID)


def company_profile_by_name(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return one wide row per company, with all eight satellites joined by name."""
    return build_profile(read_tables(spark, source, COMPANY_TABLES), NAME)


def record_counts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count records and distinct facts (attribute combinations) per name and record table.

    A fact collected in several crawls yields several records, so the gap between `n_records`
    and `n_facts` shows how much repeated collection inflates the model's count features.
    """
    tables = read_tables(spark, source, [REGISTRY, *RECORD_TABLES])
    # A shuffle hash join streams the records; a sort-merge join would sort all records of a hot id.
    companies = extract_company_keys(tables[REGISTRY]).hint("shuffle_hash")
    records = filter_matching_keys(
        union_satellite_observations(select_tables(tables, RECORD_TABLES)),
        companies,
        ID,
    )
    distinct_facts = get_latest_per_key(
        deduplicate_records(records),
        [*NAME_KEY, *SATELLITE_SLOTS],
        newest_first(),
        n_records=count("*"),
    )
    counts_per_name = get_latest_per_key(
        distinct_facts,
        NAME_KEY,
        newest_first(),
        n_records=F.sum(N_RECORDS),
        n_facts=count("*"),
    )
    return counts_per_name.select(
        SOURCE_TABLE, NAME, ID, COLLECTED_AT, N_RECORDS, "n_facts"
    )


def _count_records(tables: Tables) -> DataFrame:
    """Return each table's latest timestamp and record count per id, name and salt bucket.

    This is the largest shuffle, so tables are encoded as integers and unused slots are dropped.
    """
    table_indices = {table: index for index, table in enumerate(tables)}

    def build_summary(table: CompanyTable) -> Column:
        matches_table = col("_table") == table_indices[table]
        latest_time = F.max(when(matches_table, col(COLLECTED_AT)))
        n_records = count_if(matches_table)
        summary = struct(
            to_recency_key(latest_time).alias(_STALENESS), n_records.alias(N_RECORDS)
        )
        return when(n_records > 0, summary).alias(table.name)

    table_index = coalesce(
        *(
            when(is_from_tables([table]), index)
            for table, index in table_indices.items()
        )
    )
    slots = max(map(_get_attribute_slots, tables), key=len)
    observations = union_satellite_observations(tables).select(
        *KEYS, COLLECTED_AT, table_index.alias("_table"), *slots
    )
    records = _deduplicate_by_pair(observations, tables)
    return records.groupBy(*KEYS, _SALT).agg(*map(build_summary, tables)).drop(_SALT)


def _deduplicate_by_pair(records: DataFrame, tables: Tables) -> DataFrame:
    """Deduplicate `records` from the raw `tables`, so grouping by keys and salt needs no shuffle.

    Only hot ids are salted. Duplicates get the same salt, so they land in the same partition.
    """
    hot_id_hashes = find_hot_key_hashes(
        union_all(raw_df.select(ID) for raw_df in tables.values()), ID
    )
    if not hot_id_hashes:
        # Including a constant salt in the partition key would add a shuffle for each grouping.
        return (
            repartition_by_input_size(records, *KEYS)
            .distinct()
            .withColumn(_SALT, lit(0))
        )
    content_hash = xxhash64(*(name for name in records.columns if name not in KEYS))
    salt = when(
        xxhash64(ID).isin(hot_id_hashes), pmod(content_hash, _HOT_KEY_SALT_BUCKETS)
    )
    return repartition_by_input_size(
        records.withColumn(_SALT, salt), *KEYS, _SALT
    ).distinct()


def _get_latest_snapshots(name_summaries: DataFrame) -> DataFrame:
    snapshots = name_summaries.filter(is_from_tables(SNAPSHOT_TABLES))
    return get_latest_per_key(snapshots, (ID, SOURCE_TABLE), SATELLITE_ORDER)


def _reaggregate_by_key(
    summaries: DataFrame, satellites: Sequence[CompanyTable], key: str
) -> DataFrame:
    """Regroup summaries from the other key to one row per `key`, keeping each table's latest.

    A table has one summary per value of the other key, so that value breaks any timestamp tie.
    """
    other_key = NAME if key == ID else ID
    table_names = [table.name for table in satellites]

    def get_latest_summary(table: CompanyTable) -> Column:
        other_fields = (
            name
            for name in _get_summary_fields(summaries, table)
            if name not in (_STALENESS, key)
        )
        summary = struct(
            f"{table.name}.{_STALENESS}",
            other_key,
            *(f"{table.name}.{name}" for name in other_fields),
        )
        return F.min(when(col(table.name)[key] == col(key), summary)).alias(table.name)

    key_values = array_distinct(array(*(col(name)[key] for name in table_names)))
    return (
        summaries.select(other_key, *table_names, explode(key_values).alias(key))
        .filter(isnotnull(key))
        .groupBy(key)
        .agg(*map(get_latest_summary, satellites))
    )


def _get_summary_fields(summaries: DataFrame, table: CompanyTable) -> tuple[str, ...]:
    return tuple(summaries.schema[table.name].dataType.names)


def _get_attribute_slots(
    table: CompanyTable, counted_only: Collection[CompanyTable] = ()
) -> Sequence[str]:
    return () if table in counted_only else SATELLITE_SLOTS[: len(table.attributes)]


def _null_attribute_columns() -> list[Column]:
    return [expr(f"CAST(NULL AS string) AS {slot}") for slot in SATELLITE_SLOTS]


@cache
def _flatten_summary(
    table: CompanyTable, fields: tuple[str, ...]
) -> tuple[Column, ...]:
    """Flatten a table's summary struct into profile columns; attributes not in `fields` are null."""
    summary = col(table.name)
    null_string = lit(None).cast("string")
    columns = [
        (nullify_placeholder(summary[slot]) if slot in fields else null_string).alias(
            attribute
        )
        for attribute, slot in zip(table.attributes, SATELLITE_SLOTS)
    ]
    if table.count_column:
        columns.append(
            coalesce(f"{table.name}.{N_RECORDS}", lit(0)).alias(table.count_column)
        )
    return tuple(columns)
