"""Entity resolution checks for conflicting, unmatched and shared ids, names and contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    when,
)

from firmscore.functions.text import is_placeholder
from firmscore.operators.components import connected_components
from firmscore.operators.dedup import LatestFirstOrder, get_latest_per_key
from firmscore.operators.frames import union_all
from firmscore.operators.joins import join_many_to_one, exclude_matching_keys
from firmscore.plans.cleaning import extract_company_keys
from firmscore.plans.profile import with_satellites
from firmscore.plans.sightings import (
    is_keyed,
    newest_first,
    extract_observations,
    union_observations,
)
from firmscore.schema import (
    COLLECTED_AT,
    COMPANY_TABLES,
    CONTACTS,
    ID,
    KEYS,
    NAME,
    REGISTRY,
    SATELLITES,
    SOURCE_TABLE,
)
from firmscore.sources.tables import SourceLike, select_tables, read_table, read_tables
from firmscore.sources.workspace import materialize


def identity_conflicts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find names with multiple ids, and ids with multiple names, across all company tables."""
    tables = read_tables(spark, source, COMPANY_TABLES)
    id_name_pairs = (
        union_all(
            extract_observations(raw_df, table).select(
                *KEYS, COLLECTED_AT, lit(1 << bit).alias("table_bits")
            )
            for bit, (table, raw_df) in enumerate(tables.items())
        )
        .groupBy(*KEYS)
        .agg(
            F.max(COLLECTED_AT).alias(COLLECTED_AT),
            bit_or("table_bits").alias("table_bits"),
        )
    )
    stack_expr = f"stack(2, '{ID}', {ID}, {NAME}, '{NAME}', {NAME}, {ID})"
    key_stats = get_latest_per_key(
        id_name_pairs.selectExpr("*", f"{stack_expr} AS (key_kind, key_text, partner)"),
        ["key_text", "key_kind"],
        LatestFirstOrder(COLLECTED_AT, ["partner"]),
        n_partners=count("*"),
        n_tables=bit_count(bit_or("table_bits")),
    )
    return key_stats.filter(col("n_partners") > 1).select(
        "key_kind",
        "key_text",
        "n_partners",
        "n_tables",
        col("partner").alias("newest_partner"),
    )


def vanished_companies(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find registry ids that get no score because all their names resolve to other ids.

    Each row has the id's latest name, the id that name resolves to, and whether it is still a
    company's current name.
    """
    observations = extract_observations(read_table(spark, source, REGISTRY), REGISTRY)
    latest_per_id = get_latest_per_key(
        observations, [ID], newest_first(), n_rows=count("*")
    )
    latest_per_name = get_latest_per_key(observations, [NAME], newest_first())
    companies = get_latest_per_key(latest_per_name, [ID], newest_first())
    name_statuses = latest_per_name.select(NAME, col(ID).alias("lost_to_id")).join(
        companies.select(NAME, lit(True).alias("name_survives")), NAME, "left"
    )
    dropped_ids = latest_per_id.join(companies, ID, "left_anti")
    return join_many_to_one(dropped_ids, name_statuses, NAME).fillna(
        False, subset=["name_survives"]
    )


def orphan_records(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find satellite ids that match no company, suggesting an id if exactly one matches by name."""
    tables = read_tables(spark, source, COMPANY_TABLES)
    companies = extract_company_keys(tables[REGISTRY])
    pair_counts = (
        union_observations(select_tables(tables, SATELLITES))
        .groupBy(*KEYS, SOURCE_TABLE)
        .count()
    )
    orphans = exclude_matching_keys(pair_counts, companies, ID)
    n_candidates = count("candidate")
    return (
        join_many_to_one(
            orphans, get_named_company_ids(companies, "candidate"), NAME, "left"
        )
        .groupBy(SOURCE_TABLE, ID)
        .agg(
            F.sum("count").alias("n_rows"),
            n_candidates.alias("n_candidates"),
            when(n_candidates == 1, F.max("candidate")).alias("suggested_id"),
        )
    )


def get_named_company_ids(companies: DataFrame, id_column: str) -> DataFrame:
    """Return a name-to-id mapping, excluding placeholder names, which identify no company."""
    named_companies = companies.filter(~is_placeholder(col(NAME)))
    return named_companies.select(NAME, col(ID).alias(id_column))


def identity_clusters(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Cluster registry ids that are transitively connected through shared names.

    Placeholder ids and names are excluded. Each cluster is identified by its minimum id.
    """
    has_no_placeholder = ~is_placeholder(col(ID)) & ~is_placeholder(col(NAME))
    id_name_pairs = (
        read_table(spark, source, REGISTRY)
        .filter(is_keyed() & has_no_placeholder)
        .select(*KEYS)
        .distinct()
    )
    # Link each id to the minimum id for its name to avoid generating every pair of ids.
    anchors = id_name_pairs.groupBy(NAME).agg(F.min(ID).alias("anchor"))
    edges = materialize(
        join_many_to_one(id_name_pairs, anchors, NAME).drop(NAME), "name-ties"
    )
    is_anchor = col(ID) == col("anchor")

    components = connected_components(edges.filter(~is_anchor), ID, "anchor")
    members = (
        edges.groupBy(ID)
        .agg(count_if(is_anchor).alias("n_names"))
        .join(components.withColumnRenamed("node", ID), ID, "left")
        .withColumn("component", coalesce("component", ID))
    )
    clusters = members.groupBy("component").agg(
        F.min(ID).alias("cluster_id"),
        count("*").alias("n_ids"),
        F.sum("n_names").alias("n_names"),
    )
    return join_many_to_one(members.drop("n_names"), clusters, "component").drop(
        "component"
    )


def shared_contacts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find emails, phone numbers and websites shared by multiple companies' latest snapshots.

    A shared value sets the contact flag for all of those companies, although it usually belongs
    to a filing agent or is a dummy value.
    """
    tables = read_tables(spark, source, [REGISTRY, CONTACTS])
    return (
        with_satellites(extract_company_keys(tables[REGISTRY]), tables)
        .unpivot(ID, CONTACTS.attributes, "attribute", "contact")
        .filter(isnotnull("contact"))
        .groupBy("attribute", "contact")
        .agg(count("*").alias("n_companies"), F.min(ID).alias("example_id"))
        .filter(col("n_companies") > 1)
    )
