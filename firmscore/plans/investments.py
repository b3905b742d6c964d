"""Build the company investment graph and measure risk exposure along its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from firmscore.functions.encoders import CLOSED_STATES, FULLY_UNFULFILLED
from firmscore.operators.components import connected_components
from firmscore.operators.joins import join_many_to_one, filter_matching_keys
from firmscore.operators.paths import find_nearest_targets
from firmscore.plans.cleaning import extract_company_keys
from firmscore.plans.features import STATE, feature
from firmscore.plans.identity import get_named_company_ids
from firmscore.plans.profile import build_profile
from firmscore.plans.sightings import extract_observations
from firmscore.schema import (
    COLLECTED_AT,
    COURT_DEFAULTS,
    ID,
    INVESTMENTS,
    NAME,
    REGISTRY,
)
from firmscore.sources.tables import SourceLike, select_tables, read_tables
from firmscore.sources.workspace import materialize

INVESTOR = "investor_id"
INVESTEE = "investee_id"
INVESTEE_NAME = "investment_company_name"


def resolve_links(investments: DataFrame, companies: DataFrame) -> DataFrame:
    """Return one row per investor-investee pair by exact investee name, excluding self-loops."""
    mentions = (
        extract_observations(investments, INVESTMENTS)
        .groupBy(ID, col(INVESTEE_NAME).alias(NAME))
        .agg(
            F.min(COLLECTED_AT).alias("first_seen"),
            F.max(COLLECTED_AT).alias("last_seen"),
        )
    )
    known_investor_mentions = filter_matching_keys(mentions, companies, ID)
    return (
        join_many_to_one(
            known_investor_mentions, get_named_company_ids(companies, INVESTEE), NAME
        )
        .filter(col(ID) != col(INVESTEE))
        .select(col(ID).alias(INVESTOR), INVESTEE, "first_seen", "last_seen")
    )


def investment_links(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each investor-investee pair with its first and last collection timestamps."""
    tables = read_tables(spark, source, [REGISTRY, INVESTMENTS])
    return resolve_links(tables[INVESTMENTS], extract_company_keys(tables[REGISTRY]))


def investee_risk(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count each investor's direct investees that are closed or have court defaults."""
    links, risk_flags = _load_links_and_risks(spark, source)
    is_risky = col("is_closed") | col("is_defaulter")
    return (
        join_many_to_one(links, risk_flags.withColumnRenamed(ID, INVESTEE), INVESTEE)
        .groupBy(INVESTOR)
        .agg(
            count("*").alias("n_investees"),
            count_if("is_closed").alias("n_closed"),
            count_if("is_defaulter").alias("n_defaulters"),
            count_if("is_wholly_unmet").alias("n_wholly_unmet"),
            (count_if(is_risky) / count("*")).alias("risky_share"),
        )
    )


def investment_groups(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find corporate groups as connected components of the undirected investment graph.

    Each group is identified by its minimum id. A top holder is a member with no incoming edges.
    """
    links = materialize(
        investment_links(spark, source).select(INVESTOR, INVESTEE), "links"
    )
    members = connected_components(links, INVESTOR, INVESTEE).withColumnRenamed(
        "node", ID
    )
    groups = members.groupBy("component").agg(
        F.min(ID).alias("group_id"), count("*").alias("group_size")
    )
    investees = links.select(
        col(INVESTEE).alias(ID), lit(False).alias("is_top_holder")
    ).distinct()
    return (
        join_many_to_one(members, groups, "component")
        .drop("component")
        .join(investees, ID, "left")
        .fillna(True, subset=["is_top_holder"])
    )


def default_distance(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count investor-to-investee hops from each company to its nearest defaulter, if reachable."""
    links, risk_flags = _load_links_and_risks(spark, source)
    defaulters = risk_flags.filter("is_defaulter").select(ID)
    return find_nearest_targets(links, INVESTOR, INVESTEE, defaulters).select(
        col("node").alias(ID),
        col("hops").cast("int"),
        col("target").alias("nearest_defaulter_id"),
    )


def _load_links_and_risks(
    spark: SparkSession, source: SourceLike
) -> tuple[DataFrame, DataFrame]:
    tables = read_tables(spark, source, [REGISTRY, INVESTMENTS, COURT_DEFAULTS])
    risk_flags = build_profile(
        select_tables(tables, [REGISTRY, COURT_DEFAULTS])
    ).select(
        ID,
        NAME,
        feature(STATE).isin(*CLOSED_STATES).alias("is_closed"),
        (col(COURT_DEFAULTS.count_column) > 0).alias("is_defaulter"),
        (feature("execute_perform") == FULLY_UNFULFILLED).alias("is_wholly_unmet"),
    )
    companies = materialize(risk_flags, "company-risks")
    return resolve_links(tables[INVESTMENTS], companies), companies.drop(NAME)
