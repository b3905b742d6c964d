"""Approximate statistics from mergeable sketches, built in one pass that shuffles only sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    xxhash64,
)

from firmscore.operators.frames import fill_missing_groups
from firmscore.plans.cleaning import extract_companies
from firmscore.plans.features import AGE, registered_capital, feature
from firmscore.plans.lookups import INDUSTRIES, join_lookup_classes, build_code_lookups
from firmscore.plans.sightings import union_observations
from firmscore.schema import (
    COMPANY_TABLES,
    ID,
    KEYS,
    NAME,
    REGISTRY,
    SOURCE_TABLE,
    STANDARD_CODES,
)
from firmscore.sources.tables import SourceLike, read_tables

ALL_TABLES_POOLED = "all"
PERCENTILES = (10, 25, 50, 90, 99)

# 2^14 HyperLogLog registers give distinct counts with a standard error of about 0.8%.
_HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# With this many counters, the error in a key's count is below 0.1% of its table's row count.
_FREQUENT_ITEM_COUNTERS = 3_000


def approx_key_counts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count keyed rows and estimate distinct IDs, names and pairs, per table and overall."""
    # Hash the keys first because the HLL sketch ignores empty strings.
    key_hashes = {
        "approx_ids": xxhash64(ID),
        "approx_names": xxhash64(NAME),
        "approx_pairs": xxhash64(ID, NAME),
    }
    sketches_df = (
        union_observations(read_tables(spark, source, COMPANY_TABLES))
        .groupBy(SOURCE_TABLE)
        .agg(
            count("*").alias("n_rows"),
            *(
                hll_sketch_agg(key, _HLL_BITS).alias(name)
                for name, key in key_hashes.items()
            ),
        )
    )
    group_key = explode(array(SOURCE_TABLE, lit(ALL_TABLES_POOLED)))
    estimates_df = (
        sketches_df.withColumn(SOURCE_TABLE, group_key)
        .groupBy(SOURCE_TABLE)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in key_hashes
            ),
        )
    )
    all_groups = [(table.name,) for table in COMPANY_TABLES] + [(ALL_TABLES_POOLED,)]
    return fill_missing_groups(
        estimates_df, [SOURCE_TABLE], all_groups, ["n_rows", *key_hashes]
    )


def heavy_keys(
    spark: SparkSession, source: SourceLike, share: float = 0.01
) -> DataFrame:
    """Return IDs and names found in at least `share` of a table's keyed rows, with estimated counts.

    The threshold is 75% of `share`, so estimation error does not exclude a true heavy hitter.
    """
    threshold = 0.75 * share
    max_heavy_keys = int(1 / threshold) + 1
    n_counters = max(_FREQUENT_ITEM_COUNTERS, 20 * max_heavy_keys)
    top_k = expr(f"approx_top_k(key_text, {max_heavy_keys}, {n_counters})")
    return (
        union_observations(read_tables(spark, source, COMPANY_TABLES))
        .unpivot(SOURCE_TABLE, KEYS, "key_kind", "key_text")
        .groupBy(SOURCE_TABLE, "key_kind")
        .agg(count("*").alias("table_rows"), top_k.alias("top"))
        .select("*", inline("top").alias("key_text", "approx_rows"))
        .filter(col("approx_rows") >= threshold * col("table_rows"))
        .select(SOURCE_TABLE, "key_kind", "key_text", "table_rows", "approx_rows")
    )


def approx_industry_quantiles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate capital and age percentiles per industry sector; sector 0 is unclassified."""
    tables = read_tables(spark, source, [REGISTRY, STANDARD_CODES])
    sector = INDUSTRIES.feature
    lookups = build_code_lookups(tables[STANDARD_CODES])
    quantiles = percentile_approx(
        "value", [p / 100 for p in PERCENTILES], _QUANTILE_ACCURACY
    )
    percentile_pairs = arrays_zip(lit(list(PERCENTILES)), "quantiles")
    return (
        join_lookup_classes(extract_companies(tables[REGISTRY]), lookups, [INDUSTRIES])
        .select(
            coalesce(sector, lit(0)).alias(sector), registered_capital(), feature(AGE)
        )
        .unpivot(sector, None, "quantity", "value")
        .filter(isnotnull("value"))
        .groupBy(sector, "quantity")
        .agg(count("*").alias("n_values"), quantiles.alias("quantiles"))
        .select("*", inline(percentile_pairs).alias("pct", "approx_value"))
        .select(sector, "quantity", "pct", "n_values", "approx_value")
    )
