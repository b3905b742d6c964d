"""Finding the company that a label or an investee name means when no name equals it exactly.

Names are compared under ever looser spellings, each by an equality join, so no pairs of names are
formed. Edit distance is left out on purpose: names are short and unrelated firms often differ in a
single character, and a wrong match would put a wrong label into training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count, lit, posexplode, struct

from firmscore.functions.names import normalize_name, shorten_legal_form, trade_name
from firmscore.functions.text import PLACEHOLDERS, is_placeholder
from firmscore.operators.joins import join_many_to_one
from firmscore.plans.cleaning import extract_company_keys
from firmscore.plans.investments import INVESTEE_NAME
from firmscore.plans.labels import labels_of
from firmscore.plans.sightings import is_keyed
from firmscore.schema import ID, INVESTMENTS, KEYS, LABELS, NAME, REGISTRY, SOURCE_TABLE
from firmscore.sources.tables import SourceLike, read_tables

# How a name can match, from the surest way to the loosest.
METHODS = ("spelling", "abbreviation", "trade_name")


def match_names(
    mentions: DataFrame, companies: DataFrame, known_names: DataFrame
) -> DataFrame:
    """The `mentions` whose `raw_name` fits exactly one company, with that company.

    `known_names` holds the distinct pairs of an id and a name that it has borne. A current name
    outranks any former one, and then the surest method decides. If two companies fit equally well,
    the mention stays unmatched.
    """
    best_fit = F.min(struct("is_former_name", "_method", "_is_unique", *KEYS))
    return (
        join_many_to_one(
            _explode_name_variants(mentions, col("raw_name"), drop_legal_form=False),
            _build_name_variant_index(companies, known_names),
            "_spelling",
        )
        .groupBy(*mentions.columns)
        .agg(best_fit.alias("_fit"))
        .filter("_fit._is_unique")
        .select(
            *mentions.columns,
            *(f"_fit.{key}" for key in KEYS),
            lit(list(METHODS))[col("_fit._method")].alias("method"),
            "_fit.is_former_name",
        )
    )


def fuzzy_name_matches(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Label and investee names that equal no company's, with the company that they mean.

    One row per table and recovered `raw_name`, with the number of rows that it would recover, the
    company's id and name, the `method` that found it, and whether a former name was the link.
    """
    tables = read_tables(spark, source, [REGISTRY, INVESTMENTS, LABELS])
    companies = extract_company_keys(tables[REGISTRY])
    labelled = labels_of(tables[LABELS]).select(lit(LABELS.name), NAME)
    invested = (
        tables[INVESTMENTS]
        .filter(is_keyed())
        .select(lit(INVESTMENTS.name), INVESTEE_NAME)
    )
    unmatched = (
        labelled.union(invested)
        .toDF(SOURCE_TABLE, NAME)
        .groupBy(NAME, SOURCE_TABLE)
        .agg(count("*").alias("n_rows"))
        .join(companies, NAME, "left_anti")
        .select(SOURCE_TABLE, col(NAME).alias("raw_name"), "n_rows")
    )
    known_names = tables[REGISTRY].filter(is_keyed()).select(*KEYS).distinct()
    return match_names(unmatched, companies, known_names)


def _build_name_variant_index(
    companies: DataFrame, known_names: DataFrame
) -> DataFrame:
    """Per spelling, the company that has it and whether it is the only one with as good a claim."""
    is_former_name = col("_known_as") != col(NAME)
    claims = (
        join_many_to_one(
            known_names.withColumnRenamed(NAME, "_known_as"), companies, ID
        )
        # Many firms share a placeholder id, so its other names are not former names.
        .filter(~(is_former_name & is_placeholder(col(ID)))).withColumn(
            "is_former_name", is_former_name
        )
    )
    first = F.min(struct("is_former_name", *KEYS))
    last = F.max(struct(~col("is_former_name"), ID))
    return (
        _explode_name_variants(claims, col("_known_as"), drop_legal_form=True)
        .groupBy("_spelling")
        .agg(first.alias("_claim"), (first[ID] == last[ID]).alias("_is_unique"))
        .select("_spelling", "_claim.*", "_is_unique")
    )


def _explode_name_variants(
    rows: DataFrame, name: Column, drop_legal_form: bool
) -> DataFrame:
    """One row per method, with the `_spelling` under which that method compares the name.

    Only a registered name drops its legal form. So 甲 finds 甲公司, but 甲中心 does not.
    """
    plain, short = col("_plain"), col("_short")
    spellings = array(plain, short, trade_name(short) if drop_legal_form else short)
    return (
        rows.withColumn("_plain", normalize_name(name))
        .withColumn("_short", shorten_legal_form(plain))
        .select(*rows.columns, posexplode(spellings).alias("_method", "_text"))
        .filter(~is_placeholder(col("_text"), [text.lower() for text in PLACEHOLDERS]))
        .withColumn("_spelling", concat_ws(":", "_text", "_method"))
    )
