"""Batch scoring job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmscore.model.provision import model_and_features
from firmscore.model.saved import COMPANY_SCORE
from firmscore.schema import ID, NAME
from firmscore.sources.csv_files import write_csv
from firmscore.sources.database import Database
from firmscore.sources.files import Location
from firmscore.sources.tables import SourceLike
from firmscore.sources.workspace import materialize, get_output_folder

SCORE_TABLE = "company_name_score"


def score_job(
    spark: SparkSession,
    source: SourceLike,
    model_path: str | None = None,
    output_path: str | None = None,
    *,
    join_key: str = ID,
    table: str | None = SCORE_TABLE,
    database: Database | None = None,
) -> DataFrame:
    """Score every company with the saved model, publish the scores and return them.

    A model is fitted and saved first if none exists at `model_path`. Scores are fully materialised
    before any existing output is overwritten; see `publish_scores` for the output locations.
    """
    model, features = model_and_features(spark, source, model_path, join_key)
    scores = materialize(model.score(features).select(NAME, COMPANY_SCORE), "scores")
    publish_scores(
        scores, output_path or get_output_folder(spark, "scores"), table, database
    )
    return scores


def score_job_by_name(
    spark: SparkSession,
    source: SourceLike,
    model_path: str | None = None,
    output_path: str | None = None,
    *,
    table: str | None = SCORE_TABLE,
    database: Database | None = None,
) -> DataFrame:
    """Run the scoring job with satellite tables joined by name, as usual for a `DatabaseSource`."""
    return score_job(
        spark,
        source,
        model_path,
        output_path,
        join_key=NAME,
        table=table,
        database=database,
    )


def publish_scores(
    scores: DataFrame,
    output_path: str,
    table: str | None,
    database: Database | None = None,
) -> None:
    """Overwrite the `company_name_score.csv` folder under `output_path`, and the score table.

    The table is written to `database` if given, otherwise to the catalog with its files under
    `output_path`. With `table=None` only the CSV files are written.
    """
    write_csv(
        scores, f"{output_path}/{SCORE_TABLE}.csv", mode="overwrite", quoteAll="true"
    )
    if table is None:
        return
    if database is not None:
        database.replace(scores, table)
    else:
        table_path = Location(
            scores.sparkSession, f"{output_path}/{table}.parquet"
        ).absolute()
        scores.write.saveAsTable(
            table, format="parquet", mode="overwrite", path=table_path
        )
