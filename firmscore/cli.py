"""Command-line interface. Run with `python -m firmscore <command>` or through `spark-submit`."""

from __future__ import annotations

import inspect
import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import NoneType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

import firmscore
from firmscore.jobs.exports import load_exports
from firmscore.jobs.score import SCORE_TABLE, score_job
from firmscore.jobs.stored_profiles import merge_features, merge_registry, merge_scores
from firmscore.jobs.sync import SYNCED_TABLE, database_sync
from firmscore.jobs.train import train_job
from firmscore.model.fitting import DEFAULT_SETTINGS, BoostingSettings
from firmscore.model.saved import ScoringModel
from firmscore.model.splits import N_FOLDS
from firmscore.plans.cleaning import limit_source, clean_registry
from firmscore.plans.features import FEATURE_INPUTS, company_features
from firmscore.reports import REPORTS
from firmscore.schema import (
    CHANGES,
    COMPANY_TABLES,
    COURT_DEFAULTS,
    ID,
    KEYS,
    LABELS,
    NAME,
    REGISTRY,
    SATELLITES,
    STANDARD_CODES,
    Table,
)
from firmscore.session import build_session
from firmscore.sources.csv_files import write_csv
from firmscore.sources.database import READ_SLICES, Database, DatabaseSource
from firmscore.sources.sheets import SheetFiles, SheetTables
from firmscore.sources.store import Store
from firmscore.sources.tables import (
    CatalogSource,
    FolderSource,
    LabelFiles,
    SchemaError,
    Source,
    Tables,
    StringCastSource,
    read_tables,
)
from firmscore.streaming import companies, monitors
from firmscore.streaming.runtime import StoreSink, read_file_streams

_COMPANY_TABLES = {table.name: table for table in COMPANY_TABLES}

# With a row limit, any other command would persist a partial dataset as if it were complete.
_ROW_LIMIT_COMMANDS = ("score", "train")

# String parsers for query parameters, keyed by the type of the parameter's default value.
_ARGUMENT_PARSERS: dict[type, Callable[[str], object]] = {
    NoneType: str,
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    tuple: lambda text: tuple(map(date.fromisoformat, text.split(","))),
}


class UsageError(ValueError):
    """Raised when arguments are valid individually but not in combination."""


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger(firmscore.__name__).setLevel(logging.INFO)
    try:
        if (
            getattr(args, "newest", None) is not None
            and args.command not in _ROW_LIMIT_COMMANDS
        ):
            raise UsageError(
                f"{args.command} needs all rows, and so does not take --newest"
            )
        args.run(build_session(f"firmscore {args.command}", dict(args.conf)), args)
    except (SchemaError, UsageError, FileNotFoundError) as error:
        parser.exit(2, f"firmscore: {error}\n")


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score every company, and replace the score table and the CSV files."""
    score_job(
        spark,
        _build_source(spark, args),
        args.model,
        args.output,
        join_key=_resolve_join_key(args),
        table=None if args.no_table else args.table,
        database=args.database
        and _load_database_config(args.database, args.database_properties),
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save the scoring model."""
    metrics = train_job(
        spark,
        _build_source(spark, args),
        args.model,
        join_key=_resolve_join_key(args),
        settings=BoostingSettings(args.trees, args.depth, args.learning_rate),
        n_folds=args.folds,
    )
    metrics.show()


def _features(spark: SparkSession, args: Namespace) -> None:
    """Build the feature table and replace the stored one."""
    company_features(
        spark, _build_source(spark, args), args.store, _resolve_join_key(args)
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge one load of raw rows into a stored registry, feature table or score table."""
    store = Store(spark, args.store)
    source = _build_source(spark, args)
    if args.target == "registry":
        merge_registry(store, read_tables(spark, source, [REGISTRY]))
    elif args.target == "features":
        required_tables = COMPANY_TABLES if store.version else FEATURE_INPUTS
        merge_features(store, read_tables(spark, source, required_tables))
    else:
        model = _load_model(spark, args)
        merge_scores(store, read_tables(spark, source, COMPANY_TABLES), model)
    store.commit()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a stored table current while files arrive in an inbox."""
    sink = StoreSink(args.store, args.interval, args.state_partitions)
    _start_stream(spark, args, sink).awaitTermination()


def _start_stream(
    spark: SparkSession, args: Namespace, sink: StoreSink
) -> StreamingQuery:
    def read_streams(tables: Sequence[Table]) -> Tables:
        return read_file_streams(spark, args.inbox, tables, args.files_per_batch)

    def read_stream(table: Table) -> DataFrame:
        return read_streams([table])[table]

    if args.job == "registry":
        return companies.start_registry_stream(read_stream(REGISTRY), sink)
    if args.job == "status":
        return companies.start_status_stream(
            read_streams(companies.STATUS_INPUTS), sink
        )
    if args.job == "scores":
        model = _load_model(spark, args)
        satellites = read_tables(spark, _build_source(spark, args), SATELLITES)
        return companies.start_scoring_stream(
            read_stream(REGISTRY), satellites, model, sink
        )
    if args.job == "change-counts":
        return monitors.count_changes(read_stream(CHANGES), sink)
    if args.job == "volume":
        return monitors.count_collected_rows(read_streams(COMPANY_TABLES), sink)
    registry = clean_registry(spark, _build_source(spark, args))
    return monitors.raise_default_alerts(read_stream(COURT_DEFAULTS), registry, sink)


def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load the CSV exports that are new into a catalog table."""
    load_exports(
        spark, args.exports, args.table, args.warehouse, _COMPANY_TABLES[args.schema]
    )


def _sync(spark: SparkSession, args: Namespace) -> None:
    """Replace a database table by the cleaned registry."""
    database = _load_database_config(args.database, args.database_properties)
    database_sync(spark, _build_source(spark, args), database, args.table)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run one query, and write its result or show its first rows."""
    query = REPORTS[args.name]
    result = query(
        spark,
        _build_source(spark, args),
        **_parse_query_arguments(query, dict(args.set)),
    )
    if args.output is None:
        result.show(truncate=False)
    elif args.output.endswith(".csv"):
        write_csv(result, args.output)
    else:
        result.write.parquet(args.output)


def _parse_query_arguments(
    query: Callable, raw_args: Mapping[str, str]
) -> dict[str, object]:
    """Parse strings into query arguments, inferring each type from the parameter's default."""
    parameters = inspect.signature(query).parameters
    arguments = {}
    for name, text in raw_args.items():
        parse = (
            _ARGUMENT_PARSERS.get(type(parameters[name].default))
            if name in parameters
            else None
        )
        if parse is None:
            raise UsageError(
                f"{query.__name__} has no parameter {name} that can be set"
            )
        try:
            arguments[name] = parse(text)
        except ValueError as error:
            raise UsageError(f"{name}: {error}") from error
    return arguments


def _build_source(spark: SparkSession, args: Namespace) -> Source:
    if args.source is None:
        raise UsageError("this job needs --source")
    table_names = dict(args.stored_name)
    if args.source_kind == "catalog":
        source = CatalogSource(args.source, table_names)
    elif args.source_kind == "database":
        database = _load_database_config(args.source, args.source_properties)
        partitioned_db = replace(
            database, read_slices=args.slices, slice_by=args.slice_by
        )
        source = DatabaseSource(partitioned_db, table_names)
    else:
        source = FolderSource(args.source, args.source_kind, table_names)
    if args.accept_typed:
        source = StringCastSource(source)
    if args.sheet_tables:
        source = source.with_table(STANDARD_CODES, SheetTables(source))
    if args.labels:
        source = source.with_table(LABELS, LabelFiles(args.labels))
    if args.sheets:
        source = source.with_table(STANDARD_CODES, SheetFiles(args.sheets))
    return limit_source(spark, source, args.newest) if args.newest else source


def _resolve_join_key(args: Namespace) -> str:
    return args.join_key or (NAME if args.source_kind == "database" else ID)


def _load_model(spark: SparkSession, args: Namespace) -> ScoringModel:
    if args.model is None:
        raise UsageError("this job needs --model")
    return ScoringModel.load(spark, args.model)


def _load_database_config(url: str, properties_file: str | None) -> Database:
    text = Path(properties_file).read_text(encoding="utf-8") if properties_file else ""
    lines = [
        line for line in text.splitlines() if line.strip() and not line.startswith("#")
    ]
    return Database(url, dict(map(_pair, lines)))


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key.strip(), value.strip()


def _build_source_parser(required: bool = True) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add_arg = parser.add_argument_group("input").add_argument
    add_arg(
        "--source",
        required=required,
        help="folder, catalog database or JDBC URL of the tables",
    )
    add_arg(
        "--source-kind",
        choices=["parquet", "orc", "catalog", "database"],
        default="parquet",
    )
    add_arg(
        "--source-properties",
        metavar="FILE",
        help="KEY=VALUE lines for the JDBC connection",
    )
    add_arg(
        "--stored-name",
        type=_pair,
        action="append",
        default=[],
        metavar="TABLE=NAME",
        help="the name under which the source holds a table",
    )
    add_arg("--labels", metavar="PATH", help="take the label lines from text files")
    add_arg(
        "--sheets",
        metavar="FOLDER",
        help="take the standard codes from three CSV files",
    )
    add_arg(
        "--sheet-tables",
        action="store_true",
        help="take them from three tables of the source",
    )
    add_arg(
        "--accept-typed",
        action="store_true",
        help="read numbers, dates and times as text",
    )
    add_arg(
        "--slices",
        type=int,
        default=READ_SLICES,
        help="tasks that read a database table",
    )
    add_arg(
        "--slice-by",
        metavar="SQL",
        help="integer column or expression that spreads the rows",
    )
    add_arg(
        "--newest",
        type=int,
        metavar="ROWS",
        help="score or train on the newest rows only",
    )
    return parser


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "firmscore", description=firmscore.__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser, epilog: str = ""
    ) -> Callable:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=parents,
            epilog=epilog,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--conf", type=_pair, action="append", default=[], metavar="KEY=VALUE"
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    source_parser = _build_source_parser()
    join_parser = ArgumentParser(add_help=False)
    join_parser.add_argument(
        "--join-key", choices=KEYS, help=f"{NAME} for a database, else {ID}"
    )

    add_arg = add_command("score", _score, source_parser, join_parser)
    add_arg(
        "--model", required=True, help="model store; a model is fitted if it holds none"
    )
    add_arg(
        "--output",
        required=True,
        help="folder for the CSV files and the catalog table's files",
    )
    add_arg("--table", default=SCORE_TABLE)
    add_arg("--no-table", action="store_true", help="write only the CSV files")
    add_arg(
        "--database",
        metavar="URL",
        help="write the table here instead of to the catalog",
    )
    add_arg("--database-properties", metavar="FILE")

    add_arg = add_command("train", _train, source_parser, join_parser)
    add_arg("--model", required=True, help="model store")
    add_arg("--trees", type=int, default=DEFAULT_SETTINGS.n_trees)
    add_arg("--depth", type=int, default=DEFAULT_SETTINGS.max_depth)
    add_arg("--learning-rate", type=float, default=DEFAULT_SETTINGS.learning_rate)
    add_arg("--folds", type=int, default=N_FOLDS)

    add_arg = add_command("features", _features, source_parser, join_parser)
    add_arg("--store", required=True)

    add_arg = add_command("merge", _merge, source_parser)
    add_arg("target", choices=["registry", "features", "scores"])
    add_arg("--store", required=True)
    add_arg("--model", help="model store, for scores")

    add_arg = add_command("stream", _stream, _build_source_parser(required=False))
    add_arg(
        "job",
        choices=["registry", "status", "scores", "change-counts", "volume", "alerts"],
    )
    add_arg(
        "--inbox",
        required=True,
        help="folder with a subfolder of Parquet files per table",
    )
    add_arg("--store", required=True)
    add_arg("--model", help="model store, for scores")
    add_arg(
        "--interval",
        help='keep running, with a batch every so often, such as "5 minutes"',
    )
    add_arg("--files-per-batch", type=int)
    add_arg("--state-partitions", type=int, help="fixed at the stream's first start")

    add_arg = add_command("load-csv", _load_csv)
    add_arg("--exports", required=True, help="folder of CSV files")
    add_arg("--table", required=True, help="catalog table to load")
    add_arg(
        "--warehouse", required=True, help="folder for the table and its quarantine"
    )
    add_arg("--schema", choices=_COMPANY_TABLES, default=REGISTRY.name)

    add_arg = add_command("sync", _sync, source_parser)
    add_arg("--database", required=True, metavar="URL")
    add_arg("--database-properties", metavar="FILE")
    add_arg("--table", default=SYNCED_TABLE)

    summaries = {name: query.__doc__.splitlines()[0] for name, query in REPORTS.items()}
    help_entries = [f"  {name}\n      {summary}" for name, summary in summaries.items()]
    add_arg = add_command(
        "report", _report, source_parser, epilog="\n".join(["queries:", *help_entries])
    )
    add_arg("name", choices=REPORTS, metavar="QUERY")
    add_arg(
        "--output", help="new folder for Parquet files, or CSV if its name ends in .csv"
    )
    add_arg(
        "--set",
        type=_pair,
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
        help="an argument of the query, such as model_path=/data/model or cutoff=2018-04-16",
    )
    return parser
