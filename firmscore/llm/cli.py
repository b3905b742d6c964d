"""Run one corpus operator on a Parquet table and write a new one. Chain steps via their outputs."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from firmscore.llm import metric_tree
from firmscore.llm.jaccard import JaccardJoin
from firmscore.llm.mixing import TemperatureMix
from firmscore.llm.packing import assemble_sequences, pack_pieces
from firmscore.llm.quality import QualityClassifier
from firmscore.llm.secret_scan import redact_secrets
from firmscore.llm.substrings import remove_repeated_passages
from firmscore.llm.tile_search import find_nearest_neighbours
from firmscore.llm.tokens import tokenize_into_pieces
from firmscore.llm.toxicity import ToxicityClassifier
from firmscore.llm.url_filter import ALLOW, BLOCK, UrlRule, UrlFilter
from firmscore.session import build_session
from firmscore.sources.files import Location

# Classifiers keyed by label column.
_CLASSIFIERS = {"quality": QualityClassifier, "toxic": ToxicityClassifier}

Command = Callable[[DataFrame, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = build_session(f"firmscore {args.command}", dict(args.conf))
    try:
        # Fail fast: most operators run eagerly, before the write would detect an existing output.
        if "output" in args and Location(spark, args.output).exists():
            raise FileExistsError(f"{args.output} exists already")
        result = args.run(spark.read.parquet(args.input), args)
        if "output" in args:
            result.write.parquet(args.output)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _judge_urls(pages: DataFrame, args: Namespace) -> DataFrame:
    """Allow or block each page based on URL rules and the host link graph."""
    rules = []
    for verdict, prefixes in ((BLOCK, args.block), (ALLOW, args.allow)):
        for host, slash, path in (prefix.partition("/") for prefix in prefixes):
            rules.append(UrlRule(verdict, host.lower(), slash + path))
    return UrlFilter(rules).judge(pages)


def _train(documents: DataFrame, args: Namespace) -> None:
    """Fit a classifier on labelled documents, and publish it as the model's next version."""
    spark = documents.sparkSession
    labels = (
        spark.read.parquet(args.labels)
        .select("doc_id", args.label)
        .toDF("doc_id", "label")
    )
    _CLASSIFIERS[args.label].fit(documents, labels).save(spark, args.model)


def _filter(documents: DataFrame, args: Namespace) -> DataFrame:
    """Keep the documents that a saved classifier scores as high quality or non-toxic."""
    classifier = _CLASSIFIERS[args.label].load(documents.sparkSession, args.model)
    is_positive = classifier.score() >= args.threshold
    return documents.filter(~is_positive if args.label == "toxic" else is_positive)


def _drop_copies(documents: DataFrame, args: Namespace) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    return JaccardJoin(args.shingle_words, args.threshold).keep_one_of_each(documents)


def _cut_repeats(documents: DataFrame, args: Namespace) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence. Drop input columns except id and text."""
    return remove_repeated_passages(documents, args.window, measure_repeats=False)


def _redact(documents: DataFrame, args: Namespace) -> DataFrame:
    """Redact secrets from each document's text."""
    return redact_secrets(documents)


def _mix(documents: DataFrame, args: Namespace) -> DataFrame:
    """Downsample large sources and upsample small ones."""
    return TemperatureMix(args.entropy, args.max_epochs, args.budget).apply(documents)


def _pack(documents: DataFrame, args: Namespace) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    pieces = tokenize_into_pieces(documents, args.tokenizer, args.tokens, args.end_id)
    return assemble_sequences(pack_pieces(pieces, args.tokens))


def _search(vectors: DataFrame, args: Namespace) -> DataFrame:
    """Find the top-k vectors by inner product for each query."""
    queries = vectors.sparkSession.read.parquet(args.queries)
    if args.method == "tiles":
        return find_nearest_neighbours(queries, vectors, args.k)
    index = metric_tree.build_index(metric_tree.to_fixed_point(vectors))
    return metric_tree.search_top_k(index, metric_tree.to_fixed_point(queries), args.k)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("firmscore.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, output_arg: str = "output"
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("input")
        subparser.add_argument(output_arg)
        subparser.add_argument(
            "--conf",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="KEY=VALUE",
        )
        return subparser.add_argument

    add_option = add_command("judge-urls", _judge_urls)
    add_option("--allow", action="append", default=[], metavar="HOST[/PATH]")
    add_option("--block", action="append", default=[], metavar="HOST[/PATH]")

    add_option = add_command("train", _train, "model")
    add_option(
        "--labels",
        required=True,
        help="a Parquet table of doc_id and the label, 0 or 1",
    )
    add_option("--label", required=True, choices=_CLASSIFIERS)

    add_option = add_command("filter", _filter)
    add_option("--model", required=True)
    add_option("--label", required=True, choices=_CLASSIFIERS)
    add_option("--threshold", type=float, default=0.3)

    add_option = add_command("drop-copies", _drop_copies)
    add_option("--shingle-words", type=int, default=JaccardJoin.shingle_words)
    add_option("--threshold", type=float, default=JaccardJoin.threshold)

    add_option = add_command("cut-repeats", _cut_repeats)
    add_option(
        "--window", type=int, default=20, help="the fewest words that make a passage"
    )

    add_command("redact", _redact)

    add_option = add_command("mix", _mix)
    add_option(
        "--entropy",
        type=float,
        default=TemperatureMix.target_entropy,
        help="1 is an even mix",
    )
    add_option("--max-epochs", type=float, default=TemperatureMix.max_epochs)
    add_option(
        "--budget",
        type=int,
        help="the tokens wanted; by default as many as the input has",
    )

    add_option = add_command("pack", _pack)
    add_option(
        "--tokenizer", required=True, help="a JSON file of the tokenizers library"
    )
    add_option(
        "--end-id", type=int, required=True, help="the token that follows each document"
    )
    add_option("--tokens", type=int, default=4096, help="the length of a sequence")

    add_option = add_command("search", _search)
    add_option(
        "--queries", required=True, help="a Parquet table of vec_id and embedding"
    )
    add_option(
        "--method",
        choices=("tiles", "tree"),
        default="tiles",
        help="tree: in fixed point",
    )
    add_option("-k", type=int, default=10)
    return parser
