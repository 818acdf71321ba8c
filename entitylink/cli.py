"""Command-line interface for entity resolution on Spark."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import functions as F

from entitylink.functions.columns import column
from entitylink.functions.text import tidy_product_text, tidy_text
from entitylink.jobs.registry import discover_jobs
from entitylink.operators.evaluation import score_histogram
from entitylink.operators.features import Field, field_names
from entitylink.operators.rules import rules_from_sql
from entitylink.plans.labelling import (
    NEIGHBOURS,
    LabellingSession,
    console_annotator,
    labelling_pool,
)
from entitylink.plans.probabilistic import LinkageSettings, ProbabilisticLinker
from entitylink.plans.request import MALFORMED_LOCATION, RequestError
from entitylink.plans.runner import SUCCEEDED, run_request
from entitylink.plans.supervised import clean_fields, clean_labelled_pairs
from entitylink.plans.training import build_corpus
from entitylink.runtime import build_session, union_all
from entitylink.sources.files import exists, is_within_dir, read_json
from entitylink.sources.label_files import read_labels
from entitylink.sources.tables import read_records, read_table, write_csv, write_parquet

METHOD_FAILED, REJECTED = 1, 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("entitylink").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    try:
        return options.command(options) or 0
    except RequestError as error:
        print(error, file=sys.stderr)
        return REJECTED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="entitylink", description=__doc__)
    parser.add_argument("--quiet", action="store_true", help="log warnings only")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("request", _run_request).add_argument(
        "request", help="location of the JSON request"
    )

    link_parser = add_command("link", _link)
    link_parser.add_argument("settings", help="location of the JSON settings")
    link_parser.add_argument(
        "inputs", nargs="+", help="one or two tables: CSV, Parquet or ORC"
    )
    link_parser.add_argument(
        "--output", required=True, help="folder for the scored pairs"
    )
    link_parser.add_argument(
        "--threshold",
        type=float,
        help="keep only pairs with a higher match probability",
    )

    label_parser = add_command("label", _run_labeling)
    label_parser.add_argument("fields", help="location of the JSON field list")
    label_parser.add_argument("input", help="a table: CSV, Parquet or ORC")
    label_parser.add_argument(
        "other", nargs="?", help="a second table, to label pairs across the two"
    )
    label_parser.add_argument(
        "--output",
        required=True,
        help="folder of the session, which gets `labels` and `model`",
    )
    label_parser.add_argument(
        "--labels",
        help="training files to start from, besides those of the session's folder",
    )
    label_parser.add_argument(
        "--key", default="unique_id", help="the key column (default: %(default)s)"
    )
    label_parser.add_argument(
        "--rule",
        action="append",
        help="ask only about pairs that meet such a blocking rule",
    )
    label_parser.add_argument(
        "--neighbours",
        type=int,
        default=NEIGHBOURS,
        help="without a rule: partners per sort order",
    )
    label_parser.add_argument(
        "--gazetteer",
        action="store_true",
        help="clean text as the gazetteer method does",
    )
    label_parser.add_argument(
        "--questions",
        type=int,
        default=10,
        help="pairs between retrainings (default: %(default)s)",
    )

    histogram_parser = add_command("histogram", _print_histogram)
    histogram_parser.add_argument("pairs", help="a table of scored pairs")
    histogram_parser.add_argument(
        "--column", default="match_probability", help="the score (default: %(default)s)"
    )
    histogram_parser.add_argument(
        "--bins",
        type=int,
        default=100,
        help="the number of bins (default: %(default)s)",
    )
    histogram_parser.add_argument(
        "--symmetric", action="store_true", help="centre the range on 0"
    )

    job_parser = add_command("job", _run_job)
    job_parser.add_argument(
        "name", choices=discover_jobs(), metavar="name", help="see the command `jobs`"
    )
    job_parser.add_argument("data_dir", help="folder with the Parquet tables")
    job_parser.add_argument(
        "--output", help="folder for all that the job stores, with its rows in `result`"
    )

    add_command("jobs", _list_jobs)
    return parser


def _run_request(options: argparse.Namespace) -> int:
    """Run the matching methods specified in a JSON request."""
    spark = build_session()
    report = run_request(spark, read_json(spark, options.request))
    report.show(truncate=False)
    return (
        0 if all(row.status == SUCCEEDED for row in report.collect()) else METHOD_FAILED
    )


def _link(options: argparse.Namespace) -> None:
    """Score record pairs with unsupervised linkage, configured by a JSON settings file."""
    spark = build_session()
    if any(is_within_dir(spark, path, options.output) for path in options.inputs):
        raise RequestError(MALFORMED_LOCATION, "--output", "must not hold an input")
    settings = LinkageSettings.from_dict(read_json(spark, options.settings))
    linker = ProbabilisticLinker(
        settings, *[read_records(spark, path, settings.key) for path in options.inputs]
    )
    write_csv(linker.as_result(linker.scored_pairs(options.threshold)), options.output)


def _run_labeling(options: argparse.Namespace) -> None:
    """Interactively label the most uncertain pairs from one or two tables, then save the labels and a model."""
    spark, key = build_session(), options.key
    fields = [Field.from_dict(spec) for spec in read_json(spark, options.fields)]
    normalise = tidy_product_text if options.gazetteer else tidy_text
    input_paths = filter(None, [options.input, options.other])
    tables = [
        clean_fields(read_records(spark, path, key), key, fields, normalise)
        for path in input_paths
    ]
    session_labels_path = f"{options.output}/labels"
    label_paths = filter(
        None,
        [
            options.labels,
            session_labels_path if exists(spark, session_labels_path) else None,
        ],
    )
    label_dfs = [read_labels(spark, path, field_names(fields)) for path in label_paths]
    existing_labels = (
        clean_labelled_pairs(union_all(label_dfs), fields, normalise)
        if label_dfs
        else None
    )

    corpus = build_corpus(tables, fields)
    rules = rules_from_sql(options.rule) if options.rule else ()
    pool = labelling_pool(tables, key, fields, corpus, rules, options.neighbours)
    session = LabellingSession(pool, fields, options.output, existing_labels, corpus)
    session.run(console_annotator(field_names(fields), input), options.questions)
    session.save(tables)


def _print_histogram(options: argparse.Namespace) -> None:
    """Print a histogram of the scores in a table of scored pairs."""
    pairs = read_table(build_session(), options.pairs)
    scores = pairs.select(
        column(options.column).cast("double").alias("score"),
        F.lit(1).alias("pair_count"),
    )
    score_histogram(scores, options.bins, symmetric=options.symmetric).show(
        options.bins
    )


def _run_job(options: argparse.Namespace) -> None:
    """Run a built-in job. Without --output, print the first rows of its result."""
    job_fn = discover_jobs()[options.name]
    accepts_output = "output" in inspect.signature(job_fn).parameters
    result = job_fn(
        build_session(),
        options.data_dir,
        **({"output": options.output} if accepts_output else {}),
    )
    if options.output:
        write_parquet(result, f"{options.output}/result")
    else:
        result.show(truncate=40)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job_fn in discover_jobs().items():
        print(f"{name}\n    {inspect.getdoc(job_fn).splitlines()[0]}")
