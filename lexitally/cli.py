"""Command-line interface. Run with ``python -m lexitally <command>``, or ``spark-submit`` on a cluster."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from lexitally import plans
from lexitally.jobs.run_reports import run_reports
from lexitally.operators.ranking import REPORT_LENGTH
from lexitally.rules import TokenRules
from lexitally.session import build_session
from lexitally.sources import filesystem
from lexitally.sources.lists import load_rules
from lexitally.sources.scratch import scratch_scope
from lexitally.sources.text_files import watch_text_folder
from lexitally.streaming.counts import CorpusReportStream


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure, 2 on a usage error."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if "patterns" in options and (options.stop_words is None) != (
        options.patterns is None
    ):
        parser.error("give both --stop-words and --patterns, or neither")
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("lexitally").setLevel(logging.INFO)
    try:
        options.command(options)
    except (OSError, ValueError, AnalysisException) as error:
        print(f"lexitally: {error}", file=sys.stderr)
        return 1
    return 0


def get_available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in ``lexitally.plans`` that take ``(spark, data_dir)``, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _reports(options: argparse.Namespace) -> None:
    rule_paths = {"stop_words": options.stop_words, "patterns": options.patterns}
    summary = run_reports(
        build_session(), options.inputs, options.output, k=options.top, **rule_paths
    )
    print(
        f"input_words={summary.input_words} files_set_aside={summary.files_set_aside}"
    )


def _watch(options: argparse.Namespace) -> None:
    spark = build_session()
    rules = TokenRules()
    if options.patterns:
        rules = load_rules(
            spark, stop_words=options.stop_words, patterns=options.patterns
        )
    job = CorpusReportStream(spark, options.output, rules, options.top)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    job.start(watch_text_folder(spark, options.folder), **trigger).awaitTermination()


def _query(options: argparse.Namespace) -> None:
    query = get_available_queries()[options.name]
    if options.output and "output" not in inspect.signature(query).parameters:
        raise ValueError(
            f"{options.name} writes no files of its own; use --save to keep its rows"
        )
    spark = build_session()
    if options.save:
        filesystem.require_path_absent(spark, options.save)
    with scratch_scope(spark):
        result = query(
            spark,
            options.data_dir,
            **({"output": options.output} if options.output else {}),
        )
        if options.save:
            result.write.parquet(options.save)
        else:
            result.show(truncate=60)


def _list(options: argparse.Namespace) -> None:
    for name, query in sorted(get_available_queries().items()):
        print(f"{name:27} {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--stop-words", metavar="FILE", help="words to drop, one per line"
    )
    common_parser.add_argument(
        "--patterns",
        metavar="FILE",
        help="regular expressions to blank out, one per line",
    )
    common_parser.add_argument(
        "--top", type=int, default=REPORT_LENGTH, metavar="K", help="words per report"
    )

    parser = argparse.ArgumentParser(
        prog="lexitally", description="Word-frequency reports on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    reports = subparsers.add_parser(
        "reports", parents=[common_parser], help="write the corpus and per-file reports"
    )
    reports.add_argument(
        "inputs", nargs="+", metavar="input", help="a text file, a folder or a glob"
    )
    reports.add_argument("output", help="a folder that does not exist yet")
    reports.set_defaults(command=_reports)

    watch = subparsers.add_parser(
        "watch", parents=[common_parser], help="keep a report current as files appear"
    )
    watch.add_argument("folder", help="the folder in which text files appear")
    watch.add_argument("output", help="the folder for report.txt and the job's state")
    watch.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '1 minute'; default: catch up once",
    )
    watch.set_defaults(command=_watch)

    query = subparsers.add_parser(
        "query", help="run a ready-made query over a folder of tables"
    )
    query.add_argument(
        "name",
        choices=sorted(get_available_queries()),
        metavar="name",
        help="see the list command",
    )
    query.add_argument("data_dir", help="the folder that holds the Parquet tables")
    query.add_argument(
        "--output", metavar="FOLDER", help="keep the files that the query writes here"
    )
    query.add_argument(
        "--save",
        metavar="FOLDER",
        help="save the rows as Parquet instead of showing the first",
    )
    query.set_defaults(command=_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list
    )
    return parser
