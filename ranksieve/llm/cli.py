"""Run a corpus query on a folder of tables, and write its result as Parquet.

The exit status is 0 on success, 1 if the job failed and 2 for a wrong command line.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ranksieve.cli import run_job
from ranksieve.llm import queries
from ranksieve.sources.filesystem import require_path_absent

_QUERIES = (
    queries.url_verdicts,
    queries.benchmark_leaks,
    queries.near_duplicates,
    queries.packed_sequences,
    queries.secret_spans,
    queries.quality_scores,
    queries.repetition_rules,
    queries.license_labels,
    queries.languages,
    queries.token_file_roundtrip,
    queries.simhash_duplicates,
    queries.periodic_runs,
    queries.ranked_search,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one query, and return its exit status."""
    parser = ArgumentParser(prog="ranksieve.llm", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="query")
    for query in _QUERIES:
        command = commands.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        command.add_argument("data_dir", help="the folder of input tables")
        command.add_argument("output", help="a new folder for the result")
        command.set_defaults(query=query)
    args = parser.parse_args(argv)

    def job(spark: SparkSession) -> None:
        require_path_absent(spark, args.output)
        args.query(spark, args.data_dir).write.parquet(args.output)

    return run_job(f"{parser.prog} {args.command}", job)
