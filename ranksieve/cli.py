"""Run graph ranking and deduplication jobs on Spark.

The exit status is 0 on success, 1 if the job failed and 2 for a wrong command line.
"""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from ranksieve.functions.measures import sum_columns
from ranksieve.jobs import command_log, history, images, maintenance, removal
from ranksieve.jobs.download import download
from ranksieve.jobs.edge_loading import build_adjacency
from ranksieve.jobs.ranking import rank_text_files
from ranksieve.jobs.upload import plan_upload, upload, upload_tree
from ranksieve.operators.dedup.chunking import ChunkingConfig
from ranksieve.operators.dedup.store import report
from ranksieve.plans.catalog import QUERIES
from ranksieve.session import build_session
from ranksieve.sources.stores import load_store
from ranksieve.sources.tables import SCHEMAS
from ranksieve.workspace import scratch


def _print_metrics(metrics: dict[str, object]) -> None:
    for name, value in metrics.items():
        print(
            f"{name}\t{value:.2f}" if isinstance(value, float) else f"{name}\t{value}"
        )


def _status_counts(results: DataFrame) -> dict[str, int]:
    return dict(sorted(results.groupBy("status").count().collect()))


def _load_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the ``--requests`` table, or build one request per ``--file`` argument."""
    schema = SCHEMAS["store_requests"]
    if args.requests:
        return spark.read.schema(schema).parquet(args.requests)
    rows = [
        (i, args.command, names[0], names[-1], None)
        for i, names in enumerate(args.file)
    ]
    return spark.createDataFrame(rows, schema)


def _read_command_log(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(SCHEMAS["store_commands"]).parquet(args.log)


def _rank(spark: SparkSession, args: Namespace) -> None:
    """Rank edge-list text files, and write the ranks above a threshold as text."""
    rank_text_files(
        spark,
        args.alpha,
        args.iterations,
        args.threshold,
        args.input,
        args.output,
        args.quarantine,
    )


def _adjacency(spark: SparkSession, args: Namespace) -> None:
    """Turn edge-list text files into neighbour lists."""
    _print_metrics(
        {"n_vertices": build_adjacency(spark, args.input, args.output, args.quarantine)}
    )


def _upload(spark: SparkSession, args: Namespace) -> None:
    """Upload a file, a folder tree or a table of files, and print the store's report."""
    chunking = ChunkingConfig(args.min_size, args.modulus, args.max_size)
    if args.table:
        files = spark.read.schema(SCHEMAS["source_files"]).parquet(args.input)
        store = upload(files, args.store, chunking, args.skipped).store
    else:
        store = upload_tree(spark, args.input, args.store, chunking, args.tenant)
    _print_metrics(report(store).first().asDict())


def _plan(spark: SparkSession, args: Namespace) -> None:
    """Print what uploading a table of files would add to a store, and change nothing."""
    files = spark.read.schema(SCHEMAS["source_files"]).parquet(args.input)
    plan = plan_upload(
        files, args.store, ChunkingConfig(args.min_size, args.modulus, args.max_size)
    )
    _print_metrics(plan.agg(*sum_columns(*plan.columns[1:])).first().asDict())


def _download(spark: SparkSession, args: Namespace) -> None:
    """Rebuild stored files in a new folder."""
    counts = _status_counts(
        download(_load_requests(spark, args), args.store, args.output)
    )
    _print_metrics(counts)
    if counts.keys() - {"ok"}:
        raise FileNotFoundError("not every request could be served")


def _upload_images(spark: SparkSession, args: Namespace) -> None:
    """Upload a table of disk images' blocks, and print the store's report."""
    blocks = spark.read.schema(SCHEMAS["image_blocks"]).parquet(args.input)
    chunking = ChunkingConfig(args.min_size, args.modulus, args.max_size)
    store = images.upload_images(blocks, args.store, chunking, args.tenant)
    _print_metrics(report(store).first().asDict())


def _restore_images(spark: SparkSession, args: Namespace) -> None:
    """Rebuild stored disk images, or some of their blocks, as a new table."""
    requested = spark.read.parquet(args.only) if args.only else None
    blocks = images.restore_images(spark, args.store, args.output, requested)
    _print_metrics({"n_blocks": blocks.count()})


def _delete(spark: SparkSession, args: Namespace) -> None:
    """Delete stored files, and free the chunks that no other file uses."""
    released = removal.delete(
        _load_requests(spark, args),
        args.store,
        args.unmatched,
        min_dead_share=args.min_dead_share,
    )
    _print_metrics({"freed_chunks": released.filter("freed").count()})


def _sweep(spark: SparkSession, args: Namespace) -> None:
    """Drop the chunks that no file uses."""
    dropped = removal.sweep(spark, args.store, min_dead_share=args.min_dead_share)
    _print_metrics({"dropped_chunks": dropped.count()})


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Carry out a table of upload, download and delete commands on a new store."""
    results = command_log.replay(
        _read_command_log(spark, args), args.store, args.downloads
    )
    _print_metrics(_status_counts(results))


def _report(spark: SparkSession, args: Namespace) -> None:
    """Print a store's files, chunks, bytes and deduplication ratio."""
    _print_metrics(report(load_store(spark, args.store)).first().asDict())


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Check every chunk, and write the faults and the harmed files as tables."""
    faults = maintenance.audit(load_store(spark, args.store), args.output)
    _print_metrics({"faulty_chunks": faults.count()})


def _defragment(spark: SparkSession, args: Namespace) -> None:
    """Merge a store's small partitions, and print how many those were in each table."""
    _print_metrics(maintenance.defragment(spark, args.store, args.target_bytes))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Sweep a store, and rewrite it into few, even partitions."""
    removal.sweep(spark, args.store)
    maintenance.compact(spark, args.store)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge two stores into a new one, and print its report. The second's files win."""
    maintenance.merge(spark, args.first, args.second, args.output)
    _print_metrics(report(load_store(spark, args.output)).first().asDict())


def _record(spark: SparkSession, args: Namespace) -> None:
    """Keep every version in a table of commands in a new store."""
    history.record_history(_read_command_log(spark, args), args.store)


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a recorded store's files as of a moment, such as 2024-03-20T12:00Z."""
    as_of = datetime.fromisoformat(args.moment)
    files = history.restore_as_of(spark, as_of, args.store, args.output)
    _print_metrics({"n_files": files.count()})


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of input tables, and write its result as Parquet."""
    if args.name not in QUERIES:
        raise ValueError(
            f"unknown query {args.name!r}; choose from {', '.join(QUERIES)}"
        )
    QUERIES[args.name](spark, args.data_dir).write.parquet(args.output)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ranksieve", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, /, **arg_types: type
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name, arg_type in arg_types.items():
            subparser.add_argument(arg_name, type=arg_type)
        return subparser

    for graph_parser in (
        add_command(
            "rank",
            _rank,
            alpha=float,
            iterations=int,
            threshold=float,
            input=str,
            output=str,
        ),
        add_command("adjacency", _adjacency, input=str, output=str),
    ):
        graph_parser.add_argument(
            "--quarantine", help="a folder for invalid lines, else they fail"
        )

    chunking_args = {"min_size": int, "modulus": int, "max_size": int}
    upload_parser = add_command(
        "upload", _upload, **chunking_args, input=str, store=str
    )
    upload_parser.add_argument(
        "--table", action="store_true", help="the input is a Parquet table"
    )
    upload_parser.add_argument("--tenant", type=int, help="the owner of a tree's files")
    upload_parser.add_argument(
        "--skipped", help="a folder in which to list files without content"
    )
    add_command("plan", _plan, **chunking_args, input=str, store=str)

    download_parser = add_command("download", _download, store=str, output=str)
    delete_parser = add_command("delete", _delete, store=str)
    delete_parser.add_argument(
        "--unmatched", help="a folder for unknown paths, else they fail"
    )
    for request_parser, metavars in (
        (download_parser, ("PATH", "LOCAL_NAME")),
        (delete_parser, ("PATH",)),
    ):
        source_group = request_parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--file", nargs=len(metavars), metavar=metavars, action="append"
        )
        source_group.add_argument("--requests", help="a Parquet table of requests")
    for removal_parser in (delete_parser, add_command("sweep", _sweep, store=str)):
        help_text = (
            "rewrite only the partitions that lose at least this share of their chunks"
        )
        removal_parser.add_argument(
            "--min-dead-share", type=float, default=0.0, help=help_text
        )

    upload_images_parser = add_command(
        "upload-images", _upload_images, **chunking_args, input=str, store=str
    )
    upload_images_parser.add_argument(
        "--tenant", type=int, help="the owner of the images"
    )
    restore_images_parser = add_command(
        "restore-images", _restore_images, store=str, output=str
    )
    restore_images_parser.add_argument(
        "--only", help="a Parquet table of image_id, and perhaps block_no"
    )
    defragment_parser = add_command("defragment", _defragment, store=str)
    defragment_parser.add_argument(
        "--target-bytes", type=int, help="merge partitions under half this size"
    )

    add_command("replay", _replay, log=str, store=str, downloads=str)
    add_command("record", _record, log=str, store=str)
    add_command("restore", _restore, moment=str, store=str, output=str)
    add_command("merge", _merge, first=str, second=str, output=str)
    add_command("report", _report, store=str)
    add_command("audit", _audit, store=str, output=str)
    add_command("compact", _compact, store=str)
    add_command("query", _query, name=str, data_dir=str, output=str)
    return parser


def run_job(label: str, job: Callable[[SparkSession], None]) -> int:
    """Run a job, clean up its intermediate tables, and return its exit status."""
    try:
        spark = SparkSession.getActiveSession() or build_session()
        with scratch(spark):
            job(spark)
    except (ValueError, OSError, RuntimeError, PySparkException) as exc:
        print(f"{label}: {exc}", file=sys.stderr)
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return its exit status."""
    args = _parser().parse_args(argv)
    return run_job(f"ranksieve {args.command}", lambda spark: args.run(spark, args))
