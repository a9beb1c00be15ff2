"""Command line for the batch and streaming jobs: ``python -m thumbscope <command> ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from thumbscope.functions.scope import Scope
from thumbscope.jobs import analyse, refresh
from thumbscope.jobs.fetch import GAMES_PER_BATCH, Landed, repair_metadata, run_fetch
from thumbscope.jobs.promote import ContractViolation, Gate, run_clean
from thumbscope.plans import studies
from thumbscope.plans.identity import MATCH_THRESHOLD
from thumbscope.plans.pages import FULL_CAP, SAMPLE_CAP
from thumbscope.queries import analysis, collection, models, processing, streams
from thumbscope.runtime import session_builder
from thumbscope.sources.catalog import read_catalog
from thumbscope.sources.raw import RawStore
from thumbscope.sources.store import TableStore
from thumbscope.sources.tables import (
    Processed,
    compact,
    read_processed,
    read_table,
    read_tables,
)
from thumbscope.streaming import deliveries, pages
from thumbscope.streaming.collection import collect_pages
from thumbscope.streaming.landing import read_landing_stream

log = logging.getLogger(__name__)

STUDIES: dict[str, Callable[[Processed, int | None], studies.Study]] = {
    "methodology": lambda tables, _: studies.analyze_methodology(*tables),
    "refund-window": lambda tables, _: studies.analyze_refund_window(tables.reviews),
    "model": lambda tables, _: analyse.fit_confirmatory_model(tables.reviews),
    "after-review": lambda tables, _: studies.after_review(tables.reviews),
    "review-length": lambda tables, _: studies.review_length(tables.reviews),
    "library-size": lambda tables, _: studies.analyze_library_size(tables.reviews),
    "set-aside": lambda tables, game: studies.analyze_rejected_hypotheses(
        *tables, game
    ),
    "report": lambda tables, game: studies.build_report(tables.reviews, game),
}
CHANNELS = {"all": None, "store": True, "elsewhere": False}
POLARITIES = {"all": None, "positive": True, "negative": False}
PAGE_STREAMS = ("ingest", "progress")
DELIVERY_STREAMS = ("dedup", "daily-rate", "refund-gap", "monitor")


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the ready-made queries by name."""
    return {
        name: function
        for module in (collection, processing, analysis, models, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """Return the ready-made query of that name."""
    return all_queries()[name]


def _read_landed(spark: SparkSession, args: argparse.Namespace) -> Landed:
    if args.catalog is None:
        return Landed.read(spark, args.landed)
    answers = read_tables(spark, args.landed, "detail_responses", "review_pages")
    return Landed(read_catalog(spark, args.catalog), *answers)


def _build_quality_gate(spark: SparkSession, args: argparse.Namespace) -> Gate:
    return Gate(TableStore(spark, f"{args.processed}/audit"), args.cap)


def _build_scope(args: argparse.Namespace) -> Scope:
    language = None if args.language == "all" else args.language
    return Scope(language, CHANNELS[args.channel], POLARITIES[args.polarity])


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    rules = {
        "scope": _build_scope(args),
        "threshold": args.threshold,
        "batch_games": args.batch_games,
    }
    run_fetch(_read_landed(spark, args), RawStore(spark, args.raw), args.cap, **rules)


def _collect(spark: SparkSession, args: argparse.Namespace) -> None:
    folder = f"{args.landed}/review_pages.parquet"
    batch_bytes = args.batch_mb << 20
    arriving = read_landing_stream(spark, folder, "review_pages", batch_bytes)
    landed = _read_landed(spark, args)._replace(pages=arriving)
    raw = RawStore(spark, args.raw)
    rules = {"cap": args.cap, "scope": _build_scope(args), "threshold": args.threshold}
    job = collect_pages(landed, raw, f"{args.out}/plan", **rules)
    job.start(args.out, args.every).awaitTermination()


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    outcomes = repair_metadata(
        _read_landed(spark, args), RawStore(spark, args.raw), args.threshold
    )
    TableStore(spark, f"{args.raw}/audit").write({"metadata_repairs": outcomes})


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    raw = RawStore(spark, args.raw)
    processed = TableStore(spark, args.processed)
    run_clean(
        raw.review_lines(),
        raw.metadata_docs(),
        processed,
        _build_quality_gate(spark, args),
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    staged = read_tables(spark, args.landed, "staged_games", "staged_reviews")
    refresh.run_refresh(
        *staged, TableStore(spark, args.processed), _build_quality_gate(spark, args)
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    compact(TableStore(spark, args.processed))


def _study(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = read_processed(TableStore(spark, args.processed), args.games)
    for name in args.only or STUDIES:
        results = TableStore(spark, f"{args.out}/{name}")
        summary = analyse.write_study(STUDIES[name](tables, args.game), results)
        summary.show(truncate=False, vertical=True)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    reviews = TableStore(spark, args.processed).read("reviews")
    analyse.train_model(reviews, TableStore(spark, args.model))


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    staged = read_table(spark, args.landed, "staged_reviews")
    analyse.score_deliveries(staged, TableStore(spark, args.model)).write.parquet(
        args.out
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    def published(name: str) -> DataFrame:
        if args.processed is None:
            raise SystemExit(f"the {args.job} stream needs --processed")
        return TableStore(spark, args.processed).read(name)

    table = "review_pages" if args.job in PAGE_STREAMS else "staged_reviews"
    stream = read_landing_stream(spark, f"{args.landed}/{table}.parquet", table)
    job = {
        "ingest": lambda: pages.ingest_pages(
            stream, _read_landed(spark, args).verified_games(args.threshold)
        ),
        "progress": lambda: pages.track_progress(stream),
        "dedup": lambda: deliveries.deduplicate(stream),
        "daily-rate": lambda: deliveries.track_daily_rate(stream),
        "refund-gap": lambda: deliveries.track_refund_gap(
            stream, published("reviews"), f"{args.out}/seed"
        ),
        "monitor": lambda: deliveries.monitor_contract(stream, published("games")),
    }[args.job]()
    job.start(args.out, args.every).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = find_query(args.name)(spark, args.tables)
    if args.out is None:
        result.show()
    else:
        result.write.parquet(args.out)


_FOLDER_HELP = {
    "landed": "folder of landed tables, each named <table>.parquet",
    "tables": "folder of tables, each named <table>.parquet",
    "raw": "the raw store",
    "processed": "the store of published tables",
    "model": "the store of the trained model",
    "out": "where the results go",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="thumbscope", description="Game review analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, summary: str, *folders: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=summary, description=summary
        )
        sub.set_defaults(run=run)
        for folder in folders:
            sub.add_argument(f"--{folder}", required=True, help=_FOLDER_HELP[folder])
        return sub

    fetch = command(
        _fetch, "store the reviews of verified games from landed pages", "landed", "raw"
    )
    collect = command(
        _collect, "fetch continuously, as pages land", "landed", "raw", "out"
    )
    clean = command(
        _clean, "clean the raw store, check it and publish it", "raw", "processed"
    )
    repair = command(
        _repair, "write the metadata that the raw store lacks", "landed", "raw"
    )
    update = command(
        _refresh, "check and publish staged games and reviews", "landed", "processed"
    )
    command(
        _compact,
        "lay the reviews of many refreshes out as one table again",
        "processed",
    )
    study = command(
        _study, "deliver the studies and the report's numbers", "processed", "out"
    )
    command(_train, "fit and save the recommend model", "processed", "model")
    command(
        _score, "score staged reviews with the saved model", "landed", "model", "out"
    )
    stream = command(_stream, "keep a table current as files land", "landed", "out")
    query = command(_query, "run a ready-made query", "tables")

    for sub in (fetch, clean, update):
        sub.add_argument(
            "--full",
            dest="cap",
            action="store_const",
            const=FULL_CAP,
            default=SAMPLE_CAP,
            help=f"allow {FULL_CAP:,} reviews per game instead of {SAMPLE_CAP}",
        )
    for sub in (fetch, collect, repair, stream):
        sub.add_argument(
            "--catalog", help="a catalog document to use instead of game_catalog"
        )
        sub.add_argument(
            "--threshold",
            type=float,
            default=MATCH_THRESHOLD,
            help="the similarity from which two titles match; default %(default)s",
        )
    for sub in (fetch, collect):
        sub.add_argument(
            "--language", default="all", help="collect reviews in this language only"
        )
        sub.add_argument(
            "--channel", choices=CHANNELS, default="all", help="where it was bought"
        )
        sub.add_argument(
            "--polarity", choices=POLARITIES, default="all", help="which verdicts"
        )
    for sub in (collect, stream):
        sub.add_argument(
            "--every", help="keep running at this interval, such as '5 minutes'"
        )
    fetch.add_argument(
        "--batch-games",
        type=int,
        default=GAMES_PER_BATCH,
        help="games between two saves of the progress; default %(default)s",
    )
    collect.add_argument(
        "--cap", type=int, help="the most reviews per game; default all"
    )
    collect.add_argument(
        "--batch-mb",
        type=int,
        default=16_384,
        help="landed files per batch; default %(default)s",
    )
    study.add_argument(
        "--games", type=int, nargs="+", help="read these games only; default all"
    )
    study.add_argument(
        "--only", nargs="+", choices=STUDIES, help="the studies to run; default all"
    )
    study.add_argument(
        "--game", type=int, help="whose daily series to show; default the largest"
    )
    stream.add_argument("job", choices=PAGE_STREAMS + DELIVERY_STREAMS)
    stream.add_argument("--processed", help=_FOLDER_HELP["processed"])
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument(
        "--out", help="write the result as Parquet instead of showing its start"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the data contract refused the tables."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("thumbscope").setLevel(logging.INFO)
    try:
        args.run(session_builder().getOrCreate(), args)
    except ContractViolation as violation:
        log.error("nothing was published: %s", violation)
        return 1
    return 0
