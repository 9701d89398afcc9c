"""Command-line interface. Run ``python -m chartfold --help`` for usage."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from chartfold.fhir.resource import (
    DEFAULT_STYLE,
    DocumentStyle,
    build_patient_documents,
)
from chartfold.fhir.search import search
from chartfold.lake import EXPORT_FORMATS, Lake
from chartfold.operators.mappings import MappingTable
from chartfold.operators.persons import consolidate_attached
from chartfold.plans import (
    bronze,
    exchange,
    gold,
    matching,
    merges,
    quality,
    research,
    silver,
    streams,
    updates,
)
from chartfold.session import build_session
from chartfold.sources.csv_drops import Drops
from chartfold.sources.layers import UnfinishedLayerError
from chartfold.sources.person_store import PersonStore
from chartfold.sources.schemas import MissingColumnsError, check_columns
from chartfold.sources.tables import write_parquet
from chartfold.streaming.feed import (
    DocumentUpserts,
    FeedQuality,
    IdentityAlerts,
    SilverFeed,
)
from chartfold.streaming.job import DEFAULT_FILES_PER_BATCH
from chartfold.streaming.lake import LiveLake
from chartfold.streaming.landing import FileLanding
from chartfold.streaming.registers import (
    AddressLists,
    MasterRecords,
    OppositionRegister,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in (
        bronze,
        silver,
        gold,
        exchange,
        research,
        quality,
        merges,
        matching,
        updates,
        streams,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}

STREAMS = {
    "landing": FileLanding,
    "lake": LiveLake,
    "master-records": MasterRecords,
    "addresses": AddressLists,
    "opposition": OppositionRegister,
    "silver-feed": SilverFeed,
    "documents": DocumentUpserts,
    "feed-quality": FeedQuality,
    "identity-alerts": IdentityAlerts,
}

# argparse options for a plan parameter, keyed by the type of its default value.
_PARAMETER_FORMS = {
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    timedelta: {
        "type": lambda hours: timedelta(hours=float(hours)),
        "metavar": "HOURS",
    },
    range: {"type": int, "nargs": "+"},
}


def _show_preview(args: argparse.Namespace, datasets: Mapping[str, DataFrame]) -> None:
    if args.preview:
        for name, df in datasets.items():
            print(name)
            df.show(truncate=False)


def _get_document_style(args: argparse.Namespace) -> DocumentStyle:
    return DocumentStyle(
        args.ipp_system, args.opposition_url, line_as_list=args.line_as_list
    )


def _load_mappings(
    spark: SparkSession, args: argparse.Namespace
) -> MappingTable | None:
    if not args.mappings:
        return None
    is_csv = args.mappings.endswith(".csv")
    df = (
        spark.read.csv(args.mappings, header=True, escape='"')
        if is_csv
        else spark.read.parquet(args.mappings)
    )
    return MappingTable(check_columns(df, "code_mappings"))


def _run_bronze(spark: SparkSession, args: argparse.Namespace) -> None:
    _show_preview(
        args, Lake(spark, args.lake).build_bronze(Drops(args.drops)).by_name()
    )


def _run_silver(spark: SparkSession, args: argparse.Namespace) -> None:
    _show_preview(
        args,
        Lake(spark, args.lake, mappings=_load_mappings(spark, args))
        .build_silver()
        .by_name(),
    )


def _run_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    _show_preview(
        args,
        {"documents": Lake(spark, args.lake, _get_document_style(args)).build_gold()},
    )


def _run_all(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = Lake(
        spark, args.lake, _get_document_style(args), _load_mappings(spark, args)
    )
    print(
        "built:",
        ", ".join(lake.build(Drops(args.drops))) or "nothing, all is up to date",
    )


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    Lake(spark, args.lake, _get_document_style(args)).export(args.format, args.output)


def _run_person(spark: SparkSession, args: argparse.Namespace) -> None:
    person_dfs = PersonStore(spark, args.store).person(args.patient_id)
    document = build_patient_documents(
        consolidate_attached(**person_dfs), _get_document_style(args)
    ).first()
    if document is None:
        raise SystemExit(f"person {args.patient_id} has no document")
    print(document.json)


def _run_search(spark: SparkSession, args: argparse.Namespace) -> None:
    search(spark.read.parquet(args.index), args.parameter, args.value).orderBy(
        "patient_id"
    ).show(truncate=False)


def _get_optional_parameters(plan: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(plan).parameters.values()
        if param.default is not param.empty
    ]


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> None:
    plan = PLANS[args.name]
    df = plan(
        spark,
        args.tables,
        **{
            param.name: getattr(args, param.name)
            for param in _get_optional_parameters(plan)
        },
    )
    if args.output:
        write_parquet(df, f"{args.output}/results/{args.name}")
    else:
        df.show(truncate=False)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job_cls = STREAMS[args.name]
    lake = Lake(spark, args.lake)
    loaders = {"silver": lake.silver, "crosswalk": lambda: lake.silver().crosswalk}
    static_inputs = {
        name: load()
        for name, load in loaders.items()
        if name in inspect.signature(job_cls).parameters
    }
    job = job_cls(spark, f"{args.lake}/streams/{args.name}", **static_inputs)
    job.start(args.inbox, args.interval, args.files_per_batch).awaitTermination()


def _add_plan_commands(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, plan in PLANS.items():
        description = inspect.getdoc(plan).replace("``", "`")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--tables",
            required=True,
            help="folder of <table>.parquet files, or a lake's bronze/",
        )
        subparser.add_argument(
            "--output",
            help="folder for all the plan writes; without it, the first rows are shown",
        )
        for param in _get_optional_parameters(plan):
            if param.name != "output":
                options = _PARAMETER_FORMS.get(
                    type(param.default), {"type": type(param.default)}
                )
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    default=param.default,
                    **options,
                )


def _build_parser() -> argparse.ArgumentParser:
    lake, drops, mappings, style, preview = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    lake.add_argument(
        "--lake", required=True, help="folder that holds bronze/, silver/ and gold/"
    )
    drops.add_argument(
        "--drops",
        required=True,
        help="folder of CSV deliveries: <source>.csv or <source>/...",
    )
    mappings.add_argument(
        "--mappings",
        help="CSV or Parquet table of codes: field_name, raw_value, mapped_code",
    )
    style.add_argument(
        "--ipp-system",
        default=DEFAULT_STYLE.ipp_system,
        help="URI of the patient numbers",
    )
    style.add_argument(
        "--opposition-url",
        default=DEFAULT_STYLE.opposition_url,
        help="URL of the opt-out extension",
    )
    style.add_argument(
        "--line-as-list",
        action="store_true",
        help="write address lines as lists, as FHIR asks",
    )
    preview.add_argument(
        "--preview",
        action="store_true",
        help="print the first rows of what was written",
    )

    parser = argparse.ArgumentParser(
        prog="chartfold",
        description="One FHIR Patient per person, from messy extracts.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, help_text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "bronze",
        _run_bronze,
        "land the CSV deliveries as Parquet",
        drops,
        lake,
        preview,
    )
    add_command(
        "silver", _run_silver, "clean the Bronze layer", lake, mappings, preview
    )
    add_command(
        "gold",
        _run_gold,
        "consolidate the Silver layer into Patient lines",
        lake,
        style,
        preview,
    )
    add_command(
        "all",
        _run_all,
        "build every layer that is missing, unfinished or out of date",
        drops,
        lake,
        mappings,
        style,
    )
    export_cmd = add_command(
        "export", _run_export, "write the persons in another format", lake, style
    )
    export_cmd.add_argument("--format", required=True, choices=EXPORT_FORMATS)
    export_cmd.add_argument(
        "--output",
        required=True,
        help="folder that gets a subfolder named after the format",
    )
    person_cmd = add_command(
        "person",
        _run_person,
        "print one person's document from a store by person",
        style,
    )
    person_cmd.add_argument("patient_id", type=int)
    person_cmd.add_argument(
        "--store",
        required=True,
        help="the by_person folder of the plan person_partitioned_store",
    )
    search_cmd = add_command(
        "search",
        _run_search,
        "show the first persons that a FHIR search finds, and their count",
    )
    search_cmd.add_argument("parameter", help="such as family, birthdate or identifier")
    search_cmd.add_argument("value")
    search_cmd.add_argument(
        "--index",
        required=True,
        help="the gold/search_index folder of the plan fhir_search_index",
    )
    _add_plan_commands(
        add_command(
            "plan", _run_plan, "run a ready-made query or job on a folder of tables"
        )
    )
    stream_cmd = add_command(
        "stream",
        _run_stream,
        "run a streaming job, keeping its tables in <lake>/streams",
        lake,
    )
    stream_cmd.add_argument("name", choices=STREAMS)
    stream_cmd.add_argument(
        "--inbox", required=True, help="folder in which new files appear"
    )
    stream_cmd.add_argument(
        "--interval",
        help="such as '1 minute'; without it, take what has arrived and stop",
    )
    stream_cmd.add_argument(
        "--files-per-batch", type=int, default=DEFAULT_FILES_PER_BATCH
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Missing or incomplete input exits with an error message instead of a traceback."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(build_session(), args)
    except (FileNotFoundError, MissingColumnsError, UnfinishedLayerError) as error:
        raise SystemExit(f"chartfold: {error}") from error
