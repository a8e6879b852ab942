"""The command line: one subcommand for each job."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from caretally.analyses import ANALYSES
from caretally.jobs import (
    charts,
    crosstabs,
    curation,
    downloads,
    ledger,
    loading,
    lookups,
    maintenance,
    serving,
    syncing,
    withdrawal,
)
from caretally.operators import browsing, needs, responses
from caretally.operators.filters import Selection, filter_in, list_months_spanned
from caretally.operators.framing import LENIENT, STRICT, Framing
from caretally.operators.geography import default_geography
from caretally.plans.catalog import discover_queries
from caretally.schemas import FACT_KEY, MEASURES, NAME_KEY
from caretally.session import build_session
from caretally.sources import csv_export, paths, report_files, snapshot
from caretally.sources.inputs import read_input, stream_input
from caretally.sources.large_reports import scan_report_chunks
from caretally.sources.store import Store
from caretally.sources.table import TableChanged
from caretally.streaming import ingest
from caretally.streaming.downloads import stream_fetch_health, stream_report_pairs
from caretally.streaming.live_kpis import stream_live_kpis
from caretally.streaming.merging import stream_consolidate, stream_revised_totals

Command = Callable[[SparkSession, Namespace], int | None]
AddCommand = Callable[..., argparse.ArgumentParser]

_MAX_DISPLAY_ROWS = 100

# Each stream's input table, and the function that starts it.
_STREAMS = {
    "consolidate": ("half_rows", stream_consolidate),
    "revised-totals": ("half_rows", stream_revised_totals),
    "live-kpis": ("facts", stream_live_kpis),
    "fetch-health": ("responses", stream_fetch_health),
    "report-pairs": ("responses", stream_report_pairs),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand, and return its exit status: 2 if it cannot be done as asked."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("caretally").setLevel(logging.INFO)
    try:
        return args.command(build_session(args.master), args) or 0
    except (AnalysisException, FileNotFoundError, TableChanged, ValueError) as error:
        logging.getLogger(__name__).error("%s", error)
        return 2


def setup(spark: SparkSession, args: Namespace) -> None:
    """Create a store where it is absent, and list its tables and views."""
    store = Store(spark, args.store)
    maintenance.setup_store(store, args.keep_half_rows, args.for_lookups)
    _show(store.describe())


def save(spark: SparkSession, args: Namespace) -> int:
    """Save the usable responses as report files. Exits with 1 if any request failed."""
    log = read_input(spark, args.responses, "responses")
    saved = downloads.save_accepted_responses(
        log, args.folder, _resolve_periods(log, args), args.measures
    )
    return _report_failures(saved)


def coverage(spark: SparkSession, args: Namespace) -> None:
    """List the expected reports that failed or were never asked for."""
    log = read_input(spark, args.responses, "responses")
    expected = responses.compute_report_coverage(
        log, _resolve_periods(log, args), args.measures
    )
    _write_or_show(
        expected.filter("status != 'ok'").orderBy(*responses.REQUEST_KEY), args
    )


def run(spark: SparkSession, args: Namespace) -> int | None:
    """Save the usable responses and rebuild the fact table. Exits with 1 if any request failed."""
    geo = _read_geography(spark, args)
    store = Store(spark, args.store)
    if args.load_only:
        downloads.load_saved_reports(geo, args.folder, store)
        return None
    log = read_input(spark, args.responses, "responses")
    saved, _ = downloads.responses_to_facts(
        log, geo, args.folder, store, _resolve_periods(log, args)
    )
    return _report_failures(saved)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Replace the fact table by the unmerged rows of all reports."""
    loading.full_refresh(*_resolve_load_inputs(spark, args))


def load(spark: SparkSession, args: Namespace) -> None:
    """Add the reports that are not yet loaded, and merge quantities with amounts."""
    loading.load_and_consolidate(*_resolve_load_inputs(spark, args, only_new=True))


def load_csv(spark: SparkSession, args: Namespace) -> None:
    """Append the CSV reports under strict framing, with an audit entry for each."""
    loading.audited_csv_load(*_resolve_load_inputs(spark, args, STRICT))


def resume(spark: SparkSession, args: Namespace) -> None:
    """Store and audit whichever reports an earlier load did not finish."""
    framing = STRICT if args.strict else LENIENT
    loading.resume_load(
        *_resolve_load_inputs(spark, args, framing, only_new=True), framing
    )


def sync(spark: SparkSession, args: Namespace) -> None:
    """Store only the latest download of each report, in place of the earlier ones."""
    reports = read_input(spark, args.reports, "reports")
    syncing.sync_latest_reports(
        reports, _read_geography(spark, args), Store(spark, args.store)
    )


def load_rows(spark: SparkSession, args: Namespace) -> None:
    """Append and audit the half rows of new file loads, while other loaders do the same."""
    maintenance.load_half_rows(*_resolve_update_inputs(spark, args))


def check(spark: SparkSession, args: Namespace) -> None:
    """Try reports without loading them, and quarantine those that would give no rows."""
    reports = report_files.open_reports(spark, args.reports, args.encoding)
    store = Store(spark, args.store)
    _show(
        loading.quarantine_reports(reports, store)
        .groupBy("outcome")
        .count()
        .orderBy("outcome")
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Append report files to the fact table as they land in a folder, each exactly once."""
    geo = _read_geography(spark, args)
    store = Store(spark, args.store)
    if args.parquet:
        reports = stream_input(spark, args.reports, "reports")
        ingest.stream_report_ingest(
            reports, geo, store, args.interval
        ).awaitTermination()
    elif args.interval:
        watching = ingest.watch_folder(
            args.reports, geo, store, args.interval, args.encoding
        )
        watching.awaitTermination()
    else:
        ingest.load_new_files(args.reports, geo, store, args.encoding)


def import_facts(spark: SparkSession, args: Namespace) -> None:
    """Append a Parquet table of facts to the store, or put it in place of the stored ones."""
    job = maintenance.reload_facts if args.replace else maintenance.append_facts
    job(read_input(spark, args.table, "facts"), Store(spark, args.store))


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the stored rows into one per key, without loading anything."""
    maintenance.merge_facts(
        _open_existing_store(spark, args), NAME_KEY if args.by_name else FACT_KEY
    )


def append(spark: SparkSession, args: Namespace) -> None:
    """Add half rows and merge them in, filling gaps but keeping the stored figures."""
    maintenance.append_and_merge(*_resolve_update_inputs(spark, args))


def revise(spark: SparkSession, args: Namespace) -> None:
    """Apply half rows as revisions, whose newest figures replace the stored ones."""
    maintenance.upsert_revisions(*_resolve_update_inputs(spark, args))


def reload(spark: SparkSession, args: Namespace) -> None:
    """Replace some months of the fact table by their half rows."""
    maintenance.reload_periods(*_resolve_update_inputs(spark, args), args.periods)


def withdraw(spark: SparkSession, args: Namespace) -> None:
    """Undo the listed file loads, or those that disagree with the audit, even after a merge."""
    store = _open_existing_store(spark, args)
    listed = [(int(load_id), source_file) for load_id, source_file in args.load or ()]
    loads = spark.createDataFrame(listed, "load_id long, source_file string")
    withdrawal.roll_back_loads(
        withdrawal.find_mismatched_loads(store) if args.faulty else loads, store
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from Parquet files that land in a folder."""
    table, start = _STREAMS[args.job]
    start(
        stream_input(spark, args.inbox, table), args.target, args.interval
    ).awaitTermination()


def publish_charts(spark: SparkSession, args: Namespace) -> None:
    """Store the tables behind the nine charts."""
    charts.publish_chart_tables(_read_facts(spark, args), args.folder)


def publish_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Store a sample of the facts together with the whole table's headline figures."""
    snapshot.Snapshot(spark, args.folder).publish(_read_facts(spark, args), args.size)


def publish_reports(spark: SparkSession, args: Namespace) -> None:
    """Write the facts as cross-tab reports, one per month and measure."""
    crosstabs.publish_crosstabs(_read_facts(spark, args), args.folder)


def curate(spark: SparkSession, args: Namespace) -> None:
    """Store a clean table with one row per code, subgroup and month, and quarantine the rest."""
    curation.curate_facts(
        _read_facts(spark, args), _read_geography(spark, args), args.folder
    )


def serve(spark: SparkSession, args: Namespace) -> None:
    """Show one of the dashboard's results as the store is now, from its rollups."""
    _write_or_show(
        serving.get_result(
            _open_existing_store(spark, args), args.result, args.regions
        ),
        args,
    )


def lookup(spark: SparkSession, args: Namespace) -> None:
    """Find a store's facts by name, subgroup, place or month, without reading the others."""
    store = _open_existing_store(spark, args)
    _write_or_show(
        lookups.lookup_facts(store, _build_page_filter(args), args.municipality), args
    )


def care_gaps(spark: SparkSession, args: Namespace) -> None:
    """Compare each municipality's yearly volumes with what its population leads one to expect."""
    populations = read_input(spark, args.populations, "populations")
    _write_or_show(needs.compute_care_gaps(_read_facts(spark, args), populations), args)


def kpis(spark: SparkSession, args: Namespace) -> None:
    """Show the headline figures of the selected facts."""
    _show(snapshot.serve_kpis(spark, args.facts, args.fallback, _build_selection(args)))


def analyse(spark: SparkSession, args: Namespace) -> None:
    """Run a summary, ranking, statistic, check or model on the selected facts."""
    _write_or_show(
        ANALYSES[args.analysis](
            filter_in(_read_facts(spark, args), _build_selection(args))
        ),
        args,
    )


def browse(spark: SparkSession, args: Namespace) -> None:
    """Show one sorted page of the matching facts, or export it as CSV."""
    facts = _read_facts_for_search(spark, args)
    page = browsing.get_page(facts, _build_page_filter(args), args.page, args.page_size)
    if args.csv:
        csv_export.export_page(page, args.csv)
    else:
        page.show(args.page_size, truncate=False)


def export(spark: SparkSession, args: Namespace) -> None:
    """Export all matching facts as sorted CSV."""
    csv_export.export_csv(
        _read_facts_for_search(spark, args), args.folder, _build_page_filter(args)
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over facts, load_audit, state_period_summary and region_period_summary."""
    _write_or_show(
        _open_existing_store(spark, args).sql(args.statement, dict(args.bind)), args
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of Parquet tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data_dir), args)


def _resolve_periods(log: DataFrame, args: Namespace) -> tuple[str, ...]:
    return list_months_spanned(log, args.start, args.end, args.first_months)


def _read_geography(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_input(spark, args.geo, "geo") if args.geo else default_geography(spark)


def _open_existing_store(spark: SparkSession, args: Namespace) -> Store:
    store = Store(spark, args.store)
    if not store.facts.exists():
        raise FileNotFoundError(f"There is no store at {args.store}.")
    return store


def _read_facts(spark: SparkSession, args: Namespace) -> DataFrame:
    return snapshot.read_facts(spark, args.facts, args.fallback).rows


def _read_facts_for_search(spark: SparkSession, args: Namespace) -> DataFrame:
    store = Store(spark, args.facts)
    if store.facts.exists():
        return lookups.lookup_facts(store, _build_page_filter(args))
    return _read_facts(spark, args)


def _build_selection(args: Namespace) -> Selection:
    return Selection(args.regions, args.states, args.periods, args.subgroups)


def _build_page_filter(args: Namespace) -> browsing.PageFilter:
    return browsing.PageFilter(
        args.region, args.state, args.period, args.subgroup, args.search
    )


def _resolve_load_inputs(
    spark: SparkSession,
    args: Namespace,
    framing: Framing = LENIENT,
    only_new: bool = False,
) -> tuple[DataFrame, DataFrame, Store]:
    store = Store(spark, args.store)
    if paths.contains_parquet(spark, args.reports):
        reports = read_input(spark, args.reports, "reports")
    else:
        skip = ledger.get_loaded_files(store) if only_new else None
        reports = scan_report_chunks(spark, args.reports, args.encoding, skip, framing)
    return reports, _read_geography(spark, args), store


def _resolve_update_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, Store]:
    return read_input(spark, args.half_rows, "half_rows"), Store(spark, args.store)


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=60)


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        _show(rows)


def _report_failures(saved: downloads.SaveResult) -> int:
    if not saved.n_failed:
        return 0
    _show(saved.failed.orderBy(*responses.REQUEST_KEY))
    return 1


def _build_shared_arguments() -> Namespace:
    """Return the groups of arguments that several subcommands take."""
    names = "store geo reports half_rows facts filters lists months log output interval".split()
    shared = Namespace(
        **{name: argparse.ArgumentParser(add_help=False) for name in names}
    )
    shared.store.add_argument("store", help="location of the store")
    shared.geo.add_argument(
        "--geo", help="Parquet table of code prefixes (default: Brazil's)"
    )
    shared.reports.add_argument(
        "reports", help="folder of report files, or Parquet table of them"
    )
    shared.reports.add_argument(
        "--encoding", choices=report_files.ENCODINGS, default="utf-8"
    )
    shared.half_rows.add_argument("half_rows", help="Parquet table of half rows")
    shared.facts.add_argument("facts", help="a store, or a Parquet table of facts")
    shared.facts.add_argument(
        "--fallback", help="snapshot to read if the facts are absent"
    )
    for dimension in ("region", "state", "period", "subgroup"):
        shared.filters.add_argument(
            f"--{dimension}", help=f"keep only this {dimension}"
        )
        shared.lists.add_argument(
            f"--{dimension}s", nargs="+", default=(), help="keep only these"
        )
    shared.filters.add_argument(
        "--search", help="piece of a name, with _ and %% as wildcards"
    )
    shared.months.add_argument(
        "--start", metavar="YYYY-MM", help="default: the log's first month"
    )
    shared.months.add_argument(
        "--end", metavar="YYYY-MM", help="default: the log's last month"
    )
    shared.months.add_argument(
        "--first-months", type=int, metavar="N", help="stop after N months"
    )
    shared.log.add_argument("responses", help="Parquet table of download responses")
    shared.log.add_argument("--measures", nargs="+", choices=MEASURES, default=MEASURES)
    shared.output.add_argument(
        "--output", help="write all rows here as Parquet instead of showing"
    )
    shared.interval.add_argument(
        "--interval", help="keep running, such as every '10 minutes'"
    )
    return shared


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "caretally", description="Load and analyse care reports."
    )
    parser.add_argument("--master", help="Spark master, unless the launcher sets one")
    commands = parser.add_subparsers(required=True, metavar="command")
    shared = _build_shared_arguments()

    def add(
        command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        text = command.__doc__
        subparser = commands.add_parser(
            name, help=text, description=text, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    _add_load_commands(add, shared)
    _add_update_commands(add, shared)
    _add_query_commands(add, shared)
    return parser


def _add_load_commands(add: AddCommand, shared: Namespace) -> None:
    creating = add(setup, shared.store)
    creating.add_argument(
        "--keep-half-rows", action="store_true", help="allow withdrawing loads"
    )
    creating.add_argument(
        "--for-lookups", action="store_true", help="sort the facts for lookup"
    )
    add(save, shared.log, shared.months).add_argument(
        "folder", help="where reports are kept"
    )
    add(coverage, shared.log, shared.months, shared.output)

    whole_run = add(run, shared.store, shared.geo, shared.months)
    whole_run.add_argument("folder", help="where reports are kept")
    source = whole_run.add_mutually_exclusive_group(required=True)
    source.add_argument("--responses", help="Parquet table of download responses")
    source.add_argument(
        "--load-only", action="store_true", help="load the saved files as they are"
    )

    for command in (refresh, load, load_csv, check):
        add(command, shared.reports, shared.store, shared.geo)
    resuming = add(resume, shared.reports, shared.store, shared.geo)
    resuming.add_argument(
        "--strict", action="store_true", help="frame reports as load-csv does"
    )
    watching = add(watch, shared.reports, shared.store, shared.geo, shared.interval)
    watching.add_argument(
        "--parquet", action="store_true", help="reports land as Parquet tables"
    )
    syncing_run = add(sync, shared.geo)
    syncing_run.add_argument(
        "reports", help="Parquet table of reports, with feeds and save times"
    )
    syncing_run.add_argument("store", help="location of the store")
    add(load_rows, shared.half_rows, shared.store)


def _add_update_commands(add: AddCommand, shared: Namespace) -> None:
    importing = add(import_facts)
    importing.add_argument("table", help="Parquet table of facts")
    importing.add_argument("store", help="location of the store")
    importing.add_argument(
        "--replace", action="store_true", help="replace the stored facts"
    )
    merging = add(merge, shared.store)
    merging.add_argument(
        "--by-name", action="store_true", help="ignore the municipality code"
    )
    add(append, shared.half_rows, shared.store)
    add(revise, shared.half_rows, shared.store)
    reloading = add(reload, shared.half_rows, shared.store)
    reloading.add_argument("periods", nargs="+", metavar="YYYY-MM")
    loads = add(withdraw, shared.store).add_mutually_exclusive_group(required=True)
    loads.add_argument("--load", nargs=2, action="append", metavar=("LOAD_ID", "FILE"))
    loads.add_argument(
        "--faulty", action="store_true", help="all that disagree with the audit"
    )

    streaming = add(stream, shared.interval)
    streaming.add_argument("job", choices=_STREAMS)
    streaming.add_argument("inbox", help="folder in which the input lands")
    streaming.add_argument("target", help="location of the table to keep")


def _add_query_commands(add: AddCommand, shared: Namespace) -> None:
    add(publish_charts, shared.facts).add_argument("folder")
    add(publish_reports, shared.facts).add_argument("folder")
    add(curate, shared.facts, shared.geo).add_argument("folder")
    sampling = add(publish_snapshot, shared.facts)
    sampling.add_argument("folder")
    sampling.add_argument("--size", type=int, default=snapshot.SAMPLE_SIZE)

    add(kpis, shared.facts, shared.lists)
    analysing = add(analyse, shared.facts, shared.lists, shared.output)
    analysing.add_argument(
        "analysis", choices=ANALYSES, metavar="analysis", help="%(choices)s"
    )
    gaps = add(care_gaps, shared.facts, shared.output)
    gaps.add_argument("populations", help="Parquet table of population estimates")
    results = add(serve, shared.store, shared.output)
    results.add_argument("result", choices=serving.RESULTS)
    results.add_argument(
        "--regions", nargs="+", default=(), help="offer only the states of these"
    )

    finding = add(lookup, shared.store, shared.filters, shared.output)
    finding.add_argument("--municipality", help="keep only this exact name")

    paging = add(browse, shared.facts, shared.filters)
    paging.add_argument("--page", type=int, default=1)
    paging.add_argument("--page-size", type=int, default=browsing.PAGE_SIZE)
    paging.add_argument(
        "--csv", metavar="FOLDER", help="export the page to this new folder"
    )
    add(export, shared.facts, shared.filters).add_argument(
        "folder", help="a new folder"
    )

    own_sql = add(sql, shared.store, shared.output)
    own_sql.add_argument(
        "statement", help="SQL, with :name where a value is to be bound"
    )
    own_sql.add_argument(
        "--bind", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )

    named = add(query, shared.output)
    named.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    named.add_argument(
        "data_dir", help="folder with facts.parquet and the other input tables"
    )
