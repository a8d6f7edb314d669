"""Entry points for scheduled jobs. Each job takes its input and output paths as arguments.

Every job that parses listings from pages takes a ``layout``, the path to the saved output of ``learn_layout``.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from porchlight.catalog import all_queries
from porchlight.plans.history import cleanup, quality, shift_repair
from porchlight.plans.history.sightings import latest_rows
from porchlight.plans.ingest import backfill as archive
from porchlight.plans.ingest import (
    current,
    dump,
    end_to_end,
    load,
    page_files,
    portal,
    staging,
)
from porchlight.plans.ingest.replay import replay_rejected
from porchlight.plans.listings import induction
from porchlight.plans.listings.extract import extract_listings
from porchlight.plans.listings.label_runs import LabelTable
from porchlight.plans.listings.label_table import labelled_entries
from porchlight.plans.listings.pages import check_pages
from porchlight.plans.mail import (
    logins,
    mail_files,
    messages,
    result_files,
    scans,
    search,
)
from porchlight.plans.market import summaries
from porchlight.plans.models import price_cuts, training, valuation
from porchlight.sinks import compaction
from porchlight.sinks.commits import CommitLog
from porchlight.sinks.dated import ingest_create
from porchlight.sinks.folders import read_committed_rows
from porchlight.sinks.keyed import KeyedTable
from porchlight.sinks.named_loads import NamedLoad
from porchlight.sinks.snapshot import SnapshotTable
from porchlight.site import AGENT_SENDER, LAYOUT, LOGIN_BASE_URL, ReportLayout
from porchlight.sources.files import stream_page_files
from porchlight.sources.tables import (
    LISTING_HISTORY,
    MAILBOX_PAGES,
    PORTAL_PAGES,
    RAW_MESSAGES,
    REPORT_PAGES,
)
from porchlight.streaming.files import PageFileIngest
from porchlight.streaming.mail import LoginLinks
from porchlight.streaming.pages import (
    ListingIngest,
    NewListings,
    PageHealth,
    RunCompletion,
)
from porchlight.streaming.prices import PriceAlerts


def login_links(
    spark: SparkSession,
    mailbox_pages: str,
    raw_messages: str,
    target: str,
    mailbox: str | None = None,
    label: str | None = None,
    sender: str = AGENT_SENDER,
    login_address: str = LOGIN_BASE_URL,
    carry_forward: bool = False,
    query: str = "",
) -> DataFrame:
    """Extract a sender's login links from messages matching LABEL and QUERY, in one or all mailboxes."""
    scans_df = MAILBOX_PAGES.read(spark, mailbox_pages)
    messages_df = RAW_MESSAGES.read(spark, raw_messages)
    return logins.export_login_links(
        scans_df,
        messages_df,
        target,
        mailbox,
        sender,
        login_address,
        carry_forward,
        label,
        query,
    )


def file_links(
    spark: SparkSession,
    folder: str,
    target: str,
    sender: str = AGENT_SENDER,
    login_address: str = LOGIN_BASE_URL,
) -> DataFrame:
    """Extract a sender's login links from MAILBOX/ID.eml files."""
    return mail_files.export_file_links(spark, folder, target, sender, login_address)


def latest_links(
    spark: SparkSession,
    data_dir: str,
    target: str,
    sender: str = AGENT_SENDER,
    login_address: str = LOGIN_BASE_URL,
) -> DataFrame:
    """Upsert the latest login link for each mailbox and report whether any run has opened it."""
    links_table = KeyedTable(spark, target, "mailbox")
    logins.upsert_latest_links(
        RAW_MESSAGES.load(spark, data_dir), links_table, sender, login_address
    )
    return logins.summarize_link_usage(
        links_table.read(), PORTAL_PAGES.load(spark, data_dir)
    )


def link_ages(
    spark: SparkSession,
    data_dir: str,
    sender: str = AGENT_SENDER,
    login_address: str = LOGIN_BASE_URL,
) -> DataFrame:
    """Compute the login success rate by link age."""
    messages_df = RAW_MESSAGES.load(spark, data_dir)
    portals_df = PORTAL_PAGES.load(spark, data_dir)
    return logins.success_by_age(messages_df, portals_df, sender, login_address)


def login_funnel(
    spark: SparkSession,
    data_dir: str,
    sender: str = AGENT_SENDER,
    login_address: str = LOGIN_BASE_URL,
) -> DataFrame:
    """Count message drop-off per mailbox at each funnel step from scan to portal."""
    scans_df, messages_df, portals_df = (
        table.load(spark, data_dir)
        for table in (MAILBOX_PAGES, RAW_MESSAGES, PORTAL_PAGES)
    )
    return logins.funnel(
        scans.parse_results(scans_df), messages_df, portals_df, sender, login_address
    )


def search_mail(
    spark: SparkSession,
    raw_messages: str,
    mailbox: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """List messages by mailbox and label, newest first."""
    return messages.search_mailboxes(
        RAW_MESSAGES.read(spark, raw_messages), mailbox, label
    )


def query_mail(
    spark: SparkSession,
    raw_messages: str,
    target: str,
    query: str = "",
    mailbox: str | None = None,
) -> DataFrame:
    """Find the messages matching a query, newest first, and count the matches per mailbox.

    QUERY combines label:X, from:X, after:Y/M/D and before:Y/M/D with spaces, OR, - and parentheses.
    """
    return search.export_query_matches(
        RAW_MESSAGES.read(spark, raw_messages), [query], target, mailbox
    )


def chain_results(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Order the message ids in saved result files by their page tokens, and report each scan's status."""
    result_files.chain_result_files(spark, folder, target)
    return spark.read.parquet(f"{target}/scans")


def ingest(
    spark: SparkSession,
    source: str,
    target: str,
    run_date: date | None = None,
    quarantine: str | None = None,
    replace_dates: bool = False,
    strict: bool = False,
    layout: str | None = None,
) -> None:
    """Load report pages into the listing table.

    Rejected pages go to TARGET_quarantine by default. LAYOUT is the output of learn-layout.
    """
    pages_df = REPORT_PAGES.read(spark, source)
    quarantine = quarantine or _sibling_path(target, "quarantine")
    load.load_pages(
        pages_df,
        target,
        quarantine,
        run_date,
        replace_dates,
        strict,
        _layout(spark, layout),
    )


def append(
    spark: SparkSession,
    source: str,
    target: str,
    name: str,
    run_date: date | None = None,
    layout: str | None = None,
    replace_dates: bool = False,
) -> None:
    """Append report pages or listing rows to the listing table as a single atomic load.

    Loads are idempotent by NAME. Rejected pages go to TARGET_quarantine.
    With REPLACE_DATES, the date partitions present in the load are overwritten atomically.
    """
    if "html" in spark.read.parquet(source).columns:
        pages_df = REPORT_PAGES.read(spark, source)
        quarantine = _sibling_path(target, "quarantine")
        load.load_pages_atomically(
            pages_df,
            target,
            quarantine,
            name,
            run_date,
            _layout(spark, layout),
            replace_dates,
        )
    else:
        listings_df = LISTING_HISTORY.read(spark, source)
        named_load = NamedLoad(spark, target, name)
        write = named_load.replace_dates if replace_dates else named_load.append
        write(load.add_ingest_date(listings_df, run_date) if run_date else listings_df)


def withdraw(spark: SparkSession, table: str, name: str) -> None:
    """Atomically delete the rows of load NAME from a table, or abort the load if it was interrupted."""
    named_load = NamedLoad(spark, table, name)
    if not named_load.was_begun():
        raise ValueError(f"{table} has no load named {name}")
    named_load.withdraw()


def remove_reruns(spark: SparkSession, table: str, name: str) -> None:
    """Drop the listing table's exact duplicates in place as commit NAME, rewriting only affected date partitions."""
    cleanup.remove_exact_duplicates(spark, table, name)


def list_changes(spark: SparkSession, table: str, finish: bool = False) -> DataFrame:
    """List a table's named loads, withdrawals and swaps, newest first.

    FINISH first completes interrupted commits without needing their input. No other job may write concurrently.
    """
    commit_log = CommitLog(spark, table)
    for change in commit_log.open_changes() if finish else []:
        commit_log.finish(change)
    return commit_log.history().orderBy("opened_at", "name", ascending=False)


def append_labels(
    spark: SparkSession,
    source: str,
    target: str,
    name: str | None = None,
    layout: str | None = None,
) -> DataFrame:
    """Append the header values of report pages to a table with a column per label, and list its columns.

    The append is idempotent when NAME is given.
    """
    table = LabelTable(spark, target)
    table.append(
        labelled_entries(REPORT_PAGES.read(spark, source), _layout(spark, layout)), name
    )
    return table.labels()


def extract(
    spark: SparkSession,
    source: str,
    quarantine: str | None = None,
    strict: bool = False,
    layout: str | None = None,
) -> DataFrame:
    """Extract all listings from the report pages, flagging fields that cannot be parsed."""
    return extract_listings(
        REPORT_PAGES.read(spark, source), quarantine, strict, _layout(spark, layout)
    )


def follow_runs(
    spark: SparkSession,
    portal_pages: str,
    report_pages: str,
    target: str,
    login_url: str | None = None,
    layout: str | None = None,
) -> DataFrame:
    """Load the report linked from each portal page, and log the runs in TARGET_runs."""
    portals_df = PORTAL_PAGES.read(spark, portal_pages)
    reports_df = REPORT_PAGES.read(spark, report_pages)
    return portal.load_runs(
        portals_df,
        reports_df,
        target,
        _sibling_path(target, "runs"),
        login_url,
        _layout(spark, layout),
    )


def mail_to_listings(
    spark: SparkSession,
    data_dir: str,
    target: str,
    sender: str = AGENT_SENDER,
    login_address: str = LOGIN_BASE_URL,
    layout: str | None = None,
) -> None:
    """Load reports reached through an emailed link, with their lineage; unmatched runs go to TARGET_unexplained."""
    sources = (
        table.load(spark, data_dir)
        for table in (MAILBOX_PAGES, RAW_MESSAGES, PORTAL_PAGES)
    )
    runs_df = end_to_end.match_runs_to_messages(*sources, sender, login_address)
    reports_df = REPORT_PAGES.load(spark, data_dir)
    end_to_end.load_matched_runs(
        runs_df,
        reports_df,
        target,
        _sibling_path(target, "unexplained"),
        _layout(spark, layout),
    )


def backfill(
    spark: SparkSession,
    source: str,
    target: str,
    first_date: date | None = None,
    last_date: date | None = None,
    layout: str | None = None,
) -> DataFrame:
    """Backfill archived report pages by date, resuming from the checkpoint in TARGET_ledger."""
    pages_df = REPORT_PAGES.read(spark, source)
    checkpoint = archive.BackfillCheckpoint(spark, _sibling_path(target, "ledger"))
    archive.backfill(
        pages_df,
        target,
        checkpoint,
        first_date,
        last_date,
        layout=_layout(spark, layout),
    )
    return archive.reconcile(
        checkpoint, read_committed_rows(spark, target, LISTING_HISTORY.schema)
    )


def replay(
    spark: SparkSession, source: str, target: str, layout: str | None = None
) -> None:
    """Load parseable listings from rejected reports into the listing table; the rest go to TARGET_unrecovered."""
    replay_rejected(
        REPORT_PAGES.read(spark, source),
        target,
        _sibling_path(target, "unrecovered"),
        _layout(spark, layout),
    )


def stage(
    spark: SparkSession, source: str, target: str, layout: str | None = None
) -> None:
    """Overwrite the staging table with the listings from the report pages."""
    checked_df = check_pages(REPORT_PAGES.read(spark, source), _layout(spark, layout))
    staging.reload_staging(load.load_rows(checked_df), SnapshotTable(spark, target))


def ingest_files(
    spark: SparkSession,
    folder: str,
    target: str,
    url_index: str | None = None,
    layout: str | None = None,
) -> None:
    """Load DATE/PAGE_ID.html files into the listing table.

    URL_INDEX contains JSON Lines records with page_id and url. The pages are stored in a new table under TARGET_pages,
    and rejected pages are listed in TARGET_quarantine.
    """
    page_table = f"{_sibling_path(target, 'pages')}/{uuid.uuid4().hex}"
    quarantine = _sibling_path(target, "quarantine")
    page_files.load_page_files(
        spark, folder, page_table, target, quarantine, url_index, _layout(spark, layout)
    )


def stream_files(
    spark: SparkSession,
    folder: str,
    target: str,
    url_index: str | None = None,
    every: str | None = None,
    layout: str | None = None,
) -> None:
    """Stream DATE/PAGE_ID.html files into the listing table with exactly-once semantics.

    EVERY is the trigger interval; without it, the stream stops after processing all available files. URL_INDEX contains
    JSON Lines records with page_id and url. The checkpoint and rejected files are stored in TARGET_file_stream.
    """
    job = PageFileIngest(
        spark,
        _sibling_path(target, "file_stream"),
        url_index,
        _layout(spark, layout),
        target,
    )
    job.start(stream_page_files(spark, folder), every=every).awaitTermination()


def collect_pages(
    spark: SparkSession, folder: str, target: str, url_index: str | None = None
) -> None:
    """Load DATE/PAGE_ID.html files into a page table. URL_INDEX contains JSON Lines records with page_id and url."""
    page_files.ingest_page_files(spark, folder, target, url_index)


def collect_mail(spark: SparkSession, folder: str, target: str) -> None:
    """Load MAILBOX/ID.eml files into a message table."""
    mail_files.ingest_mail_files(spark, folder, target)


def import_dump(
    spark: SparkSession, folder: str, target: str, name: str | None = None
) -> None:
    """Append a JSON Lines warehouse dump to the listing table; malformed lines go to TARGET_rejected_lines.

    Re-importing the same files is a no-op unless a different NAME is given.
    """
    dump.import_dump(
        spark, folder, target, _sibling_path(target, "rejected_lines"), name
    )


def compact(
    spark: SparkSession,
    table: str,
    file_bytes: int = compaction.TARGET_FILE_BYTES,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Compact small files in the listing table, and report file counts per date partition before and after."""
    return compaction.compact(spark, table, file_bytes, first_date, last_date)


def learn_layout(spark: SparkSession, source: str) -> DataFrame:
    """Infer the position of each field from the latest reports."""
    return induction.infer_layout(REPORT_PAGES.read(spark, source))


def upsert(
    spark: SparkSession,
    listings: str,
    target: str,
    since: date | None = None,
    fold: bool = False,
) -> None:
    """Upsert listing history, optionally from SINCE onward, into the current listings. FOLD compacts the result."""
    table = KeyedTable(spark, target, "ml_num")
    current.upsert_listings(
        _filter_since(LISTING_HISTORY.read(spark, listings), since), table
    )
    if fold:
        table.fold()


def summarise(
    spark: SparkSession, listings: str, target: str, since: date | None = None
) -> None:
    """Compute the daily market summary, or refresh it incrementally from SINCE onward."""
    listings_df = LISTING_HISTORY.read(spark, listings)
    summaries.refresh_summary(
        SnapshotTable(spark, target),
        listings_df,
        _filter_since(listings_df, since) if since else None,
    )


def validate(spark: SparkSession, listings: str, quarantine: str) -> DataFrame:
    """Validate the listing table's schema and rows."""
    return quality.validate_table(spark, listings, quarantine)


def deduplicate(spark: SparkSession, listings: str, target: str) -> None:
    """Copy the listing table, deduplicated by listing and day; rows with no listing number go to TARGET_unnumbered."""
    cleanup.write_deduplicated(
        LISTING_HISTORY.read(spark, listings),
        target,
        _sibling_path(target, "unnumbered"),
    )


def repair(spark: SparkSession, listings: str, target: str) -> None:
    """Copy the listing table with its shifted columns realigned."""
    ingest_create(
        shift_repair.repair_shifts(LISTING_HISTORY.read(spark, listings)), target
    )


def train(spark: SparkSession, listings: str, models: str) -> None:
    """Train the price and price-cut models, and save them with their holdout evaluation reports."""
    history_df = LISTING_HISTORY.read(spark, listings)
    valuation.train_price_model(history_df, f"{models}/price")
    price_cuts.train_cut_model(history_df, f"{models}/cuts")


def score(spark: SparkSession, listings: str, models: str) -> DataFrame:
    """Predict the price and price-cut probability for each listing in a load."""
    columns = sorted({*valuation.HOME_COLUMNS, *price_cuts.SIGHTING_COLUMNS})
    latest_df = latest_rows(LISTING_HISTORY.read(spark, listings), columns)
    priced_df = valuation.predict_prices(latest_df, training.load(f"{models}/price"))
    scored_df = price_cuts.predict_cuts(priced_df, training.load(f"{models}/cuts"))
    return scored_df.select(
        "ml_num", "last_price", "predicted_price", "cut_probability"
    )


def stream(
    spark: SparkSession,
    job: str,
    data_dir: str,
    folder: str,
    every: str | None = None,
    table: str | None = None,
    layout: str | None = None,
    sender: str = AGENT_SENDER,
    login_address: str = LOGIN_BASE_URL,
    fold: bool = False,
) -> None:
    """Run a streaming job: ingest, health, new-listings, runs, login-links or price-alerts.

    EVERY is the trigger interval, such as "5 minutes"; without it, the job stops after processing all available data.
    TABLE is the listing table that ingest appends to. FOLD first compacts the updates written by earlier runs.
    """
    report_layout = _layout(spark, layout)
    match job:
        case "ingest":
            stream_job, sources = ListingIngest(spark, folder, report_layout, table), [
                REPORT_PAGES
            ]
        case "health":
            stream_job, sources = PageHealth(spark, folder, report_layout), [
                REPORT_PAGES
            ]
        case "new-listings":
            stream_job, sources = NewListings(
                spark, folder, LISTING_HISTORY.load(spark, data_dir), report_layout
            ), [REPORT_PAGES]
        case "runs":
            stream_job, sources = RunCompletion(spark, folder), [
                PORTAL_PAGES,
                REPORT_PAGES,
            ]
        case "login-links":
            stream_job, sources = LoginLinks(spark, folder, sender, login_address), [
                RAW_MESSAGES
            ]
        case "price-alerts":
            stream_job, sources = PriceAlerts(spark, folder), [LISTING_HISTORY]
        case _:
            raise SystemExit(f"there is no stream named {job}")
    if fold:
        stream_job.fold()
    stream_job.start(
        *(source.stream(spark, source.path(data_dir)) for source in sources),
        every=every,
    ).awaitTermination()


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a query by name against a directory of tables."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"there is no query named {name}; choose from {', '.join(sorted(queries))}"
        )
    return queries[name](spark, data_dir)


COMMANDS = (
    login_links,
    file_links,
    latest_links,
    link_ages,
    login_funnel,
    search_mail,
    query_mail,
    chain_results,
    ingest,
    append,
    withdraw,
    remove_reruns,
    list_changes,
    append_labels,
    extract,
    follow_runs,
    mail_to_listings,
    backfill,
    replay,
    stage,
    ingest_files,
    stream_files,
    collect_pages,
    collect_mail,
    import_dump,
    compact,
    learn_layout,
    upsert,
    summarise,
    validate,
    deduplicate,
    repair,
    train,
    score,
    stream,
    query,
)


def _sibling_path(target: str, name: str) -> str:
    return f"{target.rstrip('/')}_{name}"


def _layout(spark: SparkSession, proposal_path: str | None) -> ReportLayout:
    return (
        induction.apply_layout_proposal(spark.read.parquet(proposal_path))
        if proposal_path
        else LAYOUT
    )


def _filter_since(listings: DataFrame, since: date | None) -> DataFrame:
    return listings.filter(listings["ingest_date"] >= since) if since else listings
