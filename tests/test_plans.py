"""Test the physical plan properties that scalability depends on."""

import random
import re
from datetime import date

import pytest
from pyspark.sql.functions import array_repeat, col

from porchlight import workspace
from porchlight.catalog import all_queries
from porchlight.plans.history import changes, cleanup
from porchlight.plans.history.sightings import latest_rows
from porchlight.plans.ingest.load import load_rows
from porchlight.plans.listings.pages import check_pages
from porchlight.plans.listings.record import unreadable_field_names
from porchlight.plans.mail import logins
from porchlight.plans.mail.messages import extract_agent_messages, filter_messages
from porchlight.plans.market import comparisons
from porchlight.sinks.dated import ingest_create
from porchlight.site import FIELD_NAMES
from porchlight.sources.tables import (
    LISTING_HISTORY,
    MAILBOX_PAGES,
    PORTAL_PAGES,
    RAW_MESSAGES,
    REPORT_PAGES,
)
from tests.support.builders import (
    make_dataframe,
    make_report_page,
    make_history_row,
    write_table,
)
from tests.support.compare import get_declared_columns, get_executed_plan


@pytest.fixture(scope="module")
def empty_feed(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in (
        LISTING_HISTORY,
        MAILBOX_PAGES,
        PORTAL_PAGES,
        RAW_MESSAGES,
        REPORT_PAGES,
    ):
        write_table(data_dir, table, [])
    return str(data_dir)


@pytest.fixture
def scans(spark, monkeypatch):
    """Record the FileScan nodes in the plan of every DataFrame that is checkpointed or written."""
    file_scans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget

    def record_scans(df):
        file_scans.extend(re.findall("FileScan.*", get_executed_plan(df)))
        return df

    monkeypatch.setattr(df_class, "checkpoint", lambda df: checkpoint(record_scans(df)))
    monkeypatch.setattr(df_class, "write", property(lambda df: write(record_scans(df))))
    return file_scans


@pytest.mark.parametrize("name", all_queries())
def test_query_matches_schema_handles_empty_tables_and_avoids_cross_joins(
    spark, empty_feed, name
):
    result = all_queries()[name](spark, empty_feed)
    assert result.dtypes == get_declared_columns(name)
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", get_executed_plan(result)
    )
    assert result.collect() == []


def test_load_parses_and_extracts_each_page_once_without_shuffle(spark, sample_feed):
    plan = get_executed_plan(
        load_rows(check_pages(spark.read.parquet(REPORT_PAGES.path(sample_feed))))
    )
    assert "Exchange" not in plan
    assert plan.count("MapInArrow") == plan.count(".JPG") == 1


def test_filter_on_unreadable_fields_evaluates_record_once(spark):
    records_df = spark.range(3).select(
        array_repeat(col("id").cast("string"), len(FIELD_NAMES)).alias("values")
    )
    invalid_df = records_df.select(
        unreadable_field_names(col("values")).alias("names")
    ).filter("size(names) > 0")
    assert invalid_df.collect() == []
    assert not re.search("lambdafunction.*array_repeat", get_executed_plan(invalid_df))


def test_pages_are_repartitioned_only_when_there_are_too_few_files(spark, tmp_path):
    pages = [
        make_report_page(n, random.Random(n).randbytes(200_000).hex()) for n in range(4)
    ]
    write_table(tmp_path, REPORT_PAGES, pages)
    cores = spark.sparkContext.defaultParallelism
    assert (
        "Exchange" in get_executed_plan(REPORT_PAGES.load(spark, str(tmp_path)))
    ) == (cores > 1)
    for part in range(cores):
        write_table(tmp_path, REPORT_PAGES, pages, part)
    assert "Exchange" not in get_executed_plan(REPORT_PAGES.load(spark, str(tmp_path)))


def test_mail_filters_run_before_python_udf(spark, sample_feed):
    plan = get_executed_plan(
        extract_agent_messages(
            filter_messages(RAW_MESSAGES.load(spark, sample_feed), mailbox="ann")
        )
    )
    udf_input_plan = plan.partition("MapInArrow")[2]
    assert "agent@realty.example" in udf_input_plan
    assert "EqualTo(mailbox,ann)" in udf_input_plan


def test_price_history_prunes_scan_to_three_columns(spark, sample_feed):
    plan = get_executed_plan(
        changes.build_price_versions(LISTING_HISTORY.load(spark, sample_feed))
    )
    assert (
        "ReadSchema: struct<ingest_date:date,last_price:bigint,ml_num:string>" in plan
    )


def test_login_link_export_scans_messages_once(spark, odd_feed, tmp_path, scans):
    logins.export_login_links(
        MAILBOX_PAGES.load(spark, odd_feed),
        RAW_MESSAGES.load(spark, odd_feed),
        str(tmp_path),
    )
    assert sum("raw#" in scan for scan in scans) == 1


def test_deduplication_scans_history_once(spark, odd_feed, tmp_path, scans):
    cleanup.write_deduplicated(
        LISTING_HISTORY.load(spark, odd_feed),
        f"{tmp_path}/kept",
        f"{tmp_path}/unnumbered",
    )
    assert len(scans) == 1


def test_tie_break_scans_only_the_tied_date_partition(spark, tmp_path, scans):
    rows = [
        make_history_row("1", 0),
        make_history_row("1", 1, town="Ash"),
        make_history_row("1", 1, town="Oak", pets=None),
        make_history_row("2", 2),
    ]
    history_df = ingest_create(
        make_dataframe(spark, LISTING_HISTORY, rows), f"{tmp_path}/table"
    )
    assert dict(latest_rows(history_df, ["town"]).collect()) == {"1": "Oak", "2": "Elm"}
    projected_scan, tie_break_scan = scans
    assert (
        "ReadSchema: struct<last_price:bigint,ml_num:string,town:string>"
        in projected_scan
    )
    assert re.search(r"PartitionFilters: \[[^]]*= 2024-01-02", tie_break_scan)


def test_top_n_limit_is_applied_before_shuffle(spark, odd_feed):
    plan = get_executed_plan(
        comparisons.deepest_cuts(LISTING_HISTORY.load(spark, odd_feed))
    )
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_reading_one_date_prunes_partitions(spark, odd_feed, tmp_path):
    history_df = ingest_create(
        LISTING_HISTORY.load(spark, odd_feed), f"{tmp_path}/table"
    )
    plan = get_executed_plan(history_df.filter(col("ingest_date") == date(2024, 1, 1)))
    assert re.search(r"PartitionFilters: \[[^]]*2024-01-01", plan)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
    assert workspace.new_temp_path(spark, "test").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "spark.unset.dir")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        workspace.get_shared_folder(spark)
