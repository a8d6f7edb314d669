"""Tests that small files are packed into shared partitions and large files are spread across them."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id

from porchlight.plans.ingest import page_files
from porchlight.session import temporary_settings
from porchlight.sources import files
from tests.support.builders import entry_html, report_html
from tests.support.compare import assert_tuples

TASK_BYTES = 250_000


@pytest.fixture
def n_pages(spark, tmp_path, monkeypatch):
    """Write eight large reports and many small pages, configure one split per file, and yield the page count."""
    count = 8 * spark.sparkContext.defaultParallelism
    date_dir = tmp_path / "saved" / "2024-01-01"
    date_dir.mkdir(parents=True)
    for page_id in range(count):
        html = (
            report_html(entry_html()).ljust(100_000)
            if page_id < 8
            else "<title>Sign in</title>"
        )
        (date_dir / f"{page_id}.html").write_bytes(html.encode())
    monkeypatch.setattr(files, "_TASK_BYTES", TASK_BYTES, raising=False)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        yield count


def test_read_spreads_large_files_across_partitions(spark, tmp_path, n_pages):
    pages = files.read_page_files(spark, f"{tmp_path}/saved")
    tasks = (
        pages.groupBy(spark_partition_id())
        .agg(F.count("*").alias("n"), F.sum("n_bytes").alias("size"))
        .collect()
    )
    assert max(task.size for task in tasks) <= TASK_BYTES
    assert [task.n for task in tasks] == [2] * (n_pages // 2)


def test_page_table_write_respects_task_size_limit(
    spark, tmp_path, n_pages, monkeypatch
):
    original_create = page_files.ingest_create
    task_sizes = []

    def spy(pages, *args):
        tasks = pages.groupBy(spark_partition_id()).agg(F.sum(octet_length("html")))
        task_sizes.extend(size for _, size in tasks.collect())
        return original_create(pages, *args)

    monkeypatch.setattr(page_files, "ingest_create", spy)
    page_files.load_page_files(
        spark,
        *(f"{tmp_path}/{name}" for name in ("saved", "pages", "listings", "aside")),
    )
    assert max(task_sizes) <= TASK_BYTES
    counts = [
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("pages", "listings", "aside")
    ]
    assert counts == [n_pages, 8, n_pages - 8]


def record_task_bytes(monkeypatch, func_name):
    """Spy on ``func_name`` and return a list that collects the HTML bytes in each of its input partitions."""
    original_func = getattr(page_files, func_name)
    task_sizes = []

    def spy(pages, *args, **kwargs):
        tasks = pages.groupBy(spark_partition_id()).agg(
            F.sum(octet_length("html")), F.count("url")
        )
        task_sizes.extend(size for _, size, _ in tasks.collect())
        return original_func(pages, *args, **kwargs)

    monkeypatch.setattr(page_files, func_name, spy)
    return task_sizes


def test_parse_tasks_are_sized_by_html_bytes(spark, tmp_path, monkeypatch):
    for page_id in range(1, 9):
        date_dir = tmp_path / "saved" / f"2024-01-0{page_id}"
        date_dir.mkdir(parents=True)
        (date_dir / f"{page_id}.html").write_bytes(
            report_html(entry_html()).ljust(100_000).encode()
        )
    monkeypatch.setattr(files, "_TASK_BYTES", TASK_BYTES)
    task_sizes = record_task_bytes(monkeypatch, "load_pages")
    with temporary_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        page_files.load_page_files(
            spark,
            *(f"{tmp_path}/{name}" for name in ("saved", "pages", "listings", "aside")),
        )
    assert max(task_sizes) <= TASK_BYTES
    assert spark.read.parquet(f"{tmp_path}/listings").count() == 8


def test_url_join_respects_task_size_limit(spark, tmp_path, monkeypatch, either_join):
    date_dir = tmp_path / "saved" / "2024-01-01"
    date_dir.mkdir(parents=True)
    urls = {
        page_id: f"https://example.test/{page_id}" if page_id % 2 else None
        for page_id in range(120)
    }
    for page_id in urls:
        (date_dir / f"{page_id}.html").write_text(
            "<title>Sign in</title>".ljust(10_000)
        )
    lines = [
        json.dumps({"page_id": page_id, "url": url})
        for page_id, url in urls.items()
        if url
    ]
    (tmp_path / "index").write_text("\n".join(lines))
    monkeypatch.setattr(files, "_TASK_BYTES", TASK_BYTES // 2)
    task_sizes = record_task_bytes(monkeypatch, "ingest_create")
    paths = [
        f"{tmp_path}/{name}"
        for name in ("saved", "pages", "listings", "aside", "index")
    ]
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.files.maxPartitionBytes": "16m",
    }
    with temporary_settings(spark, settings):
        page_files.load_page_files(spark, *paths)
    assert max(task_sizes) <= TASK_BYTES
    assert_tuples(
        spark.read.parquet(f"{tmp_path}/pages").select("page_id", "url"), *urls.items()
    )
