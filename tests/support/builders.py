"""Test data builders for pages, emails and listing rows. All addresses, tokens and listings are synthetic."""

from __future__ import annotations

import base64
import json
import quopri
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from porchlight import site
from porchlight.sources.tables import Table

START = datetime(2024, 4, 30, 11, 30, tzinfo=UTC)
FIRST_DAY = date(2024, 1, 1)
REPORT_URL = "http://portal.example/report.asp"

DEFAULT_BOX_VALUES = {
    "LP": "$350,000",
    "ML#": "9001",
    "Addr": "1 Miller's Way",
    "Town": "Elm",
    "Zip": "00101",
    "County": "ST. MARY'S-ÉAST",
    "County Locale#": "0101",
    "Area#": "01011",
    "Direct": "Left, then right",
    "Orig LP": "$360,000",
    "DOM": "12",
}
FIRST_HEADER = (site.HEADER_ROWS[0].labels, ["3", "2", "&nbsp;", "Yes", "N", "C-17"])
SECOND_HEADER = (
    site.HEADER_ROWS[1].labels,
    ["$7,200", "50x100", "Municipal", "Well", "Ranch", "Detached"],
)


def table_html(*cells: str) -> str:
    return (
        "<table>\n<tbody><tr>"
        + "".join(f"\n\t<td>{cell}</td>" for cell in cells)
        + "\n</tr>\n</tbody></table>\n"
    )


def entry_html(
    listing_idx: int | str = 0,
    box: dict | None = None,
    cells: dict | None = None,
    captions: dict | None = None,
    headers=(FIRST_HEADER, SECOND_HEADER),
    photo: str = '<div id="77"><img src="http://img.example/t.jpg?w=1&amp;h=2"></div>',
    counter: str = '<div id="CountDiv77">1 of 2&nbsp;HD</div>',
    note: str = "Notes",
    extra_tables: int = 0,
    n_tables: int | None = None,
) -> str:
    """Build the HTML for one listing in the site's layout. Labels set to None in ``box`` are omitted."""
    box_values = {
        label: value
        for label, value in {**DEFAULT_BOX_VALUES, **(box or {})}.items()
        if value is not None
    }
    box_cells = [
        cell
        for label, value in box_values.items()
        for cell in (f"<b>{label}:</b>", value)
    ]
    photo_tables = table_html(photo) + table_html(counter)
    card = f'<table><tr><td>{photo_tables}</td><td width="55%">{table_html(*box_cells)}</td></tr></table>'
    cells_by_table = {index: [] for index in range(19, 44)}
    for field in site.CELL_FIELDS:
        caption = (captions or {}).get(field.name, field.name.replace("_", " ").title())
        cells_by_table[field.table] += [
            f"{caption}:",
            (cells or {}).get(field.name, f" ${field.name}, "),
        ]
    tables = [
        *[table_html(note)] * (11 + extra_tables),
        *(table_html(*row) for header in headers for row in header),
        *(table_html(*(row or ["<b>Section</b>"])) for row in cells_by_table.values()),
    ]
    return f'<span id="L{listing_idx}">{card}{"".join(tables[: n_tables and n_tables - 4])}</span>\n'


def report_html(*entries: str, title: str = site.REPORT_TITLE) -> str:
    script = (
        "<script>var blank = '<span id=\"L0\"><table></table></span><!--';</script>"
    )
    return f"<!DOCTYPE html><html><head><title>{title}</title>{script}</head><body>{''.join(entries)}</body></html>"


def make_report_page(
    page_id: int, html: str | None, run_id=None, seconds: float = 0, url=REPORT_URL
) -> dict:
    return {
        "page_id": page_id,
        "run_id": run_id,
        "fetched_at": after(seconds),
        "url": url,
        "html": html,
    }


def make_portal_page(
    run_id: int,
    body: str | None,
    token="none",
    seconds: float = 0,
    title=site.PORTAL_TITLE,
) -> dict:
    html = (
        body and f"<html><head><title>{title}</title></head><body>{body}</body></html>"
    )
    return {
        "run_id": run_id,
        "fetched_at": after(seconds),
        "url": login_url(token),
        "html": html,
    }


def make_result_page(
    scan_id: int,
    page_no: int,
    ids=(),
    asked=None,
    offered=None,
    mailbox="ann",
    **overrides,
) -> dict:
    response = {
        "messages": [{"id": id_} for id_ in ids],
        **({"nextPageToken": offered} if offered else {}),
    }
    page = {
        "scan_id": scan_id,
        "mailbox": mailbox,
        "page_no": page_no,
        "page_token": asked,
    }
    return {
        **page,
        "listed_at": after(scan_id),
        "response": json.dumps(response),
        **overrides,
    }


def login_url(token: str) -> str:
    return f"{site.LOGIN_BASE_URL}?token={token}"


def make_mail_bytes(
    body: str,
    sender=site.AGENT_SENDER,
    date_text="Tue, 30 Apr 2024 07:30:00 -0400",
    charset="utf-8",
):
    headers = f"From: {sender}\nDate: {date_text}\nSubject: Homes\nContent-Type: text/html; charset={charset}\n"
    headers += "Content-Transfer-Encoding: quoted-printable\n\n"
    return (headers.encode() + quopri.encodestring(body.encode(charset))).replace(
        b"\n", b"\r\n"
    )


def make_login_mail(token: str, **options) -> bytes:
    return make_mail_bytes(
        f'<p>New matches</p><a href="{login_url(token)}">Open</a>', **options
    )


def make_raw_message(
    message_id: str, content: bytes, mailbox="ann", seconds: float = 0, **overrides
) -> dict:
    message = {
        "id": message_id,
        "mailbox": mailbox,
        "received_at": after(seconds),
        "label_ids": ["UNREAD"],
        "snippet": "New",
    }
    return {**message, "raw": base64.urlsafe_b64encode(content).decode(), **overrides}


def make_history_row(ml_num: str, day: int, price: int = 300_000, **fields) -> dict:
    return {
        **dict.fromkeys(site.TEXT_NAMES, site.BLANK_PLACEHOLDER),
        **{
            "ingest_date": FIRST_DAY + timedelta(day),
            "ml_num": ml_num,
            "last_price": price,
            "original_lp": 320_000,
        },
        **{
            "address": f"{ml_num} Oak St",
            "town": "Elm",
            "county": "North",
            "zipcode": "00101",
            "days_on_mkt": day,
        },
        **{
            "bedrooms": "3",
            "approx_unit_sqtf": "1500",
            "image_urls": f"{ml_num}.1.jpg||{ml_num}.2.jpg",
        },
        **fields,
    }


def after(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(table.schema)))


def make_dataframe(spark, table: Table, rows: list[dict]):
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_table(data_dir, table: Table, rows: list[dict], part: int = 0) -> str:
    """Write the rows as a Parquet part file of the table under ``data_dir``, and return ``data_dir``."""
    table_dir = Path(table.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), table_dir / f"part-{part}.parquet")
    return str(data_dir)
