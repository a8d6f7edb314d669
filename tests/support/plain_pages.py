"""Pure-Python reference parsers that process report and portal pages one at a time."""

from __future__ import annotations

import re
from datetime import UTC
from functools import cache
from urllib.parse import urljoin

from porchlight import site
from tests.support.compare import read_table_rows
from tests.support.plain_history import group_rows
from tests.support.plain_html import Element, parse, get_title


def integer(text: str | None) -> int | None:
    return (
        int(text) if text and re.fullmatch(r"[+-]?[0-9]{1,18}", text.strip()) else None
    )


def strip_quotes(fields: dict) -> dict:
    return {
        name: re.sub("[\"']", "", value) if isinstance(value, str) else value
        for name, value in fields.items()
    }


class Entry:
    def __init__(self, page: Page, number: int, span: Element):
        self.page, self.span = page, span
        self.key = {"page_id": page.row["page_id"], "listing_idx": number}
        self.tables = dict(enumerate(span.all("table")))
        self.cells = {index: table.all("td") for index, table in self.tables.items()}
        self.has_tour = all(
            word in span.text.lower() for word in site.LAYOUT.tour_words
        )
        self.offset = int(self.has_tour and page.row["url"] != site.LAYOUT.print_url)
        header_indices = [
            index
            for index, cells in self.cells.items()
            if cells and cells[0].text.strip() == "Bedrooms"
        ]
        self.found_offset = header_indices[0] - 15 if header_indices else None

        div = self.tables[1].first("div") if 1 in self.tables else None
        image = span.first("img")
        self.listing_id = div and div.attributes.get("id")
        self.first_img = image and image.attributes.get("src")
        counter = (
            None
            if self.listing_id is None
            else span.first("div", id=f"CountDiv{self.listing_id}")
        )
        self.photo_count = counter and integer(
            "".join(counter.text.replace("\xa0HD", "").split()[-1:])
        )
        self.counter = counter
        self.box = span.first("td", width="55%")
        self.fields = self.read(self.offset)
        self.errors = [name for name, value in self.fields.items() if value is None]

    def pieces(self, table_idx: int) -> list[str] | None:
        if table_idx not in self.tables:
            return None
        return [
            text.replace("\n\n", "")
            for text in self.tables[table_idx].text.split("\n\t")
            if text != "\n"
        ]

    def header_maps(self, offset: int) -> list[dict | None]:
        maps = []
        for row in site.HEADER_ROWS:
            labels, values = self.pieces(row.table + offset), self.pieces(
                row.table + 1 + offset
            )
            is_missing = labels is None or values is None
            maps.append(
                None
                if is_missing
                else {
                    k: v.replace("\xa0", site.BLANK_PLACEHOLDER)
                    for k, v in zip(labels, values)
                }
            )
        return maps

    def photos(self) -> list[str] | None:
        if self.photo_count is None:
            return None if self.first_img is None else [self.first_img]
        return [
            site.LAYOUT.photo_url.format(id=self.listing_id, number=n + 1)
            for n in range(self.photo_count)
        ]

    def read(self, offset: int) -> dict:
        maps = self.header_maps(offset)
        photo_urls = self.photos()
        return {
            **{
                field.name: self._header_field(
                    field, header_map, other_header_map or {}
                )
                for row, header_map, other_header_map in zip(
                    site.HEADER_ROWS, maps, maps[::-1]
                )
                for field in row.fields
            },
            **{
                field.name: self._cell_field(field, offset)
                for field in site.CELL_FIELDS
            },
            **{field.name: self._box_field(field) for field in site.BOX_FIELDS},
            "image_urls": None if photo_urls is None else "||".join(photo_urls),
        }

    def _header_field(self, field, header_map, other_header_map):
        if header_map is None or (
            field.label in header_map and field.label in other_header_map
        ):
            return None
        value = header_map.get(field.label, site.BLANK_PLACEHOLDER)
        return re.sub("[$,]", "", value) if field.money else value

    def cell_text(self, field, offset: int) -> str | None:
        cells = self.cells.get(field.table + offset, [])
        return cells[field.cell].first_text if field.cell < len(cells) else None

    def box_text(self, label: str) -> str | None:
        match = self.box and re.search(
            f"{re.escape(label)}:\n([^\n]*)", self.box.text.strip().replace("\t", "")
        )
        return match and match[1].strip()

    def _cell_field(self, field, offset):
        value = self.cell_text(field, offset)
        if value is None:
            return site.BLANK_PLACEHOLDER if field.optional else None
        value = re.sub(
            "[$,]",
            "",
            (
                value
                if field.keeps_nbsp
                else value.replace("\xa0", site.BLANK_PLACEHOLDER)
            ),
        )
        return value.strip() if field.trimmed else value

    def _box_field(self, field):
        value = self.box_text(field.label)
        if value is None:
            return None
        if field.integer:
            return integer(re.sub("[$,]", "", value) if field.money else value)
        return value.title() if field.name == "county" else value


class Page:
    def __init__(self, row: dict):
        document = parse(row["html"])
        self.row, self.title = row, get_title(document)
        self.date = row["fetched_at"].astimezone(UTC).date()
        self.is_report = self.title == site.REPORT_TITLE
        spans = {
            span.attributes.get("id"): span
            for span in reversed(document.all("span"))
            if self.is_report
        }
        self.entries = [
            Entry(self, n, spans[f"L{n}"]) for n in range(100) if f"L{n}" in spans
        ]
        self.over_cap = "L100" in spans
        self.n_bad = sum(bool(entry.errors) for entry in self.entries)
        rejection_checks = {
            "no_html": row["html"] is None,
            "wrong_title": not self.is_report,
            "no_entries": not self.entries,
            "id_gap": any(
                entry.key["listing_idx"] != n for n, entry in enumerate(self.entries)
            ),
            "bad_field": self.n_bad,
        }
        self.outcome = next(
            (reason for reason, failed in rejection_checks.items() if failed),
            "loadable",
        )
        self.loadable = self.outcome == "loadable"

    def load_rows(self) -> list[dict]:
        metadata = {
            "run_id": self.row["run_id"],
            "fetched_at": self.row["fetched_at"],
            "ingest_date": self.date,
        }
        return [
            {**metadata, **entry.key, **strip_quotes(entry.fields)}
            for entry in self.entries
            if self.loadable
        ]


@cache
def pages(data_dir: str) -> list[Page]:
    return [Page(row) for row in read_table_rows(data_dir, "report_pages")]


def entries(data_dir: str) -> list[Entry]:
    return [entry for page in pages(data_dir) for entry in page.entries]


def load_rows(data_dir: str) -> list[dict]:
    return [row for page in pages(data_dir) for row in page.load_rows()]


def daily_totals(data_dir: str) -> list[dict]:
    return [
        {
            "ingest_date": ingest_date,
            "n_pages": len(daily_pages),
            "n_rejected": sum(not page.loadable for page in daily_pages),
            "n_rows": sum(len(page.load_rows()) for page in daily_pages),
            "price_sum": sum(
                row["last_price"] for page in daily_pages for row in page.load_rows()
            ),
        }
        for ingest_date, daily_pages in group_rows(
            pages(data_dir), lambda page: page.date
        ).items()
    ]


def packed(row: dict) -> dict:
    return {**row, "cell_fields": [row[name] for name in site.CELL_NAMES]}


def portal_runs(data_dir: str) -> list[dict]:
    runs = []
    for row in read_table_rows(data_dir, "portal_pages"):
        document = parse(row["html"])
        icons = [
            tag
            for tag in document.all()
            if site.REPORT_ICON_CLASS in tag.attributes.get("class", "").split()
        ]
        candidates = [
            *(
                ("text", link)
                for link in document.all("a")
                if link.text.strip() == site.REPORT_LINK_TEXT
            ),
            *(("icon", tag) for tag in icons),
            ("none", document),
        ]
        signed_in = get_title(document) == site.PORTAL_TITLE
        found_by, link = candidates[0] if signed_in else ("wrong_title", document)
        report_url = (
            urljoin(row["url"], link.attributes["href"])
            if "href" in link.attributes
            else None
        )
        runs.append(
            {
                **row,
                "signed_in": signed_in,
                "found_by": found_by,
                "report_url": report_url,
            }
        )
    return runs
