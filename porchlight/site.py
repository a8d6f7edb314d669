"""Parsing configuration for the listing site and its emails: titles, addresses and report field positions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

# Strings served by the site, matched exactly.
PORTAL_TITLE = "Dashboard | Collab Center"
REPORT_TITLE = "Customer Report"
REPORT_LINK_TEXT = "Printable Reports"
REPORT_ICON_CLASS = "icon-print-report"

# Sender and base URL of the emailed login links.
AGENT_ADDRESS = "agent@realty.example"
AGENT_SENDER = f"<{AGENT_ADDRESS}>"
LOGIN_BASE_URL = "http://portal.example/account/tokenlogin"

# Blank-value placeholder and photo URL delimiter used in the listing table.
BLANK_PLACEHOLDER = "empty"
URL_SEPARATOR = "||"


@dataclass(frozen=True)
class LabelledField:
    """A field located by its label or one of its ``aliases``. If ``money`` is set, ``$`` and commas are stripped."""

    name: str
    label: str
    money: bool = False
    integer: bool = False
    aliases: tuple[str, ...] = ()


@dataclass(frozen=True)
class HeaderRow:
    """An HTML table of labels whose values are in the following table."""

    table: int
    fields: tuple[LabelledField, ...]

    @property
    def labels(self) -> list[str]:
        return [field.label for field in self.fields]


@dataclass(frozen=True)
class CellField:
    """A field located by its table and cell index within a listing."""

    name: str
    table: int
    cell: int
    trimmed: bool = False
    keeps_nbsp: bool = False
    optional: bool = False


HEADER_ROWS = (
    HeaderRow(
        15,
        (
            LabelledField("bedrooms", "Bedrooms"),
            LabelledField("full_baths", "Full Baths"),
            LabelledField("half_baths", "Half Baths"),
            LabelledField("master_bath", "Master Bath"),
            LabelledField("for_lease", "For Lease"),
            LabelledField("tax_condo_num", "Tax Condo #"),
        ),
    ),
    HeaderRow(
        17,
        (
            LabelledField("taxes", "Taxes", money=True),
            LabelledField("approx_lot_dimensions", "Approx Lot Dimensions"),
            LabelledField("sewer", "Sewer"),
            LabelledField("water_source", "Water Source"),
            LabelledField("style", "Style"),
            LabelledField("sub_style", "Sub-Style"),
        ),
    ),
)

# Listing table columns, keyed by the index of their source table in the report. Labels and values alternate, so
# each table's values are in cells 1, 3 and 5.
_FIELDS_BY_TABLE = {
    19: ("monthly_maintenance", "maintenance_includes"),
    20: ("ground_floor", "elementary_school"),
    21: ("first_floor", "jr_highschool"),
    22: ("second_floor", "high_school"),
    23: ("third_floor",),
    24: ("basement",),
    25: ("assessments", "municipal_assessment", "easements"),
    26: ("items_included", "items_not_included"),
    28: ("building_complex", "unit_num", "model_line"),
    29: ("approx_unit_sqtf", "underlying_mtg", "yrs_remaining"),
    30: ("number_of_shares", "number_of_stories", "stairs"),
    31: ("building_assoc_charges", "board_finance_requirements"),
    32: ("management_company", "management_phone"),
    34: ("waterfront", "garage"),
    35: ("life_style",),
    36: ("heating", "cooling"),
    37: ("fireplace", "basement_features"),
    38: ("building_amenities", "maintenance_included"),
    39: ("appliances_included",),
    40: ("year_built", "ownership"),
    41: ("floor_plan", "views"),
    42: ("misc", "pets"),
    43: ("laundry", "possession"),
}
_FIRST_TRIMMED_TABLE = 28

CELL_FIELDS = tuple(
    CellField(
        name,
        table,
        cell=2 * field_index + 1,
        trimmed=table >= _FIRST_TRIMMED_TABLE,
        keeps_nbsp=name == "monthly_maintenance",
        optional=name == "easements",
    )
    for table, names in _FIELDS_BY_TABLE.items()
    for field_index, name in enumerate(names)
)

BOX_FIELDS = (
    LabelledField("last_price", "LP", money=True, integer=True),
    LabelledField("ml_num", "ML#"),
    LabelledField("address", "Addr"),
    LabelledField("town", "Town"),
    LabelledField("zipcode", "Zip"),
    LabelledField("county", "County"),
    LabelledField("county_locale", "County Locale#"),
    LabelledField("areacode", "Area#"),
    LabelledField("direct", "Direct"),
    LabelledField("original_lp", "Orig LP", money=True, integer=True),
    LabelledField("days_on_mkt", "DOM", integer=True),
)

HEADER_NAMES = tuple(field.name for row in HEADER_ROWS for field in row.fields)
CELL_NAMES = tuple(field.name for field in CELL_FIELDS)
BOX_NAMES = tuple(field.name for field in BOX_FIELDS)
FIELD_NAMES = (*HEADER_NAMES, *CELL_NAMES, *BOX_NAMES, "image_urls")
INTEGER_NAMES = tuple(field.name for field in BOX_FIELDS if field.integer)
TEXT_NAMES = tuple(name for name in FIELD_NAMES if name not in INTEGER_NAMES)


@dataclass(frozen=True)
class ReportLayout:
    """The location of each listing field in a report. Positions and labels may vary; the set of fields is fixed."""

    title: str = REPORT_TITLE
    max_entries: int = 100
    box_width: str = "55%"
    tour_words: tuple[str, ...] = ("virtual", "tour")
    print_url: str = "http://portal.example/print.asp"
    photo_url: str = "http://img.example/{id}.{number}.JPG?v=1"
    header_rows: tuple[HeaderRow, ...] = HEADER_ROWS
    cell_fields: tuple[CellField, ...] = CELL_FIELDS
    box_fields: tuple[LabelledField, ...] = BOX_FIELDS

    def moved(self, positions: Mapping[str, tuple[int, int]]) -> ReportLayout:
        """Return a copy with fields at new ``(table, cell)`` positions. Header rows move with their fields."""
        cells = tuple(
            (
                replace(
                    field, table=positions[field.name][0], cell=positions[field.name][1]
                )
                if field.name in positions
                else field
            )
            for field in self.cell_fields
        )
        rows = tuple(
            replace(
                row,
                table=next(
                    (
                        positions[f.name][0] - 1
                        for f in row.fields
                        if f.name in positions
                    ),
                    row.table,
                ),
            )
            for row in self.header_rows
        )
        return replace(self, cell_fields=cells, header_rows=rows)

    def also_labelled(self, labels: Mapping[str, str]) -> ReportLayout:
        """Return a copy with an extra label alias for each header or box field in ``labels``."""

        def add_aliases(fields: tuple[LabelledField, ...]) -> tuple[LabelledField, ...]:
            return tuple(
                (
                    replace(field, aliases=(*field.aliases, labels[field.name]))
                    if field.name in labels
                    else field
                )
                for field in fields
            )

        rows = tuple(
            replace(row, fields=add_aliases(row.fields)) for row in self.header_rows
        )
        return replace(self, header_rows=rows, box_fields=add_aliases(self.box_fields))


LAYOUT = ReportLayout()
