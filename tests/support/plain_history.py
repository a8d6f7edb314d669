"""Pure-Python reference implementations of the listing history views."""

from __future__ import annotations

from collections import defaultdict

from porchlight.site import FIELD_NAMES


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def group_by_listing(rows: list[dict]) -> dict[str, list[dict]]:
    return group_rows((row for row in rows if row["ml_num"]), lambda row: row["ml_num"])


def latest_rows(rows: list[dict]) -> list[dict]:
    def sort_key(row):
        tiebreakers = [(row[name] is not None, row[name]) for name in FIELD_NAMES]
        return -row["ingest_date"].toordinal(), row["last_price"], tiebreakers

    return [
        {
            **min(listing_rows, key=sort_key),
            "first_seen": min(row["ingest_date"] for row in listing_rows),
        }
        for listing_rows in group_by_listing(rows).values()
    ]
