"""DuckDB SQL reference implementations, used to validate query results independently.

Each statement is stored in ``sql/<query name>.sql`` next to the query's module. It reads the tables through views
of the same name, and may reference the CTEs defined here.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files

from porchlight.site import FIELD_NAMES

HISTORY_VIEWS = r"""
WITH daily_rows AS (
    SELECT *, count(*) OVER (PARTITION BY ml_num, ingest_date) AS n_rows
    FROM listing_history
    WHERE ml_num <> ''
    QUALIFY row_number() OVER (
        PARTITION BY ml_num, ingest_date ORDER BY last_price, {all_columns}
    ) = 1
),
latest_rows AS (
    SELECT
        *,
        try_cast(regexp_extract(bedrooms, '^[\pZ\s]*([+-]?\d{{1,18}})[\pZ\s]*$', 1) AS BIGINT) AS n_bedrooms,
        nullif(try_cast(regexp_extract(approx_unit_sqtf, '^[\pZ\s]*\+?(\d{{1,18}})[\pZ\s]*$', 1) AS BIGINT), 0) AS sqft,
        (SELECT max(ingest_date) FROM listing_history) - ingest_date <= 13 AS still_offered
    FROM daily_rows
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY ml_num)
),
price_steps AS (
    SELECT
        ml_num,
        ingest_date,
        min(last_price) AS price,
        lag(ingest_date) OVER timeline AS previous_date,
        lag(min(last_price)) OVER timeline AS old_price
    FROM listing_history
    WHERE ml_num <> '' AND last_price >= 1
    GROUP BY ml_num, ingest_date
    WINDOW timeline AS (PARTITION BY ml_num ORDER BY ingest_date)
)
"""

SCAN_VIEWS = """
WITH result_pages AS (
    SELECT DISTINCT
        *, CASE WHEN json_valid(response) THEN if(json_type(response) = 'OBJECT', response, NULL) END AS answer
    FROM mailbox_pages
),
listed_ids AS (
    SELECT * FROM (
        SELECT scan_id, mailbox, page_no, listed_at, generate_subscripts(ids, 1) AS pos, unnest(ids) AS id
        FROM (SELECT *, json_extract_string(answer, '$.messages[*].id') AS ids FROM result_pages)
    )
    WHERE id IS NOT NULL
)
"""


def duckdb_sql(query: Callable) -> str:
    """Return the DuckDB SQL for a query function, prepending the shared CTEs if it references them."""
    package = query.__module__.rpartition(".")[0]
    statement = (files(package) / "sql" / f"{query.__name__}.sql").read_text(
        encoding="utf-8"
    )
    all_columns = ", ".join(f"{name} NULLS FIRST" for name in FIELD_NAMES)
    for ctes in (SCAN_VIEWS, HISTORY_VIEWS.format(all_columns=all_columns)):
        if any(
            name in statement
            for name in re.findall(r"^(?:WITH )?(\w+) AS \($", ctes, re.MULTILINE)
        ):
            return f"{ctes}SELECT * FROM (\n{statement})"
    return statement
