"""Row-by-row reference parsers for messages and mailbox scans, using the standard library."""

from __future__ import annotations

import base64
import codecs
import email
import json
import re
from collections import Counter
from contextlib import suppress
from datetime import UTC
from email.utils import parsedate_to_datetime
from functools import cache
from urllib.parse import urlsplit

from porchlight import site
from tests.support.compare import read_table_rows
from tests.support.plain_html import parse

_DECODED_FIELDS = (
    "sender",
    "subject",
    "date_text",
    "sent_at",
    "multipart",
    "body",
    "token",
    "login_url",
)


def extract_token(href: str | None) -> str | None:
    query_params = (
        parameter.partition("=") for parameter in urlsplit(href or "").query.split("&")
    )
    return next(
        (value for name, _, value in query_params if name == "token" and value), None
    )


def parse_message(row: dict) -> dict:
    raw = row["raw"]
    is_valid_base64 = bool(
        raw and re.fullmatch(r"([\w-]{4})*([\w-]{2}(==)?|[\w-]{3}=?)?", raw, re.ASCII)
    )
    message = {
        **row,
        **dict.fromkeys(_DECODED_FIELDS),
        "readable": is_valid_base64,
        "links": [],
    }
    if not is_valid_base64:
        return message

    message["content"] = base64.urlsafe_b64decode(raw + "==")
    parsed = email.message_from_bytes(message["content"])
    headers = email.message_from_string(message["content"].decode(errors="replace"))
    for column, name in [
        ("sender", "From"),
        ("subject", "Subject"),
        ("date_text", "Date"),
    ]:
        message[column] = headers[name] and re.sub("[\r\n]", "", headers[name]).strip()
    with suppress(ValueError):
        sent_at = parsedate_to_datetime(message["date_text"])
        message["sent_at"] = sent_at if sent_at.tzinfo else sent_at.replace(tzinfo=UTC)

    message["multipart"] = parsed.get_content_maintype() == "multipart"
    parts = [
        part
        for part in parsed.walk()
        if not message["multipart"] or part.get_content_type() == "text/html"
    ]
    if parts:
        charset = "utf-8"
        with suppress(LookupError):
            charset = codecs.lookup(parts[0].get_content_charset("utf-8")).name
        message["body"] = (
            parts[0]
            .get_payload(decode=True)
            .decode(charset, "replace")
            .replace("\r\n", "\n")
            .strip()
        )

    for pos, anchor in enumerate(parse(message["body"]).all("a")):
        href = anchor.attributes.get("href")
        link = {
            "pos": pos,
            "href": href,
            "link_text": " ".join(anchor.text.split()),
            "token": extract_token(href),
        }
        message["links"].append(link)
    message["token"] = next(
        (link["token"] for link in message["links"] if link["token"]), None
    )
    message["login_url"] = (
        message["token"] and f"{site.LOGIN_BASE_URL}?token={message['token']}"
    )
    return message


@cache
def messages(data_dir: str) -> dict[tuple[str, str], dict]:
    return {
        (row["mailbox"], row["id"]): parse_message(row)
        for row in read_table_rows(data_dir, "raw_messages")
    }


def read_agent_messages(data_dir: str) -> dict[tuple[str, str], dict]:
    return {
        key: message
        for key, message in messages(data_dir).items()
        if message["sender"] == site.AGENT_SENDER
    }


def login_mail(data_dir: str) -> list[dict]:
    return [
        message
        for message in read_agent_messages(data_dir).values()
        if message["token"]
    ]


def read_listed_messages(data_dir: str) -> list[dict]:
    result_pages = {
        (row["scan_id"], row["page_no"]): row
        for row in read_table_rows(data_dir, "mailbox_pages")
    }
    rows, counts = [], Counter()
    for (scan_id, _), page in sorted(result_pages.items()):
        elements = []
        with suppress(TypeError, ValueError, KeyError):
            elements = json.loads(page["response"])["messages"]
        for element in elements if isinstance(elements, list) else []:
            if isinstance(element, dict) and element.get("id") is not None:
                rows.append({**page, "seq": counts[scan_id], "id": element["id"]})
                counts[scan_id] += 1
    return rows


def get_scan_links(data_dir: str) -> list[dict]:
    agent_messages = read_agent_messages(data_dir)
    keyed_rows = (
        ((row["mailbox"], row["id"]), row) for row in read_listed_messages(data_dir)
    )
    return [
        {**row, **agent_messages[key]}
        for key, row in keyed_rows
        if key in agent_messages
    ]


def follow_page_tokens(result_pages: list[dict]) -> list[dict]:
    """Return each scan's message IDs and status by following its pagination tokens."""
    distinct_pages = {
        (page["scan_id"], page["page_token"], page["mailbox"], page["response"])
        for page in result_pages
    }
    rows = []
    for scan_id in {page[0] for page in distinct_pages}:
        ids, seen_tokens, token, status = [], set(), None, None
        while not status:
            matches, response = [
                page[2:] for page in distinct_pages if page[:2] == (scan_id, token)
            ], None
            with suppress(IndexError, TypeError, ValueError):
                response = json.loads(matches[0][1])
            if len(matches) != 1:
                status = "forked" if matches else "broken"
            elif token in seen_tokens:
                status = "circular"
            elif not isinstance(response, dict) or response.get("error") is not None:
                status = "bad_page"
            else:
                elements = (
                    response["messages"]
                    if isinstance(response.get("messages"), list)
                    else []
                )
                ids += [
                    (matches[0][0], e["id"])
                    for e in elements
                    if isinstance(e, dict) and e.get("id") is not None
                ]
                seen_tokens.add(token)
                token = response.get("nextPageToken")
                status = "complete" if token is None else None
        for seq, (mailbox, id_) in enumerate(ids) if ids else [(-1, (None, None))]:
            rows.append(
                {
                    "scan_id": scan_id,
                    "seq": seq,
                    "mailbox": mailbox,
                    "id": id_,
                    "status": status,
                }
            )
    return rows
