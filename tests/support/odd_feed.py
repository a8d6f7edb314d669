"""A small feed of edge cases. All corrupted pages, spoofed senders and tokens are synthetic test data."""

from __future__ import annotations

import base64
import random

from porchlight import site
from porchlight.sources.tables import (
    LISTING_HISTORY,
    MAILBOX_PAGES,
    PORTAL_PAGES,
    RAW_MESSAGES,
    REPORT_PAGES,
)
from tests.support.builders import (
    FIRST_HEADER,
    SECOND_HEADER,
    entry_html,
    make_login_mail,
    login_url,
    make_mail_bytes,
    make_portal_page,
    make_raw_message,
    report_html,
    make_report_page,
    make_result_page,
    make_history_row,
    table_html,
    write_table,
)

SECONDS_PER_DAY = 86_400
REPORT_LINK = '<a href="/report.asp?set=1&amp;view=full">Printable Reports</a>'


def write_edge_case_feed(data_dir: str) -> str:
    write_table(data_dir, REPORT_PAGES, edge_case_report_pages())
    write_table(data_dir, PORTAL_PAGES, edge_case_portal_pages())
    write_table(data_dir, MAILBOX_PAGES, edge_case_result_pages())
    write_table(data_dir, RAW_MESSAGES, edge_case_messages())
    return write_table(data_dir, LISTING_HISTORY, edge_case_history())


def edge_case_entries() -> list[str]:
    (labels, values), (second_labels, second_values) = FIRST_HEADER, SECOND_HEADER
    return [
        entry_html(note="A VIRTUAL de<b>to</b>ur", extra_tables=1),
        entry_html(note="Virtually a tourist sight"),
        entry_html(note="Video", extra_tables=1),
        entry_html(note="Short", extra_tables=-2),
        entry_html(
            note='<a class="virtual-tour" title="a > b <td>">Map</a><!-- <table>Virtual Tour</table> -->'
        ),
        entry_html(
            note="<style>td > b {}</style>1 < 2<span><span id='L1'>inner</span></span>"
        ),
        entry_html(n_tables=17),
        entry_html(n_tables=30),
        '<span id="L0"></span>',
        '<span id="L0"><table></table></span>',
        entry_html(
            cells={
                "easements": "",
                "heating": "Gas&nbsp;Oil",
                "monthly_maintenance": "&nbsp;",
            }
        ),
        entry_html(
            cells={
                "misc": "5&quot; &#39;caf&eacute;&#x27; &amp;lt;<br>lost",
                "pets": "\N{EM SPACE}Cats\t",
            }
        ),
        entry_html(
            cells={"heating": "<b>Gas</b>", "cooling": "", "views": "<!-- none -->Park"}
        ),
        entry_html(cells={"basement": f"Dry{table_html('inner', 'cells')}"}),
        entry_html(box={"LP": None}),
        entry_html(box={"LP": "Call us", "DOM": "1,000", "Zip": None}),
        entry_html(
            box={
                "LP": "$ +007&nbsp;",
                "DOM": " -3 ",
                "ML#": "",
                "Addr": "&nbsp;",
                "County": "o'NEIL 2nd",
            }
        ),
        entry_html(box={"LP": "1" * 19}).replace('width="55%"', "WIDTH=55%"),
        entry_html().replace('width="55%"', 'data-width="55%"'),
        entry_html(counter='<div id="CountDiv77">1 of 0</div>'),
        entry_html(
            counter='<div id="CountDiv7">9</div><div id="CountDiv77">1 of&nbsp;<b>3</b></div>'
        ),
        entry_html(counter='<div id="CountDiv77">many</div>'),
        entry_html(
            photo='<div><img alt="none"><div id="77"></div><img src="second.jpg"></div>'
        ),
        entry_html(
            headers=[(labels, values[:3]), (second_labels[1:], second_values[1:])]
        ),
        entry_html(
            headers=[
                ([*labels, "Bedrooms", "Pool"], [*values, "4", "No"]),
                (["pool", "Pool"], ["a", "b"]),
            ]
        ),
        entry_html(headers=[([*labels, "Sewer"], [*values, "Septic"]), SECOND_HEADER]),
        entry_html(
            headers=[
                (["Beds", *labels[1:]], values),
                (second_labels[::-1], second_values[::-1]),
            ]
        ),
        entry_html().replace("<td>", "<TD >").replace("</table>", "</TABLE>"),
    ]


def edge_case_report_pages() -> list[dict]:
    def make_listing(listing_idx: int, ml_num: str, price: str) -> str:
        return entry_html(
            listing_idx, box={"ML#": ml_num, "LP": price, "County": "NORTH"}
        )

    basic_report = report_html(
        make_listing(0, "1", "100"),
        make_listing(1, "new", "$200"),
        make_listing(2, "2", "0"),
    )
    virtual_tour_report = report_html(entry_html(note="Virtual Tour"))
    html_cases = [
        None,
        "",
        "<p>No title",
        report_html(),
        report_html(entry_html(), title="Customer report"),
        report_html(entry_html(), title="\n Customer&nbsp; Report "),
        report_html(
            entry_html(1), entry_html(0), entry_html(0, n_tables=9), entry_html("02")
        ),
        report_html(entry_html(0), entry_html(2)),
        report_html(*(entry_html(listing_idx) for listing_idx in range(102))),
        *(report_html(entry) for entry in edge_case_entries()),
    ]
    return [
        make_report_page(1, basic_report, run_id=1, seconds=600),
        make_report_page(2, basic_report, run_id=1, seconds=600),
        make_report_page(
            3,
            report_html(make_listing(0, "new", "150"), make_listing(1, "3", "900,000")),
            run_id=2,
            seconds=600.5,
        ),
        make_report_page(4, None, run_id=3, seconds=-1),
        make_report_page(5, basic_report, run_id=3, seconds=59.9),
        make_report_page(6, virtual_tour_report, run_id=4, url=None),
        make_report_page(
            7,
            virtual_tour_report,
            run_id=8,
            seconds=2 * SECONDS_PER_DAY,
            url=site.LAYOUT.print_url,
        ),
        make_report_page(8, basic_report, run_id=99, seconds=-3 * SECONDS_PER_DAY),
        make_report_page(9, report_html(), seconds=30 * SECONDS_PER_DAY),
        *(
            make_report_page(10 + n, html, seconds=9000 * n)
            for n, html in enumerate(html_cases)
        ),
    ]


def edge_case_portal_pages() -> list[dict]:
    icon = '<a class="icon-print-report" href="icon"></a>'
    return [
        make_portal_page(1, REPORT_LINK, "t1"),
        make_portal_page(
            2, f"{icon}<A HREF=../a/./r>\n<b>Printable</b> Reports</A>", "t1"
        ),
        make_portal_page(
            3,
            '<i class="big\ticon-print-report"></i><a class="icon-print-report" href="late"></a>',
            "t2",
        ),
        make_portal_page(
            4,
            '<a class="icon-print-report" href="?again#top">Print</a>',
            "t1",
            seconds=SECONDS_PER_DAY - 1,
        ),
        make_portal_page(
            5,
            '<a href="//other.example/r">Printable Reports</a>',
            "t1",
            seconds=SECONDS_PER_DAY,
        ),
        make_portal_page(
            6,
            f'<!-- {REPORT_LINK} --><a class="icon-print-report-off">printable reports</a>',
        ),
        make_portal_page(7, "<span>Printable Reports</span><a>Printable  Reports</a>"),
        make_portal_page(
            8, REPORT_LINK, "t1", seconds=2 * SECONDS_PER_DAY, title="Sign In"
        ),
        make_portal_page(9, None, "t3"),
    ]


def edge_case_result_pages() -> list[dict]:
    first_page = make_result_page(
        1, 0, ["m1", "other", None, "absent", "bare"], offered="p1"
    )
    responses = [
        None,
        "",
        "null",
        '{"messages": [{"id": "m1"}, {"id": "m',
        '{"messages": [{"id": "m1"}]} trailing',
        '{"messages": [{"id": "m1"}]}, {"messages": []}',
        '[{"messages": [{"id": "m1"}]}]',
        "{'messages': [{'id': 'm1'}]}",
        '{"error": {"code": 500}}',
        '{"resultSizeEstimate": 0, "error": null}',
        '{"messages": "none"}',
        ' {"messages": [7, null, {"threadId": "x"}, {"id": "m1", "extra": [1]}], "resultSizeEstimate": "few"} ',
    ]
    return [
        make_result_page(
            1, 1, ["cut", "null", "blank", "bare", "m2", "m1", "bare"], asked="p1"
        ),
        first_page,
        first_page,
        make_result_page(2, 0, ["bare", "wrapped", "nested"], offered="p1"),
        make_result_page(2, 5000, ["bare", "absent", "latin"], asked="p1"),
        make_result_page(3, 0, ["m1", "m2"], mailbox="bob", offered="p1"),
        make_result_page(3, 1, ["m1"], asked="p2"),
        make_result_page(4, 0, ["folded"], offered="p1"),
        make_result_page(5, 1, ["many"], asked="p1"),
        *(
            make_result_page(10 + n, 0, response=response)
            for n, response in enumerate(responses)
        ),
    ]


def edge_case_messages() -> list[dict]:
    link = f'<a href="{login_url("t3")}">Open</a>'.encode()
    nested_multipart = (
        b'From: <agent@realty.example>\nContent-Type: multipart/mixed;\n boundary="a"\n\n'
        b"--a\nContent-Type: multipart/alternative; boundary=b\n\n--b\n\nFrom: plain text\n"
        b"--b\nContent-Type: TEXT/HTML\nContent-Transfer-Encoding: base64\n\n%b\n--b--\n--a--\n"
    ) % base64.b64encode(link)
    multi_link_body = (
        '<!-- <a href="?token=hidden">x</a> --><a name=top></a><a href="/x#?token=a">A &amp;\n B</a>'
        "<A HREF='?csrftoken=b&amp;token=&amp;token=c%20d#e'><b>C</b></A><a href=?token=f>open<a href=''>last"
    )
    dates = [
        "30 Apr 2024 07:30 +0530 (local)",
        "Tue, 30 Apr 24 07:30:00 EDT",
        "31 Apr 2024 07:30:00 GMT",
        "soon",
    ]
    senders = [
        "Desk <agent@realty.example>",
        "<Agent@Realty.Example>",
        "agent@realty.example",
        '"<agent@realty.example>" <promo@shop.example>',
        "<agent@realty.example.test>",
    ]
    base_message = make_raw_message("m1", make_login_mail("t1"))
    return [
        base_message,
        base_message,
        {
            **base_message,
            "mailbox": "bob",
            "raw": base_message["raw"].rstrip("="),
            "label_ids": ["unread", "UNREADY", None],
        },
        make_raw_message("m2", make_login_mail("t2"), seconds=1, snippet=None),
        make_raw_message(
            "other",
            make_login_mail("t9", sender="=?utf-8?q?Caf=C3=A9?= <café@shop.example>"),
            label_ids=None,
        ),
        make_raw_message(
            "bare", make_mail_bytes("<p>No link</p>"), seconds=99, label_ids=[]
        ),
        make_raw_message("wrapped", make_login_mail("3D" + "long" * 30), seconds=1),
        make_raw_message(
            "latin",
            make_mail_bytes('<a href="?token=é">Café</a>', charset="iso-8859-1"),
        ),
        make_raw_message(
            "folded",
            b"from:\r\n <agent@realty.example> \r\nFrom: <b@example>\r\nSubject:\r\n\r\n"
            + link,
        ),
        make_raw_message(
            "headless", b"\r\nFrom: <agent@realty.example>\r\n\r\n" + link
        ),
        make_raw_message(
            "bytes",
            b"Content-Type: text/html; charset=made-up\n\n\xff\xfe <a href=x>\xe9</a>",
        ),
        make_raw_message("nested", nested_multipart),
        make_raw_message(
            "no_html", nested_multipart.replace(b"TEXT/HTML", b"image/png")
        ),
        make_raw_message("many", make_mail_bytes(multi_link_body)),
        make_raw_message("cut", b"", raw=base_message["raw"][:40] + "[cut]"),
        make_raw_message("short", b"", raw="QUJDR"),
        make_raw_message("standard", b"", raw="QU+/"),
        make_raw_message("null", b"", raw=None),
        make_raw_message("blank", b""),
        make_raw_message(
            "_a/b: c+%.eml", make_login_mail("t4"), mailbox=".odd box@example"
        ),
        *(
            make_raw_message(f"date{n}", make_mail_bytes("", date_text=text))
            for n, text in enumerate(dates)
        ),
        *(
            make_raw_message(f"from{n}", make_login_mail("t5", sender=sender), mailbox)
            for n, sender in enumerate(senders)
            for mailbox in "ab"
        ),
    ]


def edge_case_history() -> list[dict]:
    """Generate history with low-cardinality listing IDs, dates and prices, so rows often tie but differ in other fields."""
    rng = random.Random(7)
    choices = {
        "bedrooms": ["3", "3", " 3\xa0", "+2", "2", "Studio", None],
        "approx_unit_sqtf": [
            "1500",
            "1500",
            "1400",
            "1600",
            " 900",
            "40",
            "0",
            "-5",
            "1200 +/-",
            None,
        ],
        "county": ["North", "North", "North", "north"],
        "town": ["Elm", "ELM", "elm", "Évry"],
        "style": ["Ranch", "Cape ", "nan", "", None],
        "taxes": ["7200", "7200.5", "7200.555", "TBD", None],
        "monthly_maintenance": ["300", " 412.25", "\xa0", None],
        "building_complex": ["The Oaks", " the oaks", "Empty", "", None],
        "garage": ["1 Car", " 1 CAR", "NaN", "", None],
        "for_lease": ["Y", " N", "y", None],
        "heating": ["Gas", "Gas", "GasemptyOil"],
        "zipcode": ["00101", "00101-1234", "0010", "00101\n", ""],
        "original_lp": [320_000, 320_000, 400_000, 60_000, 0],
        "days_on_mkt": [-1, 0, 29, 30, 31, 179, 400],
        "image_urls": ["a.jpg||b.jpg||a.jpg", "||c.jpg|||d.jpg||", " a.jpg", "", None],
        "address": [
            "",
            *(f"{n} Oak St." for n in range(12)),
            *(f" {n}  OAK st" for n in range(12)),
        ],
        "unit_num": ["empty", "nan", "2A", None],
        "tax_condo_num": ["empty", None, *(f"C.{n}" for n in range(40))],
    }
    rows = [
        make_history_row(
            str(rng.randrange(90) or ""),
            rng.choice([0, 1, 6, 7, 16, 17, 30, 31, 59, 60, 95, 106, 107]),
            rng.choice([300_000, 300_000, 300_000, 280_001, 3_000_000, 1, 0]),
            **{name: rng.choice(values) for name, values in choices.items()},
        )
        for _ in range(600)
    ]
    return [*rows, *rows[:40], *[rows[0]] * 300, make_history_row("", 120)]
