"""Small random edge-case tables with ties, nulls, duplicates, orphan rows and malformed text."""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta

from tests.builders import CYCLE_CODES, CYCLE_LABELS, form_page, sheet_xml, workbook
from tests.plain import build_step_url

DAYS = [
    date(2022, 8, 26) - timedelta(days_ago)
    for days_ago in (0, 1, 2, 3, 5, 8, 30, 31, 90, 91, -1)
]
LABEL_ALIASES = {
    "loc": "loc",
    "meter no.": "loc",
    "flow": "flow_ind",
    "name": "loc_name",
    "oac": "available_cap",
    "qté": "scheduled_qty",
    "day": "gas_day",
}
QUANTITY_VALUES = [
    *("0", "7", "007", "+5", "-1,200", "1200.00", "7.0", " 12 ") * 3,
    *(
        "1,20",
        "1.5",
        "1e3",
        ".5",
        "12.",
        "12F",
        "٣",
        "5\n",
        "9223372036854775807",
        "9" * 19,
    ),
]
TEXT_VALUES = [
    "a",
    "A",
    " a ",
    'x "y", z',
    "two\r\nlines",
    "Süd",
    "😀",
    " ",
    "na",
    "TRUE",
    "false",
]
CELL_VALUES_BY_LABEL = {
    "Loc": ["001", "1", " 002 "],
    "LOC": ["003", "001"],
    "Meter No.": ["001", "004"],
    "Flow": ["R", "D", "d", " r"],
    " Name ": TEXT_VALUES,
    "OAC": QUANTITY_VALUES,
    "QTÉ": QUANTITY_VALUES,
    "Day": [
        "08/26/2022",
        " 2022-08-25 ",
        "2022-08-26",
        "02/30/2022",
        "8/26/2022",
        "0000-01-01",
    ],
    "Firm": ["true", "False"],
    "Share": ["1", "2.50", "-1E-2", " 3. "],
    "Unnamed: 3": TEXT_VALUES,
    "Unnamed Party": TEXT_VALUES,
    "unnamed party": TEXT_VALUES,
    "post_date": TEXT_VALUES,
    "a`b.c": TEXT_VALUES,
    "": TEXT_VALUES,
}
STEP_KINDS = {
    "tsv_form": ["tsv"],
    "csv_session": ["ack", "ack", "csv"],
    "csv_index": ["index", "csv"],
    "xlsx_postback": ["form", "xlsx"],
}
ENCODINGS = [
    ("utf-8", None),
    ("utf-8-sig", "text/csv; charset=UTF-8"),
    ("utf-8", "text/csv"),
    ("cp1252", 'text/plain; Charset="windows-1252"'),
    ("cp1252", "text/plain; charset=unheard-of"),
    ("utf-16", "text/plain;charset=utf-16; header=present"),
    ("utf-8", "text/plain; charset=us-ascii"),
]


class EdgeCaseGenerator(random.Random):
    def sometimes(self, value, replace_prob=0.1, replacement=None):
        return replacement if self.random() < replace_prob else value

    def moment(self):
        """Return one of a few timestamps, some one or ten minutes apart across midnight."""
        seconds = self.choice(
            [-30, -1, 0, 0, 29.999999, 30, 59, 60, 570, 600, 600.5, 3600]
        )
        midnight = datetime(2022, 8, self.choice([12, 20, 24, 26, 26]), tzinfo=UTC)
        return midnight + timedelta(seconds=seconds)

    def with_copies(self, rows, id_column=None):
        if id_column:
            ids = self.sample(range(-20, 10 * len(rows)), len(rows))
            rows = [
                row | {id_column: row_id} for row, row_id in zip(rows, ids, strict=True)
            ]
        with_duplicates = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(with_duplicates, len(with_duplicates))

    def report(self, repeats=False):
        labels = self.sample(list(CELL_VALUES_BY_LABEL), self.randrange(5))
        labels += self.sometimes(["Loc", "Flow", "OAC"], 0.3, [])
        if not repeats:
            labels = list(dict.fromkeys(labels))

        def generate_row():
            na_value = self.choice([None, "", "N/A", "null"])
            cells = [
                self.sometimes(self.choice(CELL_VALUES_BY_LABEL[label]), 0.1, na_value)
                for label in labels
            ]
            return self.sometimes(cells, 0.1, cells[:-1])

        return labels, [generate_row() for _ in range(self.choice([0, 1, 2, 3, 6]))]

    def text(self, labels, rows, delimiter=","):
        buffer = io.StringIO()
        newline = self.choice(["\n", "\r\n", "\r", "\n  \n"])
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, delimiter=delimiter, lineterminator=newline, quoting=quoting
        )
        writer.writerows([labels, *rows])
        malformed_row = self.choice(['"open', delimiter * 12, delimiter * 12 + "x"])
        return buffer.getvalue() + self.sometimes("", 0.1, malformed_row)

    def sheet(self):
        labels, rows = self.report(repeats=True)
        metadata_labels = self.choices(["TSP", "Loc", "Loc.1", None, "NA", ""], k=3)
        count_row = [
            self.choice(["Row count", " ROW COUNT "]),
            self.choice(["2", " 3 ", "x", None]),
        ]
        footer = [None, count_row, ["Row count"], [None, None, "", "N/A"], ["End"]]
        details = [self.sometimes(row) for row in rows]
        header = [
            metadata_labels,
            self.choices(["007", None, "N/A", "x"], k=4),
            [],
            labels,
        ]
        return (
            header
            + details
            + self.sample(footer, self.choice([3, 4, 4, 5]))
            + [[""], []]
        )

    def index_page(self, post_date):
        links = [
            self.choice(
                ['<a href="p?s=01">', "<A HREF=/v2/7>", "<a href='p'>", "<a href=01>"]
            )
            + self.sometimes("", 0.1, "\n")
            + f"<b>{post_date:%m/%d/%Y}</b>&nbsp;{label}</a>"
            for label in self.choices(CYCLE_LABELS[:2] + CYCLE_LABELS[4:], k=8)
        ]
        return "<!-- <a href=1>old</a> --><a name=top></a>" + "".join(links)

    def body(self, kind, site, post_date):
        if kind == "xlsx":
            xlsx_bytes = workbook(sheet_xml(self.sheet()))
            return {
                "body": self.sometimes(xlsx_bytes, 0.1, xlsx_bytes[:99]),
                "content_type": None,
            }
        delimiter = {"tsv": "\t", "custom": (site["field_sep"] or ",")[0]}.get(
            kind, ","
        )
        text = self.text(*self.report(repeats=True), delimiter)
        if kind == "custom":
            text = '# "note\r\n' * max(site["skip_lines"] or 0, 0) + text
        elif kind == "index":
            text = self.index_page(post_date)
        elif kind == "form":
            text = form_page(VIEWSTATE=self.sometimes("a&amp;b"))
        encoding, content_type = self.choice(ENCODINGS)
        text = self.sometimes(
            text, 0.05, self.choice([" \r\n", "\n<HTML>Sorry</HTML>"])
        )
        body = self.sometimes(text.encode(encoding, "replace"), 0.03)
        return {"body": body, "content_type": content_type}

    def sites(self):
        protocols = [*STEP_KINDS, *STEP_KINDS, "custom", "TSV_FORM", "mine", "custom"]
        names = ["a_data_b", "_x/y: 100%25", ".hid[d]en *", "Süd"]
        for site_id, protocol in enumerate(protocols, start=1):
            n_templates = len(STEP_KINDS.get(protocol, "1")) - (5 <= site_id <= 8)
            urls = [
                "https://{host}/q?u={code}&k=1",
                "https://{host}/{code}/{seq}?{seq}",
                "x",
            ]
            yield {
                "site_id": site_id,
                "site_name": names[site_id % len(names)],
                "protocol": protocol,
                "url_templates": urls[:n_templates],
                "date_state": self.sometimes("$1|{date}|[{},{date}]", 0.3),
                "cycle_state": self.sometimes('{"pick":[{cycle}]}', 0.3),
                "field_sep": ["|;", "", "]", None][site_id % 4],
                "skip_lines": [2, None, 1, -1][site_id % 4],
            }

    def endpoints(self):
        for i in range(28):
            yield {
                "endpoint_id": 100 - i,
                "site_id": i % 13 + 1,
                "endpoint_code": self.choice(["a", "A", "$1 \\b"]),
                "host": self.choice(["one.example", "ONE.example", "{code}.example"]),
                "direction": self.choice(["rbDelivery", "rbReceipt", None]),
            }

    def runs(self):
        for run_id in range(-3, 90):
            yield {
                "run_id": run_id,
                "site_id": self.choice([*range(1, 15), *range(1, 5), 3, 3, 4]),
                "post_date": self.sometimes(self.choice(DAYS), 0.3),
                "cycle_no": self.choice([None, None, 1, 1, 1, 2, 5, 0, 9]),
                "started_at": self.moment(),
            }

    def replies(self, sites, endpoints, runs):
        for run in [*runs[3:], runs[0] | {"run_id": 999}]:
            site = sites[(run["site_id"] - 1) % len(sites)]
            site_endpoints = [
                row for row in endpoints if row["site_id"] == run["site_id"]
            ]
            extra_endpoint = self.choice(
                [*endpoints, endpoints[0] | {"endpoint_id": 5}]
            )
            for endpoint in self.sometimes(
                site_endpoints, 0.2, [*site_endpoints, extra_endpoint]
            ):
                for step, kind in enumerate(
                    STEP_KINDS.get(site["protocol"], ["custom"])
                ):
                    for _ in range(self.choice([0, *[1, 1, 2, 3] * 4])):
                        yield self.reply(run, endpoint | site, step, kind)

    def reply(self, run, endpoint, step, kind):
        seq_no = (
            self.choice(["01", "01", "2"])
            if endpoint["protocol"] == "csv_index"
            else "{seq}"
        )
        cookies = [
            ("a", "1"),
            ("a", "2"),
            ("B", ""),
            ("a-", "3"),
            (None, "x"),
            ("a", None),
            None,
        ]
        return {
            "run_id": run["run_id"],
            "endpoint_id": endpoint["endpoint_id"],
            "step": self.sometimes(step, 0.02, self.choice([-1, 3])),
            "body_kind": kind,
            "url": self.sometimes(build_step_url(endpoint, step, seq_no), 0.03)
            or "elsewhere",
            "status": self.choice([*[200] * 30, 399, 600, 400, 429, 599, None]),
            "transport_error": self.sometimes(None, 0.03, self.choice(["", "reset"])),
            "set_cookies": self.sometimes(self.choices(cookies, k=self.randrange(4))),
            "elapsed_ms": self.sometimes(self.choice([0, 5, 2**31 - 1]), 0.4),
            "fetched_at": self.moment(),
            "archived_at": self.moment(),
            **self.body(kind, endpoint, run["post_date"] or run["started_at"].date()),
        }

    def sheet_rows(self):
        for sheet_id in range(40):
            rows = self.sometimes(self.sheet(), 0.1, [None, [""]])
            for row_idx, cells in enumerate(rows):
                if self.random() > 0.05:
                    yield {"sheet_id": sheet_id, "row_idx": row_idx, "cells": cells}

    def slot(self):
        return {
            "endpoint_id": self.choice([*[100] * 30, *[99] * 10, *range(73, 101), 5]),
            "post_date": self.choice(DAYS),
            "cycle_no": self.choice([None, 0, 1, 1, 2, 3, 5, 9]),
            "fetched_at": self.moment(),
        }

    def parsed_reports(self):
        for report_id in self.sample(range(1000), 120):
            labels, rows = self.report()
            content = {
                "col_names": labels,
                "data_rows": rows,
                "batch_id": self.randrange(20),
            }
            yield self.slot() | content | {"report_id": report_id}

    def saved_files(self):
        reports = [self.report() for _ in range(6)]
        base_rows = [[f"{i:03}", "7"] for i in range(12)]
        names = {
            f"{self.choice(['a', 'a_data_b', '_x/y%2F', ''])}_data_"
            f"{self.choice([*DAYS[:2] * 4, '2022-02-30'])}_"
            f"{self.choice([*'123456789', '9.0', '9999999999.999999', '1.', '1.1234567'])}"
            f"{self.sometimes('.csv', 0.1, '.csv.tmp')}"
            for _ in range(120)
        }
        for name in sorted(names):
            rows = [
                [loc, self.choice([qty, "7.0"])]
                for loc, qty in base_rows
                if self.random() > 0.15
            ]
            report = self.sometimes(self.choice(reports), 0.4, (["Loc", "OAC"], rows))
            text = self.sometimes(
                self.text(*report), 0.2, self.choice(["", "A\n1\n1\n"])
            )
            yield {"file_name": name, "csv_text": text}

    def readings(self):
        measures = ["design_cap", "operating_cap", "scheduled_qty", "available_cap"]
        quantities = [None, -5, 0, 0, 5, 10, 10, 100, 101, 9999999999]
        for _ in range(260):
            slot = self.slot()
            for _ in range(self.choice([1, 4, 5, 8])):
                yield slot | {
                    "loc": self.sometimes(self.choice(["001", "1", "002", "😀", "￮"])),
                    "flow_ind": self.choice([*"RRRDDDBd", None]),
                    "loc_name": self.sometimes(
                        self.choice([" É ", "é", "", " ", *"abcdef"]), 0.7
                    ),
                    "loc_zone": self.choice([None, None, "1", "2"]),
                    "hub_code": self.sometimes(
                        str(slot["endpoint_id"] + self.randrange(-2, 3))
                    ),
                    "qty_reason": self.choice([None, *TEXT_VALUES]),
                    "loaded_at": self.moment(),
                    **{measure: self.choice(quantities) for measure in measures},
                }


def generate_edge_case_tables(seed):
    gen = EdgeCaseGenerator(seed)
    sites = list(gen.sites())
    endpoints = list(gen.endpoints())
    runs = list(gen.runs())
    return {
        "sites": sites,
        "endpoints": endpoints,
        "cycle_codes": CYCLE_CODES,
        "label_aliases": [
            {"label_key": key, "field_name": name}
            for key, name in LABEL_ALIASES.items()
        ],
        "scrape_runs": runs,
        "replies": gen.with_copies(
            list(gen.replies(sites, endpoints, runs)), "reply_id"
        ),
        "sheet_rows": gen.with_copies(list(gen.sheet_rows())),
        "parsed_reports": list(gen.parsed_reports()),
        "saved_files": list(gen.saved_files()),
        "capacity_history": gen.with_copies(list(gen.readings()), "reading_id"),
    }
