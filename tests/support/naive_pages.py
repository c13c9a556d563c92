"""Naive reference implementations of the page jobs, using a full html.parser element tree and Python loops."""

import math
import re
from datetime import datetime
from functools import cache
from html.parser import HTMLParser

from tests.support.tables import load

PROFILE = [
    "Description",
    "Developer",
    "Initial release",
    "Current release",
    "License",
    "License_info",
    "Cloud-based only",
]


class Element:
    def __init__(self, tag, attributes=(), parent=None):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.children = []

    def elements(self, *tags):
        return [
            child
            for child in self.children
            if isinstance(child, Element) and (not tags or child.tag in tags)
        ]

    def find_all(self, tag, skip=None):
        for child in self.elements():
            if child.tag != skip:
                yield from [child] if child.tag == tag else []
                yield from child.find_all(tag, skip)

    def pieces(self, skip=None):
        for child in self.children:
            if isinstance(child, str):
                yield child
            elif child.tag != skip:
                yield from child.pieces(skip)

    def text(self, skip=None):
        return "".join(self.pieces(skip))

    def joined(self, separator, skip=None):
        return separator.join(
            fragment.strip() for fragment in self.pieces(skip) if fragment.strip()
        )

    def is_a(self, tag, *classes):
        return self.tag == tag and self.attributes.get("class") in classes


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.open = Element("root")
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attributes):
        self.open.children.append(Element(tag, attributes, self.open))
        if tag not in ("br", "img", "meta", "link"):
            self.open = self.open.children[-1]

    def handle_endtag(self, tag):
        element = self.open
        while element and element.tag != tag:
            element = element.parent
        if element:
            self.open = element.parent

    def handle_comment(self, data):
        self.open.children.append(Element("comment"))

    def handle_data(self, data):
        children = self.open.children
        children.append(
            children.pop() + data
            if children and isinstance(children[-1], str)
            else data
        )


def _find_table(html, css_class):
    tables = TreeBuilder(html).root.find_all("table")
    return next(
        (
            table
            for table in tables
            if css_class in table.attributes.get("class", "").split()
        ),
        None,
    )


def _load_sorted_fetches(data_dir, table):
    fetches = {fetch["fetch_id"]: fetch for fetch in load(data_dir, table)}.values()
    for fetch in fetches:
        html = fetch["html"] or ""
        fetch["usable"] = (
            fetch["http_status"] == 200
            and len(html) > 1000
            and "challenge.js" not in html.lower()
        )
    return sorted(fetches, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"]))


def _check_ranking(fetch):
    if not fetch["usable"]:
        return {"verdict": "unusable"}
    table = _find_table(fetch["html"], "dbi")
    rows = list(table.find_all("tr")) if table else []
    if len(rows) < 3:
        return {"verdict": "no_table"}
    subheadings = [cell.joined("-") for cell in rows[2].elements("td")]
    colspans = [
        (cell.text(), cell.attributes.get("colspan", "0"))
        for cell in rows[1].elements("td", "th")
    ]
    if not all(span.isdigit() for _, span in colspans) or sum(
        int(span) for _, span in colspans
    ) != len(subheadings):
        return {"verdict": "header_mismatch"}
    header = []
    for text, span in colspans:
        header += [f"{text}_{subheadings.pop(0)}" for _ in range(int(span))] or [text]
    body = [row.elements("td", "th") for row in rows[3:]]
    columns = [*header, "DBMS_insitelink", "Multi_model_info"]
    return {
        "verdict": "ok",
        "header": header,
        "body_rows": len(body),
        "ragged_rows": sum(len(cells) != len(header) for cells in body),
        "count_ok": str(len(body)) in rows[0].elements("td")[0].text(),
        "lines": {
            row_no: list(zip(columns, _extract_cell_texts(cells)))
            for row_no, cells in enumerate(body, 1)
            if len(cells) == len(header)
        },
    }


def _extract_cell_texts(cells):
    texts = [
        cell.text("span" if cell.tag == "th" and "class" in cell.attributes else None)
        for cell in cells
    ]
    links, infobox_texts = [""], [""]
    for cell in cells:
        if cell.is_a("th", "pad-l"):
            links += [
                link.attributes["href"] for link in cell.find_all("a", skip="span")
            ][:1]
        if cell.is_a("th", "small pad-r"):
            infoboxes = [
                span
                for span in cell.find_all("span")
                if span.is_a("span", "infobox infobox_r")
            ]
            infobox_texts += [infobox.joined(",", "span") for infobox in infoboxes[:1]]
    return [text.strip() or None for text in [*texts, links[-1], infobox_texts[-1]]]


@cache
def ranking_fetches(data_dir):
    return [
        fetch | _check_ranking(fetch)
        for fetch in _load_sorted_fetches(data_dir, "ranking_pages")
    ]


def ranking_ingest(data_dir):
    latest_fetches = {
        (f["snapshot_month"], f["url"]): f
        for f in ranking_fetches(data_dir)
        if f["verdict"] == "ok"
    }
    for (month, url), fetch in latest_fetches.items():
        month_suffix = datetime.strptime(month, "%Y%m").strftime("%b-%Y")
        for row_no, row in fetch["lines"].items():
            cells = dict(reversed(row))
            rank, score = (
                cells.get(f"{prefix}_{month_suffix}") or ""
                for prefix in ("Rank", "Score")
            )
            rank = (
                int(rank.rstrip(".")) if re.fullmatch(r"[0-9]+\.?", rank) else math.inf
            )
            score = (
                float(score) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", score) else math.inf
            )
            texts = map(
                cells.get,
                ["DBMS", "Database Model", "Multi_model_info", "DBMS_insitelink"],
            )
            numbers = rank if rank < 2**63 else None, (
                score if score < math.inf else None
            )
            yield month, url, row_no, fetch["fetch_id"], fetch[
                "ranking_id"
            ], *texts, *numbers


def parse_attributes(html):
    table = _find_table(html.replace("&shy;", ""), "tools")
    if table is None:
        return None
    attributes = {}
    for row in table.find_all("tr"):
        name = ""
        for cell in row.elements("td"):
            if cell.is_a("td", "attribute"):
                name = re.sub(" +", " ", cell.text("span").strip())
            elif name and cell.is_a("td", "value", "header"):
                attributes[name] = cell.joined(",", "span")
                if name.lower() == "license":
                    notes = [span.joined(",", "span") for span in cell.find_all("span")]
                    attributes[f"{name}_info"] = ";".join(filter(None, notes))
    return {
        name: re.sub(" +", " ", value) or None for name, value in attributes.items()
    }


@cache
def info_fetches(data_dir):
    fetches = _load_sorted_fetches(data_dir, "info_pages")
    for fetch in fetches:
        attributes = parse_attributes(fetch["html"]) if fetch["usable"] else None
        fetch["attributes"] = attributes or {}
        fetch["name"] = fetch["attributes"].get("Name")
        rejection_reasons = {
            "unusable": not fetch["usable"],
            "no_table": attributes is None,
            "no_name": fetch["name"] is None,
            "name_mismatch": fetch["name"] != fetch["db_name"],
        }
        fetch["reason"] = next(
            (reason for reason, applies in rejection_reasons.items() if applies), None
        )
    return fetches


def accepted_per_system(data_dir, latest=False):
    fetches = info_fetches(data_dir)[:: 1 if latest else -1]
    return {
        (fetch["snapshot_month"], fetch["name"]): fetch
        for fetch in fetches
        if fetch["reason"] is None
    }


def info_ingest(data_dir):
    for key, fetch in accepted_per_system(data_dir).items():
        yield *key, fetch["fetch_id"], *map(fetch["attributes"].get, PROFILE), len(
            fetch["attributes"]
        )


def info_ingest_resume(data_dir, month="202606"):
    columns = [name.lower().replace(" ", "_").replace("-", "_") for name in PROFILE]
    ranking_links = {
        (r["dbms"], r["dbms_insitelink"])
        for r in load(data_dir, "ranking_rows")
        if r["snapshot_month"] == month
    }
    records = {}
    for fetch in reversed(info_fetches(data_dir)):
        if (
            fetch["snapshot_month"] == month
            and fetch["name"]
            and (fetch["name"], fetch["url"]) in ranking_links
        ):
            records[fetch["name"]] = ("resumed", *map(fetch["attributes"].get, PROFILE))
    for record in sorted(
        load(data_dir, "info_records"), key=lambda record: record["record_id"]
    ):
        if record["snapshot_month"] == month:
            records[record["system_name"]] = ("stored", *map(record.get, columns))
    return [(name, *values) for name, values in records.items()]
