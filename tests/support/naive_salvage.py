"""Reference implementation of damaged page recovery: split html.parser events into rows and cells, then parse each cell."""

import re
from collections import Counter
from html.parser import HTMLParser

from tests.support.naive_pages import Element
from tests.support.tables import load


class HtmlEventParser(HTMLParser):
    """Collect tag and text events in order. The parser is never closed, so an incomplete tag or comment is not emitted."""

    def __init__(self, html):
        super().__init__()
        self.found = [("start", {})]
        self.feed(html)

    def handle_starttag(self, tag, attributes):
        self.found.append((tag, dict(attributes)))

    def handle_endtag(self, tag):
        self.found.append((f"/{tag}", {}))

    def handle_comment(self, data):
        self.found.append(("comment", {}))

    def handle_data(self, data):
        last_tag = self.found[-1][0]
        if last_tag not in ("script", "style"):
            self.found.append(
                ("text", self.found.pop()[1] + data if last_tag == "text" else data)
            )


def extract_table_events(html):
    """Return the events in the `tools` table, each with its table nesting depth, and whether the table is closed."""
    events = iter(HtmlEventParser(html).found)
    table_events = []
    depth = 0
    if any(
        tag == "table" and "tools" in value.get("class", "").split()
        for tag, value in events
    ):
        for tag, value in events:
            depth += (tag == "table") - (tag == "/table")
            if depth < 0:
                return table_events, True
            table_events.append((tag, value, depth))
    return table_events, False


def extract_complete_cells(events, is_closed):
    """Yield (row number, element) for each cell that is not truncated."""
    boundaries = [
        i
        for i, (tag, _, depth) in enumerate(events)
        if not depth and tag.lstrip("/") in ("tr", "td", "th")
    ]
    row_no = 0
    for start, end in zip(boundaries, boundaries[1:] + [len(events)] * is_closed):
        tag, attributes, _ = events[start]
        row_no += tag in ("tr", "/tr")
        cell = innermost = Element(tag, attributes)
        for inner_tag, value, _ in events[start + 1 : end]:
            if inner_tag == "text":
                innermost.children.append(value)
            elif inner_tag == "span":
                innermost.children.append(Element(inner_tag, value, innermost))
                innermost = innermost.children[-1]
            elif inner_tag == "/span":
                innermost = innermost.parent or cell
        yield row_no, cell


def extract_attributes(cells):
    names_by_row, attributes = {}, {}
    for row_no, cell in cells:
        if cell.is_a("td", "attribute"):
            names_by_row[row_no] = re.sub(" +", " ", cell.text("span").strip())
        elif (name := names_by_row.get(row_no)) and cell.is_a("td", "value", "header"):
            attributes[name] = cell.joined(",", "span")
            if name.lower() == "license":
                notes = [span.joined(",", "span") for span in cell.find_all("span")]
                attributes[f"{name}_info"] = ";".join(filter(None, notes))
    return {
        name: re.sub(" +", " ", value) or None for name, value in attributes.items()
    }


def broken_page_salvage(data_dir):
    for table in ("info_pages", "damaged_pages"):
        for fetch_id, fetch in {
            fetch["fetch_id"]: fetch for fetch in load(data_dir, table)
        }.items():
            html = fetch["html"] or ""
            if (
                fetch["http_status"] not in (200, None)
                or "challenge.js" in html.lower()
            ):
                continue
            events, is_closed = extract_table_events(html.replace("&shy;", ""))
            tag_counts = Counter(tag for tag, _, _ in events)
            is_balanced = all(
                tag_counts[tag] <= tag_counts[f"/{tag}"]
                for tag in ("tr", "td", "th", "span", "a", "b")
            )
            is_complete = "</html>" in html.lower()
            if not (is_complete and is_closed and is_balanced):
                for pair in extract_attributes(
                    extract_complete_cells(events, is_closed)
                ).items():
                    yield table, fetch_id, *pair, (
                        "unclosed" if is_complete else "cut_off"
                    )
