"""Extract cell text from one HTML table per page.

Spark's regular expressions cannot parse nested tables and spans, so this step runs in Python on Arrow batches.
It only extracts text from the markup; validation, column naming and type casting happen downstream in Spark.
"""

import re
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import lru_cache, partial
from html import unescape
from operator import length_hint
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from catalogflow.functions.text import WHITE_SPACE

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches any non-text token: an end tag, a comment, a whole script or style element, a start tag or a declaration.
_ANY_MARKUP = r"""/[^>]*+>?
    | (?:t[dhr]|span|br|li|a|img)(?:[ ][a-z]++="[^"]*+"|)>  # The usual start tags, which need no loop.
    | !--.*?(?:-->|\Z)
    | (?i:script(?=[\s>]).*?(?:</script\s*>|\Z))
    | (?i:style(?=[\s>]).*?(?:</style\s*>|\Z))
    | [a-zA-Z][^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+'|)[^>=]*+)*+>?
    | [!?][^>]*+>?"""
_MARKUP = re.compile(f"<({_ANY_MARKUP})", re.DOTALL | re.VERBOSE)
# A cell's end tag is redundant before the next cell or the row's end tag, so the pair is matched as one token.
_CELL_ENDS = ("/td><", "/th><")
_JOINED_MARKUP = re.compile(
    rf"""<(/t[dh]><(?:/tr|t[dh](?:[ ]class="[^"]*+"|))> | {_ANY_MARKUP})""",
    re.DOTALL | re.VERBOSE,
)
_TAG_NAME = re.compile(r"/?[^\s/>]*")
_ATTRIBUTE = re.compile(r"""([^\s/=>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_PLAIN_LINK = re.compile(r'a href="([^"&]*)">')
_ROW_AND_CELL_TAGS = frozenset({"tr", "/tr", "td", "/td", "th", "/th"})
_PAIRED_TAGS = ("tr", "td", "th", "span", "a", "b")
# Eight digits already exceed the Unicode range, and Python rejects integer strings with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Parsed pages use far more memory as Python objects, so tasks emit a batch after this many characters of HTML.
SLICE_CHARACTERS = 1 << 19
# Spark's default page batches are tens of megabytes each, and a task holds two in memory at a time.
BATCH_BYTES = 4 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Selects a table by CSS class name, or by a tag with attributes, such as ("div", {"id": "main"}).
Selector = str | tuple[str, Mapping[str, str]]


class Cell:
    """A parsed td or th: all text fragments, those outside spans, each span's class and own text, and the first link.

    `pieces` and `main_pieces` reference the same list until the first span opens.
    """

    __slots__ = ("tag", "attributes", "pieces", "main_pieces", "spans", "link")

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag = tag
        self.attributes = attributes
        self.pieces: list[str] = []
        self.main_pieces = self.pieces
        self.spans: Sequence[tuple[str | None, list[str]]] = ()
        self.link: str | None = None


class Table(NamedTuple):
    """A table's top-level rows and inner markup tokens. `markup` is None if the table is never closed."""

    rows: list[list[Cell]]
    markup: list[str] | None

    @property
    def damage(self) -> str | None:
        """'cut_off' if the table is truncated, 'unclosed_tags' if a paired tag is missing an end tag, else None."""
        if self.markup is None:
            return "cut_off"
        tag_counts = Counter(
            _TAG_NAME.match(markup)[0].lower()
            for markup in self.markup
            if not markup.endswith("/>")
        )
        tag_counts.update(
            _parse_tag(markup)[0]
            for markup in self.markup
            if markup.startswith(_CELL_ENDS)
        )
        return (
            "unclosed_tags"
            if any(tag_counts[tag] > tag_counts[f"/{tag}"] for tag in _PAIRED_TAGS)
            else None
        )


def _parse_tag(markup: str, selected_tag: str = "table") -> tuple[str, dict[str, str]]:
    """Return a tag's lowercase name ('/'-prefixed for end tags) and attributes. A <span/> gets an empty name."""
    if link_match := _PLAIN_LINK.fullmatch(markup):
        return "a", {"href": link_match[1]}
    if markup.startswith(_CELL_ENDS):
        markup = markup.partition("<")[2]
    name = _TAG_NAME.match(markup)[0].lower()
    matches = (
        _ATTRIBUTE.findall(markup, len(name))
        if name in (selected_tag, "td", "th", "span", "a")
        else []
    )
    attributes = {
        key.lower(): _unescape_attribute("".join(value))
        for key, *value in reversed(matches)
    }
    if "class" in attributes:
        attributes["class"] = " ".join(attributes["class"].split())
    return "" if name == "span" and markup.endswith("/>") else name, attributes


def _unescape(text: str) -> str:
    return unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text) if "&#" in text else text)


def _unescape_attribute(value: str) -> str:
    """Unescape only semicolon-terminated entities, so the '&reg' in a URL's '&region=' is not decoded."""
    return (
        re.sub(r"&#?\w+;", lambda entity: _unescape(entity[0]), value)
        if "&" in value
        else value
    )


def _parse_selector(selector: Selector) -> tuple[str, dict[str, str]]:
    tag, attributes = (
        ("table", {"class": selector}) if isinstance(selector, str) else selector
    )
    return tag.lower(), {name.lower(): value for name, value in attributes.items()}


def _matches_attributes(attributes: dict[str, str], expected: dict[str, str]) -> bool:
    """Return whether all expected CSS classes are present and all other expected attributes match exactly."""
    has_class = set(expected.get("class", "").split()) <= set(
        attributes.get("class", "").split()
    )
    return has_class and all(
        attributes.get(name) == value
        for name, value in expected.items()
        if name != "class"
    )


def _skip_to_table(
    tokens: Iterator[tuple], target_tag: str, target_attributes: dict[str, str]
) -> bool:
    depth = 0
    for (tag, attributes), _ in tokens:
        if tag == target_tag and (
            depth or _matches_attributes(attributes, target_attributes)
        ):
            depth += 1
        elif depth and tag == f"/{target_tag}":
            depth -= 1
        if depth and tag == "table":
            return True
    return False


def find_table(
    html: str, selector: Selector, tag_parser: Callable | None = None
) -> Table | None:
    """Parse the first table that the selector matches or encloses. Nested tables are flattened into cell text.

    As in a browser, a new cell or row implicitly closes the previous one. A truncated final tag or cell is dropped.
    """
    target_tag, target_attributes = _parse_selector(selector)
    parts = (_MARKUP if target_tag in ("td", "th") else _JOINED_MARKUP).split(html)
    markup = parts[1::2]
    if markup and not markup[-1].endswith(">"):
        markup.pop()
    markup_iter = iter(markup)
    tokens = zip(
        map(tag_parser or partial(_parse_tag, selected_tag=target_tag), markup_iter),
        parts[2::2],
    )
    if not _skip_to_table(tokens, target_tag, target_attributes):
        return None

    rows = []
    open_spans = None
    nesting_depth = 0
    start = len(markup) - length_hint(markup_iter)
    row = cell = None
    for (tag, attributes), text in tokens:
        if tag in _ROW_AND_CELL_TAGS and not nesting_depth:
            if tag == "td" or tag == "th":
                if row is None:
                    rows.append(row := [])
                row.append(cell := Cell(tag, attributes))
                open_spans = None
                if text:
                    cell.pieces.append(_unescape(text) if "&" in text else text)
                continue
            cell = None
            if tag == "tr":
                rows.append(row := [])
            elif tag == "/tr":
                row = None
            continue
        if tag == "table":
            nesting_depth += 1
        elif tag == "/table":
            if not nesting_depth:
                return Table(
                    rows, markup[start : len(markup) - length_hint(markup_iter)]
                )
            nesting_depth -= 1
        elif cell is None:
            continue
        elif tag == "span":
            if open_spans is None:
                open_spans, cell.spans, cell.main_pieces = [], [], cell.pieces.copy()
            open_spans.append([])
            cell.spans.append((attributes.get("class"), open_spans[-1]))
        elif tag == "/span" and open_spans:
            open_spans.pop()
        elif tag == "a" and cell.link is None and not open_spans:
            cell.link = attributes.get("href")
        if text and cell:
            text = _unescape(text) if "&" in text else text
            cell.pieces.append(text)
            if open_spans is not None:
                (open_spans[-1] if open_spans else cell.main_pieces).append(text)
    if cell:
        row.pop()
    return Table(rows, None)


def _join_stripped(pieces: list[str], separator: str) -> str:
    if len(pieces) == 1:
        return pieces[0].strip(WHITE_SPACE)
    return separator.join(
        [trimmed for piece in pieces if (trimmed := piece.strip(WHITE_SPACE))]
    )


def _collapse_spaces(text: str) -> str:
    return re.sub(" +", " ", text) if "  " in text else text


RANKING_TEXTS_SCHEMA = """struct<
    description: string,
    headings: array<struct<text: string, colspan: string>>,
    sub_headings: array<string>,
    body: array<struct<cells: array<string>, link: string, info_box: string>>>"""


def extract_ranking_texts(table: Table) -> tuple | None:
    """Extract a ranking table's description, two header rows and body. Return None if it has fewer than three rows."""
    if len(table.rows) < 3:
        return None
    description_row, header_row, subheader_row, *body_rows = table.rows
    return (
        next(
            ("".join(cell.pieces) for cell in description_row if cell.tag == "td"), ""
        ),
        [
            ("".join(cell.pieces), cell.attributes.get("colspan", "0"))
            for cell in header_row
        ],
        [
            _join_stripped(cell.pieces, "-")
            for cell in subheader_row
            if cell.tag == "td"
        ],
        [_parse_ranking_row(row) for row in body_rows],
    )


def _parse_ranking_row(row: list[Cell]) -> tuple:
    texts, link, info_box = [], "", ""
    for cell in row:
        css_class = cell.attributes.get("class") if cell.tag == "th" else None
        texts.append(
            "".join(cell.pieces if css_class is None else cell.main_pieces).strip(
                WHITE_SPACE
            )
            or None
        )
        if css_class == "pad-l" and cell.link is not None:
            link = cell.link.strip(WHITE_SPACE)
        elif css_class == "small pad-r":
            boxes = (
                _join_stripped(pieces, ",")
                for classes, pieces in cell.spans
                if classes == "infobox infobox_r"
            )
            info_box = next(boxes, info_box)
    return texts, link or None, info_box or None


ATTRIBUTE_TEXTS_SCHEMA = "struct<attributes: map<string, string>, damage: string>"


def make_attribute_extractor(
    attributes_with_notes: Iterable[str], check_markup: bool = True
) -> Callable[[Table], tuple]:
    """Build an extractor for an attribute table's name/value pairs, in page order. Duplicates keep the last value.

    For names in `attributes_with_notes` (case-insensitive), the value cell's spans become a '<name>_info' attribute.
    """
    names = frozenset(name.lower() for name in attributes_with_notes)
    return lambda table: (
        _extract_attribute_texts(table, names),
        table.damage if check_markup else None,
    )


def _extract_attribute_texts(
    table: Table, attributes_with_notes: frozenset[str]
) -> list[tuple[str, str | None]]:
    values = {}
    for row in table.rows:
        name = None
        for cell in row:
            css_class = cell.attributes.get("class") if cell.tag == "td" else None
            if css_class == "attribute":
                name = _collapse_spaces("".join(cell.main_pieces).strip(WHITE_SPACE))
            elif name and css_class in ("value", "header"):
                values[name] = (
                    _collapse_spaces(_join_stripped(cell.main_pieces, ",")) or None
                )
                if name.lower() in attributes_with_notes:
                    notes = [_join_stripped(pieces, ",") for _, pieces in cell.spans]
                    values[name + "_info"] = (
                        _collapse_spaces(_join_stripped(notes, ";")) or None
                    )
    return list(values.items())


def _iter_page_slices(pages: Iterable[str]) -> Iterator[list[str]]:
    page_slice, n_chars = [], 0
    for html in pages:
        page_slice.append(html)
        n_chars += len(html)
        if n_chars >= SLICE_CHARACTERS:
            yield page_slice
            page_slice, n_chars = [], 0
    if page_slice:
        yield page_slice


def _with_page_cache(
    read_page: Callable[[str], tuple | None],
) -> Callable[[str], tuple | None]:
    """Add LRU caching to `read_page`, retaining at most one page longer than `SLICE_CHARACTERS`."""
    read_short = lru_cache(maxsize=16)(read_page)
    read_long = lru_cache(maxsize=1)(read_page)
    return lambda html: (
        read_long(html) if len(html) > SLICE_CHARACTERS else read_short(html)
    )


def parse_html_tables(
    pages_df: DataFrame,
    selector: Selector,
    extractor: Callable[[Table], tuple | None],
    schema_ddl: str,
) -> DataFrame:
    """Replace the `html` column with `table`, the result of `extractor` for each page (null if no table matches).

    If `BATCH_BYTES_CONF` is unset, this sets it to `BATCH_BYTES` for the rest of the session.
    """
    if pages_df.sparkSession.conf.get(BATCH_BYTES_CONF, None) is None:
        pages_df.sparkSession.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))
    spark_type = DataType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(spark_type)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Cache parsed tags and pages: a site reuses the same few tags, and a page may have many duplicates.
        tag_parser = lru_cache(maxsize=512)(
            partial(_parse_tag, selected_tag=_parse_selector(selector)[0])
        )

        @_with_page_cache
        def parse_page(html: str) -> tuple | None:
            table = find_table(html, selector, tag_parser)
            return table and extractor(table)

        for batch in batches:
            passthrough = batch.drop_columns("html")
            for pages in _iter_page_slices(
                html.as_py() or "" for html in batch["html"]
            ):
                yield passthrough[: len(pages)].append_column(
                    "table", pa.array(list(map(parse_page, pages)), arrow_type)
                )
                passthrough = passthrough[len(pages) :]
                # A whole script, comment or embedded image is one cache entry, so maxsize does not bound memory use.
                tag_parser.cache_clear()

    passthrough_fields = [field for field in pages_df.schema if field.name != "html"]
    return pages_df.mapInArrow(
        parse_batches,
        StructType([*passthrough_fields, StructField("table", spark_type)]),
    )
