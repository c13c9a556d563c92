"""Small synthetic input tables made up almost entirely of edge cases.

The data is skewed: one name, one ranking list and one URL each account for about a third of their table. Months have
gaps, names differ only in whitespace or case, and pages and sheets use unusual but valid HTML and CSV syntax.
"""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from html import escape

from catalogflow.columns import ATTRIBUTE_COLUMNS, EDITABLE_COLUMNS, TECHNOLOGY_COLUMNS
from catalogflow.functions.conflicts import CATALOGUE_CONFLICT_MARKER
from tests.support.tables import LABELLED_TEXT_COLUMNS

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
PADDING = "<p>" + "filler " * 150 + "</p>"

EDGE_CASE_NAMES = [
    *[
        "Alpha DB",
        " Alpha  DB",
        f"Alpha{NBSP}DB{WIDE_SPACE}",
        "Alpha DB\n",
        "alpha db",
        "AlphaDB",
        "Alpha DB 2",
    ],
    *[
        "Uni,Verse",
        'Say "hi"',
        "back\\slash",
        "Étagère",
        "Etagere",
        "数库",
        "数据库",
        "\N{ROCKET}Base",
        "Base",
        "a",
        "b",
    ],
    *["", "  ", None],
]
LABELS = [
    "Tabular",
    "Pair-map",
    "Pair map",
    "Mesh",
    "mesh",
    "Grid",
    "Grid tile",
    "v1.`x`",
    "Étagère",
    "Spool",
]
MODEL_NAMES = [
    *[
        "Tabular DBMS",
        "Pair-map store",
        "Pair-map stores",
        "Mesh DBMS",
        "Grid DBMS",
        "Grid tile store",
        "Queue keeper",
    ],
    *[
        "Mesh",
        "Reel",
        "mostly Grid tile work",
        "a Multi-model Mesh core",
        "like a Queue keeper",
        "plain files",
    ],
]
RANKED_MONTHS = [
    "202411",
    "202412",
    "202501",
    "202506",
    "202602",
    "202603",
    "202605",
    "202606",
]
NUMBERS = [
    *["7", "07", "7.", "7.0", f" 7{NBSP}", "7\n", "+7", "-3"],
    *[
        "7.5",
        ".5",
        "1e3",
        "#7",
        "9" * 20,
        "\N{ARABIC-INDIC DIGIT SEVEN}",
        "",
        " ",
        None,
    ],
]
LICENSES = [
    "Open Source",
    "OPEN SOURCE",
    "commercial",
    "open source ",
    "Y",
    "Libre",
    "",
    None,
]
LINKS = [
    "acme/db",
    "Acme/DB",
    f" acme/other{NBSP}",
    "solo/x",
    "a/b/c",
    "a b/c",
    "/x",
    "-",
    " - ",
    "",
    None,
]
FLAGS = ["Y", "Y", "N", "y_mirror", "Y ", "?", None, None]


class _RowGenerator(random.Random):
    def name(self):
        return self.choice(
            ["Hot", self.choice(EDGE_CASE_NAMES), f"System {self.randrange(150)}"]
        )

    def link(self, name):
        bad_links = [
            None,
            "https://site.example/shared",
            f"https://site.example/System {self.randrange(150)}",
        ]
        return (
            self.choice(bad_links)
            if self.random() < 0.05
            else f"https://site.example/{name}"
        )

    def time(self):
        return datetime(2026, 6, 30, 20, tzinfo=UTC) + timedelta(
            minutes=30 * self.randrange(20)
        )

    def items(self, pool):
        chosen = self.choices([*pool, ""], k=self.randrange(4))
        return self.choice([",", ", ", f"{NBSP},\t"]).join(chosen) if chosen else None

    def maybe(self, value):
        return None if self.random() < 0.15 else value

    def with_copies(self, rows):
        rows = (
            rows + self.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 2)
        )
        self.shuffle(rows)
        return rows

    def ranking_row(self, row_id):
        name = self.name()
        return {
            "row_id": row_id,
            "snapshot_month": self.choice([*RANKED_MONTHS, "202606", "202606"]),
            "ranking_id": self.choice([1, self.randrange(5), self.randrange(5)]),
            "dbms": name,
            "database_model": self.items([*LABELS, "Multi-model", "Multi-model"]),
            "multi_model_info": self.items(MODEL_NAMES),
            "dbms_insitelink": self.link(name),
            "overall_rank": self.maybe(self.randrange(1, 30)),
            "rank_last_month": self.maybe(self.randrange(1, 30)),
            "score": self.maybe(self.randrange(12) * 7 / 100),
            "score_change_month": self.maybe(self.randrange(-3, 4) * 7 / 100),
            "crawled_at": self.time(),
        }

    def info_record(self, record_id):
        return {
            **{
                name: self.choice(["yes", "no", "no", "", NBSP, None])
                for name in ATTRIBUTE_COLUMNS
            },
            **{
                name: self.items(["C", "c", "Go", "C++"]) for name in TECHNOLOGY_COLUMNS
            },
            "record_id": record_id,
            "snapshot_month": self.choice(
                ["202412", "202501", "202604", "202605", "202606"]
            ),
            "crawled_at": self.time(),
            "system_name": self.choice(
                [
                    self.choice(["Hot", *EDGE_CASE_NAMES[:-1]]),
                    f"System {self.randrange(150)}",
                ]
            ),
            "description": self.maybe(
                self.choice(["keeps rows", "walks graphs\r\nfast", "\N{ROCKET}", ""])
            ),
            "primary_database_model": self.choice(
                ["Mesh DBMS", "Tabular DBMS", "(all)", None]
            ),
            "developer": self.choice(
                ["Acme Labs", f"ACME{NBSP} labs ", "Öko", " ", None]
            ),
            "initial_release": self.choice(
                ["2004", "2004.0", "2004.5", "1990s", "1.2.3", ".", *NUMBERS]
            ),
            "current_release": self.choice(
                ["11.4, July 2025", "123456789", "v2026", "2026, 0012", "1.0", None]
            ),
            "license": self.choice(LICENSES),
            "cloud_based_only": self.choice(["Yes", "NO", "no ", "partly", None]),
            "mapreduce": None,
        }

    def labelled_row(self, entry_id):
        name = self.choice(
            [self.choice(["Hot", *EDGE_CASE_NAMES]), f"System {self.randrange(150)}"]
        )
        conflicts = [
            CATALOGUE_CONFLICT_MARKER.join(values)
            for values in (["a", "b"], ["", "b ", ""], ["a", "A", "a"])
        ]
        texts = [
            "0",
            "1",
            "Y",
            "Acme Labs",
            ' two\r\nlines\r, "quoted" \\',
            "",
            None,
            self.choice(conflicts),
        ]
        return {
            **{column: self.choice(texts) for column in LABELLED_TEXT_COLUMNS},
            **{
                column: self.choice(NUMBERS)
                for column in ("overall_rank", "initial_release_recalc", "score")
            },
            **self.manual_labels("has_github_repo"),
            "entry_id": entry_id,
            "snapshot_month": self.choice(["202412", "202603", "202604", "202605"]),
            "dbms": name,
            "dbms_insitelink": self.link(name),
            "category_label": self.choice([*LABELS, None, *conflicts]),
        }

    def manual_labels(self, repo_flag_column):
        return {
            repo_flag_column: self.choice(FLAGS),
            "has_company": self.choice(FLAGS),
            "github_repo_link": self.choice(LINKS),
            "org_name": self.choice(["acme", "Acme", "-", None]),
            "repo_name": self.choice(["db", "db", "other", None]),
        }

    def legacy_row(self, legacy_id):
        return {
            **{
                flag: self.choice([0, 1, None])
                for flag in ("flag_tabular_dbms", "flag_pair_map", "flag_mesh")
            },
            **self.manual_labels("is_open_source"),
            "legacy_id": legacy_id,
            "category": self.items(["Tabular DBMS", "Pair-map", "MESH", "Multi-model"]),
            "system_name": self.choice(
                [
                    self.choice(["Hot", *EDGE_CASE_NAMES]),
                    f"System {self.randrange(150)}",
                ]
            ),
            "overall_rank": self.maybe(self.randrange(100)),
        }

    def fetch(self, fetch_id, css_class, rows):
        decoy = f'<table class="{css_class}"><tr><td class="attribute">Name</td><td class="value">Decoy</td></tr></table>'
        prefixes = [
            "",
            f"<!-- {decoy} -->",
            f"<script>x = '{decoy}'</script>",
            decoy.replace(css_class, f"{css_class}_ad", 1),
        ]
        prefixes += [f"<a title='<table class={css_class}>'>1 < 2</a>"]
        start_tags = [
            f'<table class="{css_class}">',
            f"<TABLE id=t CLASS='wide  {css_class}'><tbody>",
            f"<table class={css_class}>",
        ]
        start_tags += ['<table class="other">'] * (self.random() < 0.2)
        html = (
            self.choice(prefixes)
            + self.choice(start_tags)
            + "\n".join(f"<tr>{row}</tr>" for row in rows)
            + "</table>"
        )
        unusable_pages = [
            None,
            "",
            (html + PADDING)[:1000],
            html + PADDING + "<script src=CHALLENGE.js></script>",
        ]
        return {
            "fetch_id": fetch_id,
            "fetched_at": self.time(),
            "http_status": self.choice([200] * 20 + [202, 404, None]),
            "html": (
                self.choice(unusable_pages)
                if self.random() < 0.1
                else html + PADDING + decoy * (self.random() < 0.5)
            ),
        }

    def ranking_page(self, fetch_id):
        def make_infobox(text):
            return f'<span class="infobox infobox_r">{text}</span>'

        def make_name_cell():
            name = self.name() or ""
            link = f'<a href=" {escape(self.link(name) or "")}">{escape(name)}{make_infobox("note")}</a><a href="/compare"></a>'
            unlinked = "<span><a href=/ad>ad</a></span>" + escape(name)
            return f'<th class="pad-l">{self.choice([link, link, unlinked])}</th>'

        def make_model_cell():
            names = "<br> ".join(
                self.choices(
                    [*MODEL_NAMES, "", "<span>inner</span>"], k=self.randrange(4)
                )
            )
            infoboxes = self.choice(
                [
                    "",
                    f'<span class="info">{make_infobox(names)}</span>',
                    make_infobox(names) + make_infobox("second"),
                ]
            )
            return f'<th class="small pad-r">{self.items([*LABELS, "<a>Multi-model</a>"]) or ""} {infoboxes}</th>'

        def numeric_cell_factory(*texts):
            return lambda: "".join(f"<td>{self.choice(texts)}</td>" for _ in range(2))

        colspan = self.choice(["2"] * 12 + ["3", "two", ""])
        months = self.sample(
            [
                "<td>Jul<br>2026</td>",
                "<td> Jun <br/><br> 2026</td>",
                "<td>Jul<br>2026</td>",
            ],
            2,
        )
        groups = [
            (
                f'<td colspan="{colspan}">Rank</td>',
                months,
                numeric_cell_factory("7.", "&nbsp;12", "n/a", "", "9" * 20, "7.."),
            ),
            ("<th rowspan=2>DBMS</th>", [], make_name_cell),
            (
                self.choice(
                    ["<th colspan=0>Database <b>Model</b></th>"] * 5
                    + ["<th> Models</th>"]
                ),
                [],
                make_model_cell,
            ),
            (
                "<td colspan=2>Score</td>",
                months,
                numeric_cell_factory(
                    "1.50", "<span>3</span>", "3.", "-1", "9" * 400, "&plusmn;0"
                ),
            ),
        ]
        groups = self.sample(groups, self.choice([4, 4, 4, 3]))
        body = [
            "".join(make_cells() for _, _, make_cells in groups)
            for _ in range(self.randrange(9))
        ]
        body.insert(
            self.randrange(len(body) + 1),
            self.choice(["<td colspan=6>advert</td>", "", *body]),
        )
        header = [
            "".join(heading for heading, _, _ in groups),
            "".join(sub for _, subs, _ in groups for sub in subs),
        ]
        rows = [f"<td>{self.choice([len(body), 77])} systems</td>", *header, *body][
            : self.choice([99] * 12 + [2, 3])
        ]
        page_no = self.choice([0, self.randrange(25), self.randrange(25)])
        return {
            **self.fetch(fetch_id, "dbi", rows),
            "snapshot_month": self.choice(["202607", "202607", "202608"]),
            "ranking_id": page_no // 2,
            "url": f"https://site.example/ranking/{page_no}",
        }

    def info_page(self, fetch_id):
        names = [
            "Developer",
            "Devel&shy;oper",
            "developer",
            "Initial   release",
            "License <span>?</span>",
            "LICENSE",
        ]
        names += [
            "License_info",
            "Cloud-based only",
            "Website",
            "Backup <a>methods</a>",
            "Storage tiers",
            "v1.x",
            " ",
        ]
        values = ["Open Source", "2004", "a  <b>b</b> &amp; c<br><br>d&nbsp;", ""]
        values += ["1 < 2 <!-- x --> 3", "yes<span></span>"]
        values += [
            "commercial<span>x<span>y<br>z</span>w</span>",
            "<table><tr><td>Score</td><td>1</td></tr></table>",
        ]

        def make_attribute_row(name, value):
            css_class = self.choice(["attribute"] * 12 + ["attribute external_att"])
            cell = f'<td class="{self.choice(["value"] * 9 + ["header", "other"])}">{value}</td>'
            return f'<td class="{css_class}">{name}</td>{cell}' + self.choice(
                [""] * 12 + ['<td class="value">later</td>']
            )

        name = self.name()
        display_name = self.choice([name] * 5 + [self.name()]) or ""
        rows = [
            make_attribute_row(self.choice(names), self.choice(values))
            for _ in range(self.randrange(7))
        ]
        rows += [
            make_attribute_row("Name", escape(display_name)),
            make_attribute_row("Ranking Trend Chart", self.randrange(9)),
        ]
        return {
            **self.fetch(fetch_id, "tools", self.sample(rows, len(rows))),
            "snapshot_month": self.choice(["202606", "202607"]),
            "db_name": name,
            "url": self.link(name) or "https://site.example/",
        }

    def sheet(self, sheet_id):
        optional_columns = [
            *EDITABLE_COLUMNS,
            "DBMS",
            "note",
            "Score_May-2026",
            "Score_may-2026",
            "Score_",
            "Rank_May-2026",
        ]
        header = self.sample(optional_columns, self.randrange(1, 8)) + ["DBMS"] * (
            self.random() < 0.8
        )
        self.shuffle(header)
        cells = [
            "Y",
            " N ",
            "",
            "7.0",
            "a,b",
            'say "x"',
            '"',
            "two\r\nlines\n\nhere",
            "back\\",
        ]
        line_end = self.choice(["\n", "\r\n"])
        buffer = io.StringIO()
        buffer.write(
            self.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}"])
            + self.choice(["", line_end])
        )
        writer = csv.writer(
            buffer,
            lineterminator=line_end,
            quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(header)
        for _ in range(self.randrange(8)):
            record = [
                self.name() if heading == "DBMS" else self.choice(cells)
                for heading in header
            ]
            writer.writerow(
                self.choice([record] * 4 + [record[:-1], [*record, ""], [], [" "]])
            )
        content = self.choice(
            [buffer.getvalue()] * 6
            + [buffer.getvalue().removesuffix(line_end)] * 6
            + ["", "\r\n", None]
        )
        return {
            "sheet_id": sheet_id,
            "file_name": "labels.csv",
            "saved_at": self.time(),
            "csv_text": content,
        }


def generate_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    generator = _RowGenerator(seed)

    def generate_rows(row_factory, count):
        return [
            row_factory(row_id)
            for row_id in generator.sample(range(1, 3 * count), count)
        ]

    def generate_label_rows(pairs):
        label_rows = [
            {"category_label": label, "category_name": name, "line_no": 10 * index}
            for index, (label, name) in enumerate(pairs)
        ]
        return generator.sample(label_rows, len(label_rows))

    stored_labels = [
        ("Tabular", "Old name"),
        ("Spool", "Queue keeper"),
        ("Mesh", None),
        ("Rowset", "Tabular DBMS"),
    ]
    stored_labels += [
        ("Punch", "Deck store"),
        ("Card", "Deck store"),
        ("Reel", None),
        ("Tape", ""),
    ]
    return {
        "ranking_rows": generate_rows(generator.ranking_row, 1800),
        "info_records": generate_rows(generator.info_record, 400),
        "labelled_catalogue": generate_rows(generator.labelled_row, 500),
        "legacy_catalogue": generate_rows(generator.legacy_row, 150),
        "ranking_pages": generator.with_copies(
            generate_rows(generator.ranking_page, 150)
        ),
        "info_pages": generator.with_copies(generate_rows(generator.info_page, 500)),
        "label_sheets": generator.with_copies(generate_rows(generator.sheet, 100)),
        "category_labels": generate_label_rows(stored_labels),
        "starter_labels": generate_label_rows(
            [
                ("Tabular DBMS", "Tabular DBMS"),
                ("Spool", "Spool keepers"),
                ("Abacus", "Frames"),
            ]
        ),
    }
