import sys

import pytest
from pyspark.sql import functions as F

from catalogflow.columns import FEATURE_COLUMNS, make_names_unique
from catalogflow.functions import codes, months, numbers, text
from tests.support.awkward_tables import NBSP, WIDE_SPACE

CASES = {
    text.trim: {f"\t{NBSP}a  b{WIDE_SPACE}\n": "a  b", " ": "", None: None},
    text.collapse_spaces: {f" a{NBSP}\tb\n": " a b ", None: None},
    text.name_key: {
        f" Alpha{NBSP} DB\n": "Alpha DB",
        WIDE_SPACE: None,
        "": None,
        None: None,
    },
    text.list_items: {f"a b,,{NBSP}c ,a b, ": ["a b", "c", "a b"], "": [], None: []},
    text.list_items_with_blanks: {"a, ,b,": ["a", "", "b", ""], "": [""], None: []},
    numbers.whole_part: {
        **{"2004": 2004, "2004.0": 2004, "1.9": 1, ".5": 0, "5.": 5, "0" * 30 + "7": 7},
        **dict.fromkeys(
            ["-5", "", ".", "1.2.3", "2004a", " 2004", "2004\n", "9" * 19, None]
        ),
    },
    numbers.last_year: {
        "11.4, July 2018": 2018,
        "123456789": 5678,
        "0012": 12,
        "none": None,
        None: None,
    },
    numbers.exact_integer: {
        **{" 07 ": 7, "7.": 7, "-7.00": -7, "+7": 7, "-9223372036854775808": -(2**63)},
        **dict.fromkeys(["7.5", "1e3", "#7", "9223372036854775808", "", None]),
    },
    numbers.printed_rank: {"7.": 7, "7": 7, "7.0": None, "n/a": None},
    numbers.printed_score: {
        "1.50": 1.5,
        "3": 3.0,
        **dict.fromkeys(["3.", "-1", "NaN", "1e3", "9" * 400]),
    },
    numbers.printed_change: {"+0.36": 0.36, "-0.01": -0.01, "±0": 0.0, "n/a": None},
    codes.license_code: {
        "Open Source": "Y",
        "COMMERCIAL": "N",
        "Open Source ": "open source ",
        "Y": "y",
        None: None,
    },
    codes.yes_no_code: {"Yes": "Y", "no": "N", "Partly": "partly", None: None},
    codes.says_yes: {"y_mirror": True, " Y": False, None: False},
    codes.repo_link_halves: {
        " acme/db ": ["acme", "db"],
        **dict.fromkeys(["a/b/c", "a b/c", "/x", "-", None]),
    },
    months.month_stamp: {"202606": "Jun-2026", "202609": "Sep-2026"},
    months.parse_stamp: {
        "May-2026": "202605",
        "Dec-1999": "199912",
        **dict.fromkeys(["may-2026", "May-26", "", None]),
    },
}


def apply_column_function(spark, function, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(df.select("value", function(F.col("value"))).collect())


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    assert apply_column_function(spark, function, CASES[function]) == CASES[function]


def test_python_and_spark_whitespace_definitions_match(spark):
    all_chars = "".join(
        chr(code) for code in range(sys.maxunicode) if not 0xD800 <= code <= 0xDFFF
    )
    whitespace = apply_column_function(
        spark,
        lambda column: F.regexp_replace(column, f"[^{text.SPACE}]+", ""),
        [all_chars],
    )
    assert whitespace[all_chars] == text.WHITE_SPACE


def test_delimited_list_is_normalised_and_ignored_items_are_dropped(spark):
    def normalise_list(column):
        return text.join_list_items(text.list_items(column, ignoring=["Multi-model"]))

    cases = {"Mesh, Multi-model ,Grid": "Mesh,Grid", "Multi-model": None, None: None}
    assert apply_column_function(spark, normalise_list, cases) == cases


@pytest.mark.parametrize("steps", [-25, -12, -1, 0, 1, 13])
def test_python_and_spark_month_shifts_match(spark, steps):
    expected = {
        month: months.add_months(month, steps)
        for month in ["202601", "202606", "202612", "099901"]
    }
    assert (
        apply_column_function(
            spark, lambda month: months.shift_month(month, steps), expected
        )
        == expected
    )
    assert (
        apply_column_function(
            spark,
            lambda month: months.format_month(month, "yyyyMM", steps=steps),
            expected,
        )
        == expected
    )


def test_month_shift_clamps_to_month_end(spark):
    def subtract_month(date_col):
        return months.format_month(
            date_col, "d MMM yyyy", given_as="yyyy-MM-dd", steps=-1
        )

    assert apply_column_function(spark, subtract_month, ["2024-03-31"]) == {
        "2024-03-31": "29 Feb 2024"
    }


@pytest.mark.parametrize("month", ["2026-06", "202613", "202600", "20266", ""])
def test_invalid_month_setting_is_rejected(month):
    with pytest.raises(ValueError, match="yyyyMM"):
        months.get_month_headers(month)


def test_column_names_are_made_unique_ignoring_case():
    assert make_names_unique(["a", "A", "a_2", "b"], taken=["B"]) == [
        "a",
        "A_2",
        "a_2_2",
        "b_2",
    ]


def test_feature_columns_exclude_list_attributes():
    assert (len(FEATURE_COLUMNS), FEATURE_COLUMNS[0], FEATURE_COLUMNS[-1]) == (
        17,
        "data_scheme",
        "user_concepts",
    )
