"""Synthetic labelled findings for training until a team has reviewed its own. None is a real credential."""

import itertools
import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.llm.secret_features import DICTIONARY, DIGEST_WORDS, PROPERTY_WORDS
from catalogflow.llm.secret_patterns import (
    AMBIGUOUS_WORDS,
    KEY_PREFIXES,
    PASSWORD_WORDS,
    QUALIFIERS,
)

_HEX = "0123456789abcdef"
_BASE32 = string.ascii_uppercase + "234567"
_BASE62 = string.ascii_letters + string.digits
_SYLLABLES = [
    onset + vowel + coda
    for onset in (
        "",
        "b",
        "ch",
        "d",
        "g",
        "k",
        "l",
        "m",
        "qu",
        "r",
        "sch",
        "st",
        "t",
        "th",
    )
    for vowel in ("a", "e", "ei", "i", "o", "ou", "u", "é")
    for coda in ("", "n", "nd", "r", "t")
]

# Each template pairs value types with the contexts in which they are secrets or false positives, respectively.
_SECRET_TEMPLATES = [
    ("short_key hexadecimal opaque", "sure ambiguous"),
    ("hexadecimal opaque", "assigned"),
    ("opaque provider_key private_key", "prose"),
    ("provider_key", "sure ambiguous digest link property in_tests"),
    ("password short_password", "sure url_user"),
    ("password", "ambiguous"),
    ("word digits", "sure url_user"),
    ("phrase phrase_with_key", "sure_quoted"),
    ("phrase_with_key", "ambiguous_quoted"),
    ("password short_password short_key", "sentence"),
]
_FALSE_POSITIVE_TEMPLATES = [
    ("hexadecimal", "prose digest link"),
    ("opaque uuid", "digest link"),
    ("short_key", "in_tests"),
    ("uuid long_number camel_case capitals file_path", "prose"),
    ("link_path camel_case", "link assigned"),
    ("camel_case identifier placeholder code file_path", "sure ambiguous"),
    ("word", "ambiguous sentence"),
    ("digits designation", "ambiguous"),
    ("word digits designation file_path password", "property"),
    ("phrase", "ambiguous_quoted"),
    ("instruction", "sure_quoted"),
    ("placeholder", "url_user"),
]


class _RandomColumnGenerator:
    """Generates mutually independent pseudorandom columns, derived deterministically from the `id` column."""

    def __init__(self, seed: int):
        self._throws = itertools.count(seed << 16)

    def number(self, low: int, high: int) -> Column:
        """Return a random integer between `low` and `high`, inclusive."""
        return F.expr(self._throw(low, high))

    def text(
        self,
        parts: Sequence[str],
        min_parts: int = 1,
        max_parts: int = 1,
        separator: str = "",
    ) -> Column:
        """Join between `min_parts` and `max_parts` items sampled from `parts` with replacement."""
        options_sql = f"from_json({json.dumps(list(parts))!r}, 'array<string>')"
        part_sql = f"{options_sql}[{self._throw(0, len(parts) - 1, varying='place')}]"
        positions_sql = f"sequence(1, {self._throw(min_parts, max_parts)})"
        return F.expr(
            f"array_join(transform({positions_sql}, place -> {part_sql}), {separator!r})"
        )

    def one_of(self, *options: Column) -> Column:
        """Pick one of the string columns at random."""
        return F.elt(self.number(1, len(options)), *options)

    def _throw(self, low: int, high: int, varying: str = "0") -> str:
        return f"int(pmod(xxhash64(id, {next(self._throws)}, {varying}), {high - low + 1}) + {low})"


def generate_synthetic_findings(
    spark: SparkSession, rows_per_template: int = 300, seed: int = 0
) -> DataFrame:
    """Generate (value, path, before, after, is_secret) rows covering common secrets and false positives.

    Benign words are built from syllables instead of taken from the dictionary, so that an out-of-vocabulary word does
    not signal a secret.
    """
    rng = _RandomColumnGenerator(seed)
    prose = F.concat(rng.text(_SYLLABLES, 2, 6, " "), F.lit(" "))
    values_df = (
        spark.range(0, rows_per_template, numPartitions=1)
        .withColumn("words", prose)
        .withColumns(_generate_values(rng))
    )

    def build_finding(value_types: str, context_types: str, is_secret: bool) -> Column:
        context = F.element_at(
            F.array(*context_types.split()), rng.number(1, len(context_types.split()))
        )
        value = rng.one_of(*map(F.col, value_types.split()))
        return F.struct(
            value.alias("value"),
            context.alias("place"),
            F.lit(is_secret).alias("is_secret"),
        )

    findings = [build_finding(*template, True) for template in _SECRET_TEMPLATES] + [
        build_finding(*template, False) for template in _FALSE_POSITIVE_TEMPLATES
    ]
    return (
        values_df.withColumns(_places(rng))
        .select(F.inline(F.array(*findings)))
        .select("value", "place.*", "is_secret")
    )


def _generate_values(rng: _RandomColumnGenerator) -> dict[str, Column]:
    def randomize_case(text: Column) -> Column:
        return rng.one_of(text, text, F.initcap(text), F.upper(text))

    word = rng.text(_SYLLABLES, 1, 5)
    identifier = rng.text(DICTIONARY, 1, 4, "_")
    symbols, number = rng.text(["", "", "", "!", "#", "$%", "*&!"]), rng.text(
        string.digits, 1, 4
    )
    opaque = rng.text(_BASE62 + "+/", 20, 64)
    phrase = rng.text(_SYLLABLES, 2, 9, " ")
    password = F.concat(
        randomize_case(rng.text(_SYLLABLES, 2, 3)),
        rng.text(["", "", "", "@", "_"]),
        number,
        symbols,
    )
    provider_key = rng.one_of(
        F.concat(
            rng.text(KEY_PREFIXES[:2]),
            rng.one_of(rng.text(_BASE32, 16, 16), rng.text(_BASE32[:26], 16, 16)),
        ),
        F.concat(
            rng.text(KEY_PREFIXES[2:]),
            rng.text(_BASE62, 16, 48),
            rng.text(["", "", ".e30.c2ln"]),
        ),
    )
    capitalized = [token.title() for token in [*DICTIONARY, *_SYLLABLES[::9]]]
    base_path = F.concat_ws("/", rng.text(DICTIONARY, 1, 3, "/"), word)
    return {
        "hexadecimal": rng.text(_HEX, 32, 64),
        "opaque": opaque,
        "short_key": F.concat(
            rng.one_of(
                randomize_case(rng.text(_HEX, 12, 40)), rng.text(_BASE62, 10, 40)
            ),
            symbols,
        ),
        "password": password,
        "short_password": F.concat(
            rng.text(_BASE62, 2, 5),
            rng.text(string.digits),
            rng.text(_BASE62 + "@!", 1, 4),
        ),
        "provider_key": provider_key,
        "private_key": F.concat(
            F.lit("-----BEGIN PRIVATE KEY-----\n"), F.repeat(opaque, rng.number(1, 9))
        ),
        "phrase": rng.one_of(
            phrase, F.initcap(phrase), F.replace(phrase, F.lit(" "), F.lit(", "))
        ),
        "phrase_with_key": F.concat_ws(
            " ",
            word,
            rng.one_of(password, opaque, provider_key),
            rng.text(["", "; ok"]),
        ),
        "word": F.concat(
            randomize_case(word),
            rng.text(["", "", "", "", "!", "?", "'s", "-like", ":"]),
        ),
        "digits": rng.text(string.digits, 1, 8),
        "designation": F.concat(
            rng.text(string.ascii_uppercase, 1, 4), rng.text(["", "", "-"]), number
        ),
        "uuid": F.concat_ws(
            "-", *(rng.text(_HEX, width, width) for width in (8, 4, 4, 4, 12))
        ),
        "long_number": rng.text(string.digits, 20, 40),
        "capitals": F.upper(rng.text(_SYLLABLES, 5, 9)),
        "camel_case": F.concat(
            rng.text(capitalized, 4, 7), rng.text(["", "", "2", "V3", "64"])
        ),
        "identifier": rng.one_of(
            randomize_case(identifier), F.concat_ws("_", word, identifier)
        ),
        "placeholder": rng.one_of(
            F.replace(
                rng.text(["${@}", "$@", "<@>", "{{@}}", "%@%", "[@]", "(@"]),
                F.lit("@"),
                randomize_case(identifier),
            ),
            F.repeat(rng.text("xX*0."), rng.number(3, 32)),
        ),
        "code": F.concat(
            rng.one_of(word, identifier),
            rng.text(".(["),
            rng.one_of(identifier, F.lit("")),
        ),
        "file_path": F.concat(
            rng.text(["", "/", "./"]),
            base_path,
            rng.text(["", ".txt", "-2019", "_V2", "/10/31"]),
        ),
        "link_path": F.concat_ws(
            "/", rng.text(["org", "com"]), base_path, rng.text(_BASE62, 8, 32)
        ),
        "instruction": rng.text(DICTIONARY, 2, 5, " "),
    }


def _places(rng: _RandomColumnGenerator) -> dict[str, Column]:
    prose = F.col("words")
    default_path = rng.text(
        [
            "",
            "web",
            "forum/thread",
            "src/app.py",
            "config/prod.yml",
            ".env",
            "README.md",
        ]
    )

    def build_context(
        before: list[Column], after: list[str], path: Column = default_path
    ) -> Column:
        fields = {
            "path": path,
            "before": F.concat(*before),
            "after": F.concat(rng.text(after), prose),
        }
        return F.struct(*(column.alias(name) for name, column in fields.items()))

    assignment = rng.text(["=", "=", " = ", ' = "', '": "', "='", ">", " "])
    quoted_assignment = rng.text([' = "', '": "', "='"])
    qualified_key = F.concat(
        rng.text(QUALIFIERS), rng.text(["", "_", "-"]), rng.text(AMBIGUOUS_WORDS[:3])
    )
    credential_key = F.concat(
        rng.one_of(rng.text(PASSWORD_WORDS), qualified_key),
        rng.text(["", "", "", "_prod", ".live"]),
    )
    ambiguous_key = rng.text(AMBIGUOUS_WORDS)
    terminators = [" ", '" ', "\n", ". ", ", "]

    def build_config_context(key: Column, path: Column = default_path) -> Column:
        yaml_context = build_context([prose, key, F.lit(": ")], ["\n"], path)
        return F.when(rng.number(0, 3) == 0, yaml_context).otherwise(
            build_context([prose, key, assignment], terminators, path)
        )

    return {
        "prose": build_context([prose], terminators),
        "sure": build_config_context(credential_key),
        "ambiguous": build_config_context(ambiguous_key),
        "sure_quoted": build_context(
            [prose, credential_key, quoted_assignment], ['" ', "'; "]
        ),
        "ambiguous_quoted": build_context(
            [prose, ambiguous_key, quoted_assignment], ['" ', "'; "]
        ),
        "sentence": build_context(
            [prose, rng.one_of(credential_key, ambiguous_key), F.lit(": ")],
            [" ", ", ", ". "],
        ),
        "url_user": build_context(
            [prose, rng.text(["postgres://app:", "redis://:"])], ["@db.example/ "]
        ),
        "assigned": build_context(
            [
                prose,
                rng.text(_SYLLABLES, 2, 3),
                rng.one_of(quoted_assignment, F.lit("=")),
            ],
            terminators,
        ),
        "property": build_config_context(
            F.concat_ws(
                "_", rng.one_of(credential_key, ambiguous_key), rng.text(PROPERTY_WORDS)
            )
        ),
        "digest": build_config_context(rng.text(DIGEST_WORDS)),
        "link": build_context(
            [
                prose,
                rng.text(["https://site.", "www.site.", "http://site.org/watch?v="]),
            ],
            terminators,
        ),
        "in_tests": build_config_context(
            credential_key,
            rng.text(
                ["tests/test_login.py", "fixtures/users.json", "docs/examples/setup.md"]
            ),
        ),
    }
