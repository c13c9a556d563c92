"""Feature extraction for the random forest that separates real secrets from false positives."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalogflow.llm.secret_patterns import (
    AMBIGUOUS_WORDS,
    CREDENTIAL_WORD,
    KEY_PREFIXES,
    PASSWORD_WORDS,
    QUALIFIERS,
    any_word_pattern,
)

# Words that precede a harmless random string, and suffixes of settings that only describe a credential.
DIGEST_WORDS = (
    "commit",
    "revision",
    "sha1",
    "sha256",
    "md5",
    "checksum",
    "digest",
    "hash",
    "etag",
    "uuid",
    "id",
)
PROPERTY_WORDS = (
    "file",
    "path",
    "dir",
    "name",
    "type",
    "length",
    "size",
    "count",
    "url",
    "policy",
    "field",
    "label",
)
# Path keywords that indicate sample data and real configuration, respectively.
SAMPLE_WORDS = ("test", "example", "sample", "fixture", "mock", "dummy", "fake")
CONFIG_WORDS = ("env", "config", "settings", "secret", "deploy", "prod")

# Words common in identifiers and placeholders.
DICTIONARY = """
    abstract access account add admin after api application array auth base before buffer build cache change check
    class client code config connection content context controller create data database default delete document
    element enter environ error event example factory false field file filter find format get goes handler header
    here hidden host index input insert instance item key length list load login manager message method model name
    none null number object option output page parse pass path placeholder private provider public query read redacted
    remove replace request required reset response result sample secret server service session set source state
    str string table test text the this time todo token true type update user value view with word write your
""".split()

CONTEXT_CHARS = 48


def features(value: Column, path: Column, before: Column, after: Column) -> Column:
    """Build a candidate's feature array from its value, document path and surrounding context."""
    value, path, before, after = (
        F.coalesce(text, F.lit("")) for text in (value, path, before, after)
    )
    length = F.greatest(F.length(value), F.lit(1))
    lower_value = F.lower(value)
    char_classes = F.translate(
        value, string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "0" * 10
    )
    # Match on the reversed string to extract the last word in a single pass, regardless of its length.
    name = F.reverse(F.regexp_extract(F.reverse(before), r"^\W*+([\w.-]*+)", 1))
    trimmed_before = F.right(
        F.rtrim(F.translate(before, "\t", " ")), F.lit(CONTEXT_CHARS)
    )

    def match_rate(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / length

    transitions = [
        match_rate(char_classes, "a+|A+|0+|[^aA0]+"),
        match_rate(char_classes, "[aA]0|0[aA]"),
        F.regexp_count(char_classes, F.lit("0[aA]")),
        match_rate(lower_value, "[aeiouy][b-df-hj-np-tv-xz]"),
        match_rate(value, r"(.)(?=\1)"),
    ]
    composition = [
        match_rate(char_classes, "0"),
        match_rate(char_classes, "A"),
        match_rate(value, r"[^\p{L}0-9]"),
        lower_value.rlike("^[0-9a-f]++$"),
    ]
    lexical_features = [
        1
        - F.length(
            F.regexp_replace(
                lower_value, "|".join(sorted(DICTIONARY, key=len, reverse=True)), ""
            )
        )
        / length,
        # Match natural-language words by shape, so harmless words in any language need no dictionary entry.
        value.rlike(r"^(?:(?:\p{Lu}?+\p{Ll}++|\p{Lu}++)(?:[-' ,;.:!?]++|$))++$"),
        value.rlike(r"^(?:[\p{L}_]++(?:[.(\[/]|://)|[./~]|\p{L}++_\p{L})"),
        value.rlike(rf"(?<!\w)(?:{'|'.join(KEY_PREFIXES)})[\w-]{{8}}|PRIVATE KEY"),
        value.rlike(r"^[$%<{\[(*]"),
    ]
    path_features = [
        path.rlike(f"{any_word_pattern(SAMPLE_WORDS)}s?(?![a-z.])"),
        path.rlike(any_word_pattern(CONFIG_WORDS)),
    ]
    context_features = [
        name.rlike(f"{CREDENTIAL_WORD}|^Basic$"),
        name.rlike(
            rf"{any_word_pattern(PASSWORD_WORDS)}|{any_word_pattern(QUALIFIERS)}[_.-]?{any_word_pattern(AMBIGUOUS_WORDS)}"
        )
        | after.startswith("@"),
        name.rlike(f"{any_word_pattern(PROPERTY_WORDS)}s?$"),
        name.rlike(rf"(?<![a-zA-Z]){any_word_pattern(DIGEST_WORDS)}$"),
        trimmed_before.rlike(r"[=:>\"']$"),
        trimmed_before.endswith(":") & after.rlike(r"^(?:[,;]? +\p{L}|[.!?])"),
        before.rlike(rf"(?:://|www\.)\S{{0,{CONTEXT_CHARS}}}$"),
        after.rlike(r"^[()]"),
    ]
    feature_cols = [
        length,
        *transitions,
        *composition,
        *lexical_features,
        *path_features,
        *context_features,
    ]
    return F.array(*(feature.cast("double") for feature in feature_cols))
