"""Regexes for candidate secrets. Names and values have no length limit, and each run of text is scanned only once."""

# Documented key prefixes of some providers, plus the JSON Web Token (JWT) prefix.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "github_pat_",
    "glpat-",
    "sk_live_",
    "sk-",
    "xoxb-",
    "xoxp-",
    "eyJ",
)

# Password keywords, ambiguous keywords that may name a credential, and the qualifiers that disambiguate them.
PASSWORD_WORDS = ("password", "passwd", "passphrase", "pwd")
AMBIGUOUS_WORDS = (
    "secret",
    "token",
    "key",
    "credential",
    "authorization",
    "auth",
    "bearer",
    "pass",
)
QUALIFIERS = (
    "api",
    "access",
    "app",
    "auth",
    "client",
    "db",
    "master",
    "private",
    "refresh",
    "secret",
    "signing",
)


def any_word_pattern(words: tuple[str, ...]) -> str:
    """Return a case-insensitive regex that matches any of the words."""
    return f"(?i:{'|'.join(words)})"


# A credential keyword must be a whole identifier segment: 'apiKey' and 'db.key.prod', but not 'monkey' or 'author'.
_PART_START = (
    rf"(?:(?<!\p{{L}})|(?<=\p{{Ll}})(?=\p{{Lu}})|{any_word_pattern(QUALIFIERS)})"
)
_PART_END = r"[sS]?+(?:(?!\p{L})|(?<=\p{Ll})(?=\p{Lu}))"
CREDENTIAL_WORD = f"(?:{any_word_pattern(PASSWORD_WORDS)}|{_PART_START}{any_word_pattern(AMBIGUOUS_WORDS)}){_PART_END}"

_NAME_CHAR = r"[\w.+/-]"
_CREDENTIAL_NAME_LOOKAHEAD = f"(?={_NAME_CHAR}*?{CREDENTIAL_WORD})"

# Four syntaxes for naming a value. Each is a candidate's prefix, which is preserved when the value is redacted.
_URL_USER = r"://[^\s:/@]*+:"
_ASSIGNMENT = rf"{_NAME_CHAR}++[\"']?+\]?+[ \t]*+(?:=[=>]?+|:(?![:/])=?+)[ \t]*+(?:(?:Bearer|Basic) )?+"
_CLI_OPTION = rf"--(?!-){_NAME_CHAR}++[ \t]++(?!-)"
_XML_START_TAG = rf"<{_NAME_CHAR}++>"
VALUE_PREFIX_PATTERN = rf"^(?:(?:{_URL_USER}|(?:{_ASSIGNMENT}|{_CLI_OPTION})[\"']?+|{_XML_START_TAG})(?!\z))?"

# A quoted value ends at its closing quote. Without one on the same line, it is parsed as an unquoted value.
_QUOTED_VALUE = "|".join(
    rf"{quote}(?:[^{quote}\\\r\n]++|\\.)++(?={quote})" for quote in "\"'"
)
_UNQUOTED_VALUE = r"[\"']?+(?:[^\s\"'`,;&.)]++|&(?!\w++=)|[.)]++(?=[^\s\"'`,;]))++"
_NAMED_CREDENTIAL = (
    rf"(?<!{_NAME_CHAR})(?={_ASSIGNMENT}|{_CLI_OPTION}){_CREDENTIAL_NAME_LOOKAHEAD}(?>{_ASSIGNMENT}|{_CLI_OPTION})(?:{_QUOTED_VALUE}|{_UNQUOTED_VALUE})"
    rf"|{_URL_USER}[^\s/]+(?=@)"
    rf"|(?=<{_CREDENTIAL_NAME_LOOKAHEAD}){_XML_START_TAG}[^<>]++(?=</)"
)

# Three kinds of value match without a name: private keys (including truncated ones), JWTs, and tokens of 20 or
# more characters that are not plain words.
_TO_KEY_END = r"(?:[^-]++|-(?!----))*+-----END [A-Z0-9 ]*+-----"
_KEY_LINES = r"(?:[\r\n]\s*+[\w+/=]++(?![^\r\n]))*+"
_PRIVATE_KEY = (
    rf"-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z ]*+-----(?:{_TO_KEY_END}|{_KEY_LINES})"
)
_JWT = r"eyJ[\w-]++(?:\.++[\w-]++)++"
_OPAQUE_TOKEN = (
    r"(?=[\w+/-]{20})(?=[\w+/-]+?[0-9A-Z])[\w+/-]++(?:==?+(?![^\s\"'`,;.)<]))?+"
)

CANDIDATE_PATTERN = (
    rf"{_PRIVATE_KEY}|{_NAMED_CREDENTIAL}|(?<![\w+/-])(?:{_JWT}|{_OPAQUE_TOKEN})"
)
