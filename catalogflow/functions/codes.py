"""Column expressions for the catalogue's Y/N codes and repository links."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalogflow.functions.text import SPACE, trim


def _encode_yes_no(text: Column | str, yes: str, no: str) -> Column:
    lowered = F.lower(text)
    return F.when(lowered == yes, "Y").when(lowered == no, "N").otherwise(lowered)


def license_code(text: Column | str) -> Column:
    """Encode 'open source' as 'Y' and 'commercial' as 'N'. Other values are lowercased and kept for manual review."""
    return _encode_yes_no(text, yes="open source", no="commercial")


def yes_no_code(text: Column | str) -> Column:
    """Encode 'yes' as 'Y' and 'no' as 'N'. Other values are lowercased."""
    return _encode_yes_no(text, yes="yes", no="no")


def says_yes(flag: Column | str) -> Column:
    """Return whether a manually entered flag starts with 'Y' or 'y', ignoring any trailing text. Never null."""
    return F.coalesce(F.regexp_like(flag, F.lit(r"\A[Yy]")), F.lit(False))


def repo_link_halves(link: Column | str) -> Column:
    """Split an 'owner/repository' link into [owner, repository]. Return null for any other format."""
    trimmed = trim(link)
    return F.when(
        trimmed.rlike(rf"\A[^/{SPACE}]++/[^/{SPACE}]++\z"), F.split(trimmed, "/")
    )
