"""Shared attribute and column definitions, and column name helpers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH = "snapshot_month"
FLAG_PREFIX = "flag_"
# Header of the dbms column in curator files.
KEY_HEADER = "DBMS"


def column(name: str) -> Column:
    """Reference a column by its exact name, quoted because names derived from data may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def snake_case(heading: str) -> str:
    """The column name for a heading or label: 'Cloud-based only' becomes 'cloud_based_only'."""
    return heading.lower().replace(" ", "_").replace("-", "_")


def make_names_unique(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Add numeric suffixes to duplicate or `taken` names, preserving order. Case-insensitive, like Spark."""
    seen = {name.lower() for name in taken}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names


def order_keys_month_last(keys: Iterable[str]) -> list[str]:
    """Move the month to the end of the join or grouping keys to speed up sorting.

    Spark resolves most comparisons using a prefix of the first key, and month prefixes have low cardinality.
    """
    return sorted(keys, key=lambda key: key == MONTH)


# Known attributes on a system's info page, in page order. The first identifies the system.
KNOWN_ATTRIBUTES = (
    "Name",
    "Description",
    "Primary database model",
    "Secondary database models",
    "Ranking Trend Chart",
    "Website",
    "Technical documentation",
    "Developer",
    "Initial release",
    "Current release",
    "License",
    "License_info",
    "Cloud-based only",
    "DBaaS offerings",
    "Implementation language",
    "Server operating systems",
    "Data scheme",
    "Typing",
    "XML support",
    "Secondary indexes",
    "SQL support",
    "APIs and other access methods",
    "Supported programming languages",
    "Server-side scripts",
    "Triggers",
    "Partitioning methods",
    "Replication methods",
    "MapReduce",
    "Consistency concepts",
    "Foreign keys",
    "Transaction concepts",
    "Concurrency",
    "Durability",
    "In-memory capabilities",
    "User concepts",
)
NAME_ATTRIBUTE = KNOWN_ATTRIBUTES[0]
ATTRIBUTE_COLUMNS = tuple(snake_case(attribute) for attribute in KNOWN_ATTRIBUTES[1:])

# Attribute columns copied from the info table into the catalogue.
PROFILE_COLUMNS = (
    "description",
    "developer",
    "initial_release",
    "current_release",
    "license",
    "license_info",
    "cloud_based_only",
)

# Attribute columns that hold comma-separated lists of technologies.
TECHNOLOGY_COLUMNS = (
    "implementation_language",
    "server_operating_systems",
    "apis_and_other_access_methods",
    "supported_programming_languages",
)

# Categorical attribute columns that describe technical features.
FEATURE_COLUMNS = tuple(
    name
    for name in ATTRIBUTE_COLUMNS[ATTRIBUTE_COLUMNS.index("data_scheme") :]
    if name not in TECHNOLOGY_COLUMNS
)

# Catalogue columns populated only by curators, and the full set of columns they edit.
MANUAL_COLUMNS = (
    "has_github_repo",
    "has_company",
    "github_repo_link",
    "org_name",
    "repo_name",
)
EDITABLE_COLUMNS = ("category_label", *MANUAL_COLUMNS)

# Maps legacy column names from the original curated table to their current names.
LEGACY_NAMES = {"system_name": "dbms", "is_open_source": "has_github_repo"}
