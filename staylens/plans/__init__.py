"""The reports: each answers one question about lodging searches and inquiries.

``prepare`` enriches the two fact tables and builds the *base*: valid searches (lead time of
zero days or more) with a known country. The other modules take the base (and contacts) and
return small per-country results. ``report_sql`` returns the plain SQL statement of a report,
kept beside its code as ``<name>.sql``, for checking a report against another engine.
"""

from importlib import resources

FOCUS_COUNTRIES = ("United States", "Ireland", "United Kingdom", "France")


def report_sql(name: str) -> str:
    """The plain SQL of report ``name`` over tables ``searches``, ``contacts``, ``countries``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def report_sql_names() -> list[str]:
    """Names of all reports that have a plain SQL statement."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
