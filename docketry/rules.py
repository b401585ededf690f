"""Dates, locations and court terminology used to classify cases.

List values are matched exactly. Fields named ``*_pattern`` are regular expressions that may match
anywhere in the text and are case-insensitive unless noted otherwise. To override a rule, pass
``Rules(field=value)`` to a job, or a TOML file on the command line.
"""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, replace
from datetime import date

DEFENDANT = "Defendant"
PLAINTIFF = "Plaintiff"
AGENT = "Agent"
PARTY_SIDES = (DEFENDANT, AGENT, PLAINTIFF)

OPEN_STATUS = "Open"
CLOSED_STATUS = "Closed"

NO_JUDGMENT = "No Judgment"
MULTIPLE_JUDGMENTS = "MULTIPLE"


@dataclass(frozen=True)
class Moratorium:
    """An eviction moratorium with inclusive date bounds; statewide if ``location`` is None."""

    start: date
    end: date | None = None
    location: str | None = None

    def open_ended(self) -> Moratorium:
        """Return a copy with no end date, as it was recorded before the end was known."""
        return replace(self, end=None)


@dataclass(frozen=True)
class Rules:
    """Configuration for case classification."""

    state: str = "Oregon"
    state_moratorium: Moratorium = Moratorium(date(2020, 3, 22), date(2021, 6, 30))
    county_moratorium: Moratorium = Moratorium(
        date(2020, 3, 17), date(2021, 2, 1), "Multnomah"
    )

    # Docket titles for a first appearance, which counts only if dated before the cutoff.
    first_appearance_before: date = date(2022, 9, 9)
    first_appearance_titles: tuple[str, ...] = (
        "Hearing - Landlord/Tenant",
        "Hearing - Initial Appearance",
        "Hearing",
        "Appearance",
    )

    # Docket titles that indicate a stipulated agreement between the parties.
    stipulation_titles: tuple[str, ...] = (
        "Affidavit/Declaration - Non-Compliance",
        "Agreement",
        "Agreement - Mediation",
        "Hearing - Mediation",
        "Hearing - Non Compliance",
        "Notice - Non-Compliance",
        "Order - Stipulated",
    )

    # Docket titles for the agreement itself and for a claim of breach.
    agreement_titles: tuple[str, ...] = (
        "Agreement",
        "Agreement - Mediation",
        "Order - Stipulated",
    )
    breach_titles: tuple[str, ...] = (
        "Affidavit/Declaration - Non-Compliance",
        "Hearing - Non Compliance",
        "Notice - Non-Compliance",
    )

    # Docket title and statuses for a return of service, matched case-insensitively.
    service_title: str = "Service"
    served_status: str = "Served"
    unserved_status: str = "Unserved"

    # Final judgment types that evict the tenant.
    general_judgments: tuple[str, ...] = (
        "Amended Judgment - General",
        "Amended Judgment - General Creates Lien",
        "Judgment - Corrected General",
        "Judgment - Corrected General Creates Lien",
        "Judgment - General",
        "Judgment - General Creates Lien",
    )

    # Judgment types that set the three any-judgment flags in the legacy flat file.
    legacy_general_judgments: tuple[str, ...] = (
        "Judgment - General",
        "Amended Judgment - General",
        "Amended Judgment - Corrected General",
        "Judgment - Corrected General",
        "Judgment - General Creates Lien",
        "Amended Judgment - General Creates Lien",
        "Judgment - Corrected General Creates Lien",
    )
    legacy_lien_judgments: tuple[str, ...] = (
        "Judgment - General Creates Lien",
        "Judgment - Supplemental Creates Lien",
        "Judgment - Limited Creates Lien",
        "Amended Judgment - General Creates Lien",
        "Judgment - General Dismissal Creates Lien",
        "Amended Judgment - Corrected General Creates Lien",
        "Judgment - Corrected General Creates Lien",
        "Amended Judgment - Supplemental Creates Lien",
        "Amended Judgment - Limited Creates Lien",
        "Amended Judgment - Corrected Limited Creates Lien",
        "Amended Judgment - Corrected Supplemental Creates Lien",
        "Judgment - Corrected Supplemental Creates Lien",
        "Judgment - Limited Dismissal Creates Lien",
    )
    legacy_dismissal_judgments: tuple[str, ...] = (
        "Judgment - General Dismissal",
        "Judgment - Limited Dismissal",
        "Amended Judgment - General Dismissal",
    )

    # Hearing results that set the failure-to-appear flags in the legacy flat file.
    legacy_fta_results: tuple[str, ...] = ("FTA - Default", "Failure to Appear")
    legacy_fta_default_results: tuple[str, ...] = ("FTA - Default",)

    # Patterns for the judgment type.
    supplemental_pattern: str = "supplemental"
    lien_pattern: str = "lien"

    # Patterns for the judgment decision.
    vacated_pattern: str = "vacated"
    set_aside_pattern: str = "set aside|set-aside"
    stipulated_pattern: str = "stip"
    default_pattern: str = "FTA|default"

    # Patterns for the event title. Anchored patterns exclude notices and returns of service.
    writ_mention_pattern: str = "writ"
    hearing_mention_pattern: str = "hearing"
    writ_pattern: str = "^writ -"
    hearing_pattern: str = "^hearing"
    court_date_pattern: str = "^(?:hearing|appearance|trial)"

    # Pattern for the event result.
    fta_pattern: str = "Failure to Appear|FTA"

    # Case-sensitive patterns for the final judgment and the case status.
    dismissal_pattern: str = "Dismissal"
    pending_pattern: str = "Appeal|Arbitration|Reinstated|Stayed|Closed"

    @classmethod
    def from_toml(cls, path: str) -> Rules:
        """Load the default rules with overrides from a TOML file; moratoriums are TOML tables."""
        with open(path, "rb") as file:
            overrides = tomllib.load(file)
        converters = {dict: lambda fields: Moratorium(**fields), list: tuple}
        for name, value in overrides.items():
            if type(value) in converters:
                overrides[name] = converters[type(value)](value)
        return cls(**overrides)


DEFAULT_RULES = Rules()
