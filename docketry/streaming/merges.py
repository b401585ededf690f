"""Merge functions for per-case state; see ``docketry.streaming.state.merge_state_per_case``."""

from __future__ import annotations

import sys
from operator import itemgetter

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def latest_listing(listings: list[dict]) -> list[dict]:
    """Return the listing from the latest scrape, breaking ties by the highest case year."""
    return [
        max(
            listings,
            key=lambda listing: _nulls_first_key(listing, "snapshot_date", "case_year"),
        )
    ]


def first_per_scrape(sightings: list[dict]) -> list[dict]:
    """Return the record with the lowest ``record_id`` in each scrape, ordered by snapshot date."""
    first_by_date = {}
    for record in sorted(
        sightings, key=lambda s: _nulls_first_key(s, "snapshot_date", "record_id")
    ):
        first_by_date.setdefault(record["snapshot_date"], record)
    return list(first_by_date.values())


def joined_spells(spells: list[dict], max_gap_days: int) -> list[dict]:
    """Sort spells by start date and merge any that overlap or are within ``max_gap_days``."""
    merged = []
    for spell in sorted(spells, key=itemgetter("first_date")):
        if not merged or spell["first_date"] - merged[-1]["last_date"] > max_gap_days:
            merged.append(dict(spell))
            continue
        current = merged[-1]
        current["last_date"] = max(current["last_date"], spell["last_date"])
        current["n_events"] += spell["n_events"]
        current["n_hearings"] += spell["n_hearings"]
    return merged


def _nulls_first_key(item: dict, *fields: str) -> list[tuple]:
    return [(item[field] is not None, item[field]) for field in fields]
