"""Entity resolution for defendant records.

Records are never compared pairwise. Each distinct profile (name, address, landlords and court)
generates match keys, and profiles connected by shared keys, directly or transitively, resolve to
one person. Weaker name evidence requires more of the other fields to match:

* at the same address, names may differ by a typo or have first and last name swapped, and a first
  initial matches a full name if there is exactly one candidate;
* across addresses, an exact name match is sufficient in any court if the name is rare, and within
  one court if it is rare enough for a court of that size;
* a common name also requires a shared landlord in the same court.

A key with conflicting middle initials is split by initial, which separates relatives and namesakes
wherever the court recorded one. A one-letter difference is not treated as a typo if both spellings
appear in the same case, or if both are common names, such as Mario and Maria.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    substring,
    when,
    xxhash64,
)

from docketry.functions.addresses import parse_address
from docketry.functions.names import parse_person_name
from docketry.operators.graph import group_by_shared_links
from docketry.operators.pairs import CasePairs
from docketry.operators.parties import get_case_landlords, is_on_side
from docketry.operators.rows import union_all
from docketry.operators.similarity import with_typo_signatures
from docketry.operators.skew import HotKeys, spread_join
from docketry.rules import DEFENDANT
from docketry.workspace import materialize

_RECORD_COLUMNS = ("case_year", "id", "case_code", "name")
_NAME_COLUMNS = ("last_name", "first_name")
_PROFILE_COLUMNS = (*_NAME_COLUMNS, "initial", "home", "landlords", "location")

# A spelling counts as a distinct name rather than a typo if at least this many other names share
# it, and its frequency is at least this fraction of the similar spelling's frequency.
_LEAST_BEARERS, _LEAST_SHARE = 2, 0.05


def resolve_tenants(
    cases: DataFrame, parties: DataFrame, max_namesakes: float = 0.05
) -> DataFrame:
    """Return every defendant record with its ``person_id`` and per-person record and case counts.

    Placeholders, companies and unparseable names are not resolved and get nulls. A name is rare if
    the expected number of other people with that name is at most ``max_namesakes``.
    """
    landlords = materialize(get_case_landlords(parties), "landlords")
    # Identify each case's set of landlords by a single order-independent hash.
    landlord_set_hash = bit_xor(xxhash64("landlord_key")).alias("landlords")
    landlord_sets = landlords.groupBy("case_code").agg(landlord_set_hash)
    set_members = spread_join(landlords, landlord_sets, ["case_code"]).select(
        "landlords", "landlord_key"
    )
    records = materialize(_records(cases, parties, landlord_sets), "defendants")
    person_records = records.dropna(subset="profile")
    profiles = person_records.select("profile", *_PROFILE_COLUMNS).dropDuplicates(
        ["profile"]
    )
    profiles = materialize(
        _add_name_frequencies(materialize(profiles, "profiles")), "profiles"
    )
    match_keys = union_all(
        [
            _build_address_typo_keys(profiles, person_records),
            _build_address_initial_keys(profiles),
            _build_exact_name_keys(profiles, set_members.distinct(), max_namesakes),
        ]
    )
    clusters = group_by_shared_links(
        profiles.select("profile"), _build_links_by_initial(match_keys)
    )
    clusters = clusters.selectExpr("node AS profile", "group AS person_id")
    resolved = materialize(
        spread_join(records, clusters, ["profile"], "left"), "people"
    )
    person_counts = (
        resolved.dropna(subset="person_id")
        .groupBy("person_id")
        .agg(
            count("*").alias("n_records"), count_distinct("case_code").alias("n_cases")
        )
    )
    with_counts = spread_join(resolved, person_counts, ["person_id"], "left")
    return with_counts.select(
        *_RECORD_COLUMNS, *_NAME_COLUMNS, "person_id", "n_records", "n_cases"
    )


def _records(
    cases: DataFrame, parties: DataFrame, landlord_sets: DataFrame
) -> DataFrame:
    """Return defendant records with their profile columns and a ``profile`` hash of them."""
    case_attributes = cases.select("case_code", "location").join(
        landlord_sets, "case_code", "full"
    )
    unit_and_locality = concat_ws("|", "unit", coalesce("town", "zip"))
    address_key = concat(
        "house_number", lit("|"), "street", lit("|"), unit_and_locality
    )
    profile_hash = xxhash64(*(concat_ws("", name) for name in _PROFILE_COLUMNS))
    defendants = parties.filter(is_on_side(DEFENDANT)).select(*_RECORD_COLUMNS, "addr")
    return (
        HotKeys.find(defendants, "case_code")
        .join(defendants, case_attributes, "left")
        .select("*", inline(array(parse_person_name("name"))))
        .select("*", inline(array(parse_address("addr"))))
        .withColumn("home", address_key)
        .withColumn("profile", when(isnotnull("last_name"), profile_hash))
        .select(*_RECORD_COLUMNS, "profile", *_PROFILE_COLUMNS)
    )


def _sorted_full_name() -> Column:
    """Concatenate first and last name in alphabetical order, so swapped names compare equal."""
    return concat_ws(" ", least(*_NAME_COLUMNS), greatest(*_NAME_COLUMNS))


def _keys(profiles: DataFrame, rule: str, *key_columns: Column | str) -> DataFrame:
    """Build a match key for each profile by hashing ``rule`` and ``key_columns``.

    Keys are 64-bit, so hash collisions are far rarer than different people sharing a name.
    """
    return profiles.select(
        "profile", "initial", xxhash64(lit(rule), *key_columns).alias("key")
    )


def _add_name_frequencies(profiles: DataFrame) -> DataFrame:
    """Add counts of other names sharing the last name or the first name, and ``namesakes``.

    ``namesakes`` estimates how many other people have the full name, assuming first and last names
    are independent: the fraction of other names with this first name times the number with this
    last name. Profiles with only a first initial get nulls.
    """
    names = materialize(
        profiles.filter(_has_full_first_name()).select(*_NAME_COLUMNS).distinct(),
        "names",
    )
    with_counts = names
    for name_col in _NAME_COLUMNS:
        frequencies = names.groupBy(name_col).agg(
            (count("*") - 1).alias(f"same_{name_col}")
        )
        with_counts = HotKeys.find(names, name_col).join(with_counts, frequencies)
    namesakes = col("same_first_name") / max(names.count(), 1) * col("same_last_name")
    return spread_join(
        profiles, with_counts.withColumn("namesakes", namesakes), _NAME_COLUMNS, "left"
    )


def _has_full_first_name() -> Column:
    return length("first_name") > 1


def _build_address_typo_keys(profiles: DataFrame, records: DataFrame) -> DataFrame:
    def add_signatures(df: DataFrame) -> DataFrame:
        full_names = df.filter(_has_full_first_name()).withColumn(
            "spelling", concat_ws(" ", *_NAME_COLUMNS)
        )
        return with_typo_signatures(full_names, "spelling")

    def has_multiple_values(col_name: str) -> Column:
        return F.min(xxhash64(col_name)) < F.max(xxhash64(col_name))

    def are_distinct_names(name_col: str) -> Column:
        min_frequency = greatest(
            lit(_LEAST_BEARERS), _LEAST_SHARE * F.max(f"same_{name_col}")
        )
        return has_multiple_values(name_col) & (
            F.min(f"same_{name_col}") >= min_frequency
        )

    case_groups = add_signatures(records.dropna(subset="case_code")).groupBy(
        "signature", "case_code"
    )
    non_typos = (
        case_groups.agg(has_multiple_values("spelling").alias("both"))
        .filter("both")
        .select("signature")
    )
    with_address = profiles.dropna(subset="home")
    blocking_cols = ["signature", "home"]
    is_typo = (
        has_multiple_values("spelling")
        & ~are_distinct_names("last_name")
        & ~are_distinct_names("first_name")
    )
    typos = (
        add_signatures(with_address)
        .groupBy(blocking_cols)
        .agg(is_typo.alias("is_slip"))
        .filter("is_slip")
    )
    typos = materialize(
        typos.join(non_typos.distinct(), "signature", "left_anti"), "slips"
    )
    typo_keys = _keys(
        spread_join(add_signatures(with_address), typos, blocking_cols),
        "slip",
        *blocking_cols,
    )
    return typo_keys.union(_keys(with_address, "same", "home", _sorted_full_name()))


def _build_address_initial_keys(profiles: DataFrame) -> DataFrame:
    blocking_cols = ["home", "last_name", "letter"]
    with_first_initial = profiles.dropna(subset="home").withColumn(
        "letter", substring("first_name", 1, 1)
    )
    full_first_name = when(length("first_name") > 1, col("first_name"))
    has_unique_match = bool_or(full_first_name.isNull()) & (
        F.min(full_first_name) == F.max(full_first_name)
    )
    unambiguous = (
        with_first_initial.groupBy(blocking_cols)
        .agg(has_unique_match.alias("fits_one"))
        .filter("fits_one")
    )
    return _keys(
        spread_join(with_first_initial, unambiguous, blocking_cols),
        "initial",
        *blocking_cols,
    )


def _build_exact_name_keys(
    profiles: DataFrame, set_members: DataFrame, max_namesakes: float
) -> DataFrame:
    """Build exact-name match keys, scoped by court and then landlord for more common names."""
    full_name_profiles = profiles.filter(_has_full_first_name())
    court_share = count("*") / max(full_name_profiles.count(), 1)
    court_shares = full_name_profiles.groupBy("location").agg(
        court_share.alias("court_share")
    )
    scope = when(col("namesakes") <= max_namesakes, "").when(
        col("namesakes") * col("court_share") <= max_namesakes, col("location")
    )
    with_scope = spread_join(
        full_name_profiles, court_shares, ["location"], "left"
    ).withColumn("scope", scope)
    common_names = with_scope.filter("scope IS NULL").dropna(
        subset=["location", "landlords"]
    )
    common_names = materialize(
        common_names.withColumn("member", xxhash64(_sorted_full_name(), "location")),
        "names",
    )
    tenancy_cols = ["landlords", "member"]
    recurring_pairs = CasePairs(
        common_names.select(tenancy_cols).distinct(), set_members
    ).recurring(all_partners=False)
    repeat_defendants = spread_join(
        common_names, recurring_pairs.toDF(*tenancy_cols, "partner"), tenancy_cols
    )
    return union_all(
        [
            _keys(
                with_scope.dropna(subset="scope"), "equal", _sorted_full_name(), "scope"
            ),
            _keys(common_names, "same landlords", *tenancy_cols),
            _keys(repeat_defendants, "shared landlord", "member", "partner"),
        ]
    )


def _build_links_by_initial(match_keys: DataFrame) -> DataFrame:
    """Convert shared match keys to graph links, split by middle initial where initials conflict."""
    match_keys = materialize(match_keys, "keys")
    shared_keys = (
        match_keys.groupBy("key")
        .agg(
            count("*").alias("n_holders"),
            (F.min(F.ascii("initial")) < F.max(F.ascii("initial"))).alias("disputed"),
        )
        .filter("n_holders > 1")
    )
    link_id = xxhash64("key", when(col("disputed"), col("initial")))
    return spread_join(match_keys, shared_keys, ["key"]).select("profile", link_id)
