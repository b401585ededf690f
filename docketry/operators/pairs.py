"""Compute name co-occurrence within cases, avoiding a Cartesian product for large cases."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, bool_or, count, least, lit, struct, xxhash64

from docketry.operators.rows import (
    count_per_key,
    first_per_key,
    last_per_key,
    union_all,
)
from docketry.operators.skew import skew_join, spread_join
from docketry.workspace import materialize, run_concurrently

# A case is "crowded" if both sides have more names than this threshold. Other cases produce at most
# this many pairs per name, so their pairs can be enumerated directly.
CROWD = 16

_PAIR_KEYS = ["member", "partner"]
_CASE_PAIR_KEYS = ["case_code", *_PAIR_KEYS]
_GROUP_KEYS = ["member_circle", "partner_circle"]


class CasePairs:
    """Queries over the (``member``, ``partner``) pairs that share a case.

    Consolidated cases with thousands of landlords and tenants have millions of pairs. These are
    counted and linked without being enumerated; see :class:`_CaseSetGroups`.

    Both inputs must be distinct rows of ``case_code`` and a name. ``crowded`` holds the crowded
    cases with their ``n_members`` and ``n_partners``, or is None if there are none.
    """

    def __init__(self, members: DataFrame, partners: DataFrame) -> None:
        sides = (
            members.toDF("case_code", "member"),
            partners.toDF("case_code", "partner"),
        )
        self.members, self.partners = run_concurrently(
            members.sparkSession,
            (partial(materialize, side, "names") for side in sides),
        )
        case_sizes = count_per_key(
            {"n_members": self.members, "n_partners": self.partners}, ["case_code"]
        )
        crowded = case_sizes.filter(least("n_members", "n_partners") > CROWD)
        self.crowded = None if crowded.isEmpty() else materialize(crowded, "crowded")

    def uncrowded(self) -> DataFrame:
        """Return all (``case_code``, ``member``, ``partner``) rows, excluding crowded cases."""
        if self.crowded is None:
            return skew_join(self.members, self.partners, ["case_code"])
        return _join_pairs_excluding(
            self.members, self.partners, self.crowded.select("case_code")
        )

    def recurring(
        self, all_members: bool = True, all_partners: bool = True
    ) -> DataFrame:
        """Return (``case_code``, ``member``, ``partner``) rows for pairs sharing multiple cases.

        If the rows are used only to link cases, set ``all_members`` or ``all_partners`` to False
        to let one name represent all names on that side with the same crowded cases. The same
        cases remain linked, directly or transitively.
        """
        uncrowded_df = materialize(self.uncrowded(), "pairs")
        pairs = uncrowded_df.groupBy(_PAIR_KEYS).agg(count("*").alias("n_listed"))
        if self.crowded is None:
            return spread_join(
                uncrowded_df, pairs.filter("n_listed > 1"), _PAIR_KEYS
            ).select(_CASE_PAIR_KEYS)
        groups = _CaseSetGroups(self, pairs)
        pairs = groups.known_pairs.filter("n_listed + n_crowded > 1")
        members, partners = (
            names if keep_all else first_per_key(names, [f"{side}_circle"], side)
            for side, names, keep_all in zip(
                _PAIR_KEYS, groups.names, (all_members, all_partners)
            )
        )
        with_members = skew_join(groups.repeated_meetings(), members, ["member_circle"])
        pair_dfs = (
            spread_join(uncrowded_df, pairs.select(_PAIR_KEYS), _PAIR_KEYS),
            pairs.filter("n_crowded > 0"),
            skew_join(materialize(with_members, "pairs"), partners, ["partner_circle"]),
        )
        return union_all(df.select(_CASE_PAIR_KEYS) for df in pair_dfs).distinct()

    def partner_counts(self) -> DataFrame:
        """Count distinct partners (``n_partners``) for each member that has at least one."""
        pairs = self.uncrowded().select(_PAIR_KEYS).distinct()
        if self.crowded is None:
            return pairs.groupBy("member").agg(count("*").alias("n_partners"))
        groups = _CaseSetGroups(self, pairs)
        uncrowded_only = groups.known_pairs.filter("n_crowded = 0").select(
            "member", lit(1)
        )
        counts = groups.partners_in_crowds().union(uncrowded_only)
        return counts.groupBy("member").agg(F.sum("n_partners").alias("n_partners"))


class _CaseSetGroups:
    """Co-occurrence in crowded cases, computed once per group of names with the same such cases.

    Groups are identified by ``member_circle`` and ``partner_circle``. A member group's largest case
    is not expanded even into group pairs: pairs found in other cases are looked up in it, and the
    rest are only counted.

    ``known_pairs`` holds the input pairs with their number of shared crowded cases (``n_crowded``)
    and one of those cases (``case_code``).
    """

    def __init__(self, case_pairs: CasePairs, pairs: DataFrame) -> None:
        (members, member_groups), (partners, partner_groups) = run_concurrently(
            pairs.sparkSession,
            (
                partial(_group_by_case_set, side, case_pairs.crowded)
                for side in (case_pairs.members, case_pairs.partners)
            ),
        )
        self.names = members, partners
        with_case_sizes = spread_join(member_groups, case_pairs.crowded, ["case_code"])
        largest_cases = last_per_key(
            with_case_sizes, ["member_circle"], "n_partners", "case_code"
        )
        self._largest = materialize(largest_cases, "circles")
        largest_cases = self._largest.select("case_code", "member_circle")
        other_case_pairs = _join_pairs_excluding(
            member_groups.drop("n_names"), partner_groups, largest_cases
        )
        other_case_pairs = materialize(other_case_pairs, "circle-pairs")

        for side, names in zip(_PAIR_KEYS, self.names):
            pairs = spread_join(materialize(pairs, "pairs"), names, [side], "left")
        pairs = materialize(pairs, "pairs")
        candidates = (
            pairs.select(_GROUP_KEYS)
            .dropna()
            .union(other_case_pairs.select(_GROUP_KEYS))
            .distinct()
        )
        candidates = materialize(
            spread_join(candidates, largest_cases, ["member_circle"]), "circle-pairs"
        )
        matched_df = spread_join(
            candidates, partner_groups, ["case_code", "partner_circle"]
        )
        cooccurrences = other_case_pairs.unionByName(
            matched_df.withColumn("in_largest", lit(True)), True
        )
        self._meetings = materialize(cooccurrences, "circle-pairs")
        self._totals = self._meetings.groupBy(*_GROUP_KEYS, "n_names").agg(
            count("*").alias("n_crowded"),
            F.min("case_code").alias("case_code"),
            bool_or("in_largest").alias("in_largest"),
        )
        known_pairs = spread_join(pairs, self._totals, _GROUP_KEYS, "left").fillna(
            0, "n_crowded"
        )
        self.known_pairs = materialize(known_pairs, "pairs")

    def repeated_meetings(self) -> DataFrame:
        """Return each shared ``case_code`` of group pairs that share multiple crowded cases."""
        recurring_pairs = self._totals.filter("n_crowded > 1").select(_GROUP_KEYS)
        return materialize(
            spread_join(self._meetings, recurring_pairs, _GROUP_KEYS), "circle-pairs"
        )

    def partners_in_crowds(self) -> DataFrame:
        """Count distinct partners (``n_partners``) per ``member`` across its crowded cases."""
        outside_largest = self._totals.filter("in_largest IS NULL").select(
            "member_circle", "n_names"
        )
        counts = self._largest.select("member_circle", "n_partners").union(
            outside_largest
        )
        group_totals = counts.groupBy("member_circle").agg(
            F.sum("n_partners").alias("n_partners")
        )
        return spread_join(self.names[0], group_totals, ["member_circle"]).select(
            "member", "n_partners"
        )


def _group_by_case_set(
    names: DataFrame, crowded: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Group names by a 128-bit hash of their set of crowded cases.

    Returns the name-to-group mapping and the groups in each case with their sizes (``n_names``).
    """
    side = names.columns[1]
    group_col = f"{side}_circle"
    crowded_names = materialize(
        spread_join(names, crowded, ["case_code"], "left_semi"), "names"
    )
    hash_parts = (
        bit_xor(xxhash64(lit(seed), "case_code")).alias(seed) for seed in "ab"
    )
    name_groups = materialize(
        crowded_names.groupBy(side).agg(struct(*hash_parts).alias(group_col)), "circles"
    )
    case_groups = spread_join(crowded_names, name_groups, [side]).groupBy(
        "case_code", group_col
    )
    return name_groups, materialize(
        case_groups.agg(count("*").alias("n_names")), "circles"
    )


def _join_pairs_excluding(
    members: DataFrame, partners: DataFrame, excluded: DataFrame
) -> DataFrame:
    members = materialize(
        spread_join(members, excluded, excluded.columns, "left_anti"), "names"
    )
    return skew_join(members, partners, ["case_code"])
