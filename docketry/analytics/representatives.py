"""Caseloads of lawyers and agents, and analysis of their network with landlords."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    count_distinct,
    lit,
    substring_index,
    when,
)

from docketry.functions.names import name_key
from docketry.functions.text import null_to_zero
from docketry.operators.graph import symmetrize_edges, page_rank
from docketry.operators.pairs import CasePairs
from docketry.operators.parties import (
    get_case_landlords,
    is_on_side,
    filter_parties_by_side,
)
from docketry.operators.rows import union_all, with_known
from docketry.operators.skew import HotKeys, spread_join
from docketry.rules import AGENT, DEFENDANT, PLAINTIFF
from docketry.workspace import materialize


def compute_representative_caseloads(
    outcomes: DataFrame, parties: DataFrame, lawyers: DataFrame
) -> DataFrame:
    """Count cases, courts, landlords, evictions and dismissals per lawyer and side, and per agent."""
    role = when(is_on_side(DEFENDANT), "tenant_lawyer").otherwise("landlord_lawyer")
    case_lawyers = _get_client_lawyers(lawyers, parties, DEFENDANT, PLAINTIFF).select(
        "case_code", _encode_node_id(role, "lawyer_key").alias("member")
    )
    case_outcomes = outcomes.select(
        "case_code", "location", "judgment_general", "judgment_dismissal"
    )
    representatives = case_lawyers.distinct().union(_get_case_agents(parties))
    appearances = materialize(
        HotKeys.find(parties, "case_code").join(representatives, case_outcomes),
        "representatives",
    )
    landlord_pairs = CasePairs(
        appearances.select("case_code", "member"), get_case_landlords(parties)
    )
    return (
        appearances.groupBy("member")
        .agg(
            count("*").alias("n_cases"),
            count_distinct("location").alias("n_locations"),
            F.sum("judgment_general").alias("n_evictions"),
            F.sum("judgment_dismissal").alias("n_dismissals"),
        )
        .join(
            landlord_pairs.partner_counts().toDF("member", "n_landlords"),
            "member",
            "left",
        )
        .select(
            *_decode_node_id("member"),
            "n_cases",
            "n_locations",
            null_to_zero("n_landlords"),
            "n_evictions",
            "n_dismissals",
        )
    )


def compute_network_pagerank(parties: DataFrame, lawyers: DataFrame) -> DataFrame:
    """Compute PageRank on the graph linking landlords to their lawyers and their cases' agents.

    Each edge is weighted by the number of cases linking its endpoints. In high-fan-out cases,
    scores propagate between landlords and agents through two relay nodes to avoid an edge per pair.
    """
    landlord_id = _encode_node_id(lit("landlord"), "landlord_key")
    agent_pairs = CasePairs(
        get_case_landlords(parties).select("case_code", landlord_id),
        _get_case_agents(parties),
    )
    lawyer_pairs = (
        _get_client_lawyers(lawyers, parties, PLAINTIFF)
        .transform(with_known, "landlord_key", name_key("party_name"))
        .select("case_code", landlord_id, _encode_node_id(lit("lawyer"), "lawyer_key"))
        .toDF("case_code", "member", "partner")
        .distinct()
    )
    edges = (
        agent_pairs.uncrowded()
        .unionByName(lawyer_pairs)
        .groupBy("member", "partner")
        .count()
    )
    directed_edges = materialize(
        symmetrize_edges(edges.toDF("node", "neighbour", "weight")), "arcs"
    )
    if agent_pairs.crowded is None:
        scores = page_rank(directed_edges)
        degrees = directed_edges.groupBy("node").count()
    else:
        relay_in_edges, relay_out_edges = _build_relay_edges(agent_pairs)
        scores = page_rank(directed_edges.union(relay_in_edges), relay_out_edges)
        degrees = _compute_node_degrees(agent_pairs, directed_edges)
    return scores.join(degrees.toDF("node", "n_neighbours"), "node").select(
        *_decode_node_id("node"), "n_neighbours", "weight", "score"
    )


def _build_relay_edges(agent_pairs: CasePairs) -> tuple[DataFrame, DataFrame]:
    """Return edges to the opposite side's relay, and from each relay, for high-fan-out cases."""
    landlords = spread_join(
        agent_pairs.members, agent_pairs.crowded, ["case_code"]
    ).selectExpr(
        "member AS name",
        "'landlords of ' || case_code AS own_relay",
        "n_members AS n_own",
        "'agents of ' || case_code AS other_relay",
        "n_partners AS n_other",
    )
    agents = spread_join(
        agent_pairs.partners, agent_pairs.crowded, ["case_code"]
    ).selectExpr(
        "partner AS name",
        "'agents of ' || case_code AS own_relay",
        "n_partners AS n_own",
        "'landlords of ' || case_code AS other_relay",
        "n_members AS n_other",
    )
    node_relays = materialize(landlords.union(agents), "relays")
    return (
        node_relays.selectExpr(
            "name AS node", "other_relay AS neighbour", "n_other AS weight"
        ),
        node_relays.selectExpr(
            "own_relay AS node", "name AS neighbour", "1 / n_own AS share"
        ),
    )


def _compute_node_degrees(agent_pairs: CasePairs, edges: DataFrame) -> DataFrame:
    """Compute node degrees when ``edges`` omits the landlord-agent pairs of high-fan-out cases."""
    lawyer_edges = edges.filter(
        "endswith(node, ':lawyer') OR endswith(neighbour, ':lawyer')"
    )
    partial_degrees = (
        lawyer_edges.groupBy("node").count(),
        agent_pairs.partner_counts(),
        CasePairs(agent_pairs.partners, agent_pairs.members).partner_counts(),
    )
    return (
        union_all(df.toDF("node", "n") for df in partial_degrees)
        .groupBy("node")
        .sum("n")
    )


def _get_client_lawyers(
    lawyers: DataFrame, parties: DataFrame, *sides: str
) -> DataFrame:
    """Return each distinct ``lawyer_key`` per case, client and side, for the given sides."""
    join_keys = ("case_code", "party_name")
    clients = (
        filter_parties_by_side(parties, *sides)
        .select("case_code", "name", "party_side")
        .distinct()
    )
    keyed_lawyers = with_known(lawyers, "lawyer_key", name_key("name")).select(
        *join_keys, "lawyer_key"
    )
    hot_keys = HotKeys.find(lawyers, *join_keys)
    return hot_keys.join(
        keyed_lawyers.distinct(), clients.toDF(*join_keys, "party_side")
    )


def _get_case_agents(parties: DataFrame) -> DataFrame:
    agents = with_known(filter_parties_by_side(parties, AGENT), "key", name_key("name"))
    return agents.select(
        "case_code", _encode_node_id(lit("agent"), "key").alias("member")
    ).distinct()


def _encode_node_id(role: Column, key: Column | str) -> Column:
    """Encode a name key and role as a ``key:role`` node ID. Name keys never contain a colon."""
    return concat(key, lit(":"), role)


def _decode_node_id(node_col: str) -> tuple[Column, Column]:
    key = substring_index(node_col, ":", 1)
    role = substring_index(node_col, ":", -1)
    return role.alias("role"), key.alias("name_key")
