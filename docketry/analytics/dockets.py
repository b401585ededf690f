"""Docket analytics: hearings, case timelines, event transitions and writs.

The events table is the largest and can be heavily skewed by a single consolidated case. These
queries avoid shuffling all raw events of such a case to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    dayofweek,
    isnotnull,
    isnull,
    last,
    lead,
    max_by,
    min_by,
    percentile_approx,
    shiftright,
    size,
    struct,
    when,
)

from docketry.functions.dates import parse_date, parse_hour
from docketry.functions.text import is_one_of, null_to_zero
from docketry.operators.events import (
    normalize_event_title,
    is_failure_to_appear,
    is_hearing,
    is_writ,
)
from docketry.operators.judgments import is_vacated_or_set_aside, summarize_judgments
from docketry.operators.rows import ROW_ORDER, with_known, with_row_order
from docketry.operators.skew import HotKeys, spread_join
from docketry.rules import DEFAULT_RULES, Rules


def compute_officer_default_rates(
    cases: DataFrame, events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the failure-to-appear rate of held hearings per officer, alongside the court rate."""
    held_hearings = events.filter(
        is_hearing(rules) & isnull("canceled") & isnotnull("result")
    )
    court_window = Window.partitionBy("location")
    return (
        held_hearings.groupBy("case_code", "officer")
        .agg(
            count("*").alias("held"),
            count_if(is_failure_to_appear(rules)).alias("missed"),
        )
        .join(cases.select("case_code", "location").dropna(), "case_code")
        .groupBy("location", "officer")
        .agg(
            F.sum("held").alias("n_hearings"),
            count("*").alias("n_cases"),
            F.sum("missed").alias("n_defaults"),
        )
        .withColumns(
            {
                "default_rate": col("n_defaults") / col("n_hearings"),
                "court_rate": F.sum("n_defaults").over(court_window)
                / F.sum("n_hearings").over(court_window),
            }
        )
    )


def build_hearing_calendar(
    cases: DataFrame, events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count hearings, cancellations and failures to appear per court, weekday and hour.

    Weekday 1 is Sunday.
    """
    count_exprs = {
        "n_hearings": count("*"),
        "n_canceled": count("canceled"),
        "n_fta": count_if(is_failure_to_appear(rules)),
    }
    weekday = dayofweek(parse_date("date"))
    hour = parse_hour("time")
    return (
        events.filter(is_hearing(rules))
        .groupBy("case_code", weekday.alias("weekday"), hour.alias("hour"))
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .join(cases.select("case_code", "location"), "case_code", "left")
        .groupBy("location", "weekday", "hour")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
    )


def build_case_timelines(
    outcomes: DataFrame, events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each case's milestone dates and the days from filing to hearing, judgment and writ."""
    event_date = col("day")
    milestones = (
        events.withColumn("day", parse_date("date"))
        .groupBy("case_code")
        .agg(
            count("*").alias("n_events"),
            F.min(when(is_hearing(rules) & isnull("canceled"), event_date)).alias(
                "first_hearing"
            ),
            F.min(when(is_writ(rules), event_date)).alias("first_writ"),
            F.max(event_date).alias("last_activity"),
        )
    )
    return outcomes.join(milestones, "case_code", "left").select(
        "case_code",
        "filed",
        null_to_zero("n_events"),
        "first_hearing",
        col("max_date").alias("final_judgment"),
        "first_writ",
        "last_activity",
        datediff("first_hearing", "filed").alias("days_to_hearing"),
        datediff("max_date", "filed").alias("days_to_judgment"),
        datediff("first_writ", "filed").alias("days_to_writ"),
    )


def compute_docket_transitions(events: DataFrame, block_bits: int = 18) -> DataFrame:
    """Compute the frequency, case count and mean days of each transition between docket steps.

    A typical case is a single window partition. To limit skew, hot cases are split into blocks of
    one day and ``2 ** block_bits`` ids. Transitions across blocks are derived from only the first
    and last event of each block.
    """
    hot_keys = HotKeys.find(events, "case_code")
    block_key = when(
        hot_keys.holds(), struct("day", "source", shiftright("place", block_bits))
    )
    steps = (
        with_row_order(events.dropna(subset=["case_code", "title"]))
        .transform(with_known, "day", parse_date("date"))
        .select(
            "case_code", "day", f"{ROW_ORDER}.*", normalize_event_title().alias("step")
        )
        .withColumn("block", block_key)
    )
    block_window = Window.partitionBy("case_code", "block").orderBy(
        "day", "source", "place"
    )
    transitions = steps.select(
        "case_code",
        col("step").alias("from_step"),
        lead("step").over(block_window).alias("to_step"),
        datediff(lead("day").over(block_window), "day").alias("days"),
    )
    if hot_keys.hashes:
        transitions = transitions.unionByName(
            _get_cross_block_transitions(steps.filter(hot_keys.holds()))
        )
    from_step_total = F.sum("n_transitions").over(Window.partitionBy("from_step"))
    return (
        transitions.dropna(subset="to_step")
        .groupBy("from_step", "to_step")
        .agg(
            count("*").alias("n_transitions"),
            count_distinct("case_code").alias("n_cases"),
            avg("days").alias("mean_days"),
        )
        .withColumn("share", col("n_transitions") / from_step_total)
    )


def _get_cross_block_transitions(steps: DataFrame) -> DataFrame:
    case_window = Window.partitionBy("case_code").orderBy("block")
    return (
        steps.groupBy("case_code", "block")
        .agg(
            min_by("step", "place").alias("first"),
            max_by("step", "place").alias("from_step"),
        )
        .select(
            "case_code",
            "from_step",
            lead("first").over(case_window).alias("to_step"),
            datediff(lead("block.day").over(case_window), "block.day").alias("days"),
        )
    )


def compute_stipulation_outcomes(
    events: DataFrame, judgments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each case with an agreement, summarize subsequent breach claims and flag evictions."""
    event_date = col("day")
    decided_since_agreement = col("max_date") >= col("agreed_on")
    is_evicted = decided_since_agreement & is_one_of(
        "judgment", rules.general_judgments
    )
    return (
        events.filter(col("title").isin(*rules.agreement_titles, *rules.breach_titles))
        .withColumn("day", parse_date("date"))
        .groupBy("case_code")
        .agg(
            F.min(when(is_one_of("title", rules.agreement_titles), event_date)).alias(
                "agreed_on"
            ),
            collect_set(
                when(is_one_of("title", rules.breach_titles), event_date)
            ).alias("claims"),
        )
        .dropna(subset=["case_code", "agreed_on"])
        .withColumn("breaches", F.expr("filter(claims, day -> day >= agreed_on)"))
        .join(summarize_judgments(judgments, rules), "case_code", "left")
        .select(
            "case_code",
            "agreed_on",
            size("breaches").cast("long").alias("n_breach_days"),
            datediff(array_min("breaches"), "agreed_on").alias("days_to_breach"),
            is_evicted.alias("evicted"),
        )
    )


def match_writs(
    events: DataFrame, judgments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match each writ to the latest judgment on or before its date, if any.

    ``undone`` flags judgments that were vacated or set aside. The as-of join forward-fills a
    timeline with one row per case and day, so partition size is bounded by the date range. Writs
    are then joined to that timeline on case and day.
    """
    writs = events.filter(is_writ(rules)).select(
        "case_year", "id", "case_code", parse_date("date").alias("day")
    )
    ruling = struct(
        ROW_ORDER, "day", "case_type", is_vacated_or_set_aside(rules).alias("undone")
    )
    rulings = (
        with_row_order(judgments)
        .transform(with_known, "day", parse_date("date"))
        .select("case_code", "day", ruling.alias("ruling"))
    )
    case_window = Window.partitionBy("case_code").orderBy("day")
    timeline = (
        rulings.unionByName(writs.select("case_code", "day"), allowMissingColumns=True)
        .dropna(subset=["case_code", "day"])
        .groupBy("case_code", "day")
        .agg(
            F.max("ruling").alias("ruling"), bool_or(isnull("ruling")).alias("has_writ")
        )
        .withColumn("ruling", last("ruling", ignorenulls=True).over(case_window))
        .filter("has_writ")
    )
    return spread_join(writs, timeline, ["case_code", "day"], "left").select(
        "case_year",
        "id",
        "case_code",
        col("day").alias("writ_date"),
        col("ruling.day").alias("judgment_date"),
        col("ruling.case_type").alias("judgment_type"),
        datediff("day", "ruling.day").alias("days_after"),
        "ruling.undone",
    )


def compute_event_delay_percentiles(
    cases: DataFrame, events: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Compute approximate percentiles of the days from filing to each docket step, per location.

    Each percentile is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    steps = events.dropna(subset=["case_code", "title"]).select(
        "id",
        "case_code",
        normalize_event_title().alias("step"),
        parse_date("date").alias("day"),
    )
    delay_days = datediff("day", "filed")
    return (
        spread_join(
            steps,
            cases.select("case_code", "location", "filed").dropna(),
            ["case_code"],
        )
        .groupBy("location", "step")
        .agg(
            count(delay_days).alias("n_events"),
            percentile_approx(delay_days, [0.5, 0.9, 0.99], accuracy).alias("p"),
        )
        .filter("n_events > 0")
        .selectExpr(
            "location", "step", "n_events", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
        )
    )
