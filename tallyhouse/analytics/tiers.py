"""Customer tier transitions and their effect on transaction volume."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_position,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    element_at,
    explode,
    expr,
    floor,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    trunc,
    unix_date,
    when,
)

from tallyhouse.domain import TIERS
from tallyhouse.functions.columns import (
    optimization_barrier,
    count_or_zero,
    position_in,
)
from tallyhouse.functions.dates import date_span, calendar_month_ends, period_starts
from tallyhouse.functions.money import total
from tallyhouse.operators.scd2 import deduplicate_versions
from tallyhouse.operators.temporal import (
    join_as_of,
    get_snapshots_as_of,
    build_timelines,
)


def count_tiers_by_day(dimension: DataFrame) -> DataFrame:
    """Return daily customer counts and shares per tier, from the first to the last ``effective_from``.

    Each validity interval emits +1 at its start and -1 after its end. Only the running total per
    tier is exploded to daily rows, which avoids a cross join of customers and days.
    """
    last_day = col("last_day")
    deltas = (
        build_timelines(dimension, ["tier"])
        .filter("customer_sk IS NOT NULL")
        .selectExpr(
            "tier", "stack(2, span_from, 1, date_add(span_to, 1), -1) AS (day, joined)"
        )
        .groupBy("tier", "day")
        .agg(F.sum("joined").alias("joined"))
        .withColumn(
            "last_day",
            optimization_barrier(dimension.agg(F.max("effective_from")).scalar()),
        )
        .filter(col("day") <= last_day)
    )
    tier_window = Window.partitionBy("tier").orderBy("day")
    running_totals = deltas.select(
        "tier",
        "day",
        coalesce(date_sub(lead("day").over(tier_window), 1), last_day).alias("until"),
        F.sum("joined").over(tier_window).alias("customers"),
    )
    as_of_date = explode(period_starts(col("day"), col("until"))).alias("as_of_date")
    counts = running_totals.filter("customers > 0").select(
        as_of_date, "tier", "customers"
    )
    return _with_share(counts, ["as_of_date"])


def changes(dimension: DataFrame) -> DataFrame:
    """Return tier changes, numbered per customer, with direction and days in the previous tier."""
    window = Window.partitionBy("customer_id").orderBy("effective_from")
    tier, old_tier = col("tier"), col("old_tier")
    rank_delta = position_in(tier, TIERS) - position_in(old_tier, TIERS)
    tier_starts = (
        deduplicate_versions(dimension)
        .withColumns(
            {
                "old_tier": lag(tier).over(window),
                "is_first": row_number().over(window) == 1,
            }
        )
        .filter(col("is_first") | ~tier.eqNullSafe(old_tier))
    )
    days_in_old_tier = datediff("effective_from", lag("effective_from").over(window))
    return tier_starts.select(
        "customer_id",
        col("effective_from").alias("change_date"),
        (row_number().over(window) - 1).alias("change_no"),
        old_tier,
        tier.alias("new_tier"),
        days_in_old_tier.alias("days_in_old_tier"),
        when(rank_delta > 0, "up")
        .when(rank_delta < 0, "down")
        .otherwise("other")
        .alias("direction"),
    ).filter("change_no > 0")


def count_tier_transitions(dimension: DataFrame) -> DataFrame:
    """Count customers by state transition between consecutive month ends.

    A state is a tier, ``(unset)`` for a null tier, or ``(absent)`` if no version is in effect.
    """
    month_ends = calendar_month_ends(dimension, "effective_from")
    states = get_snapshots_as_of(dimension, month_ends).selectExpr(
        "customer_id",
        "trunc(as_of_date, 'month') AS month",
        "coalesce(tier, '(unset)') AS state",
    )
    # A month's closing state is also the opening state of the next.
    boundary_states = states.selectExpr(
        "customer_id",
        "stack(2, month, NULL, state, add_months(month, 1), state, NULL)"
        " AS (month_start, from_state, to_state)",
    )
    state_columns = ("from_state", "to_state")
    counts = (
        boundary_states.filter(col("month_start") <= array_max(month_ends))
        .groupBy("customer_id", "month_start")
        .agg(
            *[
                coalesce(F.max(column), lit("(absent)")).alias(column)
                for column in state_columns
            ]
        )
        .groupBy("month_start", *state_columns)
        .agg(count("*").alias("customers"))
    )
    return _with_share(counts, ["month_start", "from_state"])


def forecast_tier_mix(
    dimension: DataFrame, month_ends: Sequence[date], horizon_months: int = 24
) -> DataFrame:
    """Forecast the expected number of customers per tier and month with a Markov chain.

    Transition probabilities are estimated from consecutive ``month_ends``, the last of which gives
    the initial state. A tier with no observed transitions is treated as an absorbing state.
    """
    tier_indices = range(len(TIERS))
    snapshot_dates = lit(list(month_ends))
    snapshots = get_snapshots_as_of(dimension, snapshot_dates).select(
        "customer_id",
        array_position(snapshot_dates, col("as_of_date")).alias("step"),
        position_in(col("tier"), TIERS).alias("rung"),
    )
    window = Window.partitionBy("customer_id").orderBy("step")
    transitions = snapshots.dropna().withColumn(
        "next", F.max("rung").over(window.rangeBetween(1, 1))
    )

    def build_probability_sql(a: int, b: int) -> str:
        return f"coalesce(avg(double(next = {b})) FILTER (WHERE rung = {a}), {int(a == b)})"

    initial_count_exprs = [
        f"double(count_if(step = {len(month_ends)} AND rung = {a}))"
        for a in tier_indices
    ]
    markov_chain = transitions.agg(
        array(*map(expr, initial_count_exprs)).alias("start"),
        *[
            expr(build_probability_sql(a, b)).alias(f"p_{a}_{b}")
            for a in tier_indices
            for b in tier_indices
        ],
    )

    def append_next_month(acc: Column, _: Column) -> Column:
        current_counts = element_at(acc, -1)
        next_counts = [
            sum(current_counts[a] * col(f"p_{a}_{b}") for a in tier_indices)
            for b in tier_indices
        ]
        return array_append(acc, array(*next_counts))

    initial_state = array("start").cast("array<array<double>>")
    forecast = aggregate(
        array_repeat(lit(0), horizon_months), initial_state, append_next_month
    )
    return markov_chain.select(
        posexplode(forecast).alias("months_ahead", "mix")
    ).select(
        "months_ahead",
        inline(arrays_zip(lit(list(TIERS)), "mix")).alias("tier", "expected_customers"),
    )


def compare_tier_attribution(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Aggregate monthly volume by the tier recorded at load time and the tier as of the event date."""
    return (
        join_as_of(facts, dimension, ["tier"])
        .groupBy(
            trunc("event_date", "month").alias("month_start"),
            col("customer_tier").alias("loaded_tier"),
            col("tier").alias("event_tier"),
        )
        .agg(
            count("*").alias("txn_count"),
            count_distinct("customer_id").alias("customers"),
            total("amount_usd").alias("usd_sum"),
        )
        .withColumn("agrees", expr("loaded_tier <=> event_tier"))
    )


def compute_volume_around_tier_changes(
    dimension: DataFrame, facts: DataFrame, window_days: int = 14
) -> DataFrame:
    """Compute customer volume in the ``window_days`` before and after each tier change.

    The after period includes the change date. Changes are joined to daily totals on customer and
    date bucket, with three buckets per change. ``fully_observed`` is true if the fact table's date
    range covers both periods.
    """
    change_keys = ["customer_id", "change_date", "old_tier", "new_tier"]

    def to_date_bucket(date_column: str) -> Column:
        return floor(unix_date(date_column) / window_days)

    daily_totals = facts.groupBy("customer_id", "event_date").agg(
        count("*").alias("txns"), F.sum("amount_usd").alias("usd")
    )
    candidate_bucket = explode(
        sequence(to_date_bucket("change_date") - 1, to_date_bucket("change_date") + 1)
    )
    candidates = (
        changes(dimension)
        .select(*change_keys, candidate_bucket.alias("block"))
        .join(
            daily_totals.withColumn("block", to_date_bucket("event_date")),
            ["customer_id", "block"],
            "left",
        )
    )
    offset = datediff("event_date", "change_date")
    agg_exprs = []
    for period, start_offset, end_offset in (
        ("before", -window_days, -1),
        ("after", 0, window_days - 1),
    ):
        in_period = offset.between(start_offset, end_offset)
        agg_exprs.append(
            count_or_zero(F.sum(when(in_period, col("txns")))).alias(f"txns_{period}")
        )
        agg_exprs.append(total(when(in_period, col("usd"))).alias(f"usd_{period}"))

    observed_range = date_span(facts, "event_date")
    starts_in_range = date_sub("change_date", window_days) >= observed_range["first"]
    ends_in_range = date_add("change_date", window_days - 1) <= observed_range["last"]
    totals = candidates.groupBy(*change_keys).agg(*agg_exprs)
    return totals.withColumn(
        "fully_observed", (starts_in_range & ends_in_range).eqNullSafe(True)
    )


def _with_share(counts: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    group_total = F.sum("customers").over(Window.partitionBy(*partition_keys))
    return counts.withColumn("share", col("customers") / group_total)
