"""Propensity model for customer tier upgrades within the next month."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    greatest,
    last_day,
    least,
    lit,
    log1p,
    month,
    sequence,
    transform,
    year,
    zeroifnull,
)

from tallyhouse.domain import TIERS
from tallyhouse.functions.columns import position_in
from tallyhouse.operators.temporal import get_snapshots_as_of
from tallyhouse.sources.scratch import materialize


def score_upgrade_propensity(
    dimension: DataFrame, facts: DataFrame, month_end: date, lookback_days: int = 90
) -> DataFrame:
    """Score every customer below the top tier on ``month_end``; ``upgraded`` is the actual outcome.

    A logistic regression is trained on customer snapshots at every earlier month end since the
    first fact, always including the previous month end. Features are the tier on the snapshot
    date, and the transaction count and USD volume over the ``lookback_days`` ending on that date.
    """
    if (month_end + timedelta(days=1)).day != 1:
        raise ValueError(f"{month_end} is not the last day of a month")
    examples = materialize(
        _build_examples(dimension, facts, month_end, lookback_days), "upgrades"
    )
    current = examples.filter(col("as_of_date") == lit(month_end))
    train = examples.filter(col("as_of_date") < lit(month_end))

    num_upgrades, num_examples = train.agg(count_if("upgraded"), count("*")).first()
    if 0 < num_upgrades < num_examples:
        score = _fit_probability_expr(train)
    else:
        score = lit((num_upgrades + 1) / (num_examples + 2))
    return current.select(
        "customer_id", "tier", "upgraded", F.round(score, 6).alias("score")
    )


def _fit_probability_expr(examples: DataFrame) -> Column:
    """Fit a logistic regression and return its probability as an expression over ``features``."""
    labelled = examples.select(
        array_to_vector("features").alias("features"),
        col("upgraded").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-5).fit(labelled)
    weights = model.coefficients.toArray().tolist()
    log_odds = model.intercept + sum(
        w * col("features")[i] for i, w in enumerate(weights)
    )
    return 1 / (1 + exp(-log_odds))


def _month_ends(base_date: Column, start_offset: int, end_offset: int) -> Column:
    """Return an array of month ends for an inclusive range of month offsets from ``base_date``."""
    offsets = sequence(lit(start_offset), lit(end_offset))
    return transform(offsets, lambda offset: last_day(add_months(base_date, offset)))


def _build_examples(
    dimension: DataFrame, facts: DataFrame, month_end: date, lookback_days: int
) -> DataFrame:
    """Build one row per customer and month end, with ``features`` and next month's outcome."""
    history = facts.filter(col("event_date") <= lit(month_end))
    first_day = history.agg(F.min("event_date")).first()[0] or month_end
    num_months = (
        12 * (month_end.year - first_day.year) + month_end.month - first_day.month
    )
    tier_rank = col("rung")
    month_window = Window.partitionBy("customer_id").orderBy("month_no")
    outcomes = (
        get_snapshots_as_of(
            dimension, _month_ends(lit(month_end), -max(num_months, 1), 1)
        )
        .withColumns(
            {
                "rung": position_in(col("tier"), TIERS),
                "month_no": year("as_of_date") * 12 + month("as_of_date"),
            }
        )
        .withColumn("next_rung", F.max(tier_rank).over(month_window.rangeBetween(1, 1)))
        .filter((tier_rank < len(TIERS) - 1) & (col("as_of_date") <= lit(month_end)))
    )

    age = datediff("as_of_date", "event_date")
    candidate_month_ends = _month_ends(col("event_date"), 0, lookback_days // 28)
    activity = (
        history.withColumn("as_of_date", explode(candidate_month_ends))
        .filter(age < lookback_days)
        .groupBy("customer_id", "as_of_date")
        .agg(count("*").alias("txns"), F.sum(F.abs("amount_usd")).alias("usd"))
    )
    # Early month ends have a partial lookback window, so normalize activity to a 30-day rate.
    days_observed = least(
        datediff("as_of_date", lit(first_day)) + 1, lit(lookback_days)
    )
    months_observed = greatest(days_observed, lit(1)) / 30
    features = [log1p(zeroifnull(name) / months_observed) for name in ("txns", "usd")]
    features += [
        (tier_rank == rank).cast("double") for rank in range(1, len(TIERS) - 1)
    ]
    return outcomes.join(activity, ["customer_id", "as_of_date"], "left").select(
        "customer_id",
        "tier",
        "as_of_date",
        (col("next_rung") > tier_rank).eqNullSafe(True).alias("upgraded"),
        array(*features).alias("features"),
    )
