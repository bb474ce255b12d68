"""Anomaly scoring of new transactions against each customer's history.

A profile holds a customer's counts per time of day, currency and category, and the moments of
their log USD amounts. It is smoothed toward the population profile, which is also the fallback
for customers without history. Each feature contributes a surprisal: the log-likelihood ratio of
the customer's most likely value to the observed one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    expr,
    greatest,
    lit,
    ln,
    log1p,
    rint,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.domain import CURRENCIES, MERCHANT_CATEGORIES
from tallyhouse.functions.columns import position_in
from tallyhouse.functions.dates import part_of_day
from tallyhouse.operators.joins import join_by_customer
from tallyhouse.sources.scratch import materialize

_PARTS_OF_DAY = 6
# Number of known levels per categorical feature. One extra level covers all other values.
_FEATURE_CARDINALITIES = {
    "hour": _PARTS_OF_DAY,
    "currency": len(CURRENCIES),
    "category": len(MERCHANT_CATEGORIES),
}
# Profile columns. All are additive, so summing customer profiles gives the population profile.
_PROFILE_AGGREGATES = {
    "txns": "count(*)",
    "sizes": "sum(_size)",
    "squares": "sum(_size * _size)",
} | {
    f"{feature}_{level}": f"count_if(_{feature} = {level})"
    for feature, cardinality in _FEATURE_CARDINALITIES.items()
    for level in range(cardinality + 1)
}
# Weight of the population prior in each customer's profile, as a number of transactions.
_PRIOR_WEIGHT = 5
# Degrees of freedom of the Student's t distribution that models the heavy-tailed amounts.
_TAIL = 6


def score_transactions(history: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute per-feature surprisals, their sum as ``anomaly_score``, and the ``main_reason``.

    Both inputs need the transaction columns and ``amount_usd``. A score of zero is least anomalous.
    """
    agg_exprs = [expr(f"{sql} AS {name}") for name, sql in _PROFILE_AGGREGATES.items()]
    profiles = materialize(
        _with_features(history).groupBy("customer_id").agg(*agg_exprs), "profiles"
    )
    totals_sql = ", ".join(
        f"zeroifnull(sum({name})) AS {name}" for name in _PROFILE_AGGREGATES
    )
    population = profiles.selectExpr(f"struct({totals_sql}) AS everyone")
    profiles_with_prior = profiles.withColumn("everyone", population.scalar())
    cold_start_profile = population.withColumns(
        dict.fromkeys(_PROFILE_AGGREGATES, lit(0))
    )

    smoothed_profile = _habits().alias("habits")
    joined = join_by_customer(
        _with_features(transactions),
        profiles_with_prior.select("customer_id", smoothed_profile),
    ).withColumn(
        "habits",
        coalesce("habits", cold_start_profile.select(smoothed_profile).scalar()),
    )
    squared_z_score = expr("pow(_size - habits.mean, 2) / habits.variance")
    surprisals = {
        "amount": zeroifnull((_TAIL + 1) / 2 * log1p(squared_z_score / _TAIL))
    }
    for feature in _FEATURE_CARDINALITIES:
        weights = F.col(f"habits.{feature}")
        surprisals[feature] = ln(array_max(weights) / weights[F.col(f"_{feature}")])

    surprisal_cols = {name: F.col(f"{name}_surprise") for name in surprisals}
    max_surprisal = greatest(*surprisal_cols.values())
    return joined.select(
        "transaction_id",
        "customer_id",
        "event_date",
        "amount_usd",
        F.col("habits.txns").alias("history_txns"),
        *[
            _round_score(value).alias(f"{name}_surprise")
            for name, value in surprisals.items()
        ],
    ).withColumns(
        {
            "anomaly_score": _round_score(sum(surprisal_cols.values())),
            "main_reason": coalesce(
                *[
                    when(col == max_surprisal, name)
                    for name, col in surprisal_cols.items()
                ]
            ),
        }
    )


def _round_score(score: Column) -> Column:
    """Round to four decimals, avoiding the slow ``BigDecimal`` conversion in ``round``."""
    return rint(score * 1e4) / 1e4


def _with_features(transactions: DataFrame) -> DataFrame:
    levels = {
        "hour": part_of_day("event_timestamp", _PARTS_OF_DAY),
        "currency": position_in(F.col("currency"), CURRENCIES),
        "category": position_in(F.col("merchant_category"), MERCHANT_CATEGORIES),
    }
    features = {
        f"_{name}": coalesce(level, lit(_FEATURE_CARDINALITIES[name]))
        for name, level in levels.items()
    }
    log_amount = log1p(F.abs(coalesce("amount_usd", "amount")))
    return transactions.withColumns(features | {"_size": log_amount})


def _habits() -> Column:
    """Build a profile smoothed toward ``everyone``: log-amount mean and variance, and level weights.

    It is computed once per customer, so scoring a transaction is little more than a lookup.
    """

    def smoothed_mean(moment: str) -> Column:
        prior_sql = f"{_PRIOR_WEIGHT} * try_divide(everyone.{moment}, everyone.txns)"
        return expr(f"({moment} + {prior_sql}) / (txns + {_PRIOR_WEIGHT})")

    def level_weights(feature: str) -> Column:
        count_cols = [
            f"{feature}_{level}" for level in range(_FEATURE_CARDINALITIES[feature] + 1)
        ]
        weights_sql = ", ".join(
            f"{name} + {_PRIOR_WEIGHT} * (everyone.{name} + 1) / (everyone.txns + {len(count_cols)})"
            for name in count_cols
        )
        return expr(f"array({weights_sql})")

    mean = smoothed_mean("sizes")
    return struct(
        F.col("txns").cast("bigint").alias("txns"),
        mean.alias("mean"),
        greatest(smoothed_mean("squares") - mean**2, lit(0.01)).alias("variance"),
        *[level_weights(feature).alias(feature) for feature in _FEATURE_CARDINALITIES],
    )
