"""Impute the channel of transactions that were delivered without one.

The model multiplies two factors: the base rate of each channel in a context (type, category and
time of day), and the customer's affinity, the ratio of their observed channel usage to the usage
expected from their contexts. Both come from smoothed counts, so training is two aggregations.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from tallyhouse.domain import CHANNELS, MERCHANT_CATEGORIES, TRANSACTION_TYPES
from tallyhouse.functions.columns import position_in
from tallyhouse.functions.dates import part_of_day
from tallyhouse.operators.joins import join_by_customer, lookup_join
from tallyhouse.sources.scratch import materialize

_CONTEXT_COLUMNS = ("_type", "_category", "_part_of_day")
_PARTS_OF_DAY = 8
# Smoothing pseudo-counts: higher values shrink context and customer estimates toward the prior.
_CONTEXT_PRIOR = 0.5
_CUSTOMER_PRIOR = 1.0


def backfill_channels(transactions: DataFrame, train_through: date) -> DataFrame:
    """Return the ``data_split``, ``predicted_channel`` and ``confidence`` of every transaction.

    Rows with a known channel are ``train`` if delivered by ``train_through`` and ``test`` after
    it; all others are ``backfill``. The model is fitted on train rows only. If there are none,
    predictions are null.
    """
    label = position_in(col("channel"), CHANNELS)
    split = (
        when(label.isNull(), "backfill")
        .when(col("source_day") <= lit(train_through), "train")
        .otherwise("test")
    )
    features = materialize(
        transactions.select(
            "transaction_id",
            "customer_id",
            "channel",
            split.alias("data_split"),
            position_in(col("transaction_type"), TRANSACTION_TYPES).alias("_type"),
            position_in(col("merchant_category"), MERCHANT_CATEGORIES).alias(
                "_category"
            ),
            part_of_day("event_timestamp", _PARTS_OF_DAY).alias("_part_of_day"),
        ),
        "channel-features",
    )
    train = features.filter("data_split = 'train'")
    # Safe to broadcast: contexts use only known codes, so there are fewer than 500 of them.
    rates = broadcast(
        train.groupBy(*_CONTEXT_COLUMNS).agg(_channel_rates().alias("_rates"))
    )
    affinities = (
        lookup_join(train, rates, _CONTEXT_COLUMNS)
        .groupBy("customer_id")
        .agg(_habits().alias("_habits"))
    )

    global_rates = train.agg(when(count("*") > 0, _channel_rates())).scalar()
    scores = [
        col("_rates")[i] * coalesce(col("_habits")[i], lit(1.0))
        for i in range(len(CHANNELS))
    ]
    max_score = greatest(*scores)
    prediction = coalesce(
        *[when(score == max_score, name) for score, name in zip(scores, CHANNELS)]
    )
    return (
        lookup_join(join_by_customer(features, affinities), rates, _CONTEXT_COLUMNS)
        .withColumn("_rates", coalesce("_rates", global_rates))
        .select(
            "transaction_id",
            "channel",
            "data_split",
            prediction.alias("predicted_channel"),
            (max_score / sum(scores)).alias("confidence"),
        )
    )


def _count_channel(channel: str) -> Column:
    return count_if(col("channel") == channel)


def _channel_rates() -> Column:
    smoothed_total = count("*") + _CONTEXT_PRIOR * len(CHANNELS)
    return array(
        *[(_count_channel(name) + _CONTEXT_PRIOR) / smoothed_total for name in CHANNELS]
    )


def _habits() -> Column:
    # Sum expected counts as decimals so that the result does not depend on row order.
    expected_counts = [
        F.sum(col("_rates")[i].cast("decimal(8,7)")) for i in range(len(CHANNELS))
    ]
    return array(
        *[
            (_count_channel(name) + _CUSTOMER_PRIOR)
            / (expected.cast("double") + _CUSTOMER_PRIOR)
            for name, expected in zip(CHANNELS, expected_counts)
        ]
    )
