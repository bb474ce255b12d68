"""Risk monitors that flag valid transactions for further review."""

from datetime import timedelta
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    least,
    lit,
    log1p,
    signum,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tallyhouse.analytics.ledger import booking_order
from tallyhouse.functions.columns import deterministic_uniform
from tallyhouse.functions.dates import to_micros
from tallyhouse.functions.money import is_deposit
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import (
    compute_exact_quantiles,
    with_preceding_aggregates,
)
from tallyhouse.schemas import MONEY_TOTAL

_CHARGE_KEYS = (
    "customer_id",
    "amount",
    "currency",
    "transaction_type",
    "merchant_category",
)


def find_duplicate_charges(
    facts: DataFrame, max_gap: timedelta = timedelta(minutes=2)
) -> DataFrame:
    """Find charges repeated under another id within ``max_gap``, each paired with its predecessor."""
    sort_keys = ["event_timestamp", "transaction_id"]
    timestamped = facts.filter("event_timestamp IS NOT NULL")
    paired = with_preceding_aggregates(
        timestamped, _CHARGE_KEYS, sort_keys, maxima={"previous": struct(*sort_keys)}
    )
    gap_micros = unix_micros("event_timestamp") - unix_micros(
        "previous.event_timestamp"
    )
    return paired.filter(gap_micros <= to_micros(max_gap)).select(
        "transaction_id",
        col("previous.transaction_id").alias("previous_transaction_id"),
        "customer_id",
        "amount",
        "currency",
        "event_timestamp",
        (gap_micros / 1e6).alias("gap_seconds"),
    )


def velocity(facts: DataFrame, at_least: int = 5) -> DataFrame:
    """Return transactions whose customer has ``at_least`` transactions in the trailing hour.

    Both window bounds are inclusive. A sliding frame would re-aggregate the whole hour for every
    row, so this uses a sweep line: each transaction is added to a running total at its timestamp,
    reads the total after all ties have been added, and is subtracted an hour later.
    """
    hour = to_micros(timedelta(hours=1))
    sweep_events = facts.filter("event_timestamp IS NOT NULL").selectExpr(
        "customer_id",
        "xxhash64(transaction_id) AS tie_break",
        f"""stack(3,
            unix_micros(event_timestamp),          0,  1,  amount_usd, NULL,
            unix_micros(event_timestamp),          1,  0,        NULL, transaction_id,
            unix_micros(event_timestamp) + {hour}, 2, -1, -amount_usd, NULL
        ) AS (moment, phase, txns, usd, transaction_id)""",
    )
    running_totals = with_preceding_aggregates(
        sweep_events,
        ["customer_id"],
        ["moment", "phase", "tie_break"],
        sums={"hour_count": col("txns"), "hour_usd": col("usd")},
    )
    return running_totals.filter(
        (col("phase") == 1) & (col("hour_count") >= at_least)
    ).select(
        "transaction_id",
        "customer_id",
        timestamp_micros("moment").alias("event_timestamp"),
        "hour_count",
        col("hour_usd").cast(MONEY_TOTAL),
    )


def find_daily_limit_breaches(facts: DataFrame, limit: Decimal) -> DataFrame:
    """Return the first transaction per customer and day that takes USD outflow above ``limit``."""
    group_keys = ["customer_id", "event_date"]
    amount = col("amount_usd")
    prior_spend = col("spent")
    running_totals = with_preceding_aggregates(
        facts.filter(~is_deposit()),
        group_keys,
        booking_order(),
        sums={"txns": lit(1), "spent": amount},
    )
    breach = struct(
        (col("txns") + 1).alias("txns_so_far"),
        (prior_spend + amount).cast(MONEY_TOTAL).alias("usd_so_far"),
        "transaction_id",
    )
    return (
        running_totals.filter((prior_spend <= limit) & (prior_spend + amount > limit))
        .groupBy(*group_keys)
        .agg(F.min(breach).alias("first"))
        .select(
            *group_keys, "first.transaction_id", "first.txns_so_far", "first.usd_so_far"
        )
    )


def find_outliers(facts: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return transactions above ``Q3 + iqr_multiplier * IQR`` for their merchant category."""
    amount = col("amount_usd")
    q1 = col("q1")
    q3 = col("q3")
    log_bucket = floor(signum(amount) * log1p(F.abs(amount)) * 128)
    probabilities = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    quartiles = compute_exact_quantiles(
        facts, ["merchant_category"], amount, log_bucket, probabilities
    )
    upper_fences = quartiles.withColumn(
        "fence", (q3 + iqr_multiplier * (q3 - q1)).cast(MONEY_TOTAL)
    )
    outliers = lookup_join(
        facts, upper_fences, ["merchant_category"], "inner", where=amount > col("fence")
    )
    return outliers.select(
        "transaction_id", "merchant_category", "amount_usd", "q1", "q3", "fence"
    )


def stratified_sample(
    facts: DataFrame,
    large_threshold: Decimal = Decimal(10_000),
    fraction: Fraction = Fraction(1, 100),
) -> DataFrame:
    """Sample transactions, stratified by date, currency and size class.

    Every transaction of at least ``large_threshold`` USD is included; the other strata each
    contribute exactly ``ceil(fraction * n)`` rows. Rows are selected by id hash, so the sample is
    deterministic regardless of input order. ``weight`` scales a stratum back to its full size.
    """
    stratum_keys = ["event_date", "currency", "is_large"]
    classified = facts.withColumn("is_large", col("amount_usd") >= large_threshold)
    uniform_draw = deterministic_uniform("transaction_id")
    sample_key = struct(uniform_draw.alias("draw"), "transaction_id")
    # In a large stratum the cutoff is close to the fraction, so fine-grained buckets stop at twice that.
    bucket = floor(least(uniform_draw / float(2 * fraction), lit(1.0)) * 4096)
    cutoffs = compute_exact_quantiles(
        classified, stratum_keys, sample_key, bucket, {"last_ticket": fraction}
    )

    is_large = col("is_large")
    stratum_size = col("group_rows")
    sample_size = ceil(stratum_size * fraction.numerator / fraction.denominator)
    is_sampled = is_large | (sample_key <= col("last_ticket"))
    return lookup_join(
        classified, cutoffs, stratum_keys, "inner", where=is_sampled
    ).select(
        "transaction_id",
        "event_date",
        "currency",
        "amount_usd",
        "is_large",
        stratum_size.alias("stratum_rows"),
        when(is_large, 1.0).otherwise(stratum_size / sample_size).alias("weight"),
    )
