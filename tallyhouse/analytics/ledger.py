"""Customer ledger reports: running balances, statements, rolling volume and open positions."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    isnull,
    lag,
    lit,
    map_from_entries,
    struct,
    trunc,
    unix_date,
    when,
)

from tallyhouse.functions.columns import count_or_zero
from tallyhouse.functions.dates import calendar_periods, calendar_month_ends
from tallyhouse.functions.money import (
    convert_amount,
    is_deposit,
    amount_or_zero,
    signed_amount,
    total,
)
from tallyhouse.operators.fx import get_closing_rates
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import with_preceding_aggregates
from tallyhouse.operators.temporal import get_snapshots_as_of
from tallyhouse.schemas import MONEY_TOTAL


def booking_order() -> list[Column | str]:
    """Return the sort keys for a customer's transactions: date, timestamp (nulls last), then id."""
    return [
        "event_date",
        isnull("event_timestamp"),
        "event_timestamp",
        "transaction_id",
    ]


def running_balance(facts: DataFrame) -> DataFrame:
    """Return a numbered ledger line per transaction, with the customer's resulting USD balance."""
    amount = signed_amount("amount_usd")
    ledger_lines = with_preceding_aggregates(
        facts,
        ["customer_id"],
        booking_order(),
        sums={"lines": lit(1), "brought_forward": amount},
    )
    return ledger_lines.select(
        "transaction_id",
        "customer_id",
        "event_date",
        (col("lines") + 1).alias("line_no"),
        amount.alias("signed_usd"),
        (col("brought_forward") + amount).cast(MONEY_TOTAL).alias("balance_usd"),
    )


def build_monthly_statements(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build monthly statements from each customer's first transaction to the table's last month.

    Months without activity are included. Tier and address are as of the last day of the month.
    """
    months = calendar_periods(facts, "event_date", "month")
    monthly_totals = facts.groupBy(
        "customer_id", trunc("event_date", "month").alias("month")
    ).agg(
        struct(
            count("*").alias("txn_count"),
            total(when(is_deposit(), col("amount_usd"))).alias("in_usd"),
            total(when(~is_deposit(), col("amount_usd"))).alias("out_usd"),
        ).alias("moved")
    )
    customer_months = (
        monthly_totals.groupBy("customer_id")
        .agg(
            F.min("month").alias("first_month"),
            map_from_entries(collect_list(struct("month", "moved"))).alias("by_month"),
        )
        .withColumn("month_start", explode(months))
        .filter("month_start >= first_month")
        .selectExpr("customer_id", "month_start", "by_month[month_start] AS moved")
    )
    inflow = amount_or_zero("moved.in_usd")
    outflow = amount_or_zero("moved.out_usd")
    net_flow = inflow - outflow
    closing_balance = F.sum(net_flow).over(
        Window.partitionBy("customer_id").orderBy("month_start")
    )
    statements = customer_months.select(
        "customer_id",
        "month_start",
        count_or_zero("moved.txn_count").alias("txn_count"),
        amount_or_zero(closing_balance - net_flow).alias("opening_usd"),
        inflow.alias("in_usd"),
        outflow.alias("out_usd"),
        amount_or_zero(closing_balance).alias("closing_usd"),
    )
    customer_snapshots = get_snapshots_as_of(
        dimension, calendar_month_ends(facts, "event_date")
    ).selectExpr(
        "customer_id",
        "trunc(as_of_date, 'month') AS month_start",
        "tier",
        "address",
        "city",
    )
    return statements.join(customer_snapshots, ["customer_id", "month_start"], "left")


def compute_rolling_volume(facts: DataFrame) -> DataFrame:
    """Compute trailing 7-day and 30-day totals for each customer's active days.

    Transactions are pre-aggregated by day, so the windows see at most one row per customer and day.
    """
    daily_totals = facts.groupBy("customer_id", "event_date").agg(
        count("*").alias("day_count"), total("amount_usd").alias("day_usd")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day_no")
    window_7d = customer_window.rangeBetween(-6, 0)
    window_30d = customer_window.rangeBetween(-29, 0)
    return daily_totals.withColumn("day_no", unix_date("event_date")).select(
        *daily_totals.columns,
        F.sum("day_count").over(window_7d).alias("count_7d"),
        amount_or_zero(F.sum("day_usd").over(window_7d)).alias("usd_7d"),
        F.sum("day_count").over(window_30d).alias("count_30d"),
        amount_or_zero(F.sum("day_usd").over(window_30d)).alias("usd_30d"),
        count("*").over(window_30d).cast("int").alias("active_days_30d"),
        (col("day_no") - lag("day_no").over(customer_window)).alias(
            "days_since_previous"
        ),
    )


def revalue_positions(
    facts: DataFrame, quotes: DataFrame, closing_date: date
) -> DataFrame:
    """Revalue each customer's net currency positions at closing rates and compute the FX gain."""
    positions = facts.groupBy("customer_id", "currency").agg(
        total(signed_amount("amount")).alias("net_amount"),
        total(signed_amount("amount_usd")).alias("booked_usd"),
    )
    return (
        lookup_join(positions, get_closing_rates(quotes, closing_date), ["currency"])
        .withColumn(
            "market_usd",
            convert_amount(col("net_amount"), col("closing_rate"), MONEY_TOTAL),
        )
        .withColumn(
            "fx_gain", (col("market_usd") - col("booked_usd")).try_cast(MONEY_TOTAL)
        )
    )
