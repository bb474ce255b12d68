"""Currency conversion to USD at fixed booking rates or daily market rates."""

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, explode, lead, least, lit

from tallyhouse.domain import BOOKING_RATES
from tallyhouse.functions.dates import period_starts
from tallyhouse.functions.money import booking_rate, convert_amount
from tallyhouse.operators.dedup import deduplicate_by_key
from tallyhouse.operators.joins import lookup_join


def convert_at_booking_rates(
    transactions: DataFrame, rates: Mapping[str, Decimal] = BOOKING_RATES
) -> DataFrame:
    """Set ``amount_usd`` using the fixed booking rate of each currency."""
    rate = booking_rate(col("currency"), rates)
    return transactions.withColumn("amount_usd", convert_amount(col("amount"), rate))


def convert_at_market_rates(transactions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Set ``rate_date``, ``rate_to_usd`` and ``amount_usd`` from the quote as of ``event_date``.

    If there is no quote on or before that date, the booking rate applies and ``rate_date`` is
    null. Quotes are forward-filled to one row per currency and day, which turns the as-of join into
    an equi-join against a lookup table whose size is independent of transaction volume.
    """
    daily_quotes = deduplicate_by_key(
        _filter_valid_quotes(quotes), ["currency", "rate_date"], ["quote_id"]
    )
    max_rate_date = _filter_valid_quotes(quotes).agg(F.max("rate_date")).scalar()
    next_rate_date = lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    rate_calendar = (
        daily_quotes.withColumn(
            "_until", coalesce(date_sub(next_rate_date, 1), max_rate_date)
        )
        .withColumn(
            "_rate_day", explode(period_starts(col("rate_date"), col("_until")))
        )
        .select("currency", "_rate_day", "rate_date", "rate_to_usd")
    )
    keyed_transactions = transactions.withColumn(
        "_rate_day", least("event_date", max_rate_date)
    )
    rate = coalesce("rate_to_usd", booking_rate(col("currency")))
    return (
        lookup_join(keyed_transactions, rate_calendar, ["currency", "_rate_day"])
        .withColumns(
            {"rate_to_usd": rate, "amount_usd": convert_amount(col("amount"), rate)}
        )
        .drop("_rate_day")
    )


def get_closing_rates(quotes: DataFrame, as_of_date: date) -> DataFrame:
    """Return each currency's ``closing_rate``: its latest valid quote on or before ``as_of_date``."""
    eligible_quotes = _filter_valid_quotes(quotes).filter(
        col("rate_date") <= lit(as_of_date)
    )
    latest_quotes = deduplicate_by_key(
        eligible_quotes, ["currency"], ["rate_date", "quote_id"]
    )
    return latest_quotes.select("currency", col("rate_to_usd").alias("closing_rate"))


def _filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    return quotes.filter("rate_to_usd > 0")
