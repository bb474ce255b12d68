"""Exact money arithmetic. Amounts stay decimal, so sums do not depend on row order."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DecimalType

from tallyhouse.domain import BOOKING_RATES
from tallyhouse.schemas import MONEY, MONEY_TOTAL, RATE


def booking_rate(
    currency: Column, rates: Mapping[str, Decimal] = BOOKING_RATES
) -> Column:
    """Return a currency's fixed dollar exchange rate, defaulting to 1 for unknown currencies."""
    rate_cases = [when(currency == code, lit(rate)) for code, rate in rates.items()]
    return coalesce(*rate_cases, lit(1)).cast(RATE)


def convert_amount(
    amount: Column, rate: Column, result_type: DecimalType = MONEY
) -> Column:
    """Round ``amount * rate`` to the cent, half away from zero; return null on overflow."""
    # 25 digits is the highest precision that Spark can multiply by a rate without rounding.
    return (amount.try_cast(DecimalType(25, 2)) * rate).try_cast(result_type)


def amount_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, replacing null with zero."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def total(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, or zero if there are no non-null values."""
    return amount_or_zero(F.sum(amount))


def is_deposit() -> Column:
    """Return whether a transaction is a deposit. All other types are outflows."""
    return col("transaction_type") == "deposit"


def signed_amount(amount_col: str) -> Column:
    """Return the change in the customer's balance: the amount, negated unless it is a deposit."""
    return when(is_deposit(), col(amount_col)).otherwise(-col(amount_col))
