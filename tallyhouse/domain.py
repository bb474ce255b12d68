"""Domain constants: accepted codes, booking rates and SCD Type 2 conventions."""

from datetime import date
from decimal import Decimal

# Booking rate for each accepted currency, in USD per unit.
BOOKING_RATES = {
    "USD": Decimal("1"),
    "EUR": Decimal("1.08"),
    "GBP": Decimal("1.27"),
    "INR": Decimal("0.012"),
}

# Codes that pass validation.
CURRENCIES = tuple(BOOKING_RATES)
TRANSACTION_TYPES = ("deposit", "withdrawal", "transfer", "payment")

# Codes that reports and models reference explicitly. Other values are loaded unchanged.
CHANNELS = ("mobile", "web", "branch", "atm")
MERCHANT_CATEGORIES = (
    "retail",
    "grocery",
    "restaurant",
    "travel",
    "entertainment",
    "utilities",
    "healthcare",
    "education",
    "bank_transfer",
    "atm",
)

# Customer tiers, lowest first.
TIERS = ("bronze", "silver", "gold", "platinum")

# A change to any of these attributes creates a new SCD Type 2 version of the customer.
TRACKED_ATTRIBUTES = ("tier", "address", "city")

# Sentinel end date for the current (open-ended) version.
OPEN_END = date(9999, 12, 31)
