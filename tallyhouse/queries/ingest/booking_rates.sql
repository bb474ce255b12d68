-- Dollars per unit at which each accepted currency is booked.
SELECT currency, booking_rate
FROM (VALUES ('USD', 1.0), ('EUR', 1.08), ('GBP', 1.27), ('INR', 0.012)) r (currency, booking_rate)
