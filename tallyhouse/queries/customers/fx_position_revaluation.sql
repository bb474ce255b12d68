-- uses: daily_quotes
WITH positions AS (
    SELECT customer_id, currency,
           sum(if(transaction_type = 'deposit', amount, -amount))::DECIMAL(28, 2) AS net_amount,
           sum(if(transaction_type = 'deposit', amount_usd, -amount_usd))::DECIMAL(28, 2)
               AS booked_usd
    FROM stored_facts
    GROUP BY ALL
), closing AS (
    SELECT currency, arg_max(rate, rate_date) AS closing_rate
    FROM daily_quotes
    WHERE rate_date <= DATE '2026-03-31'
    GROUP BY currency
)
SELECT *, round(net_amount * closing_rate, 2)::DECIMAL(28, 2) AS market_usd,
       (market_usd - booked_usd)::DECIMAL(28, 2) AS fx_gain
FROM positions
LEFT JOIN closing USING (currency)
