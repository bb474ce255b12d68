-- uses: silver_transform, reconcile_strict
SELECT event_date, status,
       count(*) FILTER (status = 'OK') AS published_rows,
       coalesce(sum(amount_usd) FILTER (status = 'OK'), 0)::DECIMAL(28, 2) AS published_usd,
       count(*) FILTER (status <> 'OK') AS held_rows,
       coalesce(sum(amount_usd) FILTER (status <> 'OK'), 0)::DECIMAL(28, 2) AS held_usd
FROM silver_transform
JOIN reconcile_strict USING (event_date)
GROUP BY ALL
