-- Dated carts by month of fetching and delay.
-- uses: cart_records
SELECT month, count(hours) AS n_dated, count(*) FILTER (hours < 0) AS early,
       count(*) FILTER (hours BETWEEN 0 AND 1) AS within_hour,
       count(*) FILTER (hours > 1 AND hours <= 24) AS within_day,
       count(*) FILTER (hours > 24 AND hours <= 168) AS within_week,
       count(*) FILTER (hours > 168) AS later, ceil(max(hours) / 24)::BIGINT AS max_days_late
FROM (
    SELECT date_trunc('month', fetched_at AT TIME ZONE 'UTC')::DATE AS month,
           (epoch_us(fetched_at) - epoch_us(date)) / 3600e6 AS hours
    FROM cart_records
    WHERE NOT is_edit
)
GROUP BY month
