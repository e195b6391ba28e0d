WITH lags AS (
    SELECT topic, (body ->> 'published_at') AS published,
           epoch_ms(broker_time) - epoch_ms(published[1:23]::TIMESTAMP) AS lag
    FROM good_messages)
SELECT topic, (published[1:13] || ':00:00+00')::TIMESTAMPTZ AS published_hour, count(*) AS messages,
       min(lag) AS min_lag_ms, avg(lag) AS avg_lag_ms, max(lag) AS max_lag_ms,
       count(*) FILTER (lag > 60000) AS late_messages
FROM lags
GROUP BY ALL
