WITH e AS (
  SELECT currency, trim(event) AS event, CAST(datetime_gmt + INTERVAL 4 HOUR AS DATE) AS day, volatility,
         CASE WHEN actual IS NULL OR previous IS NULL OR previous = 0 THEN 0.0 ELSE (actual - previous) / previous END AS change
  FROM macro_events
)
SELECT currency, day, count(*) AS events, avg(volatility) AS mean_volatility, avg(change) AS mean_change FROM e GROUP BY 1, 2
