WITH p AS (
  SELECT symbol,
         CASE WHEN regexp_full_match(substr(time_local, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(substr(time_local, 1, 19) AS TIMESTAMP) END AS ts,
         CASE WHEN (CAST(bid_open AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE bid_open END AS o,
         CASE WHEN (CAST(bid_high AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE bid_high END AS h,
         CASE WHEN (CAST(bid_low AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE bid_low END AS l,
         CASE WHEN (CAST(bid_close AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE bid_close END AS c,
         tick_volume
  FROM fx_bars
),
b AS (
  SELECT symbol, ts, max(o) AS open, max(list_max([o, h, l, c])) AS high, min(list_min([o, h, l, c])) AS low,
         max(c) AS close, max(tick_volume) AS volume, CAST(count(*) AS INTEGER) AS copies
  FROM p WHERE ts IS NOT NULL GROUP BY symbol, ts
)
SELECT symbol, ts,
  CASE WHEN lag(close, 2) OVER w <> 0 THEN 100 * (close / lag(close, 2) OVER w - 1) END AS ret_2,
  CASE WHEN lag(close, 5) OVER w <> 0 THEN 100 * (close / lag(close, 5) OVER w - 1) END AS ret_5,
  CASE WHEN lag(close, 10) OVER w <> 0 THEN 100 * (close / lag(close, 10) OVER w - 1) END AS ret_10,
  CASE WHEN lag(close, 20) OVER w <> 0 THEN 100 * (close / lag(close, 20) OVER w - 1) END AS ret_20,
  CASE WHEN lag(close, 50) OVER w <> 0 THEN 100 * (close / lag(close, 50) OVER w - 1) END AS ret_50,
  CASE WHEN count(close) OVER (w ROWS 4 PRECEDING) = 5 THEN stddev_samp(close) OVER (w ROWS 4 PRECEDING) END AS sd_5,
  CASE WHEN count(close) OVER (w ROWS 9 PRECEDING) = 10 THEN stddev_samp(close) OVER (w ROWS 9 PRECEDING) END AS sd_10,
  CASE WHEN count(close) OVER (w ROWS 19 PRECEDING) = 20 THEN stddev_samp(close) OVER (w ROWS 19 PRECEDING) END AS sd_20
FROM b WINDOW w AS (PARTITION BY symbol ORDER BY ts)
