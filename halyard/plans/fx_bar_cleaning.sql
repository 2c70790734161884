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
SELECT * FROM b
