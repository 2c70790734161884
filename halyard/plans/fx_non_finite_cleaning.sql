SELECT 'zero' AS mode, symbol, time_local,
       CASE WHEN bid_open IS NULL OR (CAST(bid_open AS VARCHAR) IN ('nan', '-nan')) OR (CAST(bid_open AS VARCHAR) IN ('inf', '-inf')) THEN 0 ELSE bid_open END AS bid_open,
       CASE WHEN bid_high IS NULL OR (CAST(bid_high AS VARCHAR) IN ('nan', '-nan')) OR (CAST(bid_high AS VARCHAR) IN ('inf', '-inf')) THEN 0 ELSE bid_high END AS bid_high,
       CASE WHEN bid_low IS NULL OR (CAST(bid_low AS VARCHAR) IN ('nan', '-nan')) OR (CAST(bid_low AS VARCHAR) IN ('inf', '-inf')) THEN 0 ELSE bid_low END AS bid_low,
       CASE WHEN bid_close IS NULL OR (CAST(bid_close AS VARCHAR) IN ('nan', '-nan')) OR (CAST(bid_close AS VARCHAR) IN ('inf', '-inf')) THEN 0 ELSE bid_close END AS bid_close
FROM fx_bars
UNION ALL
SELECT 'drop', symbol, time_local, bid_open, bid_high, bid_low, bid_close FROM fx_bars
WHERE bid_open IS NOT NULL AND NOT (CAST(bid_open AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(bid_open AS VARCHAR) IN ('inf', '-inf'))
  AND bid_high IS NOT NULL AND NOT (CAST(bid_high AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(bid_high AS VARCHAR) IN ('inf', '-inf'))
  AND bid_low IS NOT NULL AND NOT (CAST(bid_low AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(bid_low AS VARCHAR) IN ('inf', '-inf'))
  AND bid_close IS NOT NULL AND NOT (CAST(bid_close AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(bid_close AS VARCHAR) IN ('inf', '-inf'))
