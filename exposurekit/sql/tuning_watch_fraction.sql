-- Seconds tuned (whole-second boundaries crossed) and the watched fraction, rounded half up to 6 places.
WITH s AS (
  SELECT ad_evnt_key, cust_key, sbsc_guid_key, spot_lgth, ad_tuning_evnt_start_ts,
         date_diff('second', date_trunc('second', ad_tuning_evnt_start_ts),
                   date_trunc('second', ad_tuning_evnt_end_ts)) AS seconds_tuned
  FROM tuning_event
)
SELECT ad_evnt_key, cust_key, sbsc_guid_key, spot_lgth, ad_tuning_evnt_start_ts, seconds_tuned,
       CASE WHEN spot_lgth <> 0 THEN
         CAST(CAST(sign(seconds_tuned) * sign(spot_lgth)
                   * ((2 * abs(seconds_tuned) * 1000000 + abs(spot_lgth)) // (2 * abs(spot_lgth))) AS DECIMAL(18, 0))
              * CAST(0.000001 AS DECIMAL(7, 6)) AS DECIMAL(18, 6))
       END AS impression_contribution
FROM s
