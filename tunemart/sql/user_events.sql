-- Events with a usable user and time. start_time is the nearest second; halves go to the even one.
SELECT * REPLACE (CAST(user_id AS BIGINT) AS user_id),
       make_timestamp((ts // 1000 + CAST(ts % 1000 > 500 OR ts % 2000 = 1500 AS INT)) * 1000000) AS start_time
FROM log_events
WHERE regexp_full_match(user_id, '[0-9]{1,18}') AND ts >= 0 AND ts < 100000000000000
