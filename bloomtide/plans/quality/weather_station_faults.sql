WITH readings AS (
    SELECT stn_id, tm, if(isfinite(avg_ta), avg_ta, NULL) AS mean,
           if(isfinite(min_ta), min_ta, NULL) AS low, if(isfinite(max_ta), max_ta, NULL) AS high
    FROM weather_days WHERE tm IS NOT NULL
), days AS (
    SELECT stn_id, tm, count(*) AS copies, count(DISTINCT mean) AS means,
           bool_or(mean NOT BETWEEN low AND high) AS out_of_bounds
    FROM readings GROUP BY ALL
)
SELECT stn_id, count(*) AS stored_days, max(tm) - min(tm) + 1 - count(*) AS missing_days,
       count(*) FILTER (means = 0) AS blank_days, count(*) FILTER (copies > 1) AS repeated_days,
       count(*) FILTER (means > 1) AS conflicting_days, count(*) FILTER (out_of_bounds) AS out_of_bounds_days
FROM days
GROUP BY stn_id
