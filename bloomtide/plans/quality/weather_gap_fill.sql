WITH observed AS (
    SELECT stn_id, tm, avg(avg_ta) AS degrees
    FROM weather_days WHERE tm IS NOT NULL AND isfinite(avg_ta) GROUP BY ALL
), days AS (
    SELECT stn_id, unnest(generate_series(min(tm), max(tm), INTERVAL 1 DAY))::DATE AS date
    FROM observed GROUP BY stn_id
)
SELECT d.stn_id, date,
       a.degrees + if(a.tm = b.tm, 0, (b.degrees - a.degrees) * (date - a.tm) / (b.tm - a.tm)) AS avg_temp,
       greatest(b.tm - a.tm - 1, 0)::INT AS gap_days
FROM days d
ASOF JOIN observed a ON a.stn_id = d.stn_id AND date >= a.tm
ASOF JOIN observed b ON b.stn_id = d.stn_id AND date <= b.tm
