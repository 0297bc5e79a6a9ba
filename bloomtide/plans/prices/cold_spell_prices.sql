-- uses: sales
WITH cold_days AS (
    SELECT stn_id, tm, min_ta, tm - dense_rank() OVER (PARTITION BY stn_id ORDER BY tm)::INT AS run
    FROM weather_days WHERE tm IS NOT NULL AND min_ta <= -5
), spells AS (
    SELECT market_id AS market, min(tm) AS spell_start, max(tm) AS spell_end, min(min_ta) AS lowest_temp
    FROM cold_days JOIN markets USING (stn_id)
    GROUP BY market_id, run HAVING count(DISTINCT tm) >= 3
), trade AS (
    SELECT *, if(sale_date < spell_start, 'before', if(sale_date > spell_end, 'after', 'during')) AS phase
    FROM spells LEFT JOIN sales ON market_id = market AND sale_date BETWEEN spell_start - 7 AND spell_end + 7
)
SELECT market AS market_id, spell_start, (spell_end - spell_start + 1)::INT AS spell_days, lowest_temp,
       sum(tot_amt) FILTER (phase = 'before') / sum(tot_qty) FILTER (phase = 'before') AS price_before,
       sum(tot_amt) FILTER (phase = 'during') / sum(tot_qty) FILTER (phase = 'during') AS price_during,
       sum(tot_amt) FILTER (phase = 'after') / sum(tot_qty) FILTER (phase = 'after') AS price_after
FROM trade
GROUP BY ALL
