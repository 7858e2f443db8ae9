-- How many readings the limits on fine dust put into each air-quality level.
SELECT CASE WHEN isnan(pm2_5) THEN 'Good' WHEN pm2_5 > 115 THEN 'Severe' WHEN pm2_5 > 80 THEN 'Poor'
            WHEN pm2_5 > 52 THEN 'Moderate' WHEN pm2_5 > 24 THEN 'Fair' ELSE 'Good' END AS prediction,
       count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM air_readings
GROUP BY prediction
