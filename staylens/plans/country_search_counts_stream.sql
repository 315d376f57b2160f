-- Valid searches with a country, counted per country name.
-- Tables: searches, contacts, countries. Plain SQL in the DuckDB dialect.
WITH enriched AS (
    SELECT s.*,
           CAST(date_diff('day', s.ds, s.ds_checkin) AS INTEGER)          AS estimated_time,
           CAST(date_diff('day', s.ds, s.ds_checkout) AS INTEGER)         AS checkout_minus_ds,
           CAST(date_diff('day', s.ds_checkin, s.ds_checkout) AS INTEGER) AS checkout_minus_checkin,
           CAST(CASE WHEN n_nights IS NULL THEN 0 WHEN n_nights BETWEEN 1 AND 360 THEN (n_nights + 29) // 30 ELSE 13 END AS INTEGER)                                AS months_to_rent
    FROM searches AS s
),
base AS (
    SELECT e.*, cou.name AS country
    FROM enriched AS e
    JOIN countries AS cou ON e.origin_country = cou.code
    WHERE e.estimated_time >= 0
),
per AS (
    SELECT country, CAST(COUNT(*) AS BIGINT) AS num_searches FROM base GROUP BY country
)
SELECT country, num_searches FROM per
