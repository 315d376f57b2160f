-- Every search with lead time, stay spans and the 30-night stay bucket.
-- Tables: searches, contacts, countries. Plain SQL in the DuckDB dialect.
WITH enriched AS (
    SELECT s.*,
           CAST(date_diff('day', s.ds, s.ds_checkin) AS INTEGER)          AS estimated_time,
           CAST(date_diff('day', s.ds, s.ds_checkout) AS INTEGER)         AS checkout_minus_ds,
           CAST(date_diff('day', s.ds_checkin, s.ds_checkout) AS INTEGER) AS checkout_minus_checkin,
           CAST(CASE WHEN n_nights IS NULL THEN 0 WHEN n_nights BETWEEN 1 AND 360 THEN (n_nights + 29) // 30 ELSE 13 END AS INTEGER)                                AS months_to_rent
    FROM searches AS s
)
SELECT ds, id_user, ds_checkin, ds_checkout, n_searches, n_nights, n_guests_min, n_guests_max, origin_country, filter_price_min, filter_price_max, filter_room_types_corrected, filter_neighborhoods, estimated_time, checkout_minus_ds, checkout_minus_checkin, months_to_rent FROM enriched
