-- Every contact with reply minutes and days to check-in.
-- Tables: searches, contacts, countries. Plain SQL in the DuckDB dialect.
WITH enriched AS (
    SELECT c.*,
           CAST(date_diff('minute', c.ts_contact_at, c.ts_reply_at) AS INTEGER)            AS minutes_to_reply,
           CAST(date_diff('day', CAST(c.ts_contact_at AS DATE), c.ds_checkin) AS INTEGER) AS days_to_checkin
    FROM contacts AS c
)
SELECT id_guest, id_host, id_listing, ts_contact_at, ts_reply_at, ts_accepted_at, ts_booking_at, ds_checkin, ds_checkout, n_guests, n_messages, minutes_to_reply, days_to_checkin FROM enriched
