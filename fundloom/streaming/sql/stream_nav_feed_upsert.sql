-- The feed's prices once all payloads have landed.
SELECT amfi_code, date, nav, fetch_id FROM feed_observations
