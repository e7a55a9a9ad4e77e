-- One cleaned row per user record.
-- uses: user_records
SELECT * EXCLUDE (seq, fetched_at) FROM user_records WHERE fetched_at IS NULL
