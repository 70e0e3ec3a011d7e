SELECT * EXCLUDE (fetched_at) FROM usable_replies
