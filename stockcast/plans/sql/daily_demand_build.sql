SELECT * FROM daily_rows
