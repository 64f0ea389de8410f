-- Staged holidays as written to the CSV file.
SELECT strftime(holiday_date, '%Y-%m-%d') AS holiday_date, holiday_name FROM stage_holidays
