-- One name per valid date, first in code-point order after trimming.
SELECT holiday_date, holiday_name
FROM (
    SELECT CASE WHEN regexp_full_match(trim(holiday_date), '\d{4}-\d{2}-\d{2}')
                THEN try_cast(trim(holiday_date) AS DATE) END AS holiday_date,
           trim(holiday_name) AS holiday_name
    FROM raw_holidays
)
WHERE holiday_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY holiday_date ORDER BY holiday_name COLLATE "C" ASC NULLS LAST) = 1
