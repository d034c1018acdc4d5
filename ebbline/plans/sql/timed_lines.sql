-- Every raw line with its time, which is null when it cannot be read.
SELECT *,
       CASE
           WHEN bar_date IS NOT NULL AND ms_of_day IS NOT NULL THEN
               CASE WHEN regexp_full_match(bar_date, '[0-9]{8}')
                    THEN try_strptime(bar_date, '%Y%m%d') + to_milliseconds(ms_of_day) END
           WHEN regexp_full_match(ts_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
               THEN try_cast(ts_text AS TIMESTAMP)
       END AS ts
FROM minute_bars
