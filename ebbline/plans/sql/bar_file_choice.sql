-- Why each delivered file is or is not used.
SELECT f.*,
       CASE WHEN symbol NOT IN (SELECT symbol FROM universe) THEN 'unlisted'
            WHEN NOT EXISTS (SELECT 1 FROM weekdays
                             WHERE contains(f.file_name, strftime(trade_date, '%Y%m%d')))
                THEN 'no_day'
            WHEN EXISTS (SELECT 1 FROM chosen_files c
                         WHERE c.symbol = f.symbol AND c.file_name = f.file_name) THEN 'chosen'
            ELSE 'superseded' END AS status
FROM delivered_files f
