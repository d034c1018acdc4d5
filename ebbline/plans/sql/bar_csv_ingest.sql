-- The well-formed, market-hours data lines of the delivered CSV files.
WITH split AS (
    SELECT drop_id, split_part(path, '/', 1) AS symbol,
           string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM bar_drops
), numbered AS (
    SELECT drop_id, symbol, string_split(lines[1], ',') AS header,
           generate_subscripts(lines, 1) AS line_no, string_split(unnest(lines), ',') AS fields
    FROM split
), cells AS (
    SELECT drop_id, symbol, line_no, header, unnest(header) AS name, unnest(fields) AS text,
           generate_subscripts(header, 1) AS place
    FROM numbered
    WHERE line_no > 1 AND len(fields) = len(header)
), typed AS (
    SELECT *, if(regexp_full_match(text, '[-+0-9.eE]+') AND isfinite(try_cast(text AS DOUBLE)),
                 try_cast(text AS DOUBLE), NULL) AS number
    FROM cells
    WHERE place = list_position(header, name)
), named AS (
    SELECT drop_id, line_no::INT AS line_no, symbol,
           max(text) FILTER (name = 'date') AS day_text,
           max(text) FILTER (name = 'ms_of_day') AS ms_text,
           max(text) FILTER (name = 'timestamp') AS ts_text,
           max(number) FILTER (name = 'open') AS open,
           max(number) FILTER (name = 'high') AS high,
           max(number) FILTER (name = 'low') AS low,
           max(number) FILTER (name = 'close') AS close,
           max(number) FILTER (name = 'volume') AS volume
    FROM typed
    GROUP BY drop_id, line_no, symbol
), timed AS (
    SELECT *,
           CASE
               WHEN day_text IS NOT NULL AND ms_text IS NOT NULL THEN
                   CASE WHEN regexp_full_match(day_text, '\d{8}')
                         AND regexp_full_match(ms_text, '[-+]?\d{1,14}')
                        THEN try_strptime(day_text, '%Y%m%d') + to_milliseconds(ms_text::BIGINT) END
               WHEN regexp_full_match(ts_text, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?')
                   THEN try_cast(ts_text AS TIMESTAMP)
           END AS ts
    FROM named
)
SELECT drop_id, line_no, symbol, ts::DATE AS trade_date, ts, open, high, low, close, volume
FROM timed
WHERE ts::TIME BETWEEN TIME '09:30:00' AND TIME '16:00:00'
