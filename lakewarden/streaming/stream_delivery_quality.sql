-- uses: typed_lines
SELECT make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day,
       record_type, campus_registered_code,
       count(*) AS line_count,
       count(*) FILTER (len(string_split(line, '|')) < if(record_type = '3WK', 135, 136))
           AS short_lines,
       count(*) FILTER (len(string_split(line, '|')) > if(record_type = '3WK', 135, 136))
           AS long_lines,
       count(*) FILTER (violations > 0) AS bad_lines
FROM typed_lines JOIN landing_lines USING (file_id, line_no) JOIN deliveries USING (file_id)
GROUP BY ALL
