-- uses: settings
WITH sides AS (
    SELECT *, if(len(bucket_columns) > 0,
                 array_to_string(bucket_columns, ',') || ':' || coalesce(num_buckets, 0),
                 NULL) AS bucketing,
           'org.apache.hadoop.' || CASE lower(stored_as)
               WHEN 'textfile' THEN 'mapred.TextInputFormat'
               WHEN 'sequencefile' THEN 'mapred.SequenceFileInputFormat'
               WHEN 'parquet' THEN 'hive.ql.io.parquet.MapredParquetInputFormat'
               WHEN 'orc' THEN 'hive.ql.io.orc.OrcInputFormat'
               WHEN 'avro' THEN 'hive.ql.io.avro.AvroContainerInputFormat'
               WHEN 'rcfile' THEN 'hive.ql.io.RCFileInputFormat' END AS named_class
    FROM definitions),
candidates AS (
    SELECT db_name, table_name,
           unnest(['comment', 'bucketing', 'input_format', 'output_format', 'location']) AS aspect,
           lower(unnest([
               n.table_comment, n.bucketing,
               coalesce(n.named_class, n.stored_as, n.input_format,
                        'org.apache.hadoop.mapred.TextInputFormat'),
               if(n.stored_as IS NULL, n.output_format, NULL), n.location])) AS declared,
           lower(unnest([c.deployed, o.bucketing, o.input_format, o.output_format, o.location]))
               AS deployed
    FROM (SELECT * FROM sides WHERE is_new) n
    JOIN (SELECT * FROM sides WHERE NOT is_new) o USING (db_name, table_name)
    LEFT JOIN (SELECT * FROM settings WHERE item = 'comment' AND NOT of_serde) c
        USING (db_name, table_name))
SELECT * FROM candidates
WHERE CASE WHEN declared IS NULL AND aspect IN ('output_format', 'location')
           THEN aspect = 'location' ELSE declared IS DISTINCT FROM deployed END
