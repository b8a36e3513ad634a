-- Every data line with its decoded fields `v`, and the reason if it is not valid.
-- A layout lists `name:type` for each field, with `:null` where the field may be null.
WITH layouts (table_name, layout) AS (VALUES
    ('film', 'film_id:id title:text description:text:null release_year:int:null language_id:id '
        || 'rental_duration:int rental_rate:rate length:int:null replacement_cost:money '
        || 'rating:text:null last_update:time special_features:list:null'),
    ('new_film', 'title:text description:text:null release_year:int:null language_id:id '
        || 'length:int:null'),
    ('payment', 'payment_id:id customer_id:id staff_id:id rental_id:id amount:money '
        || 'payment_date:time'),
    ('rental', 'rental_id:id rental_date:time inventory_id:id customer_id:id '
        || 'return_date:time:null staff_id:id last_update:time'),
    ('renter', 'customer_id:id store_id:id first_name:text last_name:text email:text:null '
        || 'address_id:id activebool:flag create_date:date last_update:time:null active:int:null'),
    ('staff', 'staff_id:id first_name:text last_name:text address_id:id email:text:null '
        || 'store_id:id active:flag username:text password:text:null last_update:time '
        || 'picture:bytes:null')
),
lines AS (
    SELECT *, string_split(raw_line, chr(9)) AS fields, string_split(layout, ' ') AS specs
    FROM (SELECT DISTINCT * FROM dump_lines WHERE raw_line NOT IN ('', '\.'))
    LEFT JOIN layouts USING (table_name)
),
cells AS (
    SELECT file_name, line_no, position, string_split(spec, ':') AS spec,
           CASE WHEN field <> '\N' THEN coalesce(list_aggregate([
               CASE piece
                   WHEN '\\' THEN '\' WHEN '\t' THEN chr(9) WHEN '\n' THEN chr(10)
                   WHEN '\r' THEN chr(13) WHEN '\b' THEN chr(8) WHEN '\f' THEN chr(12)
                   WHEN '\v' THEN chr(11) ELSE piece
               END
               FOR piece IN regexp_extract_all(field, '\\[\\tnrbfv]?|[^\\]+')
           ], 'string_agg', ''), '') END AS value
    FROM (
        SELECT file_name, line_no, unnest(fields) AS field, unnest(specs) AS spec,
               generate_subscripts(fields, 1) AS position
        FROM lines
        WHERE len(fields) = len(specs)
    )
),
tested AS (
    SELECT *, CASE
        WHEN value IS NULL THEN len(spec) = 3
        WHEN spec[2] = 'text' THEN true
        WHEN spec[2] = 'flag' THEN value IN ('t', 'f')
        WHEN spec[2] = 'bytes' THEN regexp_full_match(value, '\\x([0-9a-fA-F]{2})*')
        WHEN spec[2] = 'id'
            THEN regexp_full_match(value, '-?\d+') AND try_cast(value AS BIGINT) IS NOT NULL
        WHEN spec[2] = 'int'
            THEN regexp_full_match(value, '-?\d+') AND try_cast(value AS INTEGER) IS NOT NULL
        WHEN spec[2] = 'rate' THEN regexp_full_match(value, '-?0*\d{1,2}(\.\d\d?)?')
        WHEN spec[2] = 'money' THEN regexp_full_match(value, '-?0*\d{1,3}(\.\d\d?)?')
        WHEN spec[2] = 'list' THEN value = '{}' OR regexp_full_match(value,
            '\{(([^ ,{}"\\]+|"([^"\\]|\\["\\])*"),)*([^ ,{}"\\]+|"([^"\\]|\\["\\])*")\}')
        ELSE regexp_full_match(value, '\d{4}-\d\d-\d\d'
                 || if(spec[2] = 'time', ' ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?', ''))
             AND value[:4] <> '0000' AND try_cast(value[:10] AS DATE) IS NOT NULL
    END AS is_valid
    FROM cells
),
verdicts AS (
    SELECT file_name, line_no, list(value ORDER BY position) AS v,
           arg_min(spec[1], position) FILTER (NOT is_valid) AS column_name,
           arg_min(if(value IS NULL, 'missing_value', 'bad_value'), position)
               FILTER (NOT is_valid) AS fault
    FROM tested
    GROUP BY file_name, line_no
)
SELECT file_name, line_no, table_name,
       CASE WHEN layout IS NULL THEN 'unknown_table'
            WHEN len(fields) <> len(specs) THEN 'field_count'
            ELSE fault END AS reason,
       column_name, raw_line, exported_at, if(fault IS NULL, v, NULL) AS v
FROM lines LEFT JOIN verdicts USING (file_name, line_no)
