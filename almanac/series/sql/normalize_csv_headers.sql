WITH cut AS (
    -- In hex, the header is the pairs of digits before the first 0A or 0D.
    SELECT *, regexp_extract(hex(content), '^(?:[1-9A-F].|0[0-9BCEF])*') AS head
    FROM stored_objects WHERE ends_with(object_key, '.csv')
), named AS (
    SELECT *, list_transform(
                  string_split(nullif(try(decode(unhex(regexp_replace(head, '^EFBBBF', '')))), ''), ','),
                  lambda name: trim(regexp_replace(
                      translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                      '[^a-z0-9]+', '_', 'g'
                  ), '_')
              ) AS names
    FROM cut
), copied AS (
    SELECT *, array_to_string(list_transform(names, lambda name:
                  CASE WHEN name = '' THEN 'col' WHEN name[1] BETWEEN '0' AND '9' THEN 'col_' || name ELSE name END
              ), ',') AS new_header,
           if(names IS NULL, content, encode(new_header) || unhex(substr(hex(content), length(head) + 1))) AS copy
    FROM named
)
SELECT bucket, object_key, new_header, md5(copy) AS md5, octet_length(copy) AS size FROM copied
