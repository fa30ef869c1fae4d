-- Every downloaded or stored file as lines, with the series its header names; null for a bad file.
SELECT sha256(content) AS content_id,
       list_transform(
           string_split(regexp_replace(try(decode(content)), '^\x{FEFF}', ''), chr(10)),
           lambda line: if(ends_with(line, chr(13)), left(line, -1), line)
       ) AS lines,
       CASE WHEN regexp_full_match(lines[1], 'DATE,[^,]+') THEN substr(lines[1], 6) END AS series_id
FROM (SELECT content FROM downloads WHERE content IS NOT NULL UNION SELECT content FROM stored_objects)
