WITH RECURSIVE
worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 2], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 2, 1))]) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one
    JOIN sizes b ON b.doc_id = other
    WHERE one != other AND 100 * common >= 90 * (a.size + b.size - common)),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target)
SELECT doc_id,
       coalesce(size, 0) AS n_shingles,
       component_id,
       (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM (SELECT doc_id, min(target) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN sizes USING (doc_id)
