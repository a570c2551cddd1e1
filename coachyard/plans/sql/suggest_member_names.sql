WITH names AS (
    SELECT dimension, name, member_id, NULL AS row_count FROM ${all_members}
    UNION ALL
    SELECT dimension, name, NULL, count(*)
    FROM ${flat_sightings} ANTI JOIN ${all_members} USING (dimension, name)
    GROUP BY dimension, name
), folded AS (
    SELECT *, regexp_replace(translate(lower(name), 'áéíóúüñ', 'aeiouun'), '[\x{0300}-\x{036F}]', '', 'g') AS plain,
           trim(regexp_replace(plain, ' +', ' ', 'g'), ' ') AS text
    FROM names
), spelled AS (
    SELECT *, [text[:place - 1] || text[place + 1:] FOR place IN range(1, length(text) + 1)] AS shortened FROM folded
)
SELECT dimension, a.name, a.row_count, b.member_id, b.name AS suggested_name,
       CASE WHEN a.text = b.text THEN 'variant' ELSE 'slip' END AS likeness
FROM spelled AS a JOIN spelled AS b USING (dimension)
WHERE a.member_id IS NULL AND b.member_id IS NOT NULL
  AND (a.text = b.text OR a.text IN b.shortened OR b.text IN a.shortened
       OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.shortened, b.shortened)]))
QUALIFY row_number() OVER (PARTITION BY dimension, a.name ORDER BY a.text != b.text, b.member_id) = 1
