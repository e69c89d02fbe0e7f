-- Recalling firm names written in two or more ways that differ only in case
-- or blanks (lower case, blank runs made one, ends trimmed).
SELECT firm_key, list_sort(list(raw)) AS variants, CAST(count(*) AS BIGINT) AS spellings,
       CAST(sum(n) AS BIGINT) AS rows
FROM (
    SELECT raw, lower(trim(regexp_replace(raw, ' {2,}', ' ', 'g'))) AS firm_key, count(*) AS n
    FROM (SELECT NULLIF(rtrim(recalling_firm), '') AS raw FROM recall_records) r
    WHERE raw IS NOT NULL
    GROUP BY raw
) s
GROUP BY firm_key
HAVING count(*) >= 2
