SELECT array_to_string(list_transform(range(1, length(vm) + 1), lambda i:
           CASE WHEN i = 1 OR substr(vm, i - 1, 1) IN (' ', chr(9), '/', '-', '(', '.')
                THEN upper(substr(vm, i, 1)) ELSE substr(vm, i, 1) END), '') AS proper,
       list_sort(list(raw)) AS variants,
       CAST(sum(n) AS BIGINT) AS rows
FROM (
    SELECT raw, lower(raw) AS vm, count(*) AS n
    FROM (SELECT NULLIF(rtrim(voluntary_mandated), '') AS raw FROM recall_records) r
    WHERE raw IS NOT NULL
    GROUP BY raw
) s
GROUP BY 1
