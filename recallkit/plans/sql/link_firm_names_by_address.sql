-- Firms reach each other over shared addresses; each takes the smallest that it reaches.
WITH RECURSIVE named AS (
    SELECT NULLIF(trim(regexp_replace(lower(recalling_firm), '[ \t\r\n]+', ' ', 'g')), '') AS firm,
           NULLIF(trim(regexp_replace(lower(address_1), '[ \t\r\n]+', ' ', 'g')), '') AS street,
           COALESCE(trim(regexp_replace(lower(city), '[ \t\r\n]+', ' ', 'g')), '') AS city,
           NULLIF(trim(regexp_replace(lower(postal_code), '[ \t\r\n]+', ' ', 'g')), '') AS code
    FROM {records_all} r
), firms AS (
    SELECT firm, count(*) AS records FROM named WHERE firm IS NOT NULL GROUP BY firm
), places AS (
    SELECT DISTINCT firm, street, city, code FROM named
    WHERE firm IS NOT NULL AND street IS NOT NULL AND code IS NOT NULL
), links AS (
    SELECT DISTINCT a.firm AS a, b.firm AS b FROM places a JOIN places b USING (street, city, code)
), reached AS (
    SELECT firm AS a, firm AS b FROM firms
    UNION
    SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
), grouped AS (
    SELECT a AS firm, min(b) AS firm_group, count(*) AS group_firms FROM reached GROUP BY a
)
SELECT firm, firm_group, group_firms, records FROM grouped JOIN firms USING (firm)
