WITH v AS (SELECT * FROM area_outlines WHERE area_type = 'state'),
ext AS (SELECT min(lat) AS a, max(lat) AS b, min(long) AS c, max(long) AS e FROM v),
par AS (
    SELECT radians(a + (b - a) / 4) AS p1, radians(b - (b - a) / 4) AS p2,
           radians((a + b) / 2) AS lat0, radians((c + e) / 2) AS lon0
    FROM ext
),
k AS (
    SELECT *, (sin(p1) + sin(p2)) / 2 AS n FROM par
),
kk AS (SELECT *, cos(p1) * cos(p1) + 2 * n * sin(p1) AS kc FROM k)
SELECT v.area_code, v.segment, v.vertex_order,
       sqrt(kc - 2 * n * sin(radians(v.lat))) / n * sin(n * (radians(v.long) - lon0)) AS x,
       sqrt(kc - 2 * n * sin(lat0)) / n - sqrt(kc - 2 * n * sin(radians(v.lat))) / n * cos(n * (radians(v.long) - lon0)) AS y
FROM v, kk
