WITH items AS (
    SELECT DISTINCT id, code
    FROM (SELECT id, unnest(string_split(mocodes, ' ')) AS code
        FROM (SELECT row_number() OVER () AS id, mocodes FROM raw))
    WHERE code != ''
),
total AS (SELECT count(DISTINCT id) AS n, greatest(5, count(DISTINCT id) / 200) AS needed FROM items),
ones AS (
    SELECT id, code, code AS codes, count(*) OVER (PARTITION BY code) / n AS chance FROM items, total
),
twos AS (
    SELECT id, b.code, a.codes || ' ' || b.code AS codes, a.chance * b.chance AS chance
    FROM ones a JOIN ones b USING (id), total WHERE a.code < b.code
    QUALIFY count(*) OVER (PARTITION BY a.codes, b.code) >= needed
),
threes AS (
    SELECT id, b.code, a.codes || ' ' || b.code AS codes, a.chance * b.chance AS chance
    FROM twos a JOIN ones b USING (id), total WHERE a.code < b.code
    QUALIFY count(*) OVER (PARTITION BY a.codes, b.code) >= needed
),
fours AS (
    SELECT id, b.code, a.codes || ' ' || b.code AS codes, a.chance * b.chance AS chance
    FROM threes a JOIN ones b USING (id), total WHERE a.code < b.code
    QUALIFY count(*) OVER (PARTITION BY a.codes, b.code) >= needed
)
SELECT codes, len(string_split(codes, ' '))::INTEGER AS set_size, count(*) AS incidents,
    count(*) / max(n) / max(chance) AS lift
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours), total GROUP BY codes
