WITH RECURSIVE hot AS (
    SELECT cell_y, cell_x, count(*) AS incidents, row_number() OVER (ORDER BY cell_y, cell_x) AS id
    FROM mapped GROUP BY cell_y, cell_x QUALIFY count(*) * count(*) OVER () >= sum(count(*)) OVER ()
),
touching AS (
    SELECT a.id AS a, b.id AS b FROM hot a JOIN hot b
        ON abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
),
reach (a, b) AS (
    SELECT id, id FROM hot
    UNION SELECT reach.a, touching.b FROM reach JOIN touching ON touching.a = reach.b
)
SELECT c.cell_y, c.cell_x, c.incidents,
    arg_min(other.cell_y, other.id) AS region_y, arg_min(other.cell_x, other.id) AS region_x,
    count(*) AS region_cells, sum(other.incidents)::BIGINT AS region_incidents
FROM reach JOIN hot c ON c.id = reach.a JOIN hot other ON other.id = reach.b GROUP BY ALL
