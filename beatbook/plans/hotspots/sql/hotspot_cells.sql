WITH cells AS (SELECT cell_y, cell_x, count(*) AS incidents FROM mapped GROUP BY ALL),
city AS (SELECT count(*) AS n, avg(incidents) AS m, stddev_pop(incidents) AS s FROM cells),
around AS (
    SELECT c.*, count(*)::INTEGER AS near_cells, sum(other.incidents)::BIGINT AS near_incidents
    FROM cells c JOIN cells other
        ON abs(other.cell_y - c.cell_y) <= 1 AND abs(other.cell_x - c.cell_x) <= 1
    GROUP BY ALL
)
SELECT around.*, CASE WHEN s > 0 AND near_cells < n THEN
    (near_incidents - m * near_cells) / (s * sqrt(near_cells * (n - near_cells) / (n - 1))) END AS z_score
FROM around, city
