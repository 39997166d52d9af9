SELECT year, total::BIGINT AS incidents, places,
    min(rank) FILTER (2 * held >= total) AS places_for_half,
    sum(n) FILTER (rank <= ceil(places / 100)) / total AS top_percent_share,
    sum((places + 1 - 2 * rank) * n) / places / total AS gini
FROM (
    SELECT *, row_number() OVER busiest AS rank, sum(n) OVER busiest AS held,
        count(*) OVER (PARTITION BY year) AS places, sum(n) OVER (PARTITION BY year) AS total
    FROM (SELECT year, lat, lon, count(*) AS n FROM located WHERE year IS NOT NULL GROUP BY ALL)
    WINDOW busiest AS (PARTITION BY year ORDER BY n DESC, lat, lon)
)
GROUP BY year, total, places
