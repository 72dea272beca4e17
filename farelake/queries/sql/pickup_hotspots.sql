-- uses: rides
WITH RECURSIVE busy AS (
    SELECT floor(pickup_longitude * 500)::INT AS cell_x, floor(pickup_latitude * 500)::INT AS cell_y, count(*) AS n,
        row_number() OVER (ORDER BY n DESC, cell_x, cell_y) AS place
    FROM rides
    GROUP BY cell_x, cell_y
    HAVING n >= 2 AND n * 5000 >= (SELECT count(*) FROM rides)
), touching AS (
    SELECT a.place, b.place AS other
    FROM busy a JOIN busy b ON abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1
), reached AS (
    SELECT place, place AS leader FROM busy
    UNION
    SELECT other, leader FROM reached JOIN touching USING (place) WHERE leader < other
)
SELECT b.cell_x, b.cell_y, b.n AS rides, head.cell_x AS hotspot_x, head.cell_y AS hotspot_y,
    count(*) OVER (PARTITION BY leader) AS hotspot_cells, (sum(b.n) OVER (PARTITION BY leader))::BIGINT AS hotspot_rides
FROM busy b
JOIN (SELECT place, min(leader) AS leader FROM reached GROUP BY place) USING (place)
JOIN busy head ON head.place = leader
