WITH RECURSIVE lanes AS (
    SELECT from_point, to_point FROM moves
    GROUP BY from_point, to_point
    QUALIFY 20 * count(*) >= sum(count(*)) OVER (PARTITION BY from_point)
), walks AS (
    SELECT from_point, to_point, 1 AS hops FROM lanes
    UNION
    SELECT w.from_point, l.to_point, hops + 1
    FROM walks w JOIN lanes l ON l.from_point = w.to_point
    WHERE hops < (SELECT count(DISTINCT from_point) FROM lanes)
)
SELECT from_point, to_point, min(hops) AS hops FROM walks WHERE from_point <> to_point GROUP BY ALL
