WITH RECURSIVE edges AS (
    SELECT 'downstream' AS direction, depends_on_object AS src, object_name AS dst FROM object_dependencies
    UNION SELECT 'upstream', object_name, depends_on_object FROM object_dependencies),
reached(direction, node, distance) USING KEY (direction, node) AS (
    SELECT * FROM (VALUES ('downstream', 'bronze.core.accounts', 0), ('upstream', 'dwh.AggGroupSummary', 0))
    UNION ALL
    SELECT DISTINCT e.direction, e.dst, r.distance + 1
    FROM reached r JOIN edges e ON e.direction = r.direction AND e.src = r.node
    ANTI JOIN recurring.reached seen ON seen.direction = e.direction AND seen.node = e.dst)
SELECT direction, node AS object_name, distance, node NOT IN (SELECT object_name FROM object_dependencies) AS is_source
FROM reached WHERE distance > 0
