WITH RECURSIVE edges AS (
    SELECT DISTINCT depends_on_object AS src, object_name AS dst FROM object_dependencies WHERE src <> dst),
nodes AS (SELECT object_name AS node FROM object_dependencies UNION SELECT depends_on_object FROM object_dependencies),
blocked AS (
    SELECT DISTINCT dst AS node FROM lineage_pairs
    WHERE src IN (SELECT a.src FROM lineage_pairs a JOIN lineage_pairs b ON a.src = b.dst AND a.dst = b.src
                  WHERE a.src <> a.dst)),
chains(node, links) AS (
    SELECT node, 0 FROM nodes ANTI JOIN blocked USING (node)
    UNION SELECT dst, links + 1 FROM chains JOIN edges ON src = node WHERE dst NOT IN (SELECT node FROM blocked))
SELECT node AS object_name, (SELECT count(*) FROM edges WHERE dst = node) AS dependency_cnt, max(links) AS load_level,
       max(links) IS NULL AS is_blocked
FROM nodes LEFT JOIN chains USING (node) GROUP BY node
