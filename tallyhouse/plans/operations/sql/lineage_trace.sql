WITH RECURSIVE arcs AS (
    SELECT DISTINCT source_object AS source, target_object AS target
    FROM lineage_edges
    WHERE source_object <> target_object
), reached (origin_object, target_object, hops) USING KEY (origin_object, target_object) AS (
    SELECT source, target, 1 FROM arcs WHERE source NOT IN (SELECT target FROM arcs)
    UNION ALL
    SELECT DISTINCT reached.origin_object, target, reached.hops + 1
    FROM reached
    JOIN arcs ON source = reached.target_object
    ANTI JOIN recurring.reached AS known ON known.origin_object = reached.origin_object AND known.target_object = target
)
SELECT * FROM reached
