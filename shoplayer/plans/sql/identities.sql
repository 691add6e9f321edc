-- All ids that each id reaches, found by walking the links.
WITH RECURSIVE l AS (SELECT line FROM app_log WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END),
s AS (SELECT nullif(mid, '') AS mid, nullif(uid, '') AS uid FROM (
      SELECT json_extract_string(line, '$.common.mid') AS mid, json_extract_string(line, '$.common.uid') AS uid FROM l
      UNION SELECT common.mid, common.uid FROM page_topic)),
links AS (SELECT DISTINCT 'mid:' || mid AS a, 'uid:' || uid AS b FROM s WHERE mid IS NOT NULL AND uid IS NOT NULL),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
ids AS (SELECT 'mid:' || mid AS id FROM s WHERE mid IS NOT NULL UNION SELECT 'uid:' || uid FROM s WHERE uid IS NOT NULL),
reach AS (SELECT id, id AS other FROM ids UNION SELECT reach.id, both_ways.b FROM reach JOIN both_ways ON both_ways.a = reach.other)
SELECT id[1:3] AS id_type, id[5:] AS id, min(other) AS person_id,
       count(*) FILTER (other LIKE 'mid:%') AS devices, count(*) FILTER (other LIKE 'uid:%') AS users
FROM reach GROUP BY reach.id
