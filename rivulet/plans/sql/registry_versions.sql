WITH published AS (
  SELECT version, min(written_at) AS published_at, lag(version) OVER (ORDER BY version) AS before
  FROM registry_files WHERE object_name LIKE '%/\_PUBLISHED' ESCAPE '\' GROUP BY version),
held AS (SELECT DISTINCT version, category FROM (SELECT version, unnest(names) AS category FROM registry_files) WHERE category IS NOT NULL),
added AS (
  SELECT p.version, h.category FROM published p JOIN held h USING (version)
  WHERE NOT EXISTS (SELECT 1 FROM held e WHERE e.version = p.before AND e.category = h.category))
SELECT version, published_at, category FROM published LEFT JOIN added USING (version)
