-- The ten states with most rows, null state left out.
SELECT CAST(row_number() OVER (ORDER BY n DESC, state ASC) AS INTEGER) AS rank, state, n
FROM (SELECT state, count(*) AS n FROM listings WHERE state IS NOT NULL
      GROUP BY state ORDER BY n DESC, state ASC LIMIT 10) top
