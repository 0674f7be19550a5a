, k AS (
  SELECT sample_id, row_number() OVER (ORDER BY md5('7:' || sample_id::VARCHAR), sample_id) - 1 AS pos,
         count(*) OVER () AS n
  FROM f
), qr AS (SELECT *, n // 6 AS q, n % 6 AS rr FROM k)
SELECT sample_id, (CASE WHEN pos < rr * (q + 1) THEN pos // (q + 1)
                        ELSE rr + (pos - rr * (q + 1)) // q END)::INTEGER AS fold
FROM qr
