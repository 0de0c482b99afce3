, baskets AS (
  SELECT h.tranId, h.store_id, h.tran_dt, sum(d.amt) AS value, count(*) AS size
  FROM hdr h JOIN dtl d ON d.tranId = h.tranId GROUP BY ALL
), centre AS (
  SELECT store_id, median(value::DOUBLE) AS value, median(size) AS size FROM baskets GROUP BY 1
), spread AS (
  SELECT b.store_id, nullif(median(round(abs(b.value::DOUBLE - c.value), 4)), 0) AS value, nullif(median(abs(b.size - c.size)), 0) AS size
  FROM baskets b JOIN centre c ON c.store_id = b.store_id GROUP BY 1
), scored AS (
  SELECT b.*, (b.value::DOUBLE - c.value) / s.value AS value_score, (b.size - c.size) / s.size AS size_score
  FROM baskets b JOIN centre c ON c.store_id = b.store_id JOIN spread s ON s.store_id = b.store_id
)
SELECT tranId, store_id, tran_dt, value, size, value_score, size_score FROM scored
WHERE abs(value_score) > 5 + 1e-9 OR abs(size_score) > 5 + 1e-9
