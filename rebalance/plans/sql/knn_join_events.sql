-- The three nearest other error events of each error event by (value, user id).
WITH u AS (
  SELECT event_id, row_number() OVER () AS occ, value::DOUBLE AS v, user_id::DOUBLE AS w
  FROM events
  WHERE event_type = 'error' AND isfinite(value) AND user_id IS NOT NULL
), d AS (
  SELECT a.occ, a.event_id, b.event_id AS neighbor_event_id,
         sqrt((a.v - b.v) * (a.v - b.v) + (a.w - b.w) * (a.w - b.w)) AS distance
  FROM u a JOIN u b ON a.occ <> b.occ
), r AS (
  SELECT *, row_number() OVER (PARTITION BY occ ORDER BY distance, neighbor_event_id) AS rank FROM d
)
SELECT event_id, rank::INTEGER AS rank, neighbor_event_id, distance FROM r WHERE rank <= 3
