WITH prev AS (
    SELECT line_id, source, loaded_at,
           max(loaded_at) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
    FROM kg_lines
)
SELECT line_id, source, loaded_at, (epoch_us(prev_max) - epoch_us(loaded_at)) // 1000000 AS lateness_s
FROM prev WHERE epoch_us(prev_max) - epoch_us(loaded_at) >= 86400000000
