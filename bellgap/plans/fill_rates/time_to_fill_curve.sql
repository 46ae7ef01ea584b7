WITH trials AS (
    SELECT gap_bucket, unnest(range(39))::INT AS slot_no,
        CASE WHEN was_hit THEN
            greatest(0, (hour(first_hit_time) * 60 + minute(first_hit_time) - 9 * 60 - 15) // 5)
        END AS hit_slot
    FROM scored_days
    WHERE observed
)
SELECT gap_bucket, slot_no, count(*) AS observed_days,
    count(*) FILTER (hit_slot = slot_no) AS first_hits,
    count(*) FILTER (hit_slot <= slot_no) AS hits_so_far,
    hits_so_far / observed_days AS share_so_far
FROM trials
GROUP BY gap_bucket, slot_no
