SELECT lane, item, count(*) AS misses,
       (sum(count(*)) OVER (PARTITION BY lane))::BIGINT AS lane_misses
FROM answers
WHERE NOT is_correct AND item IS NOT NULL
GROUP BY lane, item
QUALIFY count(*) * 500 >= lane_misses
