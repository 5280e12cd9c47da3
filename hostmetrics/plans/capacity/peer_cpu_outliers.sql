WITH medians AS (
    SELECT host_id, sampled_at::DATE AS sample_day, host_role, quantile_disc(cpu_ratio, 0.5) AS host_median
    FROM located_samples JOIN current_placements USING (host_id)
    WHERE cpu_ratio BETWEEN 0 AND 1 AND host_role IS NOT NULL
    GROUP BY ALL
),
centred AS (
    SELECT *, count(*) OVER same_role AS peers, quantile_disc(host_median, 0.5) OVER same_role AS peer_median
    FROM medians
    WINDOW same_role AS (PARTITION BY sample_day, host_role)
)
SELECT *, quantile_disc(abs(host_median - peer_median), 0.5) OVER (PARTITION BY sample_day, host_role) AS peer_spread,
       peers >= 4 AND abs(host_median - peer_median) > greatest(1e-1, 3 * peer_spread) AS is_outlier
FROM centred
