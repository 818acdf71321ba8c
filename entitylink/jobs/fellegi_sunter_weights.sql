-- Common table expressions that fit the linkage model in at most four iterations.
-- They need pairs(gammas) and comparisons(k, levels), and give model(k, gamma, m, u) and weights(gammas, n, weight).
-- The prior is treated as comparison 0, whose only level has m = match share and u = 1 - match share.
patterns AS (
    SELECT gammas, count(*) AS n FROM pairs GROUP BY gammas
), observed AS (
    SELECT gammas, n, unnest(range(len(gammas) + 1)) AS k, unnest([0] || gammas) AS gamma FROM patterns
), em (step, k, gamma, m, u, change) AS (
    SELECT 0, k, gamma, (1 + 8 * gamma) / total, (1 + 8 * (levels - 1 - gamma)) / total, 1::DOUBLE
    FROM (SELECT k, levels, unnest(range(levels)) AS gamma, levels * (4 * levels - 3) AS total FROM comparisons)
    UNION ALL
    SELECT 0, 0, 0, 0.3, 0.7, 1
    UNION ALL (
        WITH moving AS (
            SELECT * FROM em WHERE step < 4 AND change >= 0.01
        ), expected AS (
            SELECT gammas,
                   n * product(m) / (product(m) + product(u)) AS matches,
                   n * product(u) / (product(m) + product(u)) AS rest
            FROM observed JOIN moving USING (k, gamma)
            GROUP BY gammas, n
        ), shares AS (
            SELECT e.step, e.k, e.gamma, e.m AS old_m, e.u AS old_u,
                   coalesce(sum(if(o.gamma = e.gamma, matches, 0)) / sum(if(e.k = 0, n, matches)), e.m) AS share_m,
                   coalesce(sum(if(o.gamma = e.gamma, rest, 0)) / sum(if(e.k = 0, n, rest)), e.u) AS share_u
            FROM moving e
            LEFT JOIN (SELECT * FROM observed JOIN expected USING (gammas) WHERE gamma >= 0) o ON o.k = e.k
            GROUP BY e.step, e.k, e.gamma, e.m, e.u
        ), clamped AS (
            SELECT *, least(greatest(share_m, 1e-9), 1 - 1e-9) AS m, least(greatest(share_u, 1e-9), 1 - 1e-9) AS u
            FROM shares
        )
        SELECT step + 1, k, gamma, m, u, max(greatest(abs(m - old_m), abs(u - old_u))) OVER () FROM clamped
    )
), model AS (
    SELECT k, gamma, m, u FROM em QUALIFY step = max(step) OVER ()
), weights AS (
    SELECT gammas, n, sum(log2(m / u)) AS weight FROM observed JOIN model USING (k, gamma) GROUP BY gammas, n
)
