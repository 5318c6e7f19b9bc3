-- Generated x approved estimate dates per request, a missing side as one NULL.
WITH ev AS (
    SELECT RequestId, unnest(Events) AS e FROM estimates
), g AS (
    SELECT RequestId, list(e.EstimateHistoryDate) AS d FROM ev
    WHERE e.EstimateHistoryEvent = 10 GROUP BY RequestId
), a AS (
    SELECT RequestId, list(e.EstimateHistoryDate) AS d FROM ev
    WHERE e.EstimateHistoryEvent = 40 GROUP BY RequestId
), req AS (
    SELECT RequestId FROM g UNION SELECT RequestId FROM a
)
SELECT r.RequestId, gd AS DateEstimateGenerated, ad AS DateEstimateApproved
FROM req r
LEFT JOIN g ON g.RequestId = r.RequestId
LEFT JOIN a ON a.RequestId = r.RequestId
CROSS JOIN LATERAL (SELECT unnest(coalesce(g.d, [NULL::TIMESTAMP])) AS gd) x
CROSS JOIN LATERAL (SELECT unnest(coalesce(a.d, [NULL::TIMESTAMP])) AS ad) y
