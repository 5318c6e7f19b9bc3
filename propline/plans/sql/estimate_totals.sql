-- Estimated amount per request over all service lines of all its estimates.
WITH lines AS (
    SELECT RequestId, unnest(Services) AS s FROM estimates
)
SELECT RequestId,
       CAST(sum(s.LabourAmount + s.MaterialAmount + s.MarkupAmount + s.AdminAmount) AS DECIMAL(38,4))
           AS TotalAmountEstimated
FROM lines GROUP BY RequestId
