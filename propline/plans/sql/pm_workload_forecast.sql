-- Due dates of repeating PM orders, counted off one by one.
WITH latest AS (
  SELECT CompanyId, DateScheduled, Schedule.Period AS period, upper(Schedule.PeriodType) AS kind,
         coalesce(list_sum(list_transform(Tasks, lambda t: t.MinutesEstimated)), 0) AS minutes
  FROM work_orders
  WHERE upper(rtrim(WoType)) = 'PM' AND ScheduleId IS NOT NULL AND Schedule IS NOT NULL AND DateScheduled != TIMESTAMP '1900-01-01'
  QUALIFY row_number() OVER (PARTITION BY CompanyId, ScheduleId ORDER BY DateScheduled DESC, WorkOrderId DESC) = 1
), due AS (
  SELECT CompanyId, minutes, DateScheduled + CASE kind WHEN 'M' THEN to_months(CAST(n * period AS INT))
                                                       WHEN 'W' THEN to_days(CAST(n * period * 7 AS INT))
                                                       ELSE to_days(CAST(n * period AS INT)) END AS due
  FROM latest, range(1, 20000) r(n)
  WHERE kind IN ('D', 'W', 'M') AND period >= 1
    AND n * period * CASE kind WHEN 'M' THEN 28 WHEN 'W' THEN 7 ELSE 1 END <= date_diff('day', DateScheduled, TIMESTAMP '2027-10-01') + 1
)
SELECT CompanyId, CAST(date_trunc('month', due) AS DATE) AS month, count(*) AS due_orders, CAST(sum(minutes) AS BIGINT) AS estimated_minutes
FROM due WHERE due >= TIMESTAMP '2026-10-01' AND due < TIMESTAMP '2027-10-01' GROUP BY ALL
