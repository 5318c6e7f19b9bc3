-- Runs in progress per day, and the most at one moment, counted at every start.
WITH packed AS (
  SELECT run_date AS d, run_time AS t, run_duration // 10000 * 3600 + run_duration // 100 % 100 * 60 + run_duration % 100 AS seconds
  FROM agent_history WHERE step_id = 0
), runs AS (
  SELECT began, began + to_seconds(seconds) AS ended FROM (
    SELECT seconds, try_strptime(lpad(CAST(d AS VARCHAR), 8, '0') || lpad(CAST(t AS VARCHAR), 6, '0'), '%Y%m%d%H%M%S') AS began
    FROM packed WHERE d > 0 AND t >= 0)
  WHERE began IS NOT NULL AND seconds > 0
), days AS (
  SELECT DISTINCT CAST(unnest(generate_series(date_trunc('day', began), ended - INTERVAL 1 SECOND, INTERVAL 1 DAY)) AS DATE) AS day
  FROM runs
), of_day AS (
  SELECT day, greatest(began, CAST(day AS TIMESTAMP)) AS began, ended FROM days JOIN runs ON began < day + INTERVAL 1 DAY AND ended > day
), moments AS (
  SELECT m.day, m.began, count(*) AS n
  FROM (SELECT DISTINCT day, began FROM of_day) m JOIN of_day r ON r.day = m.day AND r.began <= m.began AND r.ended > m.began
  GROUP BY ALL
)
SELECT day, (SELECT count(*) FROM of_day o WHERE o.day = m.day) AS runs, max(n) AS most_at_once,
       arg_min(began, (-n, began)) AS first_at
FROM moments m GROUP BY day
