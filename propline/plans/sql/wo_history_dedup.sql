-- The event log with identical re-delivered copies removed.
SELECT DISTINCT * FROM wo_history
