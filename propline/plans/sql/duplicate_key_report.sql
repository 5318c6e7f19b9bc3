-- Primary-key values held by more than one row.
SELECT 'work_orders' AS table_name, WorkOrderId AS key_value, count(*) AS copies FROM work_orders GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'wo_history', WoHistoryId, count(*) FROM wo_history GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'bill_lines', LineId, count(*) FROM bill_lines GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'estimates', EstimateId, count(*) FROM estimates GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'contacts', ContactId, count(*) FROM contacts GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'tenants', TenantId, count(*) FROM tenants GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'areas', AreaId, count(*) FROM areas GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'leases', LeaseId, count(*) FROM leases GROUP BY 2 HAVING count(*) > 1
