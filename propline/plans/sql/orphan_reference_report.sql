-- Non-null foreign-key values with no parent, with the child rows holding them.
SELECT 'wo_history.WorkOrderId->work_orders.WorkOrderId' AS relation, CAST(WorkOrderId AS VARCHAR) AS key_value, count(*) AS child_rows
FROM wo_history WHERE WorkOrderId IS NOT NULL AND WorkOrderId NOT IN (SELECT WorkOrderId FROM work_orders WHERE WorkOrderId IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'bill_lines.WorkOrderId->work_orders.WorkOrderId', CAST(WorkOrderId AS VARCHAR), count(*)
FROM bill_lines WHERE WorkOrderId IS NOT NULL AND WorkOrderId NOT IN (SELECT WorkOrderId FROM work_orders WHERE WorkOrderId IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'estimates.RequestId->work_orders.RequestId', CAST(RequestId AS VARCHAR), count(*)
FROM estimates WHERE RequestId IS NOT NULL AND RequestId NOT IN (SELECT RequestId FROM work_orders WHERE RequestId IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'wo_history.EmployeeId->employees.EmployeeId', CAST(EmployeeId AS VARCHAR), count(*)
FROM wo_history WHERE EmployeeId IS NOT NULL AND EmployeeId NOT IN (SELECT EmployeeId FROM employees WHERE EmployeeId IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'contacts.BaseTenantId->tenants.TenantId', CAST(BaseTenantId AS VARCHAR), count(*)
FROM contacts WHERE BaseTenantId IS NOT NULL AND BaseTenantId NOT IN (SELECT TenantId FROM tenants WHERE TenantId IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'contacts.BaseAreaId->areas.AreaId', CAST(BaseAreaId AS VARCHAR), count(*)
FROM contacts WHERE BaseAreaId IS NOT NULL AND BaseAreaId NOT IN (SELECT AreaId FROM areas WHERE AreaId IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'tenants.TenantIdParent->tenants.TenantId', CAST(TenantIdParent AS VARCHAR), count(*)
FROM tenants WHERE TenantIdParent IS NOT NULL AND TenantIdParent NOT IN (SELECT TenantId FROM tenants WHERE TenantId IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'leases.TenantId->tenants.TenantId', CAST(TenantId AS VARCHAR), count(*)
FROM leases WHERE TenantId IS NOT NULL AND TenantId NOT IN (SELECT TenantId FROM tenants WHERE TenantId IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'agent_history.job_id->agent_jobs.job_id', job_id, count(*)
FROM agent_history WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM agent_jobs WHERE job_id IS NOT NULL) GROUP BY 2
