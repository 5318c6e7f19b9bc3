-- Order text scrubbed (quote -> two apostrophes, LF/CR/tab -> space), cut, quoted.
SELECT WorkOrderId,
       '"' || translate(replace(WoDescription, '"', ''''''), chr(10) || chr(13) || chr(9), '   ') || '"' AS WOTitle,
       '"' || translate(replace(coalesce(Schedule.ScheduleDescription, ''), '"', ''''''),
                        chr(10) || chr(13) || chr(9), '   ') || '"' AS SchedTitle,
       '"' || substring(translate(replace(WoDetail, '"', ''''''), chr(10) || chr(13) || chr(9), '   '), 1, 250) || '"' AS Detail,
       '"' || translate(replace(EmployeeAssignedFullName, '"', ''''''), chr(10) || chr(13) || chr(9), '   ') || '"' AS AssignedTo
FROM work_orders
