-- TR orders, one row per inspection element (one NULL row when none).
SELECT WorkOrderId, i.InspectionId AS InspectionId, i.TemplateName AS TemplateName
FROM work_orders
CROSS JOIN LATERAL (
    SELECT unnest(CASE WHEN len(Inspections) > 0 THEN Inspections
                       ELSE [NULL::STRUCT(InspectionId BIGINT, TemplateName VARCHAR)] END) AS i
)
WHERE upper(rtrim(WoType)) = 'TR'
