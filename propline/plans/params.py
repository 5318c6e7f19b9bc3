"""Report parameters used when a job runs without explicit arguments.

Every job takes these as keyword arguments; pass your own per run.
"""

import datetime as dt

# Company whose extracts are published.
COMPANY_ID = 500001
# Reporting time: "now" for windows, lease expiry and current leases.
AS_OF = dt.datetime(2026, 10, 1, 0, 0, 0)
# PM extract: orders scheduled on or after this time.
PM_SINCE = dt.datetime(2017, 1, 1, 0, 0, 0)
# TR extract: orders scheduled within this many days before AS_OF.
TR_WINDOW_DAYS = 90
# Lease expiry report horizon.
LEASE_HORIZON_DAYS = 180
# Dashboard server name.
SERVER_NAME = "PROPSRV01"
