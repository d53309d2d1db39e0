"""Default run parameters of the reports.

Reports never read the clock: the run time is always a parameter.  These are
the defaults used by the ``(spark, root)`` entry points when none is given.
"""

# Run time of the daily price alert and of the inventory alert (UTC).
ALERT_AS_OF = "2026-03-20 08:00:00"
# Run time of the hourly contact-center report (UTC).
CC_AS_OF = "2026-03-20 14:00:00"
# Recipients of the alert messages.
PRICE_RECIPIENTS = ("data-team@example.com",)
INVENTORY_TO = ("data-team@example.com",)
INVENTORY_CC = ()
