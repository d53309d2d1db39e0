"""shelfwatch: change alerts and KPI reports for a commerce catalog, built on Spark.

The package turns versioned catalog snapshots, sales lines and contact-center
activity into alert summaries, part-level sheets, leaderboards and rendered
report messages.  Every operator is a lazy ``DataFrame -> DataFrame``
transformation; only the commit-log version pair (a handful of scalars) is
ever collected by the driver.

Layout:

- ``sources``    table schemas, readers, version selection and sinks
- ``functions``  column expressions (percent change, exact rounding, text)
- ``operators``  reusable relational building blocks (diff, scope, ranking...)
- ``plans``      the reports and jobs, composed from operators
- ``streaming``  the incremental contact-center KPI job
"""

__version__ = "0.1.0"
