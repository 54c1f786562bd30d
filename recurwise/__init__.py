"""recurwise: subscription-business analytics as Spark DataFrame jobs.

From four raw extracts (accounts, a monthly usage panel, invoices and
marketing spend) the library builds an account-month fact table and the
marts a revenue team reads every month: cohort retention, a recurring-revenue
bridge, region and segment scorecards, acquisition-channel efficiency, a
renewal pipeline and account risk scores, plus quality checks, ranked
watchlists and exports.

Subpackages:

* ``functions``  column expressions shared by every job (months, exact rounding)
* ``sources``    declared schemas, validated loading with quarantine, sinks
* ``operators``  the DataFrame -> DataFrame building blocks (fact, marts, checks,
                 business questions, report selections, approximate counts)
* ``plans``      end-to-end jobs: full warehouse build, restartable publish,
                 incremental upsert, late-data refresh, per-query entry points
* ``streaming``  Structured Streaming jobs that keep the marts current
"""

__version__ = "0.1.0"
