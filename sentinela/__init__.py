"""sentinela: weekly arbovirus surveillance analytics on Apache Spark.

The package turns raw case notifications (dengue, chikungunya) into
gap-free weekly series per health unit, compares every municipality's
weekly totals with a historical band (hinges, outlier fences and
whiskers of the same week of year) and joins registry addresses and
geocoder answers to build map-ready tables.  Every operator is a plain
``DataFrame -> DataFrame`` or ``Column -> Column`` function that keeps the
municipality in every grouping, join and window key, so one job handles
all municipalities at once.

Layout
------
``functions``  column expressions (codes, weeks, markers, text, HTML fields)
``operators``  DataFrame steps (cleaning, counts, panel, seasonal band, geo)
``plans``      end-to-end queries and the jobs that run them on stored tables
``sources``    declared-schema scans and the per-municipality stage store
``streaming``  Structured Streaming versions of cleaning and counting
"""

from sentinela.schema import MUNICIPALITY

__all__ = ["MUNICIPALITY"]
