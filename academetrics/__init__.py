"""academetrics: Spark jobs for academic grade and attendance records.

The package turns wide grade sheets into a student-by-activity feedback fact,
audits the inputs against their declared schema, and reports attendance,
risk and the relation between attendance and grades.  Every operator is a
``DataFrame -> DataFrame`` function built from native Spark expressions, so
Catalyst can prune, push down and pipeline the whole plan.

Layout:

* ``functions``  column expressions (text cleaning, bands, rounding, bins)
* ``sources``    table and CSV readers and writers
* ``operators``  the building blocks: cleaning, reshaping, joins, reports, checks
* ``plans``      whole jobs that read a folder of tables and return a report
* ``streaming``  incremental versions of the attendance reports
"""

__version__ = "0.1.0"
