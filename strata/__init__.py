"""strata: enterprise analytics on Spark.

Raw ERP, CRM and marketing extracts go in; current-state tables and business
reports come out.  Every job is a composition of DataFrame operations so that
Catalyst plans it and the work scales with the cluster.

Layout
------
``sources``    declared table schemas, readers, versioned sinks, file ingest
``functions``  column expressions (signed amounts, dates, event parameters)
``operators``  reusable DataFrame operators (change capture, currency,
               calendars, hierarchies, dense period grids)
``plans``      the business reports, one function per report
``streaming``  Structured Streaming forms of the incremental loads
"""

__version__ = "0.1.0"
