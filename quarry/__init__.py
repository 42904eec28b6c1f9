"""quarry: PySpark jobs for cleaning, analysing and loading operational tables.

The package is organised by role:

* ``quarry.sources``   reading the raw tables and files, and writing outputs;
* ``quarry.functions`` column expressions (strict parsing, exact means, text rules);
* ``quarry.operators`` reusable DataFrame -> DataFrame steps (cleaning, joins,
  aggregates, windows, table maintenance, document collections);
* ``quarry.plans``     the end-to-end batch jobs, one module per business domain;
* ``quarry.streaming`` Structured Streaming jobs over file streams.

Every job is a lazy Spark plan; nothing is collected to the driver except
bounded job reports.
"""

__version__ = "0.1.0"
