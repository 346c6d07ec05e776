"""loglex: web-access-log and word-frequency analytics as Spark DataFrame jobs.

Subpackages:

* ``functions``  - column expressions (field extraction, time, tokenising)
* ``sources``    - readers and writers for logs, text, counts and topics
* ``operators``  - DataFrame -> DataFrame building blocks (parse, audit,
  reports, ranking, words, clustering)
* ``streaming``  - Structured Streaming ingest and running counts
* ``plans``      - complete jobs over a folder of input tables
"""

__version__ = "0.1.0"
