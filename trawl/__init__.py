"""trawl: crawl, link-graph and search analytics as Spark jobs.

Sub-packages:

* ``trawl.functions``  column functions (URLs, HTML, terms)
* ``trawl.sources``    table and message-queue readers and writers
* ``trawl.operators``  DataFrame -> DataFrame transformations
* ``trawl.plans``      jobs that read a folder of tables and run operators
* ``trawl.streaming``  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
