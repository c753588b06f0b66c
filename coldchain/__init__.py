"""coldchain: perishable-inventory analytics on Apache Spark.

The package turns raw retail feeds (product receipts, daily store inventory,
weather readings, card promotions, landed chunk files and stored run results)
into a star schema with spoilage-risk labels, reorder recommendations,
low-stock alerts, data-quality reports and dashboard tables.

Layout:

* ``functions``  - column expressions (date parsing, risk rules, binning).
* ``sources``    - reading feeds and writing/merging stored tables.
* ``operators``  - DataFrame-to-DataFrame building blocks.
* ``plans``      - runnable jobs over a folder of feed tables.
* ``streaming``  - Structured Streaming ingestion of landed chunk files.
"""

__version__ = "0.1.0"
