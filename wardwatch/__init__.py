"""wardwatch: room-occupancy analytics on Apache Spark.

Building sensors report humidity, CO2, light and temperature per room.  This
package turns their raw topic records, pushed payloads, polled documents and
CSV snapshots into merged per-minute readings, trains and applies an occupancy
classifier, and reports each room's current status by ward, in batch or with
Structured Streaming.

Layout:

* ``functions`` - column expressions (time parsing, unit conversion, names).
* ``sources``   - readers for tables, topic archives, documents and JDBC.
* ``sinks``     - writers for topic records, snapshots, tables and JSON.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - whole jobs over a data folder, one function per job.
* ``streaming`` - the incremental forms of those jobs.
"""

__all__ = ["schemas"]
