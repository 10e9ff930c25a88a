"""rivulet: stream and table processing jobs expressed with the Spark DataFrame,
Spark SQL and Structured Streaming APIs.

Sub-packages:

* ``sources``   - declared schemas, table loaders, file-table registration, line streams
* ``functions`` - column expressions: tokenizers, strict integer parsing, JSON coercion, time
* ``formats``   - CSV and JSON column codecs, including struct cells inside CSV
* ``operators`` - relational jobs: projection by position/pattern, joins, unions,
                  distributed running counts, liveness of heartbeat senders
* ``streaming`` - checkpointed stream runners, stateful processors, upserted tables and
                  readers that expose a checkpoint's state as ordinary tables
* ``plans``     - the end-to-end jobs, each a function ``(spark, data_dir) -> DataFrame``
"""

__version__ = "0.1.0"
