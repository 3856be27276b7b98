"""encore: listening, catalogue and token-stream analytics as Spark DataFrame jobs.

Sub-packages:

* ``functions``  - column expressions (delimited fields, UTF-8 decoding, pair text, name keys)
* ``sources``    - table, text and stream readers
* ``operators``  - DataFrame -> DataFrame transformations, batch and streaming alike
* ``sinks``      - text and table writers
* ``streaming``  - checkpointed stream runners and sinks
* ``plans``      - complete jobs: read the tables, run the operators, write or return the result
"""

__version__ = "0.1.0"
