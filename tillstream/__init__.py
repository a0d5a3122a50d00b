"""Order-stream analytics on PySpark.

The layers, from the bottom up:

* ``functions``: column expressions (time, money, fraud rules, JSON and Avro wire formats).
* ``sources``: input tables, topics, the schema registry and stored result tables.
* ``operators``: DataFrame transformations that hold the business logic.
* ``models``: learned scores, forecasts and segments.
* ``streaming``: the operators run as restartable streaming queries.
* ``plans``: complete jobs, each a function of a session and a data folder.
"""

__version__ = "0.1.0"
