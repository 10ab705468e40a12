"""cardlake: a Spark-native warehouse for an ATM card business.

It loads core-banking source tables by snapshot, by increment and from
change-data-capture messages; builds current and versioned (SCD2) card
dimensions and an enriched transaction fact; looks up a card's state at the
time of each transaction; detects rapid withdrawals, amount probing and
attempts on blocked cards; and summarises alerts per day. Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own operators, so the
same code runs on a laptop and on a large cluster.

Subpackages:

* ``sources``   -- declared schemas, table readers and writers (snapshot,
  increment, overwrite, keyed append, monthly layout).
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- warehouse, incremental, temporal, fraud, CDC, lifecycle and
  monitoring operators.
* ``plans``     -- the scheduled jobs composed from the operators, and the
  registered queries that run them over a folder of source tables.
* ``streaming`` -- Structured Streaming consumers of the change topics.
"""

__version__ = "0.1.0"
