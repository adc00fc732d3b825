"""tillstream: stream ETL for point-of-sale invoices on Apache Spark.

Every transform is a plain ``DataFrame -> DataFrame`` function, so the same
code runs on a bounded table (``spark.read``) and on an unbounded stream
(``spark.readStream``).  Sources, sinks, triggers and checkpoints are
parameters; the caller owns the ``SparkSession``.  Importing the package has
no side effects.

Sub-packages:

* ``functions``  -- column expressions: tokenizing, JSON decode/encode, money.
* ``operators``  -- DataFrame operators: nested flattening, counting and
  sketches, table comparison, record validation, schema reports.
* ``sources``    -- the dataset catalog and file / line / topic sources.
* ``streaming``  -- sinks, triggers, checkpointed queries and fan-out.
* ``plans``      -- the invoice and word-count jobs built from the above.
"""

__version__ = "0.1.0"
