"""tripmart: a Spark-native taxi-trip warehouse.

Trip files land into a raw table with row-level lineage, are typed, keyed and
validated into staged trips, enriched with a zone dimension, and merged into a
trip fact table on ``trip_id``.  Daily revenue and hourly demand marts are
rebuilt from the fact, a data-quality suite checks every layer, and a set of
reports answers revenue, demand, airport and late-night questions.

Every step is a plain ``DataFrame -> DataFrame`` function so that Catalyst
plans the whole chain; the job layer (``tripmart.plans``) publishes tables and
the ``tripmart.streaming`` package runs the same steps incrementally.
"""

__version__ = "0.1.0"
