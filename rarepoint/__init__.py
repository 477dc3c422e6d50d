"""rarepoint: distance-based outliers, k-center clustering and frequent items on Spark.

Subpackages:

* ``sources``   – turning raw tables and text lines into points and item occurrences;
* ``functions`` – column expressions (grid cells, distances, strict parsers, seeded draws);
* ``operators`` – the DataFrame operators (grid approximation, exact outliers, k-center,
  frequent items, order-based numbering);
* ``streaming`` – Structured Streaming versions with checkpointed state;
* ``plans``     – ready-made reports over a folder of tables, and run-request jobs.
"""

__version__ = "0.1.0"
