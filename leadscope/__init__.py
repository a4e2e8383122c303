"""Lead scoring and market sizing over a company registry, on Spark.

The package turns a national company registry (sites, companies, partners)
plus a target geography into a regional extract, a typed and segmented gold
table, a 0-100 propensity score per site, qualified leads, addressable-market
figures, census rankings, employment balances and data-quality findings.

Layers:

* ``functions`` - column expressions (code normalisation, business rules,
  sector lookups); all built-in Spark expressions, no Python UDFs.
* ``operators`` - ``DataFrame -> DataFrame`` transformations, one per step.
* ``sources`` - declared-schema readers and the CSV / Parquet sinks.
* ``plans`` - jobs taking ``(spark, source_dir)`` that compose the operators,
  write the stage outputs and return the result as a DataFrame.
* ``streaming`` - the incremental employment balance.
"""

from leadscope.params import DEFAULT_PARAMS, Params, ScoreWeights

__all__ = ["DEFAULT_PARAMS", "Params", "ScoreWeights"]
