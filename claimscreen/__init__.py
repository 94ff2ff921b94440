"""claimscreen: screening medical billing claims for fraud on Apache Spark.

The package turns a raw claims feed into current claims, labels them with
billing rules, derives history and peer features, evaluates fraud scores,
trains a boosted-tree classifier and produces ranked review lists.  Every
step is a DataFrame (or MLlib) operator, so Catalyst plans it and Spark runs
it across a cluster.

Layout:

* ``sources``   - reading and validating the claims tables and raw CSV feed lines
* ``functions`` - reusable column expressions (date parsing, rules, hashing)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - named jobs that read a folder of tables and chain operators
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
