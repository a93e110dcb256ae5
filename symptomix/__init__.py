"""symptomix: diagnosis classification over wide case-sheet tables, on Spark.

Clinics send case sheets: one row per patient case with a typed diagnosis and
one 0/1 flag per symptom.  The package turns those sheets into a clean,
labelled feature table, trains and scores Naive Bayes, decision tree and
logistic regression classifiers with Spark MLlib, reports their quality, and
audits the sheets and the intake files they come from.  Every step is a
function from DataFrame to DataFrame, so Catalyst plans the whole job.

Sub-packages:

* ``sources``   -- reading the tables and the raw intake CSV lines
* ``functions`` -- column expressions (cell parsing, label normalisation, hash split)
* ``operators`` -- relational building blocks (current versions, cleaning,
  class ranking, features, models, metrics, profiles, sketches, audits)
* ``plans``     -- end-to-end jobs with output locations and parameters, and
  reports that take ``(spark, tables_dir)``
* ``streaming`` -- Structured Streaming jobs over arriving sheets
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers (label normalisation, per-task NumPy counts,
# streaming state) are shipped by value, so executors need PySpark, NumPy and
# pandas but not this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
