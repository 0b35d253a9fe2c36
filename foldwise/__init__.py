"""foldwise: a PySpark engine for prediction-contest workflows.

Raw tables go in; cleaned and encoded feature tables, repeatable splits,
fitted ``pyspark.ml`` models, ensemble scores, evaluation metrics and
exported predictions come out.  Every step is a DataFrame job, so the same
code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
