"""farebox: batch analytics of taxi trip records on Spark.

Ingest landed CSV chunk files, clean and type them, lay them out as lake
folders and warehouse tables, build staging and fact models, answer trip
questions and train a linear tip model, all with DataFrames, Spark SQL and
MLlib.  See README.md for the job list.
"""

__version__ = "0.1.0"
