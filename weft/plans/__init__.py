"""Named jobs. Each takes a SparkSession and the folder that holds the input tables, and returns
the job's result as a DataFrame; jobs that publish tables write them under the session's
``spark.checkpoint.dir`` as well."""
