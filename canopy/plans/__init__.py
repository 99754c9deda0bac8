"""Jobs of the treatment programme.

Each job takes a ``SparkSession`` and ``source``, the folder holding the tables, plus its
own parameters, and returns a lazy DataFrame. Jobs that write also take output paths.
"""
