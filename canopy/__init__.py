"""canopy: park-keyed analytics over tree-treatment records, built on Spark DataFrames.

The library reads the treatment tables (Parquet) and the contractors' delivered CSV files,
and answers questions keyed by the park a record names: how many records, which parks,
how many per park, the most recorded parks, the parks two campaigns share, and the
cleaning, ingest, streaming and quality jobs around them. Every job is a Spark plan;
nothing is collected to the Spark driver except small control values.
"""

__version__ = "0.1.0"
