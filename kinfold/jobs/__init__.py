"""Built-in jobs that run on a directory of input tables (see `kinfold.sources.inputs`).

Every job takes a SparkSession and that directory, and returns a DataFrame. Jobs that write tables
also take `lake_dir`, which defaults to a new subdirectory of the shared checkpoint directory.
"""
