"""Keep a hand-labelled catalogue of database systems up to date from monthly web snapshots, on Spark."""

__version__ = "0.1.0"
