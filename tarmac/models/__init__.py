"""Delay models built on Spark MLlib pipelines."""
