"""Classifiers and ensembles implemented as ``pyspark.ml`` estimators."""
