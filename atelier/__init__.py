"""Spark-native jobs for cleaning, querying, searching and modelling tables."""
