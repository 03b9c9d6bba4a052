"""Spark-native tabular classification: prepare, balance, split, train, predict, evaluate.

Every step is a DataFrame -> DataFrame function that takes its column names
as arguments; ``tabclass.presets`` holds the football-player setup.
"""

__version__ = "0.1.0"
