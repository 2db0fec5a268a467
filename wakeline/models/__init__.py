"""Spark MLlib models trained on vessel tracks."""
