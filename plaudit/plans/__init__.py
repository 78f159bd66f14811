"""Spark ML plans: feature chains, classifiers, tuning and experiment runs."""
