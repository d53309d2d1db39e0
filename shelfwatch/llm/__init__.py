"""Operators that turn a raw web corpus into training data, each a Spark job over whole tables."""
