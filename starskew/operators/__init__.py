"""Joins, key transforms, profiles, distributions and reports over DataFrames."""
