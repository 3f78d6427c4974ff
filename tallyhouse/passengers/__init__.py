"""Exploratory analysis of the passenger dataset: data quality and survival factors."""
