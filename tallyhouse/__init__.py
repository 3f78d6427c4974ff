"""Marketplace reporting, exploratory analysis and credit scoring as Spark jobs."""
