"""Tree-based binary classifiers on `pyspark.ml`: preprocessing, training, storage and selection."""
