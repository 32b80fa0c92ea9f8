"""Models trained on the preprocessed review table with Spark MLlib."""
