"""Models trained on the feature mart with Spark MLlib."""
