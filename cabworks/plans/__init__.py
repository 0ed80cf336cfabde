"""Jobs over a deployment folder: each takes ``(spark, folder)`` and returns a DataFrame."""
