"""Model fitting on top of ``pyspark.ml``: classifier presets, linear group
features, boosting with cross-validated early stopping, stacking and model
persistence."""
