"""Feature selection, regression models and hyperparameter tuning.

Training data stays distributed. Tasks compute partial aggregates (cross products, split histograms,
network weights), and only the merged aggregates and fitted models are collected to the driver.
Fitted models are ``pyspark.ml`` stages and are saved as a ``PipelineModel``.
"""
