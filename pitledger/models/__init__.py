"""Machine learning models that impute missing values in the feed and the master data.

Each job publishes its model, the scores from the saved model, and holdout metrics. Training uses
exact counts, so the same input produces the same model on any cluster.
"""
